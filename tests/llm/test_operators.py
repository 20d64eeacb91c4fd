"""The corpus operators on small made-up rows, against plain Python over the same rows.

Every table has odd rows: null and empty texts, repeated rows, a missing id, a
text without words, and a column whose name the operator uses for its result.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowframe.llm import (chunk_table, exact_dedup, language, licences, mixture, near_dedup, quality, sentencepieces, token_files,
                           url_filter, warc)
from tests.conftest import spark

SPACES = r"[\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Random words, copies, near copies and odd white space."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(60)] for _ in range(12)]
    texts = [" ".join(w) for w in base] + [" ".join(base[0]), "  ".join(base[0]), "\n".join(base[1])]
    for changed in (1, 2, 3, 8, 20):
        for w in base[:4]:
            near = list(w)
            for k in rng.sample(range(60), changed):
                near[k] = word()
            texts.append(" ".join(near).upper() if changed == 2 else " ".join(near))
    same = " ".join(base[5])
    return texts + [same] * 20 + ["a b a b a b a b c", "x", "x", "", None, " \t\n", "one two", "\n a \n\n a \n", "▁a  b ", "a　 b",
                                  " don't  we'll\x00\x1c b\x85 \n", "😀 é 1234", "a <|endoftext|> b<|endoftext|>", "long" * 5000, "$$$ ### a|b\nq\nq"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2], None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").repartition(5).cache()


def by_id(df, id_col="doc_id"):
    return {r[id_col]: r for r in df.collect()}


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(docs):
    texts = {i: re.sub(SPACES, " ", t) for i, t in texts_of(docs).items()}
    ids = collections.defaultdict(list)
    for i, t in texts.items():
        ids[t].append(i)
    got = by_id(exact_dedup.exact_copies(docs, fan_in=2))
    assert len(got) == len(texts)
    for i, t in texts.items():
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids[t]), len(ids[t]), i == min(ids[t]))
        assert got[i].text_sha256 == hashlib.sha256(t.encode()).hexdigest()


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80), (2, 50)])
def test_near_copies(docs, width, percent):
    sets = {}
    for i, t in texts_of(docs).items():
        words = t.encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = by_id(near_dedup.near_copies(docs, width=width, percent=percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_quality_measures(docs):
    got = by_id(quality.judge(docs))
    for i, t in texts_of(docs).items():
        words = [w for w in re.split(SPACES, t) if w]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_quality_is_judged_by_what_is_usual_in_the_source(spark):
    rng = random.Random(3)
    words = lambda: ["".join(rng.choices("abcdefghij", k=7)) for _ in range(80)]
    # Made-up sources: prose, and tables with a bar between all words.
    rows = [(i, " ".join(words()), "prose") for i in range(150)] + [(i, " | ".join(words()), "tables") for i in range(150, 300)]
    rows += [(300, " | ".join(words()), "prose"), (301, " ".join([*words(), "x" * 40]), "prose"), (302, " ||| ".join(words()), "tables")]
    got = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lang", F.lit("a"))))
    assert {i for i, r in got.items() if not r.kept} == {300, 302}
    assert got[300].symbol_share < 0.2


def test_sentencepieces_are_those_of_whole_texts(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(sentencepieces.with_pieces(docs, path, into="kept"))
    for i, t in texts_of(docs).items():
        ids = library.encode(t) + [library.eos_id()]
        assert (got[i].kept.ids, got[i].kept.decoded) == (ids, library.decode(ids))


def test_token_set_holds_the_ids_of_whole_texts(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    token_files.write_token_set(docs, str(tmp_path), path, end_id=2)
    got = by_id(token_files.read_token_set(spark, str(tmp_path)).withColumn("crc", token_files.checksum(F.col("tokens"))))
    start = 0
    for i, t in sorted(texts_of(docs).items()):
        ids = library.encode(t, add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].tokens) == (start, len(ids), ids)
        assert got[i].crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("most_bytes", [1, 1 << 20])
def test_known_chunks_serve_later_batches(most_bytes):
    known, encoded = chunk_table.KnownChunks(most_bytes), []

    def encode(chunks):
        encoded.extend(chunks)
        return [[ord(c) for c in chunk] for chunk in chunks]

    for texts in (["a|bc|a", "", "bc"], [], ["d|bc", "a|"]):
        table = chunk_table.ChunkTable(pa.array(texts, pa.large_string()), "|", encode, known)
        ids, ends = table.ids_with_end(0)
        assert ["".join(map(chr, ids[a:b])) for a, b in zip(ends, ends[1:])] == [t.replace("|", "") + "\0" for t in texts]
    assert sorted(encoded) == (["", "a", "bc", "d"] if most_bytes > 1 else ["", "a", "a", "bc", "bc", "d"])


def test_chunks_that_come_again_stay_known():
    known, encoded = chunk_table.KnownChunks(most_bytes=3000), []

    def encode(chunks):
        encoded.append(set(chunks))
        return [[int(chunk)] for chunk in chunks]

    for numbers in (range(100), range(90, 150), range(85, 105)):
        table = chunk_table.ChunkTable(pa.array(["|".join(map(str, numbers))], pa.large_string()), "|", encode, known)
        assert table.ids_with_end(-1)[0].tolist() == [*numbers, -1]
    assert encoded[2] == {str(k) for k in range(85, 105) if not 90 <= k < 100}


def test_every_single_gap_between_words_begins_a_chunk():
    texts = ["a b c\nd  e \n f", "", " é ß\u00a0 x\u3000 y \u2003z “q” \u1680", "\n", "\x1c a\t b\x85 c 漢 字 ", "à à", "x"]
    ends, data = chunk_table.text_bytes(pa.array(["cut off", *texts], pa.large_string()).slice(1))
    joined = "".join(texts)
    assert (bytes(data), ends.tolist()) == (joined.encode(), [len("".join(texts[:k]).encode()) for k in range(len(texts) + 1)])
    assert token_files.chunk_begins(data).tolist() == [
        len(joined[:m.start()].encode()) for m in re.finditer(r"(?<=\S)[ \n](?=\S)", joined)]
    for text in ("", " ", "a ", "a b"):
        assert token_files.chunk_begins(np.frombuffer(text.encode(), np.uint8)).tolist() == [1] * (text == "a b")


def test_archives_keep_payloads_of_any_size(spark, tmp_path):
    # Made-up pages; the longest takes many chunks.
    html = ["<p>a</p>", "", None, "é\r\n\r\nWARC/1.1\r\n" * 900, "<p>a</p>", "b" * 10_001]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://h/{i}", h, "clash") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, data string")
    names = warc.write_archives(warc.page_records(pages), f"file://{tmp_path}", chunk_bytes=1000, archive_bytes=500)
    rows = warc.read_archives(names, f"file://{tmp_path}", chunk_bytes=700).collect()
    for i, h in enumerate(html):
        own = sorted((r for r in rows if r.record_id == f"urn:page:{i}"), key=lambda r: r.chunk_no)
        payload, first = (h or "").encode(), {4: 0, 2: 1}.get(i)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert own[-1].is_last and own[-1].stated_digest == digest and own[-1].stated_bytes == len(payload)
        if first is None:
            assert b"".join(bytes(r.data) for r in own) == payload and own[-1].digest_so_far == digest
            assert own[-1].record_type == "response" and max(len(r.data) for r in own) <= 700
        else:
            assert (own[-1].record_type, own[-1].refers_to) == ("revisit", f"urn:page:{first}")


def test_pages_with_a_repeated_id_keep_their_payloads(spark):
    # Made-up pages: id 5 has a copy of page 3 and a payload of its own.
    pages = spark.createDataFrame([(3, "u", "same"), (5, "u", "same"), (5, "u", "own"), (None, "u", "same"), (7, "u", "own")],
                                  "page_id long, url string, html string")
    got = warc.page_records(pages).collect()
    assert sorted((r.record_id, r.refers_to or "", bytes(r.payload)) for r in got) == [
        ("urn:page:", "", b"same"), ("urn:page:3", "", b"same"), ("urn:page:5", "", b"own"), ("urn:page:5", "urn:page:3", b""),
        ("urn:page:7", "urn:page:5", b"")]
    assert warc.page_records(pages.where("page_id < 0")).isEmpty()


def test_poisson_mixture(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 'b' ELSE 'a' END AS source",
                                          "'clash' AS copy_no", "CAST(NULL AS STRING) AS text")
    rates = mixture.repetition_rates(docs, {"a": 1.0, "b": 2.0, None: 1.0})
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"a": 0.5, "b": 2.0, None: 1.0}
    mixed = mixture.mix_sources(docs, rates).cache()
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, expected in {"a": 10_000, "b": 20_000, None: 10_000}.items():
        assert abs(counts[source] - expected) < 5 * expected**0.5
    again = mixture.mix_sources(docs.repartition(7), rates)
    assert mixed.exceptAll(again).isEmpty() and again.exceptAll(mixed).isEmpty()
    ids = [r.doc_id for r in mixed.limit(100).collect()]
    assert ids != sorted(ids)


def test_licences_are_found_in_any_dress(spark):
    mit = licences.NOTICES["MIT"][-1]
    rows = [(1, "Copyright (c) 2020 Nobody\n" + mit.upper().replace("SUBLICENSE", "sublicence")), (2, mit + " and more"),
            (3, "Some text.\n  released under the MIT licence!\nMore."), (4, None), (5, ""), (None, "SPDX-License-Identifier: ISC")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line_no, r.licence) for r in got} >= {(1, None, "MIT"), (3, 2, "MIT"), (None, None, "ISC")}
    assert not {r.doc_id for r in got} & {4, 5} and (2, None) not in {(r.doc_id, r.line_no) for r in got}


def test_whole_licences_are_found_however_wrapped(spark):
    whole = [(name, text) for name, texts in licences.KNOWN_TEXTS.items() for text in texts if len(text) > 500]
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "ISC", "LGPL-2.1", "MIT", "MPL-2.0"} <= {name for name, _ in whole}
    wrap = lambda text, width: "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in re.split(r"\n\s*\n", text))
    rows = [(name, wrap(text, width) if width else text) for name, text in whole for width in (0, 40, 66, 72, 79, 10**6)]
    # Made-up owners before the licence.
    rows += [(name, f"{owner}\n\n{wrap(text, 70)}") for name, text in whole if len(text) < 3000
             for owner in ("Copyright (c) 2020, Nobody", "Copyright Nobody, Inc. and others", "Copyright 2020 Nobody\nAll rights reserved.")]
    rows += [("Apache-2.0", dict(whole)["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Nobody"))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r.doc_id, r.licence) for r in licences.find_licences(docs).where("line_no IS NULL").collect())
    assert got == [(i, name) for i, (name, _) in enumerate(rows)]


def test_url_rules_and_model(spark):
    # Made-up labels: hosts with "bad" are blocked.
    labelled = spark.createDataFrame([(f"http://{n}{i}.net/x", n == "bad") for n in ("bad", "fine") for i in range(20)],
                                     "url string, blocked boolean")
    rules = [("org/", "allow"), ("a.org/x", "block")]
    urls = ["http://B.A.org/xy?q", "http://a.org/y", "https://xa.org/x", "http://bad7.net/x", "http://fine7.net/x#a", None, "nothing",
            "http://a.org", "http://org/://x"]
    got = by_id(url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), labelled, rules), "page_id")
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("b.a.org", "/xy", "a.org/x"), ("a.org", "/y", "org/"), ("xa.org", "/x", "org/"), ("bad7.net", "/x", None),
        ("fine7.net", "/x", None), ("", "", None), ("", "", None), ("a.org", "", None), ("org", "/://x", "org/")]
    assert [got[i].verdict for i in range(5)] == ["block", "allow", "allow", "block", "allow"]


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    # Made-up languages of different syllables.
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "ein"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40))
    docs = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)], "doc_id long, text string, lang string")
    find = language.identify(language.learn(docs))
    odd = [text("aa"), text("bb"), None, "", "123 ,;", "ЖЩЪЫЭ " * 30, "😀 🎉🎉", "❤\ufe0f", "\u0301"]
    got = [r.x for r in spark.createDataFrame(list(enumerate(odd)), "i int, text string").coalesce(1).select(find("text").alias("x")).collect()]
    assert [r.lang for r in got[:5] + got[6:]] == ["aa", "bb"] + ["und"] * 6
    assert [r.rejected for r in got] == [False, False] + [True] * 7
    assert all(0 <= r.score <= 1 for r in got)


def test_unknown_language_in_a_known_script_is_rejected(spark):
    rng = random.Random(4)
    # Made-up languages of different syllables; some texts have words of random letters.
    word = lambda syllables: "".join(rng.choices(syllables, k=3))
    text = lambda syllables, odd=0: " ".join([word(syllables) for _ in range(40 - odd)] + [word("abcdefghiklmnorstu") * 2 for _ in range(odd)])
    known = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ung", "er", "ein"]}
    docs = spark.createDataFrame([(i, text(known[lang], 8 * (i % 10 < 2)), lang) for i, lang in enumerate(["aa", "bb"] * 100)],
                                 "doc_id long, text string, lang string")
    model = language.learn(docs)
    unknown = pa.array([text(["ka", "to", "le", "so"]) for _ in range(20)])
    assert model.judge(unknown)[2].all()
    assert not model.judge(pa.array([text(s) for s in known.values()]))[2].any()


def test_stages_keep_one_row_of_each_text_with_any_ids(spark):
    words = lambda c: " ".join(f"{c}{i}" for i in range(30))
    rows = [(None, words("a")), (None, words("a")), (None, words("b")), (1, words("c")), (1, words("c")), (1, words("d")), (0, words("d")),
            (9, words("e")), (8, words("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        got = sorted((r.text[0], r.doc_id) for r in stage(spark, docs, "").collect())
        assert got == [("a", None), ("b", None), ("c", 1), ("d", 0), ("e", 8)]
