"""Text jobs against plain Python on odd made-up lines, and the laws of
chunking and of the word changelog."""

from __future__ import annotations

import collections
import re

from pyspark.sql import functions as F

from flowframe.functions import text as T
from flowframe.operators.changelog import replay
from flowframe.plans import feeds, text
from tests.helpers import tables

# Made-up odd lines: empty, punctuation only, ties, a combining mark, a
# no-break space, an ideographic space, tabs and a non-Latin script.
ODD = ["", "  ", "...!?", "b a a b", "café café", "x y　z", "a,--b\tc_d",
       "Привет, мир!", "tie tie top top", "ß ß ß"]


def lines_table(spark, lines, file_name="f.txt"):
    rows = [(i + 1, file_name, i + 1, s) for i, s in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_clean_and_tokens_match_python(spark):
    df = spark.createDataFrame([(s,) for s in ODD], "s string")
    got = df.select("s", T.strip_punctuation(F.col("s")).alias("c"),
                    T.tokens(F.col("s")).alias("t")).collect()
    for r in got:
        assert r.c == re.sub(r"[^\w\s]", "", r.s)
        assert r.t == r.s.split()


def test_summary_and_frequencies_match_python(spark):
    msgs = spark.createDataFrame([(0, i, None, s) for i, s in enumerate(ODD)],
                                 "partition int, offset long, ts timestamp, text string")
    summ = {r.offset: r for r in feeds.text_summary(msgs).collect()}
    freq = collections.defaultdict(dict)
    for r in feeds.term_frequencies(msgs).collect():
        freq[r.offset][r.word] = r["count"]
    for i, s in enumerate(ODD):
        clean = re.sub(r"[^\w\s]", "", s)
        toks = clean.split()
        cnt = collections.Counter(toks)
        best = max(dict.fromkeys(toks), key=lambda w: cnt[w], default=None)
        assert (summ[i].total_bytes, summ[i].total_words) == (len(clean.encode()), len(toks))
        assert (summ[i].most_frequent_word, summ[i].most_frequent_word_count) == (best, cnt[best] if best else 0)
        assert freq.get(i, {}) == dict(cnt)


def test_chunks_concatenate_to_file(spark):
    # A made-up file whose 1,024-byte cuts fall inside multi-byte characters.
    lines = ["é" * 700, "", "abc", "中" * 400, ""]
    chunks = text.file_chunks(lines_table(spark, lines)).orderBy("chunk_no").collect()
    content = "\n".join(lines).encode("utf-8")
    assert b"".join(bytes(r.chunk) for r in chunks) == content
    assert all(len(r.chunk) == 1024 for r in chunks[:-1]) and 0 < len(chunks[-1].chunk) <= 1024
    assert text.file_chunks(lines_table(spark, [""])).count() == 0


def test_word_changelog_laws(spark):
    lines = lines_table(spark, ["a b a", "", "b, a"])
    log = text.running_word_changelog(lines)
    tokens, words = 5, 3
    assert log.count() == 2 * tokens - words
    final = {r.word: r["count"] for r in replay(log, ["word"], ["count"]).collect()}
    assert final == {"a": 3, "b": 1, "b,": 1}


def test_word_changelog_with_repeated_missing_and_far_lines(spark):
    # Made-up lines: two files, several segments of one file, the same line
    # twice, and lines without text, file name or number.
    far = 3 * text.LINES_PER_SEGMENT
    rows = [("a.txt", 1, "x y x"), ("a.txt", 1, "x y x"), ("a.txt", far, "x z"), ("b.txt", 2, "y x"),
            ("b.txt", 3, None), ("b.txt", 4, " "), (None, 5, "x x"), ("b.txt", None, "y Y"), ("b.txt", None, "y")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    expected = []
    for word, n in collections.Counter(w for _, _, s in rows for w in (s or "").split()).items():
        expected.append((word, 1, "+I", 1))
        for k in range(2, n + 1):
            expected += [(word, k - 1, "-U", 2 * k - 2), (word, k, "+U", 2 * k - 1)]
    log = text.running_word_changelog(lines).select("word", "count", "op", "seq")
    assert sorted(map(tuple, log.collect())) == sorted(expected)
    assert text.running_word_changelog(lines.limit(0)).count() == 0


def test_words_are_counted_before_they_are_shuffled(spark):
    log = text.running_word_changelog(lines_table(spark, ["a b a"]))
    plan = log._jdf.queryExecution().executedPlan().toString()
    shuffled = [part for part in plan.split("Exchange hashpartitioning")[1:] if "posexplode" in part]
    assert shuffled and all("partial_count" in part.split("posexplode")[0] for part in shuffled)


def test_word_count_files_written_with_names(spark):
    folder = tables(spark, text_lines=lines_table(spark, ["x y x", "  ", "Y"]))
    got = {r.word: r["count"] for r in text.word_count_files(spark, folder).collect()}
    assert got == {"x": 2, "y": 1, "Y": 1}
