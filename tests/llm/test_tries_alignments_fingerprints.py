"""Conversation tries, token alignments and fingerprints against plain Python on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from flowframe.llm import merkle, prefix_trie, token_alignment
from tests.llm.test_operators import docs, texts_of
from tests.conftest import spark

TURNS = "conv_id long, turn int, role string, text string, depth string"


def made_up_turns():
    """Few different turns, so that many conversations begin alike; one very long beginning that several share."""
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None, " d\te f "]))
    rows = [(c, t, *turn(), "clash") for c in range(100, 160) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", f"same {t}", None) for c in (3, 4, 5, 6) for t in range(40 + c % 3)]
    rows += [(170, None, "user", "first", None), (170, 0, "user", "c", None), (None, 0, "user", "nobody", None)]
    return rows + [(171, t, "user", "again", None) for t in (2, 2)]


def trie_of(conversations):
    members = collections.defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    below = collections.defaultdict(lambda: [0, 0, 0])  # children, leaves, saved tokens
    out = {}
    for path in sorted(members, key=len, reverse=True):
        m, (n_children, leaves, saved) = members[path], below[path]
        leaves = leaves or 1
        if path:
            saved += (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1]))
            above = below[path[:-1]]
            above[0], above[1], above[2] = above[0] + 1, above[1] + leaves, above[2] + saved
        ends = ",".join(str(c) for c in m if len(conversations[c]) == len(path))
        out[m[0], len(path)] = (members[path[:-1]][0] if path else None, len(m), n_children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("most_turns", [10_000, 30, 1])
def test_trie_of_conversations(spark, most_turns):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    ids = spark.createDataFrame([(900,), (901,), (3,), (None,)], "conv_id long")
    conversations = {900: [], 901: []}
    for c, _, role, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations.setdefault(c, []).append((role or "", text or ""))
    got = prefix_trie.conversation_trie(turns, ids, most_turns).collect()
    assert len(got) == len({(r.conv_id, r.depth) for r in got})
    assert {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256)
            for r in got} == trie_of(conversations)


def test_trie_without_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], TURNS)).isEmpty()


def token_bytes(library, model):
    """For both vocabularies, what gives the bytes of an id."""
    table = token_alignment._byte_values()
    a = lambda i: bytes(table[c] for c in library.id_to_token(i))
    b = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return a, b


def groups_of(text, library, model):
    if not text:
        return []
    sides = []
    for ids, of in zip((library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)), token_bytes(library, model)):
        ends, data = [], b""
        for i in ids:
            data += of(i)
            ends.append(len(data))
        if data != (" " + text).encode():
            return []
        sides.append(list(zip(ends, ids)))
    groups, begin = [], 0
    for cut in sorted({e for e, _ in sides[0]} & {e for e, _ in sides[1]}):
        groups.append(tuple([i for e, i in side if begin < e <= cut] for side in sides))
        begin = cut
    return groups


@pytest.mark.parametrize("most_broadcast", [10, 500_000])
def test_aligned_tokens_and_their_support(spark, docs, most_broadcast):
    import sentencepiece
    from tokenizers import Tokenizer

    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    library, model = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    groups = {i: groups_of(t, library, model) for i, t in texts_of(docs).items()}
    links = {i: collections.Counter((a, b) for g in gs for a in g[0] for b in g[1]) for i, gs in groups.items()}
    count = collections.Counter(link for own in links.values() for link in own)
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    aligned = token_alignment.aligned(docs, *files, into="kept").select("doc_id", "kept.*").cache()
    for r in aligned.collect():
        own = groups[r.doc_id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(g[0]) for g in own), sum(len(g[1]) for g in own), len(own), sum(links[r.doc_id].values()))
    support = {r.doc_id: (r.n_best, r.count_sum) for r in token_alignment.link_support(aligned, "doc_id", most_broadcast=most_broadcast).collect()}
    assert support == {i: (sum(n for (a, b), n in own.items() if count[a, b] == best[a]), sum(count[x] * n for x, n in own.items()))
                       for i, own in links.items() if own}
    assert token_alignment.aligned(docs.where("doc_id < 0"), *files).isEmpty()


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    words = lambda seed, n: " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=n))
    text = "\n".join(words(k, 30) + "." for k in range(10)) + "\n\nlast section"
    changed = text.replace(words(4, 30), words(99, 30))
    pairs = [(text, text), (text, changed), (text, words(50, 300)), (None, ""), ("", "a"), ("a b\n", "a b"), ("a\n\nb", "a\nb"), (" ", "  "), ("x" * 100_000, "x" * 99_999)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    got = (rows.select("i", merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b"))
           .select("*", merkle.likeness(F.col("a"), F.col("b")).alias("like"), merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("edited"))
           .orderBy("i").collect())
    assert [r.a == r.b for r in got] == [(a or "") == (b or "") for a, b in pairs]
    assert got[0].like == got[3].like == 1 and 0.85 < got[1].like < 0.95 and got[2].like < 0.05 and got[4].like == 0
    assert got[1].edited == [4] and got[0].edited == []
    assert all(0 <= r.like <= 1 for r in got)
    assert rows.where("i < 0").select(merkle.fingerprint(F.col("a"))).isEmpty()
