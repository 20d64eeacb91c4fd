"""The corpus operators and pipeline stages on empty tables, missing and repeated ids, no labels and clashing columns."""

from __future__ import annotations

import collections
import math
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowframe.llm import (exact_dedup, language, licences, mixture, near_dedup, quality, sentencepieces, token_files, url_filter,
                           warc)
from tests.conftest import spark
from tests.helpers import tables

SCHEMA = "doc_id long, text string, lang string, source string, row string, doc string, found string, copy_no string"


def words(rng, n=60):
    return ["".join(rng.choices("abcdefghij", k=7)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: ids that are missing or repeated, texts that are null or equal, and columns named like inner ones."""
    rng = random.Random(8)
    texts = [" ".join(words(rng)) for _ in range(30)] + [None, "", " \n", "x"]
    rows = [(None if i % 5 == 0 else i % 7, t, rng.choice(["aa", None]), rng.choice(["s", None]), f"r{i}", "d", "f", "c")
            for i, t in enumerate(texts * 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_empty_tables(spark, odd, tmp_path):
    none = odd.where("row = ''")
    assert exact_dedup.exact_copies(none).isEmpty()
    assert near_dedup.near_copies(none).isEmpty()
    assert quality.judge(none).isEmpty()
    assert licences.find_licences(none).isEmpty()
    assert mixture.mix_sources(none, mixture.repetition_rates(none)).isEmpty()
    assert none.select(language.identify(language.learn(none))("text")).isEmpty()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert sentencepieces.with_pieces(none, path).isEmpty()
    token_files.write_token_set(none, str(tmp_path), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    assert token_files.read_token_set(spark, str(tmp_path)).isEmpty()
    assert warc.page_records(none.selectExpr("doc_id AS page_id", "source AS url", "text AS html")).isEmpty()
    labelled = spark.createDataFrame([("http://a.net/x", True), ("http://b.net/x", False)], "url string, blocked boolean")
    assert url_filter.judge_urls(none.selectExpr("doc_id AS page_id", "source AS url"), labelled, []).isEmpty()
    assert corpus_pipeline.run(spark, tables(spark, documents=none)).isEmpty()


def test_stages_pass_on_whole_rows(spark, odd):
    rows = collections.Counter(odd.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = collections.Counter(stage(spark, odd, "").collect())
        assert got and set(got) <= set(rows), name
    n_texts = len({(r.text or "").strip(" ") for r in rows})
    assert corpus_pipeline.without_copies(spark, odd, "").count() == n_texts


def test_without_labels_no_language_is_known(spark, odd):
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string"))
    found = unlabelled.select(language.identify(language.learn(unlabelled))("text").alias("x")).collect()
    assert {tuple(r.x) for r in found} == {("und", 0.0, True)}
    assert corpus_pipeline.known_language(spark, unlabelled, "").isEmpty()


def test_near_copies_of_rows_that_repeat_an_id(spark):
    rng = random.Random(1)
    a, b = words(rng, 100), words(rng, 100)
    rows = [(5, " ".join(b)), (5, " ".join([*a[:-1], "other"])), (3, " ".join(a)), (5, " ".join(b)), (9, " ".join(["other", *b[1:]]))]
    got = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (5, 3), (5, 5), (5, 5), (9, 5)]


def test_rows_without_an_id_are_drawn_each_for_themselves(spark):
    docs = spark.range(2000).selectExpr("CAST(NULL AS LONG) AS doc_id", "CAST(id AS STRING) AS text", "'s' AS source")
    rates = spark.createDataFrame([("s", 0.5)], "source string, rate double")
    assert 850 < mixture.mix_sources(docs, rates).count() < 1150


def test_quality_verdict_against_plain_python(spark):
    rng = random.Random(6)
    rows = []
    for i in range(240):  # made-up sources that differ in how many bars and repeated sentences their texts have
        text, source = words(rng, 80), i % 3
        text = [w + "|" * (rng.random() < 0.2 * source) * rng.randint(1, 9) for w in text]
        rows.append((i, " ".join(text + text[:10] * (i % 4 == 0) + ["|" * 200] * (i % 20 == 0)), "ab"[i % 2], f"s{source}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    whole = {r.doc_id: r for r in quality.measures(docs).collect()}
    judged = [row for row in rows if not got[row[0]].base_failed]

    def usual(name, group):
        values = sorted(got[row[0]][name] for row in group)
        some = [v for v in values if v > 0]
        return len(some) / len(values) * some[math.ceil(0.9 * len(some)) - 1] if some else 0.0

    def lean(name, group, larger):
        return (len(group) * usual(name, group) + 100 * larger) / (len(group) + 100)

    limits = collections.defaultdict(set)
    for i, _, lang, source in rows:
        kept = not got[i].base_failed
        for name, (_, part_of) in quality.WORSE_IF_HIGH.items():
            by_lang = lean(name, [r for r in judged if r[2] == lang], usual(name, judged))
            limit = lean(name, [r for r in judged if r[2:] == (lang, source)], by_lang)
            limits[name].add(limit)
            share, n = got[i][name], whole[i][part_of]
            error = 3 * math.sqrt(share * (1 - share) * (10 if name == "repeat_share" else 1) / n) if n else 0
            kept = kept and share - error <= limit
        assert got[i].kept == kept, rows[i]
    assert {r.kept for r in got.values()} == {True, False}
    assert len(limits["symbol_share"]) == 6 and len(limits["repeat_share"]) > 1
