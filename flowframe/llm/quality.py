"""Quality rules whose thresholds come from the corpus itself.

A fixed cutoff that fits one language or source throws away good text of
another.  Here each measure of a document is compared with what is usual in its
own language and source.  Most texts have no symbol, long word or repeated line
at all, so a plain quantile would be 0 nearly everywhere.  The usual value is
therefore a high quantile of the values above 0, times the part of the documents
that have one.  The quantiles come from KLL sketches, which every task builds for
its rows and which merge in any order: sources into languages, and those into the
whole corpus.  Each group's value leans on that of the next larger one, the more
the fewer documents it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.session import written
from flowframe.tables import read_table

_SPACES = r"[\x20\x09-\x0D]+"
#: Shares that grow as a text gets worse: what each counts, and what that is a part of.
WORSE_IF_HIGH = {"symbol_share": ("n_symbols", "word_chars"), "dup_line_share": ("n_dup_lines", "n_lines"),
                 "repeat_share": ("n_repeat_words", "n_words"), "long_word_share": ("n_long_words", "n_words")}
#: Words repeat by the sentence, so about so many of them tell as much as one symbol or one line does.
TOGETHER = {"repeat_share": 10}
#: The quantile of the values above 0 that counts as usual.
USUAL = 0.9
#: Standard errors by which a text's share must exceed the usual one: a single long word or repeated line tells nothing.
CHANCE = 3.0
#: The next larger group counts as so many documents of a group's own.
LEAN = 100
_SKETCH_SIZE = 4096


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACES), "")


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents' columns but the text, and ``n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words, n_long_words``.

    A repeated word lies in a three-word window that the text has twice or more.
    Sorted by their hashes, equal windows are neighbours.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [F.col(c) for c in docs.columns if c != text_col]
    out = docs.select(*kept, _words(F.col(text_col)).alias("_words"), lines.alias("_lines"))
    joined = F.array_join("_words", "")
    windows = F.transform("_words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("place")))
    out = out.select(*kept, F.size("_words").cast("long").alias("n_words"),
                     F.length(joined).cast("long").alias("word_chars"),
                     F.length(F.regexp_replace(joined, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                     F.size("_lines").cast("long").alias("n_lines"),
                     (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                     F.size(F.filter("_words", lambda word: F.length(word) > 30)).cast("long").alias("n_long_words"),
                     F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))).alias("_windows"))
    out = out.withColumn("_sorted", F.sort_array("_windows")).drop("_windows")
    same = lambda x, i: F.coalesce(x["hash"] == F.get("_sorted", i)["hash"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, i: same(x, i + 1) | same(x, i - 1))
    out = out.withColumn("_places", F.sort_array(F.transform(repeated, lambda x: x["place"]))).drop("_sorted")
    # Each repeated window adds the words up to the next one's start, three at most.
    covered = F.aggregate(F.transform("_places", lambda p, i: F.coalesce(
        F.least(F.get("_places", i + 1) - p, F.lit(3)), F.lit(3)).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b)
    return out.withColumn("n_repeat_words", covered).drop("_places")


def thresholds(rows: DataFrame) -> DataFrame:
    """For each ``lang, source``, the usual value of every share, named ``max_<share>``.

    rows: ``lang, source`` and the shares."""
    names = list(WORSE_IF_HIGH)
    merge = lambda df, *by: df.groupBy(*by).agg(
        F.sum("n").alias("n"), *[F.sum(f"some_{x}").alias(f"some_{x}") for x in names],
        *[F.kll_merge_agg_double(x, F.lit(_SKETCH_SIZE)).alias(x) for x in names])
    above = lambda name: F.when(F.col(name) > 0, F.col(name))
    by_source = written(rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.count(above(x)).alias(f"some_{x}") for x in names],
        *[F.kll_sketch_agg_double(above(x), F.lit(_SKETCH_SIZE)).alias(x) for x in names]), "sketches")
    by_lang = merge(by_source, "lang")
    corpus = merge(by_lang)

    def usual(group: str, name: str) -> Column:
        some = F.col(f"{group}.some_{name}")
        return F.when(some > 0, some / F.col(f"{group}.n") * F.kll_sketch_get_quantile_double(
            F.col(f"{group}.{name}"), F.lit(USUAL))).otherwise(0.0)

    def leaning(group: str, name: str, larger: Column) -> Column:
        n = F.col(f"{group}.n")
        return (n * usual(group, name) + LEAN * larger) / (n + LEAN)

    limits = [leaning("s", x, leaning("l", x, usual("c", x))).alias(f"max_{x}") for x in names]
    return written(by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
                   .join(F.broadcast(corpus.alias("c")))  # one row
                   .select("s.lang", "s.source", *limits), "thresholds")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, its measures, its shares, ``base_failed`` and ``kept``.

    base_failed: fewer than 50 words, or more than half of them repeated.  Of the
    others those are kept whose shares do not exceed, by more than chance, what is
    usual for their language and source; null is a language and a source like any
    other.  Null and empty texts have no words and fail.  Repeated rows and rows without an id are judged like others.
    Other columns are ignored; no rows give no rows.
    """
    rows = measures(docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                                F.col(source_col).alias("source"), F.col(text_col).alias("text")))
    shares = {name: F.coalesce(F.try_divide(*part), F.lit(0.0)) for name, part in WORSE_IF_HIGH.items()}
    rows = written(rows.withColumns(shares).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")), "measures")
    usual = thresholds(rows.where("NOT base_failed"))
    within = F.lit(True)
    for name, (_, whole) in WORSE_IF_HIGH.items():
        share = F.col(name)
        error = F.coalesce(F.sqrt(F.try_divide(share * (1 - share) * TOGETHER.get(name, 1), F.col(whole))), F.lit(0.0))
        within = within & (share - CHANCE * error <= F.col(f"max_{name}"))
    same = rows["lang"].eqNullSafe(usual["lang"]) & rows["source"].eqNullSafe(usual["source"])
    return (rows.join(usual, same, "left").drop(usual["lang"], usual["source"])
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", *WORSE_IF_HIGH))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for the whole documents table."""
    return judge(read_table(spark, tables_dir, "documents"))
