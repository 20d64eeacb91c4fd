"""Allowing or blocking URLs by rules, and the rest by a model of host and path.

The model is a logistic regression on hashed character n-grams, fitted to a small
table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LENGTHS = (3, 4, 5)
_BUCKETS = 1 << 16


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), upper, upper.lower())


def path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _grams_of(text: Column, n: int, mark: str) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(text, i, F.lit(n))))


def _grams() -> Column:
    """Character n-grams of host and path, marked with where they come from."""
    ends = lambda part: F.concat(F.lit("^"), F.col(part), F.lit("$"))
    return F.concat(*[_grams_of(ends(part), n, part[0]) for part in ("host", "path") for n in _LENGTHS])


def fit(labelled: DataFrame):
    """A model from a small table ``(url string, blocked boolean)``."""
    rows = (labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                            F.col("blocked").cast("double").alias("label"))
            .where("label IS NOT NULL").withColumn("grams", _grams()))
    return Pipeline(stages=[HashingTF(inputCol="grams", outputCol="features", numFeatures=_BUCKETS, binary=True),
                            LogisticRegression(regParam=0.01, maxIter=100)]).fit(rows)


def matching_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of the rules ``(host and path, verdict)`` that fits the columns host and path, or null.

    A rule fits its host and all hosts below it, if the path starts with the rule's.
    The rules are a short list, which becomes one expression."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = (((F.col("host") == rule_host) | F.endswith(F.col("host"), F.lit(f".{rule_host}")))
                & F.startswith(F.col("path"), F.lit(slash + rest)))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, blocked_probability``.

    The verdict is the rule's where one fits, and else the model's: block from a
    probability of one half.  URLs that are null or have no :// have an empty host
    and path, and are judged by the model.  Repeated rows and rows without an id
    are judged like others.  Other columns are ignored; no rows give no rows.
    """
    urls = (pages.select(F.col(id_col).alias("page_id"), host(F.col(url_col)).alias("host"),
                         path(F.col(url_col)).alias("path"))
            .withColumn("grams", _grams()))
    scored = fit(labelled).transform(urls).withColumn("blocked_probability", vector_to_array("probability")[1])
    verdict = F.when(F.col("blocked_probability") >= 0.5, "block").otherwise("allow")
    for rule, its_verdict in rules:
        verdict = F.when(F.col("rule") == rule, its_verdict).otherwise(verdict)
    return (scored.withColumn("rule", matching_rule(rules))
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_probability"))
