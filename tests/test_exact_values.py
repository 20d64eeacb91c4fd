"""Values that come back unchanged, keys that are split, and functions of the caller's own."""

from __future__ import annotations

import datetime
import os

import pandas as pd
from pyspark.sql import functions as F

from flowframe.operators import accumulate
from flowframe.operators.scan import adaptive_segment
from flowframe.plans import activity, contacts, ledger, purchases
from tests.helpers import tables

# Made-up texts that a careless CSV writer or reader changes.
ODD_TEXTS = ["", None, "a\nb", "a\r\nb", "\n", 'say "x"', '"', "a,b", "  padded ", "back\\slash", "\\", "#", "tab\t"]
WHEN = datetime.datetime(2026, 3, 2, 10, 0, 0, 123456)


def test_csv_files_keep_every_text(spark, tmp_path):
    rows = [(i, "0012", text, text, None if i % 2 else i, text, WHEN) for i, text in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, ledger.LEDGER_DDL)
    back = ledger.csv_round_trip(spark, df, str(tmp_path / "csv"))
    assert sorted(back.collect(), key=lambda r: r.txn_id) == df.collect()


def test_csv_messages_keep_every_text(spark):
    df = spark.createDataFrame([(i, WHEN, text, None if i % 2 else 1.5) for i, text in enumerate(ODD_TEXTS)],
                               purchases.PURCHASE_DDL)
    back = purchases.purchase_csv_messages(spark, tables(spark, purchases=df))
    assert sorted(back.collect(), key=lambda r: r.purchase_id) == df.collect()


def test_large_integers_are_summed_exactly_beside_nulls(spark):
    big = 2**53 + 1
    df = spark.createDataFrame([("a", big), ("a", None), ("b", None), (None, 1), (None, 2)], "k string, v long")
    got = accumulate.aggregate(df.coalesce(1), ["k"], accumulate.CountSum("v")).collect()
    assert {tuple(r) for r in got} == {("a", 2, big), ("b", 1, None), (None, 2, 3)}


def test_churn_table_counts_repeated_rows_once_and_near_repeats_apart(spark):
    # Made-up listeners: rows that are equal, or differ only in one text, in a
    # null against an empty text, or in where one text ends and the next begins.
    day = 86_400_000

    def row(user="u", ts=day, page="NextSong", first="Al", level="free", song="s", artist="a", length=2.0, place="p"):
        return ts, user, 1, 1, first, level, page, song, artist, length, 200, place

    rows = [row(), row(), row(song="t"), row(song=None), row(song=""), row(song=None), row(place="q"),
            row(first="Alf", level="ree"), row(page="Thumbs Up", artist=None, length=None),
            row("gone", day), row("gone", 2 * day, "Cancellation Confirmation"), row("gone", 3 * day),
            row("at once", day, "Cancellation Confirmation"), row(" "), row(""), row(None)]
    log = spark.createDataFrame(rows, "ts long, user_id string, session_id long, item_in_session int, "
                                      "first_name string, level string, page string, song string, artist string, "
                                      "length double, status int, location string")
    assert {tuple(r) for r in activity.churn_features(log).collect()} == {
        ("u", False, 7, 1, 1, 6, 1, 12.0, 1, 0, 0), ("gone", True, 1, 1, 1, 1, 1, 2.0, 0, 0, 0),
        ("at once", True, 0, 0, 0, 0, 0, 0.0, 0, 0, 0)}
    assert activity.churn_features(log.limit(0)).count() == 0


def test_dense_and_spread_keys_are_both_split(spark):
    spread = spark.range(3000).select(F.lit("spread").alias("k"), (F.col("id") * 1000).alias("t"))
    dense = spark.range(2900).select(F.lit("dense").alias("k"), F.col("id").alias("t"))
    df = spread.union(dense)
    sizes = df.groupBy("k", adaptive_segment(df, ["k"], F.col("t"), target_rows=100)).count()
    assert sizes.agg(F.max("count")).first()[0] <= 200


def test_directory_takes_functions_of_the_caller(spark, tmp_path):
    people = spark.createDataFrame([(1, "ann"), (2, "bob"), (3, None)], "id long, data string")
    ages = spark.createDataFrame([(1, 40), (9, 50)], "id long, age long")

    @F.pandas_udf("name string")
    def entry(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"name": rows["data"].str.upper()})

    @F.pandas_udf("boolean")
    def starts_with_a(entries: pd.DataFrame) -> pd.Series:
        return entries["name"].str.startswith("A")

    quarantine = os.path.join(tmp_path, "quarantine")
    got = contacts.directory(people, ages, quarantine, entry, starts_with_a)
    assert [tuple(r) for r in got.collect()] == [(1, "ANN", 40)]
    assert sorted(tuple(r) for r in spark.read.parquet(quarantine).collect()) == [(2, "bob"), (3, None)]
