"""Jobs over contacts that come in as a stream (table ``contacts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators.retract import aggregate_contents, contents, corrections, signed
from flowframe.plans.contacts import CONTACT_CHANGELOG_COUNT_MAX_SQL, count_max_changelog, countries_after
from flowframe.session import scratch_dir, written
from flowframe.streaming.batches import run_steps
from flowframe.tables import read_table_stream

COUNTRY = "country string, cnt long, max_tel long"
CHANGES = f"{COUNTRY}, op string, seq long"
SIZE = "contacts long, countries long, max_tel long"


def log_countries(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """A step for :func:`run_steps`: each contact, in the order of ids, changes its country's count and largest phone.

    What was last sent for a country is kept, so a later batch can take it back."""
    return count_max_changelog(rows, state["countries"]), {"countries": countries_after(rows, state["countries"])}


def country_changelog(contacts: DataFrame, folder: str) -> DataFrame:
    """The changelog of a stream of contacts; a run that stops after any batch and goes on gives the same log."""
    return run_steps(contacts.select("id", "data"), log_countries, folder, CHANGES, {"countries": COUNTRY})


def _sizes(countries: DataFrame) -> DataFrame:
    return (aggregate_contents(countries, ["cnt"], "countries", others={"max_tel": F.max("max_tel")})
            .select(F.col("cnt").alias("contacts"), "countries", "max_tel"))


def log_sizes(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """A second aggregate over the changes of the first: how many countries have how many contacts."""
    changes, after = log_countries(rows, state)
    changes = contents(signed(written(changes, "country-changes")), ["cnt", "max_tel"]).withColumnRenamed("copies", "change")
    known = state["values"]
    values = written(contents(changes, earlier=known), "country-values")
    touched = changes.select("cnt").distinct()
    log = corrections(_sizes(known.join(touched, "cnt", "left_semi")), _sizes(values.join(touched, "cnt", "left_semi")))
    return log, {**after, "values": values}


def country_sizes(contacts: DataFrame, folder: str) -> DataFrame:
    """How many countries have how many contacts, after all changes."""
    log = run_steps(contacts.select("id", "data"), log_sizes, folder, f"{SIZE}, change long",
                    {"countries": COUNTRY, "values": "cnt long, max_tel long, copies long"})
    return contents(log).drop("copies")


def contact_country_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each number of contacts, the countries that have so many and the largest phone number in them,
    kept up to date from the changelog of the live contacts."""
    return country_sizes(read_table_stream(spark, tables_dir, "contacts"), scratch_dir(spark, "country-sizes"))


CONTACT_COUNTRY_SIZES_SQL = f"""
WITH last AS (SELECT country, max(cnt) AS cnt, max(max_tel) AS max_tel FROM ({CONTACT_CHANGELOG_COUNT_MAX_SQL}) GROUP BY country)
SELECT cnt AS contacts, count(*)::BIGINT AS countries, max(max_tel) AS max_tel FROM last GROUP BY cnt
"""
