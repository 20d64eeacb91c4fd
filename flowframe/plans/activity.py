"""Jobs over the music-service click log (table ``activity_log``).

Plays by hour, per-user downgrade phases, cleaning of logged-out rows, title
and page catalogues, column statistics, the latest events and a JSON round
trip.  The log is the largest table and one bot user holds a large share of
it, so per-user ordered work goes through the segmented scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.functions import text as T
from flowframe.functions.timefn import hour_of_day_utc
from flowframe.operators.scan import Running, adaptive_segment, keyed_scan
from flowframe.session import scratch_dir
from flowframe.sources import files
from flowframe.tables import read_table

WS = T.WHITESPACE_CLASS


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_log")


def plays_by_hour(log: DataFrame, page: str = "NextSong") -> DataFrame:
    """Number of rows of one page per UTC hour of day."""
    return (log.filter(F.col("page") == page)
               .groupBy(hour_of_day_utc(F.col("ts")).alias("hour"))
               .agg(F.count("*").alias("plays")))


def activity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays per hour of day (UTC), logged-out plays included."""
    return plays_by_hour(_log(spark, tables_dir))


ACTIVITY_BY_HOUR_SQL = """
SELECT (floor(ts / 3600000) % 24)::INT AS hour, count(*)::BIGINT AS plays
FROM activity_log WHERE page = 'NextSong' GROUP BY 1
"""


def phases(log: DataFrame, marker: str = "Submit Downgrade") -> DataFrame:
    """Label each logged-in row with the number of the user's marker events at
    or after its time (rows with equal times share the value).

    Flags are first summed per ``(user, ts)``; a reverse running sum over those
    per-time totals, split into time segments sized from the data, gives the phase, which is joined back to
    the rows on ``(user, ts)`` - a join key that does not concentrate on one
    user.
    """
    rows = (log.filter(~T.is_blank(F.col("user_id")))
               .select("user_id", "ts", "page",
                       F.when(F.col("page") == marker, 1).otherwise(0).alias("downgraded")))
    per_time = rows.groupBy("user_id", "ts").agg(F.sum("downgraded").alias("flags"))
    seg = adaptive_segment(rows, ["user_id"], F.col("ts"))
    suffix = keyed_scan(per_time, ["user_id"], ["ts"], seg,
                        running={"phase": Running("sum", F.col("flags"))}, descending=True)
    return (rows.join(suffix.select("user_id", "ts", "phase"), ["user_id", "ts"])
                .select("user_id", "ts", "page", F.col("downgraded").cast("int"),
                        F.col("phase").cast("bigint")))


def user_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged-in user's events labelled with how many downgrade
    submissions the user makes at or after that event."""
    return phases(_log(spark, tables_dir))


USER_PHASES_SQL = f"""
SELECT user_id, ts, page, (page = 'Submit Downgrade')::INT AS downgraded,
       sum((page = 'Submit Downgrade')::INT) OVER (PARTITION BY user_id ORDER BY ts DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS phase
FROM activity_log
WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[{WS}]*$')
"""


def known_users(log: DataFrame) -> DataFrame:
    """Rows that have a user (not null, empty or blank) and a session."""
    return log.filter(~T.is_blank(F.col("user_id")) & F.col("session_id").isNotNull())


def activity_known_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows with a user and a session; repeats kept."""
    return known_users(_log(spark, tables_dir))


ACTIVITY_KNOWN_USERS_SQL = f"""
SELECT * FROM activity_log
WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^[{WS}]*$') AND session_id IS NOT NULL
"""


def song_titles_lowercase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct song titles in lower case, with the number of rows per title."""
    log = _log(spark, tables_dir)
    return (log.filter(F.col("song").isNotNull())
               .groupBy(T.lower_unicode(F.col("song")).alias("song_lower"))
               .agg(F.count("*").alias("plays")))


# DuckDB lower-cases with simple one-to-one mappings; the capital I with dot
# above (U+0130) has the full mapping "i" + combining dot above (U+0307).
SONG_TITLES_LOWERCASE_SQL = """
SELECT lower(replace(song, chr(304), 'i' || chr(775))) AS song_lower, count(*)::BIGINT AS plays
FROM activity_log WHERE song IS NOT NULL GROUP BY 1
"""


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as
    typed rows ``column, count, mean, stddev, min, max`` (one pass)."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                           F.col(f"{c}__count").alias("count"),
                                           F.col(f"{c}__mean").alias("mean"),
                                           F.col(f"{c}__stddev").alias("stddev"),
                                           F.col(f"{c}__min").alias("min"),
                                           F.col(f"{c}__max").alias("max")) for c in columns]))
    return wide.select(stacked.alias("r")).select("r.*")


def activity_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of the numeric activity columns (length, item_in_session, ts)."""
    return describe(_log(spark, tables_dir), ["length", "item_in_session", "ts"])


ACTIVITY_DESCRIBE_SQL = """
SELECT * FROM (
  SELECT 'length' AS "column", count(length)::BIGINT AS count, avg(length) AS mean,
         stddev_samp(length) AS stddev, min(length)::DOUBLE AS min, max(length)::DOUBLE AS max FROM activity_log
  UNION ALL
  SELECT 'item_in_session', count(item_in_session)::BIGINT, avg(item_in_session::DOUBLE),
         stddev_samp(item_in_session::DOUBLE), min(item_in_session)::DOUBLE, max(item_in_session)::DOUBLE FROM activity_log
  UNION ALL
  SELECT 'ts', count(ts)::BIGINT, avg(ts::DOUBLE), stddev_samp(ts::DOUBLE), min(ts)::DOUBLE, max(ts)::DOUBLE
  FROM activity_log)
"""


def page_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages with their number of events and of distinct users."""
    log = _log(spark, tables_dir)
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return log.groupBy("page").agg(F.count("*").alias("events"), F.count_distinct(user).alias("users"))


PAGE_CATALOG_SQL = """
SELECT page, count(*)::BIGINT AS events, count(DISTINCT nullif(user_id, ''))::BIGINT AS users
FROM activity_log GROUP BY page
"""


def artist_plays_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays and distinct listeners per artist and subscription level."""
    log = _log(spark, tables_dir)
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return (log.filter((F.col("page") == "NextSong") & F.col("artist").isNotNull())
               .groupBy("artist", "level")
               .agg(F.count("*").alias("plays"), F.count_distinct(user).alias("listeners")))


ARTIST_PLAYS_BY_LEVEL_SQL = """
SELECT artist, level, count(*)::BIGINT AS plays, count(DISTINCT nullif(user_id, ''))::BIGINT AS listeners
FROM activity_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist, level
"""


def latest(log: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest ``ts`` (ties by user, session, item).

    Planned as a distributed top-k: each task keeps its own best ``n`` rows
    and only those reach the final merge.
    """
    return (log.select("ts", "user_id", "session_id", "item_in_session", "page")
               .orderBy(F.col("ts").desc(), "user_id", "session_id", "item_in_session").limit(n))


def latest_events(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The N most recent activity rows."""
    return latest(_log(spark, tables_dir), n)


LATEST_EVENTS_SQL = """
SELECT ts, user_id, session_id, item_in_session, page FROM activity_log
ORDER BY ts DESC, user_id, session_id, item_in_session LIMIT 5
"""

ACTIVITY_COLUMNS = ["ts", "user_id", "session_id", "item_in_session", "first_name", "level", "page",
                    "song", "artist", "length", "status", "location"]


def activity_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the activity log as JSON lines and read it back with an inferred
    schema (integers come back as bigint, missing fields as null)."""
    path = os.path.join(scratch_dir(spark, "activity-json"), "log")
    log = _log(spark, tables_dir)
    files.write_json_lines(log, path)
    back = files.read_json_lines(spark, path)
    # A column without any value leaves no trace in the lines.
    whole = {"int": "bigint"}
    return back.select(*[F.col(c) if c in back.columns else F.lit(None).cast(whole.get(t, t)).alias(c)
                         for c, t in log.select(*ACTIVITY_COLUMNS).dtypes])


ACTIVITY_JSON_ROUNDTRIP_SQL = """
SELECT ts, user_id, session_id, item_in_session::BIGINT AS item_in_session, first_name, level, page,
       song, artist, length, status::BIGINT AS status, location
FROM activity_log
"""


def churn_features(log: DataFrame) -> DataFrame:
    """One row per listener: whether they cancelled, and what they did before.

    Nothing at or after a listener's first cancellation is counted, so a model
    never sees what it is to predict.  Repeated rows count once."""
    rows = log.filter(F.col("user_id").rlike(r"\P{IsWhite_Space}")).distinct()
    cut_offs = (rows.filter(F.col("page") == "Cancellation Confirmation")
                    .groupBy("user_id").agg(F.min("ts").alias("cut_off")))
    before = F.col("cut_off").isNull() | (F.col("ts") < F.col("cut_off"))
    played = before & (F.col("page") == "NextSong")
    return (rows.join(cut_offs, "user_id", "left").groupBy("user_id").agg(
        F.bool_or(F.col("cut_off").isNotNull()).alias("churned"),
        F.count_if(before).alias("events"),
        F.count_distinct(F.when(before, F.col("session_id"))).alias("sessions"),
        F.count_distinct(F.when(before, F.floor(F.col("ts") / 86_400_000))).alias("active_days"),
        F.count_if(played).alias("songs"),
        F.count_distinct(F.when(played, F.col("artist"))).alias("artists"),
        F.coalesce(F.sum(F.when(played, F.col("length"))), F.lit(0.0)).alias("listened_seconds"),
        *[F.count_if(before & (F.col("page") == page)).alias(name) for page, name in (
            ("Thumbs Up", "thumbs_up"), ("Thumbs Down", "thumbs_down"), ("Submit Downgrade", "downgrades"))]))


def churn_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a churn model, one per listener."""
    return churn_features(_log(spark, tables_dir))


CHURN_TRAINING_TABLE_SQL = """
WITH r AS (SELECT DISTINCT * FROM activity_log WHERE trim(user_id) <> ''),
c AS (SELECT user_id, min(ts) AS cut_off FROM r WHERE page = 'Cancellation Confirmation' GROUP BY user_id),
b AS (SELECT r.* FROM r LEFT JOIN c USING (user_id) WHERE cut_off IS NULL OR ts < cut_off),
u AS (SELECT DISTINCT user_id FROM r)
SELECT u.user_id, u.user_id IN (SELECT user_id FROM c) AS churned, count(b.ts)::BIGINT AS events,
  count(DISTINCT session_id)::BIGINT AS sessions, count(DISTINCT ts // 86400000)::BIGINT AS active_days,
  (count(*) FILTER (page = 'NextSong'))::BIGINT AS songs,
  (count(DISTINCT artist) FILTER (page = 'NextSong'))::BIGINT AS artists,
  coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS listened_seconds,
  (count(*) FILTER (page = 'Thumbs Up'))::BIGINT AS thumbs_up,
  (count(*) FILTER (page = 'Thumbs Down'))::BIGINT AS thumbs_down,
  (count(*) FILTER (page = 'Submit Downgrade'))::BIGINT AS downgrades
FROM u LEFT JOIN b USING (user_id) GROUP BY u.user_id
"""
