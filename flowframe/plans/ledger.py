"""Card-transaction screening jobs (table ``card_ledger``).

Repeated deliveries of a transaction carry the same ``txn_id`` and are
dropped first.  Per-card order is ``(ts, txn_id)``; per-card scans are split
into time segments sized from the data (about a million rows of the busiest
card each), so the corporate card that holds a large share of all rows is
spread over many tasks instead of one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators.scan import adaptive_segment, keyed_lag
from flowframe.session import scratch_dir
from flowframe.sources import files
from flowframe.tables import read_table

LEDGER_DDL = ("txn_id bigint, card string, holder_name string, id_number string, amount int, "
              "direction string, ts timestamp")
LEDGER_COLUMNS = ["txn_id", "card", "holder_name", "id_number", "amount", "direction", "ts"]


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_ledger")


def unique_transactions(ledger: DataFrame) -> DataFrame:
    """One row per ``txn_id`` (repeats are identical copies)."""
    return ledger.dropDuplicates(["txn_id"])


def large(ledger: DataFrame, threshold: int = 5000) -> DataFrame:
    """Transactions with ``amount >= threshold``; direction is not considered."""
    return unique_transactions(ledger.filter(F.col("amount") >= threshold))


def large_transactions(spark: SparkSession, tables_dir: str, threshold: int = 5000) -> DataFrame:
    """Ledger transactions of at least 5,000 in either direction."""
    return large(_ledger(spark, tables_dir), threshold).select("txn_id", "card", "amount", "direction", "ts")


LARGE_TRANSACTIONS_SQL = """
SELECT DISTINCT txn_id, card, amount, direction, ts FROM card_ledger WHERE amount >= 5000
"""


def card_segment(ledger: DataFrame) -> F.Column:
    """Time segments for per-card scans, sized from the raw ledger (repeats
    only make the busiest card look busier, so segments err small)."""
    return adaptive_segment(ledger, ["card"], F.unix_micros("ts"))


def with_previous(txns: DataFrame, cols=("ts", "txn_id", "amount"), segment: F.Column | None = None) -> DataFrame:
    """Each transaction with the previous transaction of its card (``prev_*``)."""
    seg = segment if segment is not None else card_segment(txns)
    return keyed_lag(txns, ["card"], ["ts", "txn_id"], list(cols), seg)


def gap_micros() -> F.Column:
    return F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))


def card_time_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the same card's previous transaction (null for its first)."""
    ledger = _ledger(spark, tables_dir)
    txns = unique_transactions(ledger).select("txn_id", "card", "ts")
    return with_previous(txns, ["ts"], card_segment(ledger)).select("txn_id", "card", "ts", F.floor(gap_micros() / 1_000_000).alias("gap_seconds"))


CARD_TIME_GAPS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, card, ts FROM card_ledger)
SELECT txn_id, card, ts,
       (epoch(ts) - epoch(lag(ts) OVER (PARTITION BY card ORDER BY ts, txn_id)))::BIGINT AS gap_seconds
FROM t
"""


def busy_cards(ledger: DataFrame, n: int = 1) -> DataFrame:
    """Transactions of cards with more than ``n`` distinct transactions.

    The per-card counts are one row per card; the join back is planned by
    adaptive execution, which broadcasts the counts once their measured size
    is small enough and otherwise splits a hot card's partition (skew join).
    """
    txns = unique_transactions(ledger).select("txn_id", "card")
    counts = txns.groupBy("card").agg(F.count("*").alias("card_txn_count")).filter(F.col("card_txn_count") > n)
    return txns.join(counts, "card").select("txn_id", "card", "card_txn_count")


def busy_card_transactions(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Transactions of cards that have more than N transactions."""
    return busy_cards(_ledger(spark, tables_dir), n)


BUSY_CARD_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT txn_id, card FROM card_ledger),
     c AS (SELECT card, count(*) AS n FROM t GROUP BY card)
SELECT t.txn_id, t.card, c.n::BIGINT AS card_txn_count FROM t JOIN c USING (card) WHERE c.n > 1
"""


def ledger_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without exact repeated rows."""
    return _ledger(spark, tables_dir).distinct()


LEDGER_DISTINCT_SQL = "SELECT DISTINCT * FROM card_ledger"


def csv_round_trip(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write rows as CSV with a header and read them back under the ledger schema."""
    files.write_csv(df.select(*LEDGER_COLUMNS), folder)
    return files.read_csv_typed(spark, folder, LEDGER_DDL)


def ledger_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger written as CSV files with a header and read back unchanged."""
    folder = os.path.join(scratch_dir(spark, "ledger-csv"), "ledger")
    return csv_round_trip(spark, _ledger(spark, tables_dir), folder)


LEDGER_CSV_EXPORT_SQL = "SELECT * FROM card_ledger"


def rapid(ledger: DataFrame, max_gap_s: int = 600, min_rapid: int = 2,
          segment: F.Column | None = None) -> DataFrame:
    """Transactions at most ``max_gap_s`` after their card's previous one, for
    cards with at least ``min_rapid`` such transactions (the later row of each
    close pair is the one kept)."""
    txns = unique_transactions(ledger)
    seg = segment if segment is not None else card_segment(ledger)
    close = with_previous(txns, ["ts"], seg).filter(gap_micros() <= max_gap_s * 1_000_000).drop("prev_ts")
    cards = close.groupBy("card").agg(F.count("*").alias("n")).filter(F.col("n") >= min_rapid)
    return close.join(cards.select("card"), "card", "left_semi").select(*LEDGER_COLUMNS)


def rapid_transactions(spark: SparkSession, tables_dir: str, max_gap_s: int = 600) -> DataFrame:
    """Rapid transactions of cards with two or more of them, written as CSV
    with a header for review; returns the rows as written."""
    found = rapid(_ledger(spark, tables_dir), max_gap_s)
    folder = os.path.join(scratch_dir(spark, "rapid-transactions"), "suspicious")
    return csv_round_trip(spark, found, folder)


RAPID_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_ledger),
     g AS (SELECT *, epoch(ts) - epoch(lag(ts) OVER (PARTITION BY card ORDER BY ts, txn_id)) AS gap FROM t),
     r AS (SELECT * FROM g WHERE gap <= 600),
     c AS (SELECT card FROM r GROUP BY card HAVING count(*) >= 2)
SELECT txn_id, card, holder_name, id_number, amount, direction, ts FROM r WHERE card IN (SELECT card FROM c)
"""


def small_then_large(rapid_rows: DataFrame, low: int = 100, high: int = 1000,
                     segment: F.Column | None = None) -> DataFrame:
    """Pairs of neighbouring rapid rows of a card (no time limit between them)
    where an amount below ``low`` is followed by one above ``high``; both rows
    are returned, tagged with the pair's first ``txn_id``.

    The previous row rides along with each row, so the first row of a pair is
    rebuilt from the second one's ``prev_*`` columns without another join.
    """
    lagged = with_previous(rapid_rows.select("txn_id", "card", "amount", "ts"), segment=segment)
    pairs = lagged.filter((F.col("prev_amount") < low) & (F.col("amount") > high))
    second = pairs.select("txn_id", "card", "amount", "ts", F.col("prev_txn_id").alias("pair_start_txn"))
    first = pairs.select(F.col("prev_txn_id").alias("txn_id"), "card", F.col("prev_amount").alias("amount"),
                         F.col("prev_ts").alias("ts"), F.col("prev_txn_id").alias("pair_start_txn"))
    return second.unionByName(first)


def small_then_large_pairs(spark: SparkSession, tables_dir: str, low: int = 100,
                           high: int = 1000) -> DataFrame:
    """Rapid-transaction pairs of a small amount followed by a large one,
    written as CSV with a header; returns the rows as written."""
    ledger = _ledger(spark, tables_dir)
    seg = card_segment(ledger)
    # The rapid rows (a small part of the ledger) feed both branches of the
    # second scan; they are kept in memory for this job's single write.
    found = rapid(ledger, segment=seg).persist()
    folder = os.path.join(scratch_dir(spark, "small-then-large"), "pairs")
    try:
        files.write_csv(small_then_large(found, low, high, segment=seg), folder)
    finally:
        found.unpersist()
    return files.read_csv_typed(spark, folder, "txn_id bigint, card string, amount int, ts timestamp, "
                                               "pair_start_txn bigint")


SMALL_THEN_LARGE_PAIRS_SQL = RAPID_TRANSACTIONS_SQL.replace(
    "SELECT txn_id, card, holder_name, id_number, amount, direction, ts FROM r WHERE card IN (SELECT card FROM c)",
    """, s AS (SELECT * FROM r WHERE card IN (SELECT card FROM c)),
     p AS (SELECT txn_id, card, amount, ts,
                  lag(txn_id) OVER w AS p_id, lag(amount) OVER w AS p_amount, lag(ts) OVER w AS p_ts
           FROM s WINDOW w AS (PARTITION BY card ORDER BY ts, txn_id)),
     q AS (SELECT * FROM p WHERE p_amount < 100 AND amount > 1000)
SELECT txn_id, card, amount, ts, p_id AS pair_start_txn FROM q
UNION ALL
SELECT p_id, card, p_amount, p_ts, p_id FROM q""")
