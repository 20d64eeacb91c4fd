"""Case files of card activity from the live ledger (table ``card_ledger``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.operators.retract import contents, corrections
from flowframe.operators.scan import adaptive_segment
from flowframe.operators.windows import dynamic_sessions
from flowframe.session import scratch_dir, written
from flowframe.streaming.batches import run_steps
from flowframe.streaming.offsets import RANGES, unseen, with_offsets
from flowframe.tables import read_table_stream

TRANSACTION = "txn_id long, card string, amount int, direction string, ts timestamp"
BURST = ("card string, burst_start timestamp, burst_end timestamp, transactions long, money_in long, money_out long, "
         "largest int")


def _as_records(transactions: DataFrame) -> DataFrame:
    """Transaction ids as offsets of one topic partition, to remember them in ranges."""
    return transactions.withColumns({"topic": F.lit("transactions"), "partition": F.lit(0), "offset": F.col("txn_id")})


def _merged(bursts: DataFrame, max_gap_s: float) -> DataFrame:
    """Bursts of a card that lie at most the gap apart become one."""
    length = F.unix_micros("burst_end") - F.unix_micros("burst_start")
    joined = dynamic_sessions(bursts, ["card"], "burst_start", "burst_end", length + round(max_gap_s * 1_000_000),
                              adaptive_segment(bursts, ["card"], F.unix_micros("burst_start")), "first")
    return joined.groupBy("card", F.col("first").alias("burst_start")).agg(
        F.max("burst_end").alias("burst_end"), *[F.sum(c).alias(c) for c in ("transactions", "money_in", "money_out")], F.max("largest").alias("largest"))


def merge_bursts(max_gap_s: float = 600):
    """A step for :func:`run_steps`: transactions extend, join or begin bursts of their card.

    The output is a log of corrections: bursts that are no more, or no longer so, with
    ``change`` -1, and new or changed ones with 1.  A single transaction is kept as the
    beginning of a burst but not reported.  Transactions that come again change nothing.
    """
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        new = written(unseen(_as_records(rows), state["seen"]), "transactions")
        direction = F.lower(F.regexp_replace("direction", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
        money = lambda way: F.when(direction == way, F.coalesce("amount", F.lit(0))).otherwise(0).cast("long")
        single = new.select("card", F.col("ts").alias("burst_start"), F.col("ts").alias("burst_end"), F.lit(1).cast("long").alias("transactions"),
                            money("in").alias("money_in"), money("out").alias("money_out"), F.col("amount").alias("largest"))
        # Only the bursts of cards with new transactions can change.
        cards = new.select("card").distinct()
        known = state["bursts"].join(cards, "card", "left_semi")
        after = written(_merged(known.unionByName(single), max_gap_s), "bursts")
        changes = corrections(known.where("transactions > 1"), after.where("transactions > 1"))
        return changes, {"bursts": state["bursts"].join(cards, "card", "left_anti").unionByName(after), "seen": with_offsets(state["seen"], new)}
    return step


def burst_cases(ledger: DataFrame, folder: str, max_gap_s: float = 600, limit: int = 5000) -> DataFrame:
    """The bursts that stand after all corrections; ``split`` where no amount reaches the limit but their sum does."""
    log = run_steps(ledger.select("txn_id", "card", "amount", "direction", "ts"), merge_bursts(max_gap_s), folder, f"{BURST}, change long",
                    {"bursts": BURST, "seen": RANGES})
    split = (F.coalesce("largest", F.lit(0)) < limit) & (F.greatest("money_in", "money_out") >= limit)
    return contents(log).drop("copies").withColumn("split", split)


def card_burst_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card's bursts of transactions at most ten minutes apart, with the money moved and whether it was split."""
    return burst_cases(read_table_stream(spark, tables_dir, "card_ledger"), scratch_dir(spark, "card-bursts"))


CARD_BURST_CASES_SQL = r"""
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, card, amount, ts, lower(regexp_replace(direction, '^\s+|\s+$', '', 'g')) AS way FROM card_ledger),
g AS (SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 600000000 THEN 0 ELSE 1 END AS first FROM t WINDOW w AS (PARTITION BY card ORDER BY ts, txn_id)),
b AS (SELECT *, sum(first) OVER (PARTITION BY card ORDER BY ts, txn_id ROWS UNBOUNDED PRECEDING) AS burst FROM g),
s AS (SELECT card, min(ts) AS burst_start, max(ts) AS burst_end, count(*)::BIGINT AS transactions,
             coalesce(sum(amount) FILTER (way = 'in'), 0)::BIGINT AS money_in, coalesce(sum(amount) FILTER (way = 'out'), 0)::BIGINT AS money_out,
             max(amount) AS largest FROM b GROUP BY card, burst HAVING count(*) > 1)
SELECT *, coalesce(largest, 0) < 5000 AND greatest(money_in, money_out) >= 5000 AS split FROM s
"""
