"""Jobs over the live purchase stream (table ``purchases``).

Purchases are read in the order of ``purchase_id``; their times are out of order.
Each job gives the rows that reading one purchase after another would give, however
the stream is cut into batches.  What it has to remember are small tables: waiting
timers or purchases, and a row or two for each shop.
"""

from __future__ import annotations

import heapq
import logging

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowframe.operators.arrivals import EARLIER, first_to_reach
from flowframe.operators.scan import Running, adaptive_segment, keyed_lag, keyed_running
from flowframe.session import scratch_dir, written
from flowframe.streaming.batches import run_steps
from flowframe.tables import read_table_stream

log = logging.getLogger(__name__)

PURCHASE = "purchase_id long, ts timestamp, name string, price float"


def _micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


def _latest(rows: DataFrame, clock: DataFrame) -> DataFrame:
    """The latest time read so far, in microseconds: one row."""
    return rows.select(F.unix_micros("ts").alias("latest")).unionByName(clock).agg(F.max("latest").alias("latest"))


def _before(clock: DataFrame) -> Column:
    """The latest time read in earlier batches; one number."""
    row = clock.first()
    return F.lit(row.latest if row else None).cast("long")


# ---------------------------------------------------------------- timers

FIRING = "name string, fire_time timestamp, fired_by long, total double"
TIMER_STATE = {"totals": "name string, total double", "timers": "name string, fire_time timestamp", "clock": "latest long"}


def fire_timers(delay_s: float = 2, lag_s: float = 2):
    """A step for :func:`run_steps`: each purchase adds its price to its shop's total and
    sets a timer ``delay_s`` after its time.

    After each purchase, the timers fire that lie more than ``lag_s`` before the latest
    time read so far, over all shops.  A firing has the shop's total at that moment.
    Equal timers of a shop are one while they wait.
    """
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        new = rows.select("name", (F.col("ts") + F.make_dt_interval(secs=F.lit(delay_s))).alias("fire_time"), F.col("purchase_id").alias("set_by"))
        timers = new.unionByName(state["timers"], allowMissingColumns=True)
        limit = F.unix_micros("fire_time") + _micros(lag_s)
        found = first_to_reach(timers, limit, rows, "purchase_id", F.unix_micros("ts"), _before(state["clock"]) > limit, beyond=True)
        # A timer that is due when it is set fires at once.
        fired_by = F.when(F.col("reached_by").isNotNull(), F.greatest("reached_by", "set_by"))
        timers = written(found.select("name", "fire_time", fired_by.alias("fired_by")).distinct(), "timers")
        price = F.col("price").cast("double")
        events = (rows.select("name", F.col("purchase_id").alias("at"), F.lit(0).alias("kind"), price.alias("price"))
                  .unionByName(timers.where("fired_by IS NOT NULL").select("name", F.col("fired_by").alias("at"), F.lit(1).alias("kind"), "fire_time"),
                               allowMissingColumns=True))
        running = keyed_running(events, ["name"], ["at", "kind"], adaptive_segment(events, ["name"], F.col("at")), added=Running("sum", F.col("price")))
        earlier = state["totals"].withColumnRenamed("total", "earlier")
        total = F.coalesce(F.col("earlier") + F.col("added"), "earlier", "added")
        fired = running.where("kind = 1").join(earlier, "name", "left").select("name", "fire_time", F.col("at").alias("fired_by"), total.alias("total"))
        totals = rows.select("name", price.alias("total")).unionByName(state["totals"]).groupBy("name").agg(F.sum("total").alias("total"))
        return fired, {"totals": totals, "timers": timers.where("fired_by IS NULL"), "clock": _latest(rows, state["clock"])}
    return step


def last_timers(state: dict[str, DataFrame]) -> DataFrame:
    """The timers that still wait when the input ends."""
    return state["timers"].join(state["totals"], "name", "left").select("name", "fire_time", F.lit(None).cast("long").alias("fired_by"), "total")


def live_event_timers(purchases: DataFrame, folder: str, delay_s: float = 2, lag_s: float = 2) -> DataFrame:
    """All firings of the timers that a stream of purchases sets, with its end."""
    return run_steps(purchases.select("purchase_id", "ts", "name", "price"), fire_timers(delay_s, lag_s), folder, FIRING, TIMER_STATE, last_timers)


def purchase_event_timer_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase sets a timer 2 s after its time; when it fires, the shop's total so far."""
    return live_event_timers(read_table_stream(spark, tables_dir, "purchases"), scratch_dir(spark, "live-timers"))


# ---------------------------------------------------------------- recent maximum

RELEASED = "purchase_id long, name string, ts timestamp, max_price float, late boolean"
RECENT_STATE = {"waiting": PURCHASE, "recent": PURCHASE, "clock": "latest long"}
_BY_TIME = ["ts", "purchase_id"]


def _with_recent_max(released: DataFrame, recent: DataFrame, n: int) -> DataFrame:
    """Released purchases with the largest price among them and the ``n - 1`` released before them."""
    both = released.withColumn("__new", F.lit(True)).unionByName(recent.withColumn("__new", F.lit(False)))
    lagged = keyed_lag(both, ["name"], _BY_TIME, ["price"], adaptive_segment(both, ["name"], F.unix_micros("ts")), n=n - 1)
    before = ["prev_price"] if n == 2 else [f"prev{i}_price" for i in range(1, n)]
    return lagged.where("__new").select("purchase_id", "name", "ts", F.greatest("price", *before).alias("max_price"), F.lit(False).alias("late"))


def release_in_order(delay_s: float = 3, n: int = 3):
    """A step for :func:`run_steps`: purchases wait until the watermark, the latest time
    read so far minus ``delay_s``, reaches their time, and are then released in
    the order of their times with the largest of the last ``n`` prices of their shop.

    A purchase whose shop has already released one of the same or a later time is
    late: it comes out with ``late`` and without a price, and counts for no other.
    """
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        purchases = rows.withColumn("arrival", F.col("purchase_id")).unionByName(state["waiting"], allowMissingColumns=True)
        due = F.unix_micros("ts") + _micros(delay_s)
        found = first_to_reach(purchases, due, rows, "purchase_id", F.unix_micros("ts"), _before(state["clock"]) >= due)
        released_at = F.when(F.col("reached_by").isNotNull(), F.greatest("reached_by", "arrival"))
        purchases = written(found.withColumn("released_at", released_at).drop("reached_by"), "purchases")
        # On its arrival a purchase meets the releases after earlier ones.  A late one has met a later time, so it may count too.
        arrived = purchases.where("arrival IS NOT NULL").withColumns({"at": F.col("arrival"), "kind": F.lit(0)})
        releases = purchases.where("released_at IS NOT NULL").select("name", F.col("released_at").alias("at"), F.lit(1).alias("kind"), F.col("ts").alias("out"))
        events = arrived.unionByName(releases, allowMissingColumns=True)
        met = keyed_running(events, ["name"], ["at", "kind"], adaptive_segment(events, ["name"], F.col("at")), met=Running("max", F.col("out")))
        earlier = state["recent"].groupBy("name").agg(F.max("ts").alias("earlier"))
        late = F.coalesce(F.col("ts") <= F.greatest("met", "earlier"), F.lit(False))
        columns = ["purchase_id", "ts", "name", "price", "released_at", "late"]
        judged = written(met.where("kind = 0").join(earlier, "name", "left").withColumn("late", late).select(*columns)
                         .unionByName(purchases.where("arrival IS NULL").withColumn("late", F.lit(False)).select(*columns)), "judged")
        released = judged.where("NOT late AND released_at IS NOT NULL").drop("released_at", "late")
        dropped = judged.where("late").select("purchase_id", "name", "ts", F.lit(None).cast("float").alias("max_price"), "late")
        latest_first = Window.partitionBy("name").orderBy(*[F.desc(c) for c in _BY_TIME])
        recent = released.unionByName(state["recent"]).withColumn("__place", F.row_number().over(latest_first)).where(F.col("__place") < n)
        return (_with_recent_max(released, state["recent"], n).unionByName(dropped),
                {"waiting": judged.where("NOT late AND released_at IS NULL"), "recent": recent, "clock": _latest(rows, state["clock"])})
    return step


def live_recent_max(purchases: DataFrame, folder: str, delay_s: float = 3, n: int = 3) -> DataFrame:
    """Every purchase of a stream, released in order with the recent maximum, or marked as late."""
    return run_steps(purchases.select("purchase_id", "ts", "name", "price"), release_in_order(delay_s, n), folder, RELEASED, RECENT_STATE,
                     lambda state: _with_recent_max(state["waiting"], state["recent"], n))


def purchase_recent_max_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest of each purchase's and its shop's two prices before it, as the watermark
    passes; the number of purchases dropped as late is logged."""
    rows = written(live_recent_max(read_table_stream(spark, tables_dir, "purchases"), scratch_dir(spark, "live-recent-max")), "recent-max")
    log.warning("purchase_recent_max_stream dropped %d late purchases", rows.where("late").count())
    return rows.where("NOT late").drop("late")


# ---------------------------------------------------------------- leaderboard

PLACE = "day date, place int, purchase_id long, op string, name string, takings decimal(22,2)"
TAKINGS = "day date, name string, cents long"
#: Purchases of one day that one task takes in order.
BOARD_ROWS = 50_000


def _log_places(n: int):
    """For a stretch of a day's purchases and the takings before it, every change of the first ``n`` places."""
    rank = lambda shop: (-shop[1], shop[0])

    def log_places(purchases: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        takings = dict(zip(before["name"], before["cents"].tolist()))
        board = heapq.nsmallest(n, takings.items(), key=rank)
        out = []
        purchases = purchases.sort_values("purchase_id")
        for purchase_id, name, cents in zip(purchases["purchase_id"].tolist(), purchases["name"], purchases["cents"].tolist()):
            takings[name] = takings.get(name, 0) + cents
            # Only a shop that loses takings can let in one from outside the board.
            rivals = takings.items() if cents < 0 else [*(shop for shop in board if shop[0] != name), (name, takings[name])]
            after = heapq.nsmallest(n, rivals, key=rank)
            for place, shop in enumerate(after):
                old = board[place] if place < len(board) else None
                if shop != old:
                    out += [(place + 1, purchase_id, "+I", *shop)] if old is None else [(place + 1, purchase_id, "-U", *old), (place + 1, purchase_id, "+U", *shop)]
            board = after
        log_rows = pd.DataFrame(out, columns=["place", "purchase_id", "op", "name", "cents"])
        return log_rows.assign(day=purchases["day"].iloc[0] if len(purchases) else None)

    return log_places


def rank_shops(n: int = 2):
    """A step for :func:`run_steps`: each purchase adds its price, in whole cents, to its shop's
    takings of that day, and every place of the day's board that changes is logged.

    A day's purchases are cut into stretches, which tasks work through side by side:
    each begins with what all shops had taken before it.
    """
    def step(rows: DataFrame, state: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
        price = F.col("price").cast("double")
        sold = (rows.where(price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf")))
                .select(F.to_date("ts").alias("day"), "name", "purchase_id", (F.round(price, 2).cast("decimal(22,2)") * 100).cast("long").alias("cents")))
        sold = written(sold.withColumn("part", adaptive_segment(sold, ["day"], F.col("purchase_id"), BOARD_ROWS)), "sold")
        parts = sold.groupBy("day").agg(F.min("part").alias("first"), F.max("part").alias("last"))
        known = state["takings"].join(parts, "day").withColumn("part", F.col("first") - 1)
        sums = (sold.join(parts, "day").select("day", "name", "part", "last", "cents").unionByName(known.select("day", "name", "part", "last", "cents"))
                .groupBy("day", "name", "part", "last").agg(F.sum("cents").alias("cents")))
        in_order = Window.partitionBy("day", "name").orderBy("part")
        # What a shop has taken holds for all stretches up to the next with a purchase of it.
        until = F.coalesce(F.lead("part").over(in_order), F.col("last"))
        before = written(sums.withColumns({"until": until, "cents": F.sum("cents").over(in_order)}).where("until > part")
                         .select("day", "name", "cents", F.explode(F.sequence(F.col("part") + 1, "until")).alias("part")), "takings-before")
        log_rows = (sold.groupBy("day", "part").cogroup(before.groupBy("day", "part"))
                    .applyInPandas(_log_places(n), "day date, place int, purchase_id long, op string, name string, cents long"))
        takings = sold.select("day", "name", "cents").unionByName(state["takings"]).groupBy("day", "name").agg(F.sum("cents").alias("cents"))
        return log_rows.withColumn("takings", (F.col("cents") / F.lit(100).cast("decimal(3,0)")).cast("decimal(22,2)")).drop("cents"), {"takings": takings}
    return step


def live_leaderboard(purchases: DataFrame, folder: str, n: int = 2) -> DataFrame:
    """The log of every change to the first ``n`` places of each day's board, over a stream of purchases."""
    return run_steps(purchases.select("purchase_id", "ts", "name", "price"), rank_shops(n), folder, PLACE, {"takings": TAKINGS})


def shop_leaderboard_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's two best-selling shops, as a log of every change to their places."""
    return live_leaderboard(read_table_stream(spark, tables_dir, "purchases"), scratch_dir(spark, "leaderboard"))
