"""Stream jobs against plain Python that reads one made-up row after another, for several ways to cut the stream into batches."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from flowframe.operators import accumulate
from flowframe.operators.retract import aggregate_contents, contents, signed
from flowframe.plans import contacts, feeds, live_cards, live_contacts, live_purchases, live_sensors, live_ticks, ticks
from flowframe.sources.topic import RECORD_DDL
from flowframe.streaming.batches import BatchLog, run_steps

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)


def cut(spark, folder, rows, schema, batches):
    """The rows as a stream of so many batches, in order."""
    size = -(-len(rows) // batches)
    for k in range(batches):
        spark.createDataFrame(rows[k * size:(k + 1) * size], schema).coalesce(1).write.parquet(os.path.join(folder, f"part={k}"))
        for name in os.listdir(os.path.join(folder, f"part={k}")):  # a stream takes files by their time
            os.utime(os.path.join(folder, f"part={k}", name), (1_000_000 + k, 1_000_000 + k))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(str(folder))


def made_up_purchases(n=60):
    """Purchases of three shops, out of order, with ties, very late ones and missing prices."""
    rng = random.Random(8)
    rows = []
    for i in range(n):
        ms = i * 700 - rng.choice([0, 0, 500, 2500, 4000, 20_000]) // 500 * 500
        rows.append((i + 1, T0 + dt.timedelta(milliseconds=ms), rng.choice("AABC"), rng.choice([None, 1.5, 2.25, 4.0, 8.0])))
    return rows


def timers_one_by_one(rows):
    totals, waiting, latest, fired = {}, [], None, []
    for i, ts, name, price in rows:
        if price is not None:
            totals[name] = totals.get(name, 0) + price
        if (name, ts + dt.timedelta(seconds=2)) not in waiting:
            waiting.append((name, ts + dt.timedelta(seconds=2)))
        latest = max(latest or ts, ts)
        for timer in [t for t in waiting if t[1] < latest - dt.timedelta(seconds=2)]:
            waiting.remove(timer)
            fired.append((*timer, i, totals.get(timer[0])))
    return fired + [(*t, None, totals.get(t[0])) for t in waiting]


def recent_max_one_by_one(rows):
    waiting, released, latest, out, late = [], collections.defaultdict(list), None, {}, 0

    def release(row):
        _, ts, name, price = row
        released[name].append(row)
        prices = [r[3] for r in released[name][-3:] if r[3] is not None]
        out[row[0]] = (name, ts, max(prices, default=None))

    for row in rows:
        latest = max(latest or row[1], row[1])
        if any(r[1] >= row[1] for r in released[row[2]]):
            late += 1
        else:
            waiting.append(row)
        for r in sorted((r for r in waiting if r[1] <= latest - dt.timedelta(seconds=3)), key=lambda r: (r[1], r[0])):
            waiting.remove(r)
            release(r)
    for r in sorted(waiting, key=lambda r: (r[1], r[0])):
        release(r)
    return out, late


def utc(time):
    return time.replace(tzinfo=UTC)


@pytest.mark.parametrize("batches", [1, 5])
def test_timers_fire_as_if_read_one_by_one(spark, tmp_path, batches):
    rows = made_up_purchases()
    stream = cut(spark, str(tmp_path / "in"), rows, live_purchases.PURCHASE, batches)
    got = live_purchases.live_event_timers(stream, str(tmp_path / "run")).collect()
    order = lambda x: (x[0], x[1], x[2] or 0)
    assert sorted(((r.name, utc(r.fire_time), r.fired_by, r.total) for r in got), key=order) == sorted(timers_one_by_one(rows), key=order)


@pytest.mark.parametrize("batches", [1, 5])
def test_recent_maximum_as_if_read_one_by_one(spark, tmp_path, batches):
    rows = made_up_purchases()
    stream = cut(spark, str(tmp_path / "in"), rows, live_purchases.PURCHASE, batches)
    got = live_purchases.live_recent_max(stream, str(tmp_path / "run")).collect()
    expected, late = recent_max_one_by_one(rows)
    assert late > 3 and sum(r.late for r in got) == late
    assert {r.purchase_id: (r.name, utc(r.ts), r.max_price) for r in got if not r.late} == expected


def made_up_feed():
    """Sensor messages in the order of their times, with late readings, replays, a gap in the offsets and an empty line."""
    rng = random.Random(3)
    rows = []
    for i in range(90):
        ts = T0 + dt.timedelta(minutes=25 * i)
        reading = ts - dt.timedelta(minutes=rng.choice([0, 1, 30, 110, 130]))
        topic = rng.choice(["settlement", "snow_load"])
        value = round(rng.uniform(-1, 1), 3) if topic == "settlement" else rng.randint(0, 900)
        rows.append((topic, i % 2, i + (i > 40) * 5, ts, None, f"{reading:%Y-%m-%d %H:%M:%S.%f},{value}".encode() if i % 30 else b""))
        if rng.random() < 0.2:
            rows.append(rng.choice(rows[-20:]))
    return rows


def alerts_one_by_one(rows):
    readings = {}
    for topic, partition, offset, ts, _, value in rows:
        if value:
            time, number = value.decode().split(",")
            time = dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)
            if ts <= time + dt.timedelta(hours=2):
                readings[topic, partition, offset] = (time, float(number))
    loads = [r for k, r in readings.items() if k[0] == "snow_load"]
    return {k[1:]: (t, v, *max((r for r in loads if t - dt.timedelta(hours=1) <= r[0] <= t), default=(None, None)))
            for k, (t, v) in readings.items() if k[0] == "settlement" and abs(v) >= 0.5}


@pytest.mark.parametrize("batches", [1, 5])
def test_alerts_meet_loads_of_other_batches(spark, tmp_path, batches):
    rows = made_up_feed()
    stream = cut(spark, str(tmp_path / "in"), rows, RECORD_DDL, batches)
    got = live_sensors.alerts_with_load(stream, str(tmp_path / "run")).collect()
    aware = lambda t: t and utc(t)
    expected = alerts_one_by_one(rows)
    assert any(x[2] is None for x in expected.values()) and any(x[2] for x in expected.values())
    assert len(got) == len(expected)
    assert {(r.partition, r.offset): (utc(r.reading_time), r.settlement, aware(r.load_time), r.snow_load) for r in got} == expected
    state = BatchLog(spark, str(tmp_path / "run")).entries()[batches - 1]["state"]
    assert spark.read.parquet(state["loads"]).count() < 30  # old readings are forgotten


def test_state_of_seen_records_grows_with_gaps_only(spark, tmp_path):
    # Made-up records: 0 to 199 of one partition without 50 to 59, in four batches that repeat earlier ones.
    offsets = [o for o in range(200) if not 50 <= o < 60]
    random.Random(1).shuffle(offsets)
    rows = [("t", 0, o, T0, None, str(o).encode()) for k in range(0, len(offsets), 50) for o in offsets[k:k + 50] + offsets[:k:7]]
    stream = cut(spark, str(tmp_path / "in"), rows, RECORD_DDL, 4)
    got = feeds.first_sights(stream, str(tmp_path / "run"))
    assert sorted(r.offset for r in got.collect()) == sorted(offsets)
    last = BatchLog(spark, str(tmp_path / "run")).entries()[3]
    assert sorted((r.first, r.last) for r in spark.read.parquet(last["state"]["seen"]).collect()) == [(0, 49), (60, 199)]


def test_a_batch_that_was_cut_off_runs_again_from_the_state_before(spark, tmp_path):
    rows = [("t", 0, o, T0, None, b"x") for o in range(40)]
    stream = cut(spark, str(tmp_path / "in"), rows, RECORD_DDL, 4)
    calls = []

    def step(batch, state):
        calls.append(1)
        total = state["total"].unionByName(batch.select(F.lit(1).cast("long").alias("n"))).agg(F.sum("n").alias("n"))
        if len(calls) == 3:
            raise RuntimeError("made-up loss of the job")
        return total, {"total": total}

    run = lambda: run_steps(stream, step, str(tmp_path / "run"), "n long", {"total": "n long"})
    with pytest.raises(Exception, match="made-up loss"):
        run()
    assert sorted(r.n for r in run().collect()) == [10, 20, 30, 40]
    assert len(calls) == 5


def bursts_one_by_one(rows):
    cards = collections.defaultdict(list)
    for _, card, amount, direction, ts in set(rows):
        cards[card].append((ts, amount, direction))
    out = set()
    for card, seen in cards.items():
        runs = []
        for row in sorted(seen, key=lambda r: r[0]):
            if runs and row[0] - runs[-1][-1][0] <= dt.timedelta(seconds=600):
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in runs:
            money = lambda way: sum(a or 0 for _, a, d in run if d.strip().lower() == way)
            largest = max((a for _, a, _ in run if a is not None), default=None)
            if len(run) > 1:
                out.add((card, run[0][0], run[-1][0], len(run), money("in"), money("out"), largest,
                         (largest or 0) < 5000 and max(money("in"), money("out")) >= 5000))
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_late_transactions_correct_bursts(spark, tmp_path, batches):
    rng = random.Random(6)
    # Made-up transactions, some of them days late or sent again; gaps of 600 s and of 600.4 s.
    times = [T0 + dt.timedelta(seconds=s) for s in (0, 600, 1200.4, 5000, 6100, 5550)]
    rows = [(i, "exact", 2000, " OUT", t) for i, t in enumerate(times)]
    rows += [(i, rng.choice("xy"), rng.choice([None, 10, 3000, 6000]), rng.choice(["in", "Out ", "?"]), T0 + dt.timedelta(seconds=rng.randrange(0, 40_000)))
             for i in range(10, 100)]
    rng.shuffle(rows)
    rows += rows[:9]
    stream = cut(spark, str(tmp_path / "in"), rows, live_cards.TRANSACTION, batches)
    got = live_cards.burst_cases(stream, str(tmp_path / "run")).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {(r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in got} == bursts_one_by_one(rows)


def made_up_contacts():
    rng = random.Random(9)
    return [(i, json.dumps({"name": "n", "tel": rng.choice([None, i * 37 % 100]), "addr": {"country": rng.choice("KLMNOPQ")}})) for i in range(40)]


def test_changelog_of_a_stream_goes_on_after_a_stop(spark, tmp_path):
    rows = made_up_contacts()
    whole = contacts.count_max_changelog(spark.createDataFrame(rows, "id long, data string"))
    first = cut(spark, str(tmp_path / "in"), rows[:13], "id long, data string", 1)
    live_contacts.country_changelog(first, str(tmp_path / "run"))
    spark.createDataFrame(rows[13:], "id long, data string").coalesce(1).write.parquet(str(tmp_path / "in" / "more"))
    log = live_contacts.country_changelog(first, str(tmp_path / "run"))
    assert sorted(map(tuple, log.collect()), key=str) == sorted(map(tuple, whole.select(log.columns).collect()), key=str)


def test_aggregates_of_a_changelog_equal_those_of_its_final_table(spark, tmp_path):
    rows = made_up_contacts()
    stream = cut(spark, str(tmp_path / "in"), rows, "id long, data string", 4)
    final = collections.defaultdict(list)
    for _, data in rows:
        final[json.loads(data)["addr"]["country"]].append(json.loads(data)["tel"])
    countries = [(len(tels), max((t for t in tels if t is not None), default=None)) for tels in final.values()]
    by_size = {n: [t for m, t in countries if m == n] for n, _ in countries}
    got = live_contacts.country_sizes(stream, str(tmp_path / "run")).collect()
    assert {r.contacts: (r.countries, r.max_tel) for r in got} == {n: (len(t), max(x for x in t if x is not None)) for n, t in by_size.items()}
    log = signed(contacts.count_max_changelog(spark.createDataFrame(rows, "id long, data string")))
    sums = aggregate_contents(contents(log, ["cnt", "max_tel"]), ["cnt"], "n", {"tel": "max_tel"}).collect()
    taken_back = accumulate.aggregate(log.select("cnt", "max_tel", "change"), ["cnt"], accumulate.CountSum("max_tel", "n", "tel"), change="change").collect()
    expected = {n: (len(t), sum(x for x in t if x is not None)) for n, t in by_size.items()}
    assert {r.cnt: (r.n, r.tel) for r in sums} == expected
    assert {r[0]: (r[1], r[2]) for r in taken_back if r[1]} == expected


def places_one_by_one(rows, n=2):
    boards, takings, out = {}, collections.defaultdict(collections.Counter), []
    for i, ts, name, price in rows:
        if price is None or price != price:
            continue
        day = ts.date()
        takings[day][name] += round(price * 100)
        before, after = boards.get(day, []), sorted(((s, c / 100) for s, c in takings[day].items()), key=lambda x: (-x[1], x[0]))[:n]
        for k, shop in enumerate(after):
            if k >= len(before):
                out.append((day, k + 1, i, "+I", *shop))
            elif shop != before[k]:
                out += [(day, k + 1, i, "-U", *before[k]), (day, k + 1, i, "+U", *shop)]
        boards[day] = after
    return out


@pytest.mark.parametrize("batches, stretch", [(1, 50_000), (1, 7), (4, 7)])
def test_leaderboard_as_if_read_one_by_one(spark, tmp_path, monkeypatch, batches, stretch):
    monkeypatch.setattr(live_purchases, "BOARD_ROWS", stretch)
    rng = random.Random(2)
    # Made-up purchases around midnight, some with no price or money given back.
    rows = [(i, T0 + dt.timedelta(minutes=rng.randint(-100, 60)), rng.choice("ABCD"), rng.choice([None, float("nan"), 0.0, 1.5, 2.25, 5.0, -4.0])) for i in range(80)]
    stream = cut(spark, str(tmp_path / "in"), rows, live_purchases.PURCHASE, batches)
    got = live_purchases.live_leaderboard(stream, str(tmp_path / "run")).collect()
    assert sorted((r.day, r.place, r.purchase_id, r.op, r.name, float(r.takings)) for r in got) == sorted(places_one_by_one(rows))


def test_windows_of_live_ticks_equal_those_of_the_table(spark, tmp_path):
    rng = random.Random(5)
    # Made-up ticks, out of order, some late enough to join sessions of earlier batches.
    rows = [(i, rng.choice(["a", "a", "b", None]), i * 10 - rng.choice([0, 0, 90]), rng.choice([None, 1, 5]), rng.choice([3, 12, 40])) for i in range(50)]
    stream = cut(spark, str(tmp_path / "in"), rows, live_ticks.TICK, 4)
    table = spark.createDataFrame(rows, live_ticks.TICK)
    plain = lambda df, columns: sorted(map(tuple, df.select(columns).collect()), key=str)
    windows = ticks.count_windows(table, 3)
    assert plain(live_ticks.live_count_windows(stream, str(tmp_path / "windows"), 3), windows.columns) == plain(windows, windows.columns)
    table.coalesce(1).write.parquet(str(tmp_path / "tables" / "ticks.parquet"))
    sessions = ticks.tick_dynamic_session(spark, str(tmp_path / "tables"))
    assert plain(live_ticks.live_sessions(stream, str(tmp_path / "sessions")), sessions.columns) == plain(sessions, sessions.columns)
