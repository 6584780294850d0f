"""Reloading warehouse hours, as-of joins, correlations and the whole lake; all rows are made up."""

import datetime as dt
import json
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlelake.operators.asof import in_force, latest_before
from candlelake.operators.candles import return_correlation
from candlelake.plans import clustering, lake, warehouse
from candlelake.plans.silver import silver_frame
from candlelake.schemas import GOLD_ORDER
from candlelake.sources import swap
from tests.kline_rows import kline, topic

NOON = 1778414400000  # 19:00 local
HOUR = 3_600_000
DAY = dt.date(2026, 5, 10)


def rows(spark, root, table):
    return sorted(map(tuple, warehouse.read_table(spark, root, table).collect()), key=repr)


def test_repair_replaces_the_hours_alone(spark, tmp_path):
    sent = [kline(symbol=s, E=NOON + h * HOUR + i * 1000, x=i % 2 == 0) for h in range(3) for i in range(4) for s in "AB"]
    silver = silver_frame(topic(spark, sent)).cache()
    root = str(tmp_path)
    for table in GOLD_ORDER:  # appended twice, and an hour that silver no longer has
        built = warehouse.G.BUILDERS[table](silver)
        for part in (built, built.limit(9), built.withColumn("event_time", F.col("event_time") - F.expr("INTERVAL 3 HOURS"))):
            warehouse.append_rows(part, root, table)
    before = {t: rows(spark, root, t) for t in GOLD_ORDER}
    hours = [(DAY, 16), (DAY, 20), (DAY, 21)]
    report = warehouse.repair_hours(spark, silver, root, hours).collect()
    after = {t: rows(spark, root, t) for t in GOLD_ORDER}
    for table in GOLD_ORDER:
        chosen = {h for _, h in hours}
        assert [r for r in after[table] if r[0].hour not in chosen] == [r for r in before[table] if r[0].hour not in chosen]
        fresh = sorted(map(tuple, warehouse.G.BUILDERS[table](silver).collect()), key=repr)
        assert [r for r in after[table] if r[0].hour in chosen] == [r for r in fresh if r[0].hour in chosen]
    assert all(r.rows_after == 0 < r.rows_before for r in report if r.hour == 16)
    again = warehouse.repair_hours(spark, silver, root, hours)
    assert again.where("rows_before <> rows_after or keys_before <> rows_after").count() == 0
    assert {t: rows(spark, root, t) for t in GOLD_ORDER} == after


def test_a_swap_that_was_cut_short_is_finished(spark, tmp_path, monkeypatch):
    silver = silver_frame(topic(spark, [kline(symbol=s, E=NOON + h * HOUR, x=True) for h in (0, 1) for s in "AB"]))
    state, root = warehouse.G.state_tracks(silver), str(tmp_path)
    warehouse.append_rows(state.union(state).coalesce(1), root, "STATE_TRACKS")
    whole = swap._swap

    def cut_short(*args):
        raise OSError("lost")

    monkeypatch.setattr(swap, "_swap", cut_short)
    with pytest.raises(OSError):
        warehouse.replace_hours(state, root, "STATE_TRACKS", [(DAY, 19)])
    monkeypatch.setattr(swap, "_swap", whole)
    one = state.where(F.hour("event_time") == 19)
    warehouse.replace_hours(one, root, "STATE_TRACKS", [(DAY, 19)])
    assert sorted(r[0].hour for r in rows(spark, root, "STATE_TRACKS")) == [19, 19, 20, 20, 20, 20]
    assert not [f for f in os.listdir(os.path.join(root, "STATE_TRACKS")) if f.startswith("_swap-")]


def test_latest_before_matches_a_search(spark):
    rng, start = random.Random(1), dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)

    def at():
        return start + dt.timedelta(seconds=rng.randrange(400), microseconds=rng.choice([0, 1]))

    values = {(rng.choice("abc"), at()): i for i in range(60)}
    events = [(i, rng.choice("abcd"), at()) for i in range(200)]
    found = latest_before(spark.createDataFrame(events, "id int, name string, at timestamp"),
                          spark.createDataFrame([(n, t, v) for (n, t), v in values.items()],
                                                "name string, since timestamp, v int"),
                          "name", "at", "since", bucket_seconds=30)
    got = {r.id: r.latest and r.latest.v for r in found.collect()}
    for i, name, time in events:
        known = [(t, v) for (n, t), v in values.items() if n == name and t <= time]
        assert got[i] == (max(known)[1] if known else None)
    moments = sorted({t for _, t in values})[::9]
    placed = {r.id: r.since for r in in_force(
        spark.createDataFrame(events, "id int, name string, at timestamp"),
        spark.createDataFrame([(t,) for t in moments * 2], "since timestamp"), "at", "since", 30).collect()}
    bare = {i: t.astimezone(dt.timezone.utc).replace(tzinfo=None) for i, t in placed.items()}
    assert bare == {i: max(m for m in moments if m <= t).replace(tzinfo=None)
                    for i, _, t in events if t >= moments[0]}


def test_correlation_matches_two_passes_and_ignores_the_unit(spark):
    rng, start = np.random.default_rng(3), dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)
    steps = rng.standard_normal((4, 80)) * 1e-4
    steps[1] += steps[0]
    steps[3] = 0.001  # grows evenly: all returns are equal
    prices = 60_000 * np.exp(np.cumsum(steps, axis=1))
    missing = {(0, 7), (2, 30), (2, 31)}

    def correlations(unit):
        candles = [("ABCD"[s], "1m", start + dt.timedelta(minutes=m), float(prices[s, m] * unit))
                   for s in range(4) for m in range(80) if (s, m) not in missing]
        found = return_correlation(spark.createDataFrame(
            candles, "symbol string, interval string, kline_start_time timestamp, close_price double"))
        return {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in found.collect()}

    got = correlations(1.0)
    assert len(got) == 6
    for (a, b), (minutes, value) in got.items():
        i, j = "ABCD".index(a), "ABCD".index(b)
        both = [m for m in range(1, 80) if not {(i, m), (i, m - 1), (j, m), (j, m - 1)} & missing]
        assert minutes == len(both)
        assert value is None if b == "D" else math.isclose(value, np.corrcoef(steps[i, both], steps[j, both])[0, 1],
                                                           rel_tol=1e-6)
    for pair, (minutes, value) in correlations(1e-9 / 3).items():
        assert minutes == got[pair][0] and (value is None) == (got[pair][1] is None)
        assert value is None or math.isclose(value, got[pair][1], rel_tol=1e-6)


def test_a_frame_received_again_changes_no_star_row(spark, tmp_path):
    start = dt.datetime(2026, 5, 10, 12, tzinfo=dt.timezone.utc)
    sent = [kline(symbol="ABCUSDT", E=NOON + i * 60_000, x=True, c=str(i)) for i in range(20)]
    texts = [json.dumps(m) for m in sent] + ['{"result":null,"id":1}']
    late = json.dumps({**sent[3], "k": {**sent[3]["k"], "c": "77"}})

    def star(payloads, name):
        frames = spark.createDataFrame([(i, 1, start + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)],
                                       "frame_id long, connection_id long, received_at timestamp, payload string")
        tickers = spark.createDataFrame([("ABCUSDT", "1", 0, start)],
                                        "symbol string, price string, position long, snapshot_time timestamp")
        built = lake.build_star(spark, frames, tickers, str(tmp_path / name))
        offsets = [r[0] for r in spark.read.parquet(str(tmp_path / name / "topic")).select("offset").collect()]
        assert sorted(offsets) == list(range(len(payloads) - 1))
        return sorted(map(tuple, built.collect()))

    once = star(texts, "once")
    assert len(once) == 20 and star([*texts, texts[3], late], "again") == once


def test_a_sweep_orders_files_and_leaves_good_ones_alone(spark, tmp_path):
    path, rng = str(tmp_path / "data"), random.Random(2)
    start = dt.datetime(2026, 5, 10)
    keys = [(s, start + dt.timedelta(minutes=m)) for s in ["A", "B", "Ä", "币", "b"] for m in range(40)]

    def append(part):
        spark.createDataFrame(part, "symbol string, event_time timestamp_ntz").coalesce(1).write.mode("append").parquet(path)

    def files():
        held = {}
        for r in clustering.with_file(spark.read.parquet(path)).collect():
            held.setdefault(r.file, []).append((r.symbol.encode(), r.event_time))
        return held

    append(keys[:25])
    for _ in range(3):
        append(rng.sample(keys[40:], 30))
    good = next(iter(f for f, k in files().items() if len(k) == 25))
    before = sorted(k for held in files().values() for k in held)
    assert good not in clustering.recluster(spark, path, limit=30)
    after = files()
    assert sorted(k for held in after.values() for k in held) == before
    ranges = sorted((min(k), max(k)) for k in after.values())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert max(map(len, after.values())) <= 30 and len(after) <= 2 * math.ceil(len(before) / 30)
    assert clustering.recluster(spark, path, limit=30) == [] and files() == after
