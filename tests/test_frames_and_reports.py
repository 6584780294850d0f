"""Frames, late arrivals, forecasts and the loader's failure handling."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlelake.operators import frames as FR
from candlelake.operators import quality as Q
from candlelake.operators.forecast import linear_trend_forecast
from candlelake.operators.decode import raw_fields, typed_messages
from candlelake.plans import frames, quality
from candlelake.plans.silver import silver_frame
from candlelake.sources import TableSet
from tests.kline_rows import kline, topic


def test_published_values_round_trip(spark, odd):
    out = {r.frame_id: bytes(r.value) for r in frames.publish_kline_frames(spark, odd).collect()}
    src = {r.frame_id: r.payload for r in frames.filter_kline_messages(spark, odd).collect()}
    assert set(out) == set(src) and out
    for fid, payload in src.items():
        value = out[fid].decode("utf-8")
        assert json.loads(value) == json.loads(payload)
        assert list(json.loads(value)) == list(json.loads(payload))
        assert "\n" not in value


def test_compact_json_keeps_strings(spark):
    # Made-up frames for the test, one pretty-printed with escapes and spaces in strings.
    payloads = ['{\n  "e" : "k line",\n  "k" : {"o" : "1.50", "s" : "A\\u00e9 B"},\n  "n" : 1.10\n}',
                '{"k":null}', '{"k":1}']
    df = spark.createDataFrame([(i, 0, dt.datetime(2026, 5, 10), p) for i, p in enumerate(payloads)],
                               "frame_id long, connection_id long, received_at timestamp, payload string")
    vals = {r.frame_id: bytes(r.value).decode() for r in FR.bronze_values(df).collect()}
    assert vals[0] == '{"e":"k line","k":{"o":"1.50","s":"A\\u00e9 B"},"n":1.10}'
    assert vals[1] == '{"k":null}' and vals[2] == '{"k":1}'


def test_repeated_frames_across_bucket_edges(spark, odd):
    frames_df = TableSet(odd).frames(spark)
    small_buckets = {tuple(r) for r in FR.repeated_frames(frames_df, bucket=7).collect()}
    w = Window.partitionBy("connection_id").orderBy("frame_id")
    brute = (frames_df.select("frame_id", "connection_id", "payload",
                              F.lag("payload").over(w).alias("p"), F.lag("frame_id").over(w).alias("pid"))
             .where(F.col("payload") == F.col("p")).select("frame_id", "connection_id", "pid"))
    assert small_buckets == {tuple(r) for r in brute.collect()} and small_buckets


def test_late_messages_match_a_single_ordered_pass(spark, odd):
    passed, _ = Q.split_quarantine(raw_fields(TableSet(odd).topic(spark)))
    typed = typed_messages(TableSet(odd).topic(spark)).join(
        passed.select("timestamp", "partition", "offset"), ["timestamp", "partition", "offset"], "left_semi")
    sliced = {tuple(r) for r in Q.late_messages(typed, slice_seconds=7).collect()}
    default = {tuple(r) for r in quality.late_message_report(spark, odd).collect()}
    assert sliced == default and sliced


def test_forecast_beats_last_close_on_held_out_trend(spark):
    # Made-up prices for the test: a steady upward trend with small alternating noise.
    start = dt.datetime(2026, 5, 10, 12, 0)
    rows = [("X", start + dt.timedelta(minutes=i), 100.0 + 0.5 * i + (0.05 if i % 2 else -0.05))
            for i in range(40)]
    candles = spark.createDataFrame(rows, "symbol string, kline_start_time timestamp, close_price double")
    train = candles.where(F.col("kline_start_time") < start + dt.timedelta(minutes=35))
    held = {r.kline_start_time: r.close_price for r in
            candles.where(F.col("kline_start_time") >= start + dt.timedelta(minutes=35)).collect()}
    fc = linear_trend_forecast(train, lookback=30, horizon=5).collect()
    assert len(fc) == 5
    model_err = sum(abs(r.forecast_close - held[r.forecast_start]) for r in fc) / 5
    naive_err = sum(abs(r.last_close - held[r.forecast_start]) for r in fc) / 5
    assert model_err < naive_err / 5


def test_orphans_by_window_equal_the_anti_join(spark, odd):
    from candlelake.operators import gold as G
    silver = silver_frame(TableSet(odd).topic(spark))
    by_window = {tuple(r) for r in G.trade_orphans_of_silver(silver).collect()}
    by_join = {tuple(r) for r in G.foreign_key_orphans(G.trade_tracks(silver), G.state_tracks(silver)).collect()}
    assert by_window == by_join and by_window


def test_running_totals_going_backwards(spark):
    from candlelake.operators.quality import running_total_violations
    base = 1778414400000
    msgs = [kline(symbol="A", E=base + 1000, n=3, v="10", L=12, f=10),
            kline(symbol="A", E=base + 2000, n=5, v="12", L=14, f=10),
            kline(symbol="A", E=base + 2000, n=5, v="12", L=14, f=10),   # byte-identical copy
            kline(symbol="A", E=base + 3000, n=4, v="13", L=15, f=10),   # trades go back
            kline(symbol="A", E=base + 4000, n=6, v="11", L=16, f=10),   # volume goes back
            kline(symbol="A", E=base + 5000, n=7, v="14", L=15, f=10),   # last trade id goes back
            kline(symbol="A", E=base + 6000, n=8, v="15", L=17, f=11),   # first trade id changes
            kline(symbol="B", E=base + 1000, n=9, v="1", L=5, f=1)]
    typed = typed_messages(topic(spark, msgs), keep_value=True)
    got = sorted((r.offset, r.field) for r in running_total_violations(typed, value_col="value").collect())
    assert got == [(3, "number_of_trades"), (4, "base_asset_volume"), (5, "last_trade_id"),
                   (6, "first_trade_id")]
