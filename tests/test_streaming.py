"""Stateful dedup as a Structured Streaming query, one input file per micro-batch.

Rows are (symbol, epoch second); each batch lands as its own file with a
later modification time, and the query runs with ``availableNow``.
"""

import datetime as dt
import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from candlelake.operators.decode import typed_messages
from candlelake.schemas import SILVER_KEY
from candlelake.sources import read_topic_stream
from candlelake.streaming import (
    dedup_stream,
    hour_completion,
    implausible_rows,
    silver_stream,
    start_hour_completion,
    start_silver_stream,
)
from tests.kline_rows import kline, topic

SCHEMA = "symbol string, seconds long"
BATCHES = [[("a", 1000), ("a", 1000), ("b", 1001)], [("a", 5000)], [("a", 9000)],
           [("a", 1000), ("c", 1002), ("a", 9001)]]


def _land(spark, folder, batches):
    base = time.time() - 100
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:03d}.json")
        spark.createDataFrame(rows, SCHEMA).toPandas().to_json(path, orient="records", lines=True)
        os.utime(path, (base + i, base + i))


def _run(spark, batches, order, delay="1 minute"):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    _land(spark, folder, batches)
    stream = (spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).json(folder)
              .withColumn("event_time", F.timestamp_seconds("seconds")))
    deduped = dedup_stream(stream, delay=delay, order=order, keys=["symbol", "event_time"],
                           reject_implausible=False)
    name = f"dedup_{order}_{abs(hash(folder))}"
    q = (deduped.writeStream.format("memory").queryName(name).outputMode("append")
         .option("checkpointLocation", tempfile.mkdtemp(prefix="stream-ck-"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress
              if p["stateOperators"] and p["numInputRows"] > 0]
    rows = sorted((r.symbol, r.seconds) for r in spark.table(name).collect())
    return rows, states


def test_dedup_first_order_keeps_late_rows_and_all_state(spark):
    rows, states = _run(spark, BATCHES, "dedup_first")
    assert len(rows) == 6 and ("c", 1002) in rows
    assert states == [2, 3, 4, 6]


def test_watermark_first_drops_late_rows_and_evicts_state(spark):
    rows, states = _run(spark, BATCHES, "watermark_first")
    assert len(rows) == 5 and ("c", 1002) not in rows
    assert states == [2, 3, 2, 2]


def test_watermark_cutoff_trails_by_a_batch(spark):
    rows, _ = _run(spark, [[("a", 1000)], [("a", 9000)], [("b", 2000)], [("c", 2000)]], "watermark_first")
    assert ("b", 2000) in rows and ("c", 2000) not in rows


def test_silver_stream_restart_adds_no_rows(spark):
    msgs = [kline(symbol=s, E=1778414400000 + 700 * i, x=i % 4 == 0) for i in range(30) for s in "AB"]
    msgs += msgs[:10]
    landing = tempfile.mkdtemp(prefix="topic-")
    topic(spark, msgs).coalesce(1).write.mode("overwrite").parquet(landing)
    out = os.path.join(tempfile.mkdtemp(prefix="silver-"), "t")
    ck = os.path.join(tempfile.mkdtemp(prefix="silver-ck-"), "c")
    for _ in range(2):
        stream = read_topic_stream(spark, landing, schema=spark.read.parquet(landing).schema)
        start_silver_stream(silver_stream(stream, order="dedup_first"), out, ck,
                            available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    batch_keys = typed_messages(topic(spark, msgs)).select(*SILVER_KEY).distinct()
    assert got.count() == got.select(*SILVER_KEY).distinct().count() == batch_keys.count()


def test_rows_left_out_before_the_watermark_are_kept_apart(spark):
    good = [kline(symbol="A", E=1778414400000 + 1000 * i) for i in range(5)]
    landing = tempfile.mkdtemp(prefix="topic-")
    topic(spark, good + [kline(symbol="A", E=9_000_000_000_000), "not json"]).coalesce(1).write.mode(
        "overwrite").parquet(landing)
    counts = []
    for build in (silver_stream, implausible_rows):
        stream = read_topic_stream(spark, landing, schema=spark.read.parquet(landing).schema)
        out = os.path.join(tempfile.mkdtemp(prefix="silver-"), "t")
        start_silver_stream(build(stream), out, tempfile.mkdtemp(prefix="silver-ck-"),
                            available_now=True).awaitTermination()
        counts.append(spark.read.parquet(out).count())
    assert counts == [5, 2]


def test_silver_stream_restart_takes_up_new_files_once(spark):
    landing = tempfile.mkdtemp(prefix="topic-")
    out = os.path.join(tempfile.mkdtemp(prefix="silver-"), "t")
    checkpoint = tempfile.mkdtemp(prefix="silver-ck-")
    msgs = [kline(symbol="A", E=1778414400000 + 1000 * i) for i in range(9)]
    for part in (msgs[:5], msgs[3:]):  # the second part repeats two keys
        topic(spark, part).coalesce(1).write.mode("append").parquet(landing)
        stream = read_topic_stream(spark, landing, schema=spark.read.parquet(landing).schema)
        start_silver_stream(silver_stream(stream, order="dedup_first"), out, checkpoint,
                            available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select(*SILVER_KEY).distinct().count() == 9


def _land_files(folder, batches):
    """One parquet file per batch of messages, with rising modification times."""
    schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("value", pa.binary())])
    start = dt.datetime(2026, 5, 10, 12, 0, tzinfo=dt.timezone.utc)
    base, offset = time.time() - 100, 0
    for i, msgs in enumerate(batches):
        rows = []
        for m in msgs:
            rows.append({"partition": 0, "offset": offset, "timestamp": start + dt.timedelta(seconds=offset),
                         "value": json.dumps(m).encode("utf-8")})
            offset += 1
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (base + i, base + i))


def test_hour_is_reported_once_the_watermark_passes_it(spark):
    hour0 = 1778414400000  # 2026-05-10 12:00 UTC, 19:00 local
    landing = tempfile.mkdtemp(prefix="topic-")
    _land_files(landing, [
        [kline(symbol="A", E=hour0 + 5_000), kline(symbol="B", E=hour0 + 3_000_000, x=True)],
        [kline(symbol="A", E=hour0 + 3_700_000)],   # watermark passes 13:00 UTC
        [kline(symbol="A", E=hour0 + 3_800_000)],   # the first hour is emitted here
        [kline(symbol="C", E=hour0 + 10_000)],      # late for the emitted hour: dropped
        [kline(symbol="A", E=hour0 + 7_400_000)],   # closes the second hour
    ])
    stream = read_topic_stream(spark, landing, schema=spark.read.parquet(landing).schema)
    out = os.path.join(tempfile.mkdtemp(prefix="hours-"), "h")
    start_hour_completion(hour_completion(stream), out, tempfile.mkdtemp(prefix="hours-ck-"),
                          available_now=True).awaitTermination()
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r.hour_start)
    assert [(r.hour, r.messages, r.closed_messages) for r in rows] == [(19, 2, 1), (20, 2, 0)]
    assert rows[0].final_batch < rows[1].final_batch


def test_state_lies_on_disk_in_one_partition_per_core(spark, tmp_path):
    source, checkpoint = str(tmp_path / "topic"), tmp_path / "checkpoint"
    topic(spark, [kline(), kline(x=True)]).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_silver_stream(silver_stream(read_topic_stream(spark, source)), str(tmp_path / "silver"), str(checkpoint),
                        available_now=True).awaitTermination()
    parts = [p for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism != int(before)
    assert all(list(p.glob("*.changelog")) for p in parts)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_message_is_parsed_once(spark):
    plan = typed_messages(topic(spark, [kline()]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
