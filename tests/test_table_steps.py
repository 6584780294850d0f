"""The write-side steps of the jobs: what gets written where, and what is left alone."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from candlelake.operators import quality as Q
from candlelake.operators.decode import raw_fields, typed_messages
from candlelake.plans import gold
from candlelake.plans.silver import silver_frame, write_silver
from candlelake.plans.tables import compact_partitions, merge_new_keys
from candlelake.sources import TableSet


def _local(path):
    return path.replace("file:", "")


def test_quarantine_splits_every_message_once(spark, odd):
    raw = raw_fields(TableSet(odd).topic(spark))
    passed, rejected = Q.split_quarantine(raw)
    assert passed.count() + rejected.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert {"not_json", "no_kline", "bad_time", "bad_number"} <= reasons


def test_data_files_sorted_by_symbol_then_time(spark, odd):
    df = gold.cluster_gold_files(spark, odd)
    files = sorted({_local(f) for f in df.inputFiles()})
    assert files
    for f in files:
        t = pq.read_table(f, columns=["symbol", "event_time"]).to_pylist()
        keys = [(r["symbol"], r["event_time"]) for r in t]
        assert keys == sorted(keys), f


def test_compaction_carries_unfinished_hours_over(spark, odd):
    src = os.path.join(tempfile.mkdtemp(prefix="small-"), "silver")
    silver_frame(TableSet(odd).topic(spark)).repartition(6).write.partitionBy("date", "hour").parquet(src)
    dst = os.path.join(tempfile.mkdtemp(prefix="compact-"), "silver")
    # Half past midnight: the hour that began at 00:00 has not ended.
    report = compact_partitions(spark, src, dst, finished_before="2026-05-11 00:30", max_records_per_file=7).collect()
    assert all(r.finished == ((r.date.isoformat(), r.hour) < ("2026-05-11", 0)) for r in report)
    assert all(r.files_after == r.files_before for r in report if not r.finished)
    assert all(r.files_after == 1 for r in report if r.finished and r.rows <= 7)
    assert {r.finished for r in report} == {True, False}
    columns = spark.read.parquet(src).columns
    before, after = (spark.read.parquet(p).select(*columns) for p in (src, dst))
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
    finished = spark.read.parquet(dst).where("date < '2026-05-11'")
    assert max(r["count"] for r in finished.groupBy(F.input_file_name()).count().collect()) <= 7


def test_merge_touches_only_partitions_with_new_keys(spark, odd):
    topic = TableSet(odd).topic(spark)
    cutoff = topic.agg(F.expr("percentile_approx(unix_micros(timestamp), 0.5)")).first()[0]
    early = topic.where(F.unix_micros("timestamp") < cutoff)
    late = topic.where(F.unix_micros("timestamp") >= cutoff)
    path = tempfile.mkdtemp(prefix="silver-")
    write_silver(silver_frame(early), path)
    before = {f: os.path.getmtime(f) for f in glob.glob(os.path.join(path, "date=*", "hour=*", "*.parquet"))}
    inserted = merge_new_keys(spark, path, typed_messages(late)).collect()
    touched = {(r.date.isoformat(), r.hour) for r in inserted if r.inserted > 0}
    for f, mtime in before.items():
        assert os.path.getmtime(f) == mtime
    after = glob.glob(os.path.join(path, "date=*", "hour=*", "*.parquet"))
    for f in set(after) - set(before):
        part = f.split("date=")[1].split("/")
        assert (part[0], int(part[1].split("=")[1])) in touched
    merged = spark.read.parquet(path)
    assert merged.count() == silver_frame(topic).count()
    again = merge_new_keys(spark, path, typed_messages(late)).collect()
    assert sum(r.inserted for r in again) == 0


def test_compaction_of_listed_hours_only(spark, odd):
    import datetime as dt
    src = os.path.join(tempfile.mkdtemp(prefix="small-"), "silver")
    silver_frame(TableSet(odd).topic(spark)).repartition(4).write.partitionBy("date", "hour").parquet(src)
    dst = os.path.join(tempfile.mkdtemp(prefix="compact-"), "silver")
    wanted = [(dt.date(2026, 5, 10), 23), (dt.date(2026, 5, 11), 0)]
    report = compact_partitions(spark, src, dst, hours=wanted).collect()
    assert sorted((r.date, r.hour) for r in report) == wanted


def test_read_bronze_keeps_value_and_position(spark, odd):
    from candlelake.sources import read_bronze
    df = read_bronze(spark, os.path.join(odd, "kline_records.parquet"))
    assert df.columns == ["partition", "offset", "timestamp", "value"]
    assert df.count() == spark.read.parquet(os.path.join(odd, "kline_records.parquet")).count()
