"""Properties of the pipeline over generated feeds and the real tables."""

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlelake.operators import gold as G
from candlelake.operators.decode import typed_messages
from candlelake.operators.dedup import dedup_snapshots
from candlelake.plans.silver import silver_frame
from candlelake.plans.tables import compact_partitions
from candlelake.schemas import GOLD_KEY, SILVER_KEY
from candlelake.sources import TableSet
from tests.kline_rows import kline, topic

# A generated feed: (symbol index, millisecond offset, closed flag, price text) per message.
FEEDS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 240_000), st.booleans(),
                           st.sampled_from(["1.5", "abc", "2E+1", "", " 3 "])),
                 min_size=1, max_size=25)


def _feed(spark, feed):
    msgs = [kline(symbol=f"S{s}USDT", E=1778414400000 + ms, x=closed, o=price)
            for s, ms, closed, price in feed]
    return topic(spark, msgs)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=FEEDS)
def test_batch_dedup_properties(spark, feed):
    typed = typed_messages(_feed(spark, feed))
    first = dedup_snapshots(typed, keep="first")
    closed = dedup_snapshots(typed, keep="closed")
    keys = typed.select(*SILVER_KEY).distinct()
    assert first.count() == keys.count() == closed.count()
    assert sorted(dedup_snapshots(first).collect()) == sorted(first.collect())
    assert closed.where("is_kline_closed").count() >= first.where("is_kline_closed").count()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed=FEEDS)
def test_star_key_relations_and_balance(spark, feed):
    silver = silver_frame(_feed(spark, feed))
    state, trade, data = (G.BUILDERS[t](silver) for t in ("STATE_TRACKS", "TRADE_TRACKS", "DATA_TRACKS"))
    s = {tuple(r) for r in state.select(*GOLD_KEY).collect()}
    d = {tuple(r) for r in data.select(*GOLD_KEY).collect()}
    t = {tuple(r) for r in trade.select(*GOLD_KEY).collect()}
    assert s == d and s <= t
    for table, rows in (("STATE_TRACKS", state), ("TRADE_TRACKS", trade), ("DATA_TRACKS", data)):
        ok, bad = G.conform(rows, table)
        assert ok.count() + bad.count() == rows.count()


def test_compaction_keeps_every_row_in_fewer_files(spark, odd):
    src = os.path.join(tempfile.mkdtemp(prefix="small-"), "silver")
    silver = silver_frame(TableSet(odd).topic(spark))
    silver.repartition(12).write.partitionBy("date", "hour").parquet(src)
    dst = os.path.join(tempfile.mkdtemp(prefix="compact-"), "silver")
    report = compact_partitions(spark, src, dst).collect()
    assert all(r.files_after <= r.files_before for r in report)
    assert all(r.files_after == 1 for r in report)
    before = spark.read.parquet(src).groupBy("date", "hour").count()
    after = spark.read.parquet(dst).groupBy("date", "hour").count()
    assert sorted(before.collect()) == sorted(after.collect())
    assert spark.read.parquet(dst).exceptAll(spark.read.parquet(src)).count() == 0


def test_compaction_row_limit_splits_large_hours(spark, odd):
    src = os.path.join(tempfile.mkdtemp(prefix="small-"), "silver")
    silver_frame(TableSet(odd).topic(spark)).repartition(12).write.partitionBy("date", "hour").parquet(src)
    dst = os.path.join(tempfile.mkdtemp(prefix="compact-"), "silver")
    report = compact_partitions(spark, src, dst, max_records_per_file=200).collect()
    files = (spark.read.parquet(dst).withColumn("_f", F.input_file_name()).groupBy("date", "hour")
             .agg(F.countDistinct("_f").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
    assert all(r.n <= r2.files_before for r in files for r2 in report
               if (r.date, r.hour) == (r2.date, r2.hour))
    assert sum(r.rows for r in files) == sum(r.rows for r in report)
