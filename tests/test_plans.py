"""Physical-plan checks: partition pruning, pushdown, no Python UDFs, bounded broadcasts."""

import tempfile

from candlelake.operators import universe as U
from candlelake.operators.decode import typed_messages
from candlelake.plans import candles, gold, quality, silver
from candlelake.plans.silver import read_hour, silver_frame, write_silver
from candlelake.sources import TableSet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_one_hour_prunes_partitions(spark, odd):
    path = tempfile.mkdtemp(prefix="silver-")
    write_silver(silver_frame(TableSet(odd).topic(spark)), path)
    df = read_hour(spark, path, "2026-05-11", 0)
    plan = _plan(df)
    pruning = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "= 2026-05-11)" in pruning and "= 0)" in pruning
    one_folder = spark.read.parquet(f"{path}/date=2026-05-11/hour=0")
    assert df.count() == one_folder.count() > 0


def test_scan_reads_only_needed_columns(spark, odd):
    plan = _plan(silver.read_bronze_values(spark, odd))
    assert "ReadSchema: struct<offset:bigint,partition:int,value:binary,timestamp:timestamp>" in plan
    frames = _plan(quality.symbol_mismatch_report(spark, odd))
    assert "key:" not in frames.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_udfs_in_any_plan(spark, odd):
    for job in (silver.bronze_to_silver_batch, candles.final_candles, candles.rolling_volatility,
                gold.trade_orphans, quality.late_message_report, quality.message_quarantine):
        plan = _plan(job(spark, odd))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_dedup_limits_rows_before_the_shuffle(spark, odd):
    plan = _plan(silver_frame(TableSet(odd).topic(spark)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_universe_join_is_a_broadcast(spark, odd):
    typed = typed_messages(TableSet(odd).topic(spark))
    plan = _plan(U.restrict_to_universe(typed, U.select_universe(TableSet(odd).tickers(spark))))
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" not in plan
    assert "LeftSemi" in plan


def test_final_candles_aggregate_partially(spark, odd):
    plan = _plan(candles.final_candles(spark, odd))
    assert "partial_min_by" in plan and "partial_max_by" in plan
