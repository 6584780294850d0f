"""Reloading hours of gold tables: in place where a table has no layout columns, and only where silver differs.

Warehouse tables hold the DDL's columns and nothing else, so an hour is no
partition that could be overwritten.  ``replace_hours`` rewrites only the files
that hold rows of the hours, and swaps them in when they are complete.  ``reload_changed_hours`` compares each hour's rows with
silver's by a fingerprint that does not depend on their order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.operators import gold as G
from candlelake.plans.clustering import file_name
from candlelake.plans.load import GoldSink, hours_predicate, load_star, table_schema
from candlelake.schemas import GOLD_ORDER, GOLD_TABLES, SILVER_PARTITIONS
from candlelake.sources.swap import finish_swaps, replace_files
from candlelake.sources.workspace import materialize, path_exists

Hours = list[tuple[dt.date, int]]


def with_hours(rows: DataFrame) -> DataFrame:
    """Gold rows with the local date and hour that their event time lies in."""
    return rows.withColumns({"date": F.to_date("event_time"), "hour": F.hour("event_time")})


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table's rows; a table without files has none."""
    schema = table_schema(table)
    schema = type(schema)([f for f in schema if f.name not in SILVER_PARTITIONS])
    path = os.path.join(root, table)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def append_rows(rows: DataFrame, root: str, table: str) -> None:
    """Append gold rows to a warehouse table, without their layout columns."""
    rows.select(*[n for n, _, _ in GOLD_TABLES[table]]).write.mode("append").parquet(os.path.join(root, table))


def replace_hours(rows: DataFrame, root: str, table: str, hours: Hours) -> None:
    """Replace all rows of a warehouse table in the given local hours by those of ``rows``.

    Rows of other hours stay as they are, and an hour without new rows ends up
    empty.  Statistics of ``event_time`` keep the search away from files outside
    the hours.  A swap that an earlier call left unfinished is finished first.
    """
    spark, path = rows.sparkSession, os.path.join(root, table)
    columns = [n for n, _, _ in GOLD_TABLES[table]]
    if not path_exists(spark, path):
        append_rows(rows.limit(0), root, table)
    finish_swaps(spark, path)
    first, last = (dt.datetime.combine(d, dt.time(h)) for d, h in (min(hours), max(hours)))
    time = F.col("event_time")
    inside = (time >= F.lit(first)) & (time < F.lit(last + dt.timedelta(hours=1)))
    stored = read_table(spark, root, table)
    files = sorted(r[0] for r in with_hours(stored.where(inside)).where(hours_predicate(hours))
                   .select(file_name()).distinct().collect())
    kept = with_hours(spark.read.schema(stored.schema).parquet(*[os.path.join(path, f) for f in files])).where(
        ~hours_predicate(hours)).select(*columns) if files else stored.limit(0)
    order = ["symbol", "event_time"]
    wanted = with_hours(rows.select(*columns)).where(hours_predicate(hours)).select(*columns)
    replace_files(spark, path, files,
                  kept.unionByName(wanted).repartitionByRange(*order).sortWithinPartitions(*order))


def hour_counts(spark: SparkSession, root: str, hours: Hours) -> DataFrame:
    """Rows and distinct keys of each gold table in each of the hours, zeros included."""
    found = None
    for table in GOLD_ORDER:
        rows = with_hours(read_table(spark, root, table)).where(hours_predicate(hours))
        counted = rows.groupBy(F.lit(table).alias("table_name"), *SILVER_PARTITIONS).agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("event_time", "symbol").alias("keys"))
        found = counted if found is None else found.unionByName(counted)
    every = spark.createDataFrame([(t, d, h) for t in GOLD_ORDER for d, h in hours],
                                  "table_name string, date date, hour int")
    return every.join(found, ["table_name", *SILVER_PARTITIONS], "left").fillna(0, ["rows", "keys"])


def repair_hours(spark: SparkSession, silver: DataFrame, root: str, hours: Hours, tz: str = LOCAL_TZ) -> DataFrame:
    """Reload the hours of the three warehouse tables from silver, STATE first.

    Repeated and missing rows that append-only loads left there are gone after
    it; running it again changes nothing.  Returns a row per table and hour:
    ``rows_before``, ``keys_before`` and ``rows_after``.
    """
    key = ["table_name", *SILVER_PARTITIONS]
    before = materialize(spark, hour_counts(spark, root, hours), "hours-before")
    wanted = silver.where(hours_predicate(hours))
    for table in GOLD_ORDER:
        accepted, _ = G.conform(G.BUILDERS[table](wanted, tz), table)
        replace_hours(accepted, root, table, hours)
    after = hour_counts(spark, root, hours).select(*key, F.col("rows").alias("rows_after"))
    return before.withColumnsRenamed({"rows": "rows_before", "keys": "keys_before"}).join(after, key)


def hour_fingerprints(rows: DataFrame, table: str) -> DataFrame:
    """The number of rows of each hour and a sum over their hashes, which their order does not change.

    Nulls and NaN count as values of their own, and null differs from an absent column.
    """
    columns = [n for n, _, _ in GOLD_TABLES[table]]
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    parts = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)")).alias(f"sum_{salt}") for salt in (1, 2)]
    return rows.groupBy(F.lit(table).alias("table_name"), *SILVER_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"), *parts)


def _compared_hours(spark: SparkSession, silver: DataFrame, sink: GoldSink, tz: str) -> DataFrame:
    """Each hour with gold rows in any table or due from silver, and whether they differ."""
    compared = None
    for table in GOLD_ORDER:
        accepted, _ = G.conform(G.BUILDERS[table](silver, tz, layout=True), table)
        sides = [hour_fingerprints(accepted, table).withColumn("due", F.lit(True))]
        if path_exists(spark, sink.path(table)):
            sides.append(hour_fingerprints(sink.read(spark, table), table).withColumn("due", F.lit(False)))
        for side in sides:
            compared = side if compared is None else compared.unionByName(side)
    trade = F.col("table_name") == "TRADE_TRACKS"
    value = F.struct("rows", "sum_1", "sum_2")
    per_table = compared.groupBy("table_name", *SILVER_PARTITIONS).agg(
        F.max(F.when(F.col("due"), value)).alias("due"), F.max(F.when(~F.col("due"), value)).alias("stored"))
    return per_table.groupBy(*SILVER_PARTITIONS).agg(
        F.coalesce(F.max(F.when(trade, F.col("stored.rows"))), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.max(F.when(trade, F.col("due.rows"))), F.lit(0)).cast("long").alias("rows_after"),
        F.bool_or(~F.col("due").eqNullSafe(F.col("stored"))).alias("reloaded"))


def reload_changed_hours(spark: SparkSession, silver: DataFrame, sink: GoldSink, tz: str = LOCAL_TZ) -> DataFrame:
    """Load those hours of silver into the gold tables whose rows there differ in number or in any value.

    Other hours are not written.  Returns a row per hour with gold rows before or
    after: the rows of TRADE_TRACKS before and after, and whether it was loaded.
    """
    report = materialize(spark, _compared_hours(spark, silver, sink, tz), "compared-hours")
    changed = [(r["date"], r["hour"]) for r in report.where("reloaded").select(*SILVER_PARTITIONS).collect()]
    if changed:
        load_star(silver.where(hours_predicate(changed)), sink, tz, mode="overwrite", hours=changed)
    return report.select(*SILVER_PARTITIONS, "rows_before", "rows_after", "reloaded")
