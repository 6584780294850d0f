"""Bronze to silver in batch, and the jobs that expose each silver step.

The silver job reads the whole topic from its earliest offsets, decodes each
message with the fixed wire schema, fills defaults, types the fields, derives
the local date and hour, keeps the earliest-arriving message of each
``(event_time, symbol)`` and writes the table partitioned by date and hour.
Partitions are overwritten dynamically, so a re-run over the same input
leaves silver unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.operators import decode as dec
from candlelake.operators.dedup import dedup_snapshots, silver_rows
from candlelake.plans.load import hours_predicate
from candlelake.plans.reference_sql import SILVER_CTE, SILVER_SELECT, TYPED_MESSAGES
from candlelake.schemas import SILVER_COLUMNS, SILVER_PARTITIONS
from candlelake.sources import TableSet, new_work_path


def silver_frame(topic: DataFrame, keep: str = "first", tz: str = LOCAL_TZ) -> DataFrame:
    """Silver rows from a topic DataFrame, without writing anything."""
    return silver_rows(dedup_snapshots(dec.typed_messages(topic, tz), keep=keep))


def silver_hours(topic: DataFrame, hours: list[tuple[dt.date, int]], tz: str = LOCAL_TZ) -> DataFrame:
    """Silver rows of the given local hours alone.

    The hour is a function of ``event_time``, which is part of the dedup key,
    so filtering before deduplication gives the same rows and shuffles only
    those hours' messages.
    """
    typed = dec.typed_messages(topic, tz)
    return silver_rows(dedup_snapshots(typed.where(hours_predicate(hours))))


def write_silver(silver: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write silver partitioned by local date and hour.

    Only partitions present in ``silver`` are replaced (dynamic overwrite), so
    writing the same rows again leaves the table unchanged and other hours
    are untouched.  Rows are range-partitioned by date, hour, symbol and
    time: each task writes files for a narrow band of one or a few hours,
    and an hour holding a large share of the rows is split across tasks
    instead of landing in one.
    """
    order = [*SILVER_PARTITIONS, "symbol", "event_time"]
    (silver.repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SILVER_PARTITIONS)
     .format(fmt).save(path))


def read_silver(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a silver table back in its column order."""
    return spark.read.format(fmt).load(path).select(*SILVER_COLUMNS)


def read_hour(spark: SparkSession, path: str, date: str, hour: int, fmt: str = "parquet") -> DataFrame:
    """Batch-read one local (date, hour) partition; the other partitions are pruned."""
    return read_silver(spark, path, fmt).where(
        (F.col("date") == F.lit(date).cast("date")) & (F.col("hour") == F.lit(hour)))


# ---------------------------------------------------------------- step jobs

def read_bronze_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message as UTF-8 text with its position and broker time."""
    return dec.read_values(TableSet(tables_dir).topic(spark))


READ_BRONZE_VALUES_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS value_text FROM kline_records
"""


def decode_kline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic message's 20 fields with wire types, nulls kept."""
    decoded = dec.decode_kline(dec.read_values(TableSet(tables_dir).topic(spark)),
                               keep=dec.POSITION)
    return decoded


_RAW_COLUMNS = """event_type, event_time_ms, symbol, kline_start_ms, kline_close_ms, kline_symbol,
  "interval", first_trade_id, last_trade_id, open_price, close_price, high_price, low_price,
  base_asset_volume, number_of_trades, is_kline_closed, quote_asset_volume,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore_field"""

DECODE_KLINE_SQL = "WITH " + TYPED_MESSAGES + f"""
SELECT "partition", "offset", {_RAW_COLUMNS} FROM _raw
"""


def fill_kline_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded fields with nulls replaced by the silver defaults."""
    return dec.fill_kline_defaults(decode_kline(spark, tables_dir))


FILL_KLINE_DEFAULTS_SQL = "WITH " + TYPED_MESSAGES + f"""
SELECT "partition", "offset", {_RAW_COLUMNS} FROM _filled
"""


def kline_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three epoch-millisecond fields as instants floored to seconds."""
    return dec.kline_times(fill_kline_defaults(spark, tables_dir)).select(
        "partition", "offset", "event_time", "kline_start_time", "kline_close_time")


KLINE_TIMES_SQL = "WITH " + TYPED_MESSAGES + """
SELECT "partition", "offset", event_time, kline_start_time, kline_close_time FROM typed
"""

_MEASURES = ["open_price", "close_price", "high_price", "low_price", "base_asset_volume",
             "quote_asset_volume", "taker_buy_base_asset_volume",
             "taker_buy_quote_asset_volume", "ignore_field"]


def cast_kline_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine decimal-text fields as doubles; unreadable text is null."""
    return dec.cast_kline_measures(fill_kline_defaults(spark, tables_dir)).select(
        "partition", "offset", *_MEASURES)


CAST_KLINE_MEASURES_SQL = "WITH " + TYPED_MESSAGES + f"""
SELECT "partition", "offset", {", ".join(_MEASURES)} FROM typed
"""


def add_local_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's local calendar date and hour of its event time."""
    return dec.add_local_date_hour(kline_times(spark, tables_dir)).select(
        "partition", "offset", "date", "hour")


ADD_LOCAL_DATE_HOUR_SQL = "WITH " + TYPED_MESSAGES + """
SELECT "partition", "offset", date, hour FROM typed
"""


def dedup_snapshots_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows keeping the first-arriving message per (event_time, symbol)."""
    return silver_frame(TableSet(tables_dir).topic(spark), keep="first")


DEDUP_SNAPSHOTS_FIRST_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver\n"


def dedup_snapshots_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows preferring the earliest final snapshot per (event_time, symbol)."""
    return silver_frame(TableSet(tables_dir).topic(spark), keep="closed")


DEDUP_SNAPSHOTS_CLOSED_SQL = "WITH " + TYPED_MESSAGES + """
SELECT """ + SILVER_SELECT + """ FROM typed
QUALIFY row_number() OVER (PARTITION BY event_time, symbol
                           ORDER BY is_kline_closed DESC, "timestamp", "partition", "offset") = 1
"""


def bronze_to_silver_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from the whole topic, write it by date and hour, read it back."""
    path = new_work_path(spark, "silver")
    write_silver(silver_frame(TableSet(tables_dir).topic(spark)), path)
    return read_silver(spark, path)


BRONZE_TO_SILVER_BATCH_SQL = DEDUP_SNAPSHOTS_FIRST_SQL


def closed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of final candle snapshots only."""
    return silver_frame(TableSet(tables_dir).topic(spark)).where(F.col("is_kline_closed"))


CLOSED_ONLY_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver WHERE is_kline_closed\n"


def read_silver_hour(spark: SparkSession, tables_dir: str,
                     date: str = "2026-05-11", hour: int = 0) -> DataFrame:
    """Write silver, then read back only the partition of local hour ``hour`` of ``date``."""
    path = new_work_path(spark, "silver")
    write_silver(silver_frame(TableSet(tables_dir).topic(spark)), path)
    return read_hour(spark, path, date, hour)


READ_SILVER_HOUR_SQL = ("WITH " + SILVER_CTE
                        + "\nSELECT * FROM silver WHERE date = DATE '2026-05-11' AND hour = 0\n")


def silver_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, closed rows, distinct symbols and time range of each silver partition."""
    silver = silver_frame(TableSet(tables_dir).topic(spark))
    return silver.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_kline_closed")).alias("closed_rows"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )


SILVER_PARTITION_INVENTORY_SQL = "WITH " + SILVER_CTE + """
SELECT date, hour, count(*) AS rows, count(*) FILTER (WHERE is_kline_closed) AS closed_rows,
       count(DISTINCT symbol) AS symbols, min(event_time) AS min_event_time,
       max(event_time) AS max_event_time
FROM silver GROUP BY date, hour
"""
