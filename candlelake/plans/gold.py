"""Gold jobs: the star-schema rows, their DDL checks, the hourly loader and
its schedule, all derived from the whole topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import local_ntz_to_instant
from candlelake.operators import gold as G
from candlelake.operators.decode import typed_messages
from candlelake.operators.dedup import dedup_snapshots, silver_rows
from candlelake.operators.schedule import attempts_per_hour, load_targets
from candlelake.plans.load import (
    REJECTS_TABLE,
    GoldSink,
    cluster_by_symbol_time,
    hours_predicate,
    load_hours,
    load_star,
    outcomes_frame,
    table_schema,
    window_hours,
    write_gold,
)
from candlelake.plans.reference_sql import SILVER_CTE, TYPED_MESSAGES, double_text_sql, local_ntz_sql
from candlelake.plans.silver import silver_frame, silver_hours
from candlelake.schemas import GOLD_KEY, GOLD_TABLES, SILVER_PARTITIONS
from candlelake.sources import TableSet, materialize, new_work_path, path_exists


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_frame(TableSet(tables_dir).topic(spark))


def _silver_hour(spark: SparkSession, tables_dir: str, date: str, hour: int) -> DataFrame:
    return silver_hours(TableSet(tables_dir).topic(spark), [(dt.date.fromisoformat(date), hour)])


_NTZ = local_ntz_sql
STATE_SQL = f"SELECT {_NTZ('event_time')} AS event_time, symbol, is_kline_closed"
TRADE_SQL = (f"SELECT {_NTZ('event_time')} AS event_time, symbol, first_trade_id, last_trade_id, "
              "base_asset_volume, number_of_trades, quote_asset_volume, "
              "taker_buy_base_asset_volume, taker_buy_quote_asset_volume")
DATA_SQL = (f"SELECT {_NTZ('event_time')} AS event_time, symbol, "
             f"{_NTZ('kline_start_time')} AS kline_start_time, "
             f"{_NTZ('kline_close_time')} AS kline_close_time, open_price, close_price, "
             f"high_price, low_price, {double_text_sql('ignore_field')} AS ignore_field")


def state_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STATE_TRACKS rows of every final snapshot, all hours."""
    return G.state_tracks(_silver(spark, tables_dir))


STATE_TRACKS_SQL = "WITH " + SILVER_CTE + f"\n{STATE_SQL} FROM silver WHERE is_kline_closed\n"


def trade_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TRADE_TRACKS rows of every silver snapshot, open ones included."""
    return G.trade_tracks(_silver(spark, tables_dir))


TRADE_TRACKS_SQL = "WITH " + SILVER_CTE + f"\n{TRADE_SQL} FROM silver\n"


def data_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATA_TRACKS rows of every final snapshot."""
    return G.data_tracks(_silver(spark, tables_dir))


DATA_TRACKS_SQL = "WITH " + SILVER_CTE + f"\n{DATA_SQL} FROM silver WHERE is_kline_closed\n"


def conform_gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all gold rows; return those that the warehouse DDL refuses, per table, with the first reason.

    Accepted rows are in the three tables, refused ones in the rejects table, which is read back.
    """
    sink = GoldSink(new_work_path(spark, "gold"))
    load_star(materialize(spark, _silver(spark, tables_dir), "silver"), sink)
    return sink.read(spark, REJECTS_TABLE).select("table_name", "event_time", "symbol", "reason")


_REASON_SQL = ("CASE WHEN event_time IS NULL OR symbol IS NULL THEN 'null_key' "
               "WHEN length(symbol) > 20 THEN 'symbol_too_long' {flag}END")

CONFORM_GOLD_ROWS_SQL = "WITH " + SILVER_CTE + f""",
_s AS ({STATE_SQL} FROM silver WHERE is_kline_closed),
_t AS ({TRADE_SQL} FROM silver),
_d AS ({DATA_SQL} FROM silver WHERE is_kline_closed),
_all AS (
  SELECT 'STATE_TRACKS' AS table_name, event_time, symbol,
         {_REASON_SQL.format(flag="WHEN is_kline_closed IS NULL THEN 'null_flag' ")} AS reason FROM _s
  UNION ALL SELECT 'TRADE_TRACKS', event_time, symbol, {_REASON_SQL.format(flag="")} FROM _t
  UNION ALL SELECT 'DATA_TRACKS', event_time, symbol, {_REASON_SQL.format(flag="")} FROM _d)
SELECT * FROM _all WHERE reason IS NOT NULL
"""


def trade_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TRADE_TRACKS rows whose key has no STATE_TRACKS row."""
    orphans = G.trade_orphans_of_silver(_silver(spark, tables_dir))
    return orphans.select("event_time", "symbol", "number_of_trades")


TRADE_ORPHANS_SQL = "WITH " + SILVER_CTE + f""",
_s AS ({STATE_SQL} FROM silver WHERE is_kline_closed),
_t AS ({TRADE_SQL} FROM silver)
SELECT event_time, symbol, number_of_trades FROM _t
WHERE NOT EXISTS (SELECT 1 FROM _s WHERE _s.event_time = _t.event_time AND _s.symbol = _t.symbol)
"""


def closed_candles_hour(spark: SparkSession, tables_dir: str,
                        date: str = "2026-05-10", hour: int = 23) -> DataFrame:
    """Which candles closed in one local hour, and at what prices (DATA_TRACKS rows)."""
    return G.data_tracks(_silver_hour(spark, tables_dir, date, hour))


CLOSED_CANDLES_HOUR_SQL = "WITH " + SILVER_CTE + f"""
{DATA_SQL} FROM silver WHERE is_kline_closed AND date = DATE '2026-05-10' AND hour = 23
"""


def cluster_gold_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write DATA_TRACKS laid out by local date and hour, sorted by symbol then time; read it back."""
    rows = G.data_tracks(_silver(spark, tables_dir), layout=True)
    sink = GoldSink(new_work_path(spark, "gold"))
    write_gold(cluster_by_symbol_time(rows), "DATA_TRACKS", sink)
    return sink.read(spark, "DATA_TRACKS").drop(*SILVER_PARTITIONS)


CLUSTER_GOLD_FILES_SQL = DATA_TRACKS_SQL


# ------------------------------------------------------------------ loader

def load_star_hour(spark: SparkSession, tables_dir: str,
                   date: str = "2026-05-10", hour: int = 23) -> DataFrame:
    """Load one local hour of silver into the gold tables; one report row per table."""
    silver = materialize(spark, _silver_hour(spark, tables_dir, date, hour), "silver-hour")
    sink = GoldSink(new_work_path(spark, "gold"))
    outcomes = load_star(silver, sink)
    return outcomes_frame(spark, outcomes)


def load_hours_backfill(spark: SparkSession, tables_dir: str,
                        as_of: dt.datetime = dt.datetime(2026, 5, 11, 12, 0),
                        lookback: int = 24) -> DataFrame:
    """Load every local hour of the 24 before ``as_of``; report rows per table and hour."""
    window = silver_hours(TableSet(tables_dir).topic(spark), window_hours(as_of, lookback))
    silver = materialize(spark, window, "silver-window")
    return load_hours(spark, silver, GoldSink(new_work_path(spark, "gold")), as_of, lookback)


def gold_hour_checks(spark: SparkSession, tables_dir: str,
                     date: str = "2026-05-10", hour: int = 23) -> DataFrame:
    """Repeated keys, orphans of STATE, rejects and row balance of one hour's gold rows."""
    return G.hour_checks(_silver_hour(spark, tables_dir, date, hour))


_HOUR_GOLD_CTE = SILVER_CTE + f""",
_hs AS (SELECT * FROM silver WHERE date = DATE '2026-05-10' AND hour = 23),
_s AS ({STATE_SQL} FROM _hs WHERE is_kline_closed),
_t AS ({TRADE_SQL} FROM _hs),
_d AS ({DATA_SQL} FROM _hs WHERE is_kline_closed),
_all AS (
  SELECT 'STATE_TRACKS' AS table_name, event_time, symbol,
         {_REASON_SQL.format(flag="WHEN is_kline_closed IS NULL THEN 'null_flag' ")} IS NULL AS accepted FROM _s
  UNION ALL SELECT 'TRADE_TRACKS', event_time, symbol, {_REASON_SQL.format(flag="")} IS NULL FROM _t
  UNION ALL SELECT 'DATA_TRACKS', event_time, symbol, {_REASON_SQL.format(flag="")} IS NULL FROM _d),
_names AS (SELECT * FROM (VALUES ('STATE_TRACKS'), ('TRADE_TRACKS'), ('DATA_TRACKS')) v(table_name))"""

LOAD_STAR_HOUR_SQL = "WITH " + _HOUR_GOLD_CTE + """
SELECT n.table_name, count(a.symbol) FILTER (WHERE a.accepted) AS rows_loaded,
       count(a.symbol) FILTER (WHERE NOT a.accepted) AS rows_rejected, true AS ok
FROM _names n LEFT JOIN _all a USING (table_name) GROUP BY n.table_name
"""

GOLD_HOUR_CHECKS_SQL = "WITH " + _HOUR_GOLD_CTE + """,
_ok AS (SELECT * FROM _all WHERE accepted),
_c AS (SELECT table_name, count(*) AS input_rows, count(*) FILTER (WHERE accepted) AS accepted,
              count(*) FILTER (WHERE NOT accepted) AS rejected FROM _all GROUP BY table_name),
_dk AS (SELECT table_name, count(*) AS duplicate_keys FROM
          (SELECT table_name, event_time, symbol FROM _ok GROUP BY ALL HAVING count(*) > 1)
        GROUP BY table_name),
_o AS (SELECT table_name, count(*) AS orphans FROM _ok o WHERE table_name <> 'STATE_TRACKS'
         AND NOT EXISTS (SELECT 1 FROM _ok s WHERE s.table_name = 'STATE_TRACKS'
                         AND s.event_time = o.event_time AND s.symbol = o.symbol)
       GROUP BY table_name)
SELECT n.table_name, coalesce(input_rows, 0) AS input_rows, coalesce(accepted, 0) AS accepted,
       coalesce(rejected, 0) AS rejected, coalesce(duplicate_keys, 0) AS duplicate_keys,
       coalesce(orphans, 0) AS orphans,
       coalesce(accepted, 0) + coalesce(rejected, 0) = coalesce(input_rows, 0) AS balanced
FROM _names n LEFT JOIN _c USING (table_name) LEFT JOIN _dk USING (table_name)
LEFT JOIN _o USING (table_name)
"""

LOAD_HOURS_BACKFILL_SQL = "WITH " + SILVER_CTE + f""",
_hours AS (
  SELECT CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour
  FROM (SELECT unnest(generate_series(TIMESTAMP '2026-05-10 12:00:00',
                                      TIMESTAMP '2026-05-11 11:00:00', INTERVAL 1 HOUR)) AS ts)),
_ws AS (SELECT silver.* FROM silver JOIN _hours USING (date, hour)),
_s AS ({STATE_SQL}, date, hour FROM _ws WHERE is_kline_closed),
_t AS ({TRADE_SQL}, date, hour FROM _ws),
_d AS ({DATA_SQL}, date, hour FROM _ws WHERE is_kline_closed),
_all AS (
  SELECT 'STATE_TRACKS' AS table_name, date, hour,
         {_REASON_SQL.format(flag="WHEN is_kline_closed IS NULL THEN 'null_flag' ")} IS NULL AS accepted FROM _s
  UNION ALL SELECT 'TRADE_TRACKS', date, hour, {_REASON_SQL.format(flag="")} IS NULL FROM _t
  UNION ALL SELECT 'DATA_TRACKS', date, hour, {_REASON_SQL.format(flag="")} IS NULL FROM _d),
_names AS (SELECT * FROM (VALUES ('STATE_TRACKS'), ('TRADE_TRACKS'), ('DATA_TRACKS')) v(table_name))
SELECT n.table_name, h.date, h.hour,
       count(a.accepted) FILTER (WHERE a.accepted) AS rows_loaded,
       count(a.accepted) FILTER (WHERE NOT a.accepted) AS rows_rejected
FROM _names n CROSS JOIN _hours h
LEFT JOIN _all a ON a.table_name = n.table_name AND a.date = h.date AND a.hour = h.hour
GROUP BY n.table_name, h.date, h.hour
"""


# ---------------------------------------------------------------- schedule

def scheduled_load_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The local date and hour each loader run must load, and whether it succeeded."""
    return load_targets(TableSet(tables_dir).load_runs(spark)).select(
        "run_id", "target_date", "target_hour", "loaded")


TARGETS_CTE = """
targets AS (
  SELECT run_id, started_at, state,
         CAST(timezone('Asia/Ho_Chi_Minh', scheduled_at - INTERVAL 1 HOUR) AS DATE) AS target_date,
         CAST(hour(timezone('Asia/Ho_Chi_Minh', scheduled_at - INTERVAL 1 HOUR)) AS INTEGER) AS target_hour,
         state = 'success' AS loaded
  FROM load_runs)"""

SCHEDULED_LOAD_TARGETS_SQL = ("WITH " + TARGETS_CTE
                              + "\nSELECT run_id, target_date, target_hour, loaded FROM targets\n")


def missed_load_hours(spark: SparkSession, tables_dir: str,
                      start_local: str = "2026-05-10 12:00:00",
                      end_local: str = "2026-05-11 12:00:00") -> DataFrame:
    """Feed hours that no successful loader run targeted, with attempts and silver rows."""
    lo = local_ntz_to_instant(F.lit(start_local).cast("timestamp_ntz"), LOCAL_TZ)
    hi = local_ntz_to_instant(F.lit(end_local).cast("timestamp_ntz"), LOCAL_TZ)
    # event_time is part of the dedup key, so the window is applied before the dedup.
    typed = typed_messages(TableSet(tables_dir).topic(spark))
    in_window = typed.where((F.col("event_time") >= lo) & (F.col("event_time") < hi))
    hours = (silver_rows(dedup_snapshots(in_window))
             .groupBy("date", "hour").agg(F.count(F.lit(1)).alias("silver_rows")))
    tried = attempts_per_hour(load_targets(TableSet(tables_dir).load_runs(spark)), started_only=False)
    joined = hours.join(tried, ["date", "hour"], "left")
    return joined.where(~F.coalesce(F.col("any_loaded"), F.lit(False))).select(
        "date", "hour", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"), "silver_rows")


MISSED_LOAD_HOURS_SQL = "WITH " + SILVER_CTE + "," + TARGETS_CTE + """,
_h AS (SELECT date, hour, count(*) AS silver_rows FROM silver
       WHERE event_time >= TIMESTAMPTZ '2026-05-10 12:00:00+07'
         AND event_time < TIMESTAMPTZ '2026-05-11 12:00:00+07' GROUP BY date, hour),
_a AS (SELECT target_date AS date, target_hour AS hour, count(*) AS attempts,
              bool_or(loaded) AS any_loaded FROM targets GROUP BY ALL)
SELECT _h.date, _h.hour, coalesce(_a.attempts, 0) AS attempts, _h.silver_rows
FROM _h LEFT JOIN _a USING (date, hour) WHERE NOT coalesce(_a.any_loaded, false)
"""


def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys TRADE_TRACKS would hold if every started run appended its hour.

    Each TRADE row stands for as many copies as there were started attempts
    on its hour; the attempt counts are one row per hour, so the copies are
    never materialised.
    """
    trade = G.trade_tracks(_silver(spark, tables_dir), layout=True)
    tried = attempts_per_hour(load_targets(TableSet(tables_dir).load_runs(spark)))
    weighted = trade.join(tried.select("date", "hour", "attempts"), ["date", "hour"])
    return G.primary_key_violations(weighted, weight="attempts")


PRIMARY_KEY_VIOLATIONS_SQL = "WITH " + SILVER_CTE + "," + TARGETS_CTE + f""",
_t AS ({TRADE_SQL}, date, hour FROM silver),
_app AS (SELECT _t.* FROM _t JOIN targets ON targets.target_date = _t.date
         AND targets.target_hour = _t.hour WHERE targets.started_at IS NOT NULL)
SELECT event_time, symbol, count(*) AS row_count FROM _app GROUP BY event_time, symbol
HAVING count(*) > 1
"""


def upsert_new_keys(spark: SparkSession, batch: DataFrame, table_path: str,
                    key: list[str], fmt: str = "parquet") -> int:
    """Append the rows of ``batch`` whose key the table does not hold yet; returns rows added.

    The table is stored by local date and hour and the key determines the
    hour, so only the batch's hours are read for the key check.  The table is
    never truncated; a missing table accepts every row.
    """
    hours = [(r["date"], r["hour"]) for r in batch.select(*SILVER_PARTITIONS).distinct().collect()]
    if not hours:
        return 0
    fresh = batch
    if path_exists(spark, table_path):
        existing = (spark.read.format(fmt).load(table_path)
                    .where(hours_predicate(hours)).select(*SILVER_PARTITIONS, *key))
        fresh = batch.join(existing, SILVER_PARTITIONS + key, "left_anti")
    # Stored first: the new rows are computed from the table they are appended to.
    fresh = materialize(spark, fresh, "upsert_batch")
    added = fresh.count()
    if added:
        fresh.write.mode("append").partitionBy(*SILVER_PARTITIONS).format(fmt).save(table_path)
    return added


def idempotent_gold_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the loader's attempts to TRADE_TRACKS as upserts by key; read the table back.

    First attempts and retries are applied as two waves, in start order; the
    retries find their keys present and add nothing.
    """
    targets = load_targets(TableSet(tables_dir).load_runs(spark)).where(
        F.col("started_at").isNotNull()).select(
        "try_number", F.col("target_date").alias("date"), F.col("target_hour").alias("hour"))
    # One row per target hour.  It grows with the run log, so no hint is given:
    # adaptive execution broadcasts it when its measured size is small.
    targeted = targets.select("date", "hour").distinct()
    # The targeted TRADE rows are built once and stored; every wave reads them.
    trade = materialize(spark, G.trade_tracks(_silver(spark, tables_dir), layout=True)
                        .join(targeted, ["date", "hour"], "left_semi"), "trade_batch")
    path = new_work_path(spark, "trade_tracks")
    for wave in (F.col("try_number") <= 1, F.col("try_number") > 1):
        hours = targets.where(wave).select("date", "hour").distinct()
        batch = trade.join(hours, ["date", "hour"], "left_semi")
        upsert_new_keys(spark, batch, path, GOLD_KEY)
    schema = table_schema("TRADE_TRACKS")
    cols = [n for n, _, _ in GOLD_TABLES["TRADE_TRACKS"]]
    if not path_exists(spark, path):  # no run was ever started
        return spark.createDataFrame([], schema).select(*cols)
    return spark.read.schema(schema).parquet(path).select(*cols)


IDEMPOTENT_GOLD_APPEND_SQL = "WITH " + SILVER_CTE + "," + TARGETS_CTE + f""",
_t AS ({TRADE_SQL}, date, hour FROM silver)
SELECT event_time, symbol, first_trade_id, last_trade_id, base_asset_volume, number_of_trades,
       quote_asset_volume, taker_buy_base_asset_volume, taker_buy_quote_asset_volume
FROM _t WHERE EXISTS (SELECT 1 FROM targets WHERE targets.started_at IS NOT NULL
                      AND targets.target_date = _t.date AND targets.target_hour = _t.hour)
"""


def rows_missed_by_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows an append-once hourly load misses because they arrived after its run started.

    For every successful run: its target hour, the hour's silver rows, and
    those whose kept message reached the topic after the run's start - rows
    that a load which never revisits an hour leaves out of gold.
    """
    kept = dedup_snapshots(typed_messages(TableSet(tables_dir).topic(spark)))
    per_hour = kept.select("date", "hour", F.col("timestamp").alias("arrival"))
    runs = (load_targets(TableSet(tables_dir).load_runs(spark))
            .where(F.col("loaded") & F.col("started_at").isNotNull())
            .select("run_id", "started_at", F.col("target_date").alias("date"),
                    F.col("target_hour").alias("hour")))
    # One row per successful run; adaptive execution broadcasts it while it is small.
    joined = per_hour.join(runs, ["date", "hour"])
    out = joined.groupBy("run_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("arrival") > F.col("started_at")).alias("arrived_after_start"))
    return runs.select("run_id", "date", "hour").join(out, ["run_id", "date", "hour"], "left").select(
        "run_id", F.col("date").alias("target_date"), F.col("hour").alias("target_hour"),
        F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
        F.coalesce("arrived_after_start", F.lit(0)).alias("arrived_after_start"))


ROWS_MISSED_BY_HOURLY_LOAD_SQL = "WITH " + TYPED_MESSAGES + "," + TARGETS_CTE + """,
_kept AS (SELECT date, hour, "timestamp" AS arrival FROM typed
          QUALIFY row_number() OVER (PARTITION BY event_time, symbol
                                     ORDER BY "timestamp", "partition", "offset") = 1),
_runs AS (SELECT run_id, started_at, target_date, target_hour FROM targets
          WHERE loaded AND started_at IS NOT NULL)
SELECT r.run_id, r.target_date, r.target_hour, count(k.arrival) AS silver_rows,
       count(k.arrival) FILTER (WHERE k.arrival > r.started_at) AS arrived_after_start
FROM _runs r LEFT JOIN _kept k ON k.date = r.target_date AND k.hour = r.target_hour
GROUP BY r.run_id, r.target_date, r.target_hour
"""
