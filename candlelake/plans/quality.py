"""Data-quality jobs over the whole topic and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import quality as Q
from candlelake.operators.decode import raw_fields, typed_from_raw, typed_messages
from candlelake.operators.lag import lag_of_last_day, lag_summaries, store_summaries
from candlelake.plans.reference_sql import SILVER_CTE, TYPED_MESSAGES
from candlelake.plans.silver import silver_frame
from candlelake.sources import TableSet, new_work_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_fields(TableSet(tables_dir).topic(spark))


def message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write topic messages that cannot become trustworthy silver rows to a rejects table.

    Returns the rejects table as read back; every other message passes on.
    """
    _, rejected = Q.split_quarantine(_raw(spark, tables_dir))
    path = new_work_path(spark, "message_rejects")
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "reason", "value_text")


_FINITE = (r"regexp_full_match({c}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')")
_BAD_NUMBER = " OR ".join(
    f"({c} IS NOT NULL AND NOT {_FINITE.format(c=c)})"
    for c in ["open_price", "close_price", "high_price", "low_price", "base_asset_volume",
              "quote_asset_volume", "taker_buy_base_asset_volume",
              "taker_buy_quote_asset_volume", "ignore_field"])

_QUARANTINE_CTE = TYPED_MESSAGES + f""",
_q AS (
  SELECT r."partition", r."offset", r.value_text,
    CASE WHEN o.j IS NULL THEN 'not_json'
         WHEN json_type(o.j, '$.k') IS NULL OR json_type(o.j, '$.k') = 'NULL' THEN 'no_kline'
         WHEN r.event_time_ms IS NULL OR r.event_time_ms < 946684800000
              OR r.event_time_ms >= 4102444800000 THEN 'bad_time'
         WHEN r.symbol IS NULL THEN 'no_symbol'
         WHEN {_BAD_NUMBER} THEN 'bad_number'
         WHEN length(r.symbol) > 20 THEN 'long_symbol' END AS reason
  FROM _raw r JOIN _obj o USING ("partition", "offset"))"""

MESSAGE_QUARANTINE_SQL = "WITH " + _QUARANTINE_CTE + """
SELECT "partition", "offset", reason, value_text FROM _q WHERE reason IS NOT NULL
"""


def symbol_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose envelope symbol and candle symbol disagree."""
    return Q.symbol_mismatches(_raw(spark, tables_dir))


SYMBOL_MISMATCH_REPORT_SQL = "WITH " + TYPED_MESSAGES + """
SELECT "partition", "offset", symbol, kline_symbol, lower(symbol) = lower(kline_symbol) AS case_only
FROM _raw WHERE symbol IS NOT NULL AND kline_symbol IS NOT NULL AND symbol <> kline_symbol
"""


def ohlc_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver snapshots whose prices break candle logic."""
    return Q.ohlc_violations(silver_frame(TableSet(tables_dir).topic(spark)))


def _any(cond: str) -> str:
    return " OR ".join(f"({p} IS NOT NULL AND {cond.format(p=p)})"
                       for p in ["open_price", "high_price", "low_price", "close_price"])


OHLC_CONSISTENCY_VIOLATIONS_SQL = "WITH " + SILVER_CTE + f"""
SELECT event_time, symbol, open_price, high_price, low_price, close_price FROM silver
WHERE coalesce(high_price < greatest(open_price, close_price, low_price), false)
   OR coalesce(low_price > least(open_price, close_price, high_price), false)
   OR {_any("({p} < 0 OR isnan({p}))")}
   OR (({_any("{p} = 0")}) AND ({_any("{p} > 0 AND NOT isnan({p})")}))
"""


def running_total_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle snapshots whose running totals go backwards in event order."""
    typed = typed_messages(TableSet(tables_dir).topic(spark), keep_value=True)
    return Q.running_total_violations(typed, value_col="value")


RUNNING_TOTAL_VIOLATIONS_SQL = ("WITH _uniq AS (SELECT * FROM kline_records QUALIFY row_number() OVER "
                                "(PARTITION BY value ORDER BY \"timestamp\", \"partition\", \"offset\") = 1), "
                                + TYPED_MESSAGES.replace("FROM kline_records", "FROM _uniq") + """,
_l AS (
  SELECT "partition", "offset", symbol, kline_start_time, number_of_trades, base_asset_volume,
         last_trade_id, first_trade_id,
         lag(number_of_trades) OVER w AS p_n, lag(base_asset_volume) OVER w AS p_v,
         lag(last_trade_id) OVER w AS p_l, lag(first_trade_id) OVER w AS p_f
  FROM typed WHERE symbol <> 'unknown'
  WINDOW w AS (PARTITION BY symbol, "interval", kline_start_time
               ORDER BY event_time, last_trade_id, "timestamp", "partition", "offset")),
_x AS (
  SELECT "partition", "offset", symbol, kline_start_time,
    CASE WHEN number_of_trades < p_n THEN 'number_of_trades'
         WHEN base_asset_volume < p_v THEN 'base_asset_volume'
         WHEN last_trade_id < p_l THEN 'last_trade_id'
         WHEN first_trade_id <> p_f THEN 'first_trade_id' END AS field
  FROM _l)
SELECT * FROM _x WHERE field IS NOT NULL
""")


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once, byte for byte, per local hour of first arrival."""
    return Q.duplicate_deliveries(TableSet(tables_dir).topic(spark))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH _g AS (SELECT value, count(*) AS n, min("timestamp") AS first FROM kline_records
            WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1)
SELECT CAST(timezone('Asia/Ho_Chi_Minh', first) AS DATE) AS date,
       CAST(hour(timezone('Asia/Ho_Chi_Minh', first)) AS INTEGER) AS hour,
       count(*) AS groups, CAST(sum(n - 1) AS BIGINT) AS extra_deliveries, max(n) AS max_copies
FROM _g GROUP BY ALL
"""


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages arriving more than a minute of event time behind the newest earlier event."""
    passed, _ = Q.split_quarantine(_raw(spark, tables_dir))
    return Q.late_messages(typed_from_raw(passed), delay_seconds=60)


LATE_MESSAGE_REPORT_SQL = "WITH " + _QUARANTINE_CTE + """,
_ok AS (SELECT t.* FROM typed t JOIN _q USING ("partition", "offset") WHERE _q.reason IS NULL),
_hw AS (SELECT "partition", "offset", symbol, event_time,
               max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
        FROM _ok)
SELECT "partition", "offset", symbol, event_time, high_water,
       CAST(epoch(high_water) - epoch(event_time) AS BIGINT) AS lag_seconds
FROM _hw WHERE event_time < high_water - INTERVAL 1 MINUTE
"""


def missing_trades_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades the feed never reported: gaps in each symbol's consecutive trade ids."""
    return Q.missing_trades(typed_messages(TableSet(tables_dir).topic(spark)))


MISSING_TRADES_REPORT_SQL = "WITH " + TYPED_MESSAGES + """,
_r AS (SELECT symbol, first_trade_id, max(last_trade_id) OVER (
                PARTITION BY symbol ORDER BY first_trade_id, last_trade_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
       FROM typed WHERE "interval" = '1m' AND symbol <> 'unknown'
         AND first_trade_id >= 0 AND last_trade_id >= first_trade_id)
SELECT symbol, reached + 1 AS from_trade_id, first_trade_id - 1 AS to_trade_id,
       first_trade_id - reached - 1 AS missing_trades
FROM _r WHERE first_trade_id > reached + 1
"""


def lost_closed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final snapshots that first-arrival deduplication at one-second grain throws away."""
    return Q.lost_closed(typed_messages(TableSet(tables_dir).topic(spark)))


LOST_CLOSED_SNAPSHOTS_SQL = "WITH " + TYPED_MESSAGES + """,
_first AS (SELECT event_time, symbol, is_kline_closed AS first_closed FROM typed
           QUALIFY row_number() OVER (PARTITION BY event_time, symbol
                                      ORDER BY "timestamp", "partition", "offset") = 1),
_c AS (SELECT event_time, symbol, count(*) AS closed_messages,
              arg_min(kline_start_time, ("timestamp", "partition", "offset")) AS kline_start_time
       FROM typed WHERE is_kline_closed GROUP BY event_time, symbol)
SELECT _c.event_time, _c.symbol, _c.kline_start_time, _c.closed_messages
FROM _c JOIN _first USING (event_time, symbol) WHERE NOT _first.first_closed
"""


def feed_lag_last_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery-lag percentiles over the 24 hours up to each hour, from stored hourly summaries."""
    passed, _ = Q.split_quarantine(_raw(spark, tables_dir))
    path = new_work_path(spark, "lag_summaries")
    store_summaries(lag_summaries(passed), path)
    return lag_of_last_day(spark.read.parquet(path))


# Exact percentiles; the job's may be a little off in rank.
FEED_LAG_LAST_DAY_EXACT = "WITH " + _QUARANTINE_CTE + """,
_l AS (SELECT date_trunc('hour', timezone('Asia/Ho_Chi_Minh', r."timestamp")) AS began,
              epoch_us(r."timestamp") // 1000 - r.event_time_ms AS lag
       FROM _raw r JOIN _q q USING ("partition", "offset") WHERE q.reason IS NULL)
SELECT CAST(h.began AS DATE) AS date, CAST(hour(h.began) AS INTEGER) AS hour, list(l.lag ORDER BY l.lag) AS lags
FROM (SELECT DISTINCT began FROM _l) h JOIN _l l ON l.began <= h.began AND l.began > h.began - INTERVAL 24 HOURS
GROUP BY h.began
"""
