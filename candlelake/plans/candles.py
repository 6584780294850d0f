"""Candle analytics jobs over the whole topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import epoch_ms_to_instant, local_date, local_hour
from candlelake.operators import candles as C
from candlelake.operators.decode import raw_fields, typed_messages
from candlelake.plans.reference_sql import TYPED_MESSAGES
from candlelake.plans.silver import silver_frame
from candlelake.sources import TableSet


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_messages(TableSet(tables_dir).topic(spark))


def _candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.one_minute(C.final_candles(_typed(spark, tables_dir)))


# Finished candles in DuckDB: rank a candle's messages so the earliest closed
# one comes first, else the most advanced one.
CANDLES_CTE = TYPED_MESSAGES + """,
_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, "interval", kline_start_time
      ORDER BY is_kline_closed DESC,
               CASE WHEN is_kline_closed THEN "timestamp" END ASC,
               CASE WHEN is_kline_closed THEN "partition" END ASC,
               CASE WHEN is_kline_closed THEN "offset" END ASC,
               number_of_trades DESC, event_time DESC, "timestamp" DESC,
               "partition" DESC, "offset" DESC) AS _rn,
    bool_or(is_kline_closed) OVER (PARTITION BY symbol, "interval", kline_start_time) AS is_final,
    count(*) OVER (PARTITION BY symbol, "interval", kline_start_time) AS snapshots
  FROM typed
  WHERE symbol <> 'unknown' AND epoch(kline_start_time) <> 0
),
candles AS (
  SELECT symbol, "interval", kline_start_time, open_price, high_price, low_price, close_price,
         base_asset_volume, quote_asset_volume, number_of_trades, is_final, snapshots,
         taker_buy_base_asset_volume
  FROM _ranked WHERE _rn = 1
),
c1 AS (SELECT * FROM candles WHERE "interval" = '1m')"""


def final_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One finished candle per symbol, interval and start."""
    return C.final_candles(_typed(spark, tables_dir))


FINAL_CANDLES_SQL = "WITH " + CANDLES_CTE + """
SELECT symbol, "interval", kline_start_time, open_price, high_price, low_price, close_price,
       base_asset_volume, quote_asset_volume, number_of_trades, is_final, snapshots
FROM candles
"""


def candle_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing one-minute candles inside each symbol's active span."""
    return C.candle_gaps(_candles_1m(spark, tables_dir))


CANDLE_GAP_REPORT_SQL = "WITH " + CANDLES_CTE + """,
_span AS (SELECT symbol, min(kline_start_time) AS lo, max(kline_start_time) AS hi FROM c1 GROUP BY symbol),
_all AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS missing_start FROM _span)
SELECT a.symbol, a.missing_start FROM _all a
WHERE NOT EXISTS (SELECT 1 FROM c1 WHERE c1.symbol = a.symbol AND c1.kline_start_time = a.missing_start)
"""


def hourly_ohlcv_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local-hour candles per symbol rolled up from final one-minute candles."""
    return C.hourly_rollup(_candles_1m(spark, tables_dir))


_HOURLY_CTE = CANDLES_CTE + """,
hourly AS (
  SELECT symbol, CAST(timezone('Asia/Ho_Chi_Minh', kline_start_time) AS DATE) AS date,
         CAST(hour(timezone('Asia/Ho_Chi_Minh', kline_start_time)) AS INTEGER) AS hour,
         arg_min_null(open_price, kline_start_time) AS open, max(high_price) AS high,
         min(low_price) AS low, arg_max_null(close_price, kline_start_time) AS close,
         sum(base_asset_volume) AS base_volume, sum(quote_asset_volume) AS quote_volume,
         CAST(sum(number_of_trades) AS BIGINT) AS trades, count(*) AS minutes
  FROM c1 GROUP BY ALL
)"""

HOURLY_OHLCV_ROLLUP_SQL = "WITH " + _HOURLY_CTE + "\nSELECT * FROM hourly\n"


def market_breadth_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many USDT pairs rose or fell in each local hour, and the busiest pair's share."""
    return C.market_breadth(hourly_ohlcv_rollup(spark, tables_dir))


MARKET_BREADTH_HOUR_SQL = "WITH " + _HOURLY_CTE + """,
_p AS (SELECT date, hour, symbol, open, close, NOT isnan(open) AND NOT isnan(close) AS priced,
              CASE WHEN quote_volume IS NULL OR isnan(quote_volume) THEN 0 ELSE quote_volume END AS volume
       FROM hourly WHERE ends_with(symbol, 'USDT')),
_t AS (SELECT date, hour, symbol, volume FROM _p
       QUALIFY row_number() OVER (PARTITION BY date, hour ORDER BY volume DESC, symbol COLLATE "binary") = 1),
_h AS (SELECT date, hour, count(*) AS symbols, count(*) FILTER (WHERE priced AND close > open) AS advancers,
              count(*) FILTER (WHERE priced AND close < open) AS decliners,
              count(*) FILTER (WHERE priced AND close = open) AS unchanged, sum(volume) AS quote_volume
       FROM _p GROUP BY date, hour)
SELECT _h.*, _t.symbol AS top_symbol,
       CASE WHEN quote_volume <> 0 THEN _t.volume / quote_volume END AS top_share
FROM _h JOIN _t USING (date, hour)
"""


def top_movers_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten symbols with the largest absolute price change in each local hour."""
    return C.top_movers(hourly_ohlcv_rollup(spark, tables_dir), n=10)


TOP_MOVERS_HOUR_SQL = "WITH " + _HOURLY_CTE + """,
_m AS (SELECT date, hour, symbol, (close - open) / open AS change FROM hourly
       WHERE open > 0 AND close IS NOT NULL),
_r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date, hour
                  ORDER BY abs(change) DESC, symbol COLLATE "binary" ASC) AS INTEGER) AS rank FROM _m)
SELECT date, hour, rank, symbol, change FROM _r WHERE rank <= 10
"""


def vwap_per_candle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average price of each finished one-minute candle."""
    return C.vwap(_candles_1m(spark, tables_dir))


VWAP_PER_CANDLE_SQL = "WITH " + CANDLES_CTE + """,
_v AS (SELECT symbol, kline_start_time, low_price, high_price,
              CASE WHEN base_asset_volume <> 0 THEN quote_asset_volume / base_asset_volume END AS vwap
       FROM c1)
SELECT symbol, kline_start_time, vwap,
       CASE WHEN vwap IS NOT NULL THEN vwap >= low_price AND vwap <= high_price END AS in_range
FROM _v
"""


def moving_average_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-minute simple moving average of the close for every one-minute candle."""
    return C.moving_average(_candles_1m(spark, tables_dir), minutes=20)


MOVING_AVERAGE_CLOSE_SQL = "WITH " + CANDLES_CTE + """
SELECT a.symbol, a.kline_start_time, avg(b.close_price) AS sma_20, count(b.close_price) AS points
FROM c1 a JOIN c1 b ON a.symbol = b.symbol
  AND b.kline_start_time > a.kline_start_time - INTERVAL 20 MINUTES
  AND b.kline_start_time <= a.kline_start_time
GROUP BY a.symbol, a.kline_start_time
"""


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-minute rolling volatility of one-minute log returns per symbol."""
    return C.rolling_volatility(_candles_1m(spark, tables_dir), minutes=60)


ROLLING_VOLATILITY_SQL = "WITH " + CANDLES_CTE + """,
_p AS (SELECT symbol, kline_start_time, close_price FROM c1 WHERE close_price > 0),
_r AS (SELECT symbol, kline_start_time,
         CASE WHEN epoch(kline_start_time) - epoch(lag(kline_start_time) OVER w) = 60
              THEN ln(close_price / lag(close_price) OVER w) END AS ret
       FROM _p WINDOW w AS (PARTITION BY symbol ORDER BY kline_start_time))
SELECT a.symbol, a.kline_start_time, stddev_samp(b.ret) AS vol_60, count(b.ret) AS returns
FROM _r a JOIN _r b ON a.symbol = b.symbol
  AND b.kline_start_time > a.kline_start_time - INTERVAL 60 MINUTES
  AND b.kline_start_time <= a.kline_start_time
GROUP BY a.symbol, a.kline_start_time
"""


def taker_buy_ratio_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of base volume bought by takers, per symbol and local hour."""
    snaps = C.one_minute(C.candle_snapshots(_typed(spark, tables_dir)))
    return C.taker_buy_ratio(snaps)


TAKER_BUY_RATIO_HOUR_SQL = "WITH " + CANDLES_CTE + """,
_h AS (
  SELECT symbol, CAST(timezone('Asia/Ho_Chi_Minh', kline_start_time) AS DATE) AS date,
         CAST(hour(timezone('Asia/Ho_Chi_Minh', kline_start_time)) AS INTEGER) AS hour,
         sum(taker_buy_base_asset_volume) AS buy_base, sum(base_asset_volume) AS base
  FROM c1 GROUP BY ALL)
SELECT *, CASE WHEN base <> 0 THEN buy_base / base END AS ratio FROM _h
"""


def latest_close_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's latest finished close and its change over the previous hour."""
    return C.latest_close(_candles_1m(spark, tables_dir))


LATEST_CLOSE_PER_SYMBOL_SQL = "WITH " + CANDLES_CTE + """,
_d AS (SELECT * FROM c1 WHERE is_final AND close_price IS NOT NULL),
_l AS (SELECT symbol, max(kline_start_time) AS last_start,
              arg_max(close_price, kline_start_time) AS last_close FROM _d GROUP BY symbol)
SELECT l.symbol, l.last_start, l.last_close, d.close_price AS hour_ago_close,
       CASE WHEN d.close_price <> 0 THEN (l.last_close - d.close_price) / d.close_price END AS change_1h
FROM _l l LEFT JOIN _d d ON d.symbol = l.symbol AND d.kline_start_time = l.last_start - INTERVAL 60 MINUTES
"""


def interval_rollup_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed five-minute candles against rollups of the feed's one-minute candles."""
    return C.interval_rollup_check(C.final_candles(_typed(spark, tables_dir)))


INTERVAL_ROLLUP_CHECK_SQL = "WITH " + CANDLES_CTE + """,
_f AS (SELECT * FROM candles WHERE "interval" = '5m' AND is_final)
SELECT f.symbol, f.kline_start_time, f.high_price AS feed_high, max(o.high_price) AS rolled_high,
       f.low_price AS feed_low, min(o.low_price) AS rolled_low,
       f.base_asset_volume AS feed_volume, sum(o.base_asset_volume) AS rolled_volume,
       count(o.kline_start_time) AS minutes
FROM _f f LEFT JOIN c1 o ON o.symbol = f.symbol AND o.kline_start_time >= f.kline_start_time
  AND o.kline_start_time < f.kline_start_time + INTERVAL 5 MINUTES
GROUP BY f.symbol, f.kline_start_time, f.high_price, f.low_price, f.base_asset_volume
"""


def approx_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and outer deciles of each symbol's one-minute closes."""
    return C.close_quantiles(_candles_1m(spark, tables_dir))


def symbol_message_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message counts and shares per symbol, to expose hot keys before keyed shuffles.

    The count is a partial aggregation; the ranking runs over one row per
    symbol, a set bounded by the number of listed pairs.
    """
    from pyspark.sql import Window
    counts = _typed(spark, tables_dir).groupBy("symbol").agg(F.count(F.lit(1)).alias("messages"))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("messages").desc(), F.col("symbol").asc())
    return counts.select(
        "symbol", "messages",
        (F.col("messages") / F.sum("messages").over(everything)).alias("share"),
        F.row_number().over(ranked).alias("rank"))


SYMBOL_MESSAGE_SKEW_SQL = "WITH " + TYPED_MESSAGES + """,
_c AS (SELECT symbol, count(*) AS messages FROM typed GROUP BY symbol)
SELECT symbol, messages, messages / sum(messages) OVER () AS share,
       CAST(row_number() OVER (ORDER BY messages DESC, symbol COLLATE "binary" ASC) AS INTEGER) AS rank
FROM _c
"""


def feed_lag_percentiles(spark: SparkSession, tables_dir: str, tz: str = LOCAL_TZ,
                         accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-lag percentiles (broker time minus event time) per local hour."""
    raw = raw_fields(TableSet(tables_dir).topic(spark)).where(F.col("event_time_ms").isNotNull())
    et = epoch_ms_to_instant(F.col("event_time_ms"))
    lags = raw.select(local_date(et, tz).alias("date"), local_hour(et, tz).alias("hour"),
                      (F.unix_millis("timestamp") - F.col("event_time_ms")).alias("lag_ms"))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    agg = lags.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select("date", "hour", "messages", F.col("_q")[0].alias("p50_ms"),
                      F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def approx_distinct_symbols_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols (HyperLogLog++) and exact rows per silver partition."""
    silver = silver_frame(TableSet(tables_dir).topic(spark))
    return silver.groupBy("date", "hour").agg(
        F.approx_count_distinct("symbol", rsd=0.01).alias("symbols"),
        F.count(F.lit(1)).alias("rows"))



def close_price_forecast(spark: SparkSession, tables_dir: str, lookback: int = 30,
                         horizon: int = 5) -> DataFrame:
    """Drift forecasts (last close plus fitted slope) of each symbol's next closes."""
    from candlelake.operators.forecast import linear_trend_forecast
    done = _candles_1m(spark, tables_dir).where(F.col("is_final"))
    return linear_trend_forecast(done, lookback, horizon)


def candle_coverage_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete each symbol's local hour of one-minute candles is (of 60 minutes)."""
    return C.hourly_coverage(_candles_1m(spark, tables_dir))


CANDLE_COVERAGE_HOUR_SQL = "WITH " + CANDLES_CTE + """
SELECT symbol, CAST(timezone('Asia/Ho_Chi_Minh', kline_start_time) AS DATE) AS date,
       CAST(hour(timezone('Asia/Ho_Chi_Minh', kline_start_time)) AS INTEGER) AS hour,
       count(*) AS candles, count(*) FILTER (WHERE is_final) AS final_candles,
       CAST(greatest(60 - count(*), 0) AS BIGINT) AS missing_minutes
FROM c1 GROUP BY ALL
"""


def forecast_backtest(spark: SparkSession, tables_dir: str, lookback: int = 30,
                      horizon: int = 5) -> DataFrame:
    """Held-out error of the close-price forecast against a last-close baseline, per symbol."""
    from candlelake.operators.forecast import backtest
    done = _candles_1m(spark, tables_dir).where(F.col("is_final"))
    return backtest(done, lookback, horizon)


FORECAST_BACKTEST_SQL = "WITH " + CANDLES_CTE + """,
_p AS (SELECT symbol, kline_start_time, close_price,
              row_number() OVER (PARTITION BY symbol ORDER BY kline_start_time DESC) AS rn
       FROM c1 WHERE is_final AND close_price IS NOT NULL AND NOT isnan(close_price)),
_train AS (SELECT * FROM _p WHERE rn > 5 AND rn <= 35),
_held AS (SELECT symbol, kline_start_time AS forecast_start, close_price AS actual FROM _p WHERE rn <= 5),
_fit AS (SELECT symbol, max(kline_start_time) AS last_start,
                arg_max(close_price, kline_start_time) AS last_close,
                regr_slope(close_price, epoch(kline_start_time) / 60.0) AS slope
         FROM _train GROUP BY symbol),
_fc AS (SELECT symbol, last_close, last_start + h * INTERVAL 1 MINUTE AS forecast_start,
               last_close + coalesce(slope, 0) * h AS forecast_close
        FROM _fit, range(1, 6) t(h))
SELECT symbol, count(*) AS points, avg(abs(forecast_close - actual)) AS model_mae,
       avg(abs(last_close - actual)) AS naive_mae
FROM _fc JOIN _held USING (symbol, forecast_start) GROUP BY symbol
"""
