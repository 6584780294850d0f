"""Near-term close price forecasts per symbol from its recent one-minute candles.

Each symbol's last ``lookback`` finished candles give a least-squares slope
of close price against time (``regr_slope``, a plain grouped aggregate).  The
forecast starts from the last close and moves by that slope per minute for
``horizon`` minutes - a random walk with drift, which on minute prices
tracks the data far better than extending the fitted line itself.
The latest candles are taken with a per-symbol ``row_number`` limit that
Spark applies before and after the shuffle, so no symbol sends more than
``lookback`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def linear_trend_forecast(candles_1m: DataFrame, lookback: int = 30, horizon: int = 5) -> DataFrame:
    """Forecast close prices 1..``horizon`` minutes after each symbol's last candle.

    Columns: symbol, last_start, last_close, horizon_minutes, forecast_start,
    forecast_close, fit_points, slope_per_minute.  With a single candle the
    slope is zero and the forecast is the last close.
    """
    priced = candles_1m.where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
    w = Window.partitionBy("symbol").orderBy(F.col("kline_start_time").desc())
    recent = priced.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= lookback)
    minute = F.unix_seconds("kline_start_time") / F.lit(60.0)
    fit = recent.groupBy("symbol").agg(
        F.max("kline_start_time").alias("last_start"),
        F.max_by("close_price", "kline_start_time").alias("last_close"),
        F.count(F.lit(1)).alias("fit_points"),
        F.regr_slope(F.col("close_price"), minute).alias("_slope"))
    slope = F.coalesce(F.col("_slope"), F.lit(0.0))
    steps = fit.withColumn("horizon_minutes", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    value = F.col("last_close") + slope * F.col("horizon_minutes")
    return steps.select(
        "symbol", "last_start", "last_close", "horizon_minutes",
        (F.col("last_start") + F.make_dt_interval(mins=F.col("horizon_minutes"))).alias("forecast_start"),
        value.alias("forecast_close"), "fit_points", slope.alias("slope_per_minute"))


def backtest(candles_1m: DataFrame, lookback: int = 30, horizon: int = 5) -> DataFrame:
    """Held-out accuracy of ``linear_trend_forecast`` per symbol.

    Each symbol's last ``horizon`` candles are held out; the forecast is fit
    on the ``lookback`` candles before them and scored on the held-out
    minutes it predicts.  The baseline predicts the last training close.
    Columns: symbol, points, model_mae, naive_mae.
    """
    priced = candles_1m.where(F.col("close_price").isNotNull() & ~F.isnan("close_price"))
    w = Window.partitionBy("symbol").orderBy(F.col("kline_start_time").desc())
    ranked = priced.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= horizon + lookback)
    held = ranked.where(F.col("_rn") <= horizon).select(
        "symbol", F.col("kline_start_time").alias("forecast_start"), F.col("close_price").alias("actual"))
    train = ranked.where(F.col("_rn") > horizon).drop("_rn")
    forecasts = linear_trend_forecast(train, lookback, horizon)
    scored = forecasts.join(held, ["symbol", "forecast_start"])
    return scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(F.col("forecast_close") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("last_close") - F.col("actual"))).alias("naive_mae"))
