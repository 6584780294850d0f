"""Finished candles and the analytics built on them.

A topic message is a snapshot of a candle still being built.  A finished
candle is read from one snapshot per (symbol, interval, start): the
earliest-arriving final snapshot, or, when the candle never closed, the most
advanced one.  The choice is a grouped ``min_by`` / ``max_by`` with partial
aggregation, so a hot symbol's many snapshots collapse on the map side before
the shuffle, and the shuffle key includes the candle start, so no single
symbol lands in one task.

After that aggregation a symbol holds at most one row per minute of its
active span, so per-symbol windows (gaps, moving averages, volatility) are
bounded by time, not by the feed's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import local_date, local_hour

CANDLE_KEY = ["symbol", "interval", "kline_start_time"]
SNAPSHOT_FIELDS = ["open_price", "high_price", "low_price", "close_price", "base_asset_volume",
                   "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
                   "taker_buy_quote_asset_volume"]
FINAL_CANDLE_COLUMNS = CANDLE_KEY + ["open_price", "high_price", "low_price", "close_price",
                                     "base_asset_volume", "quote_asset_volume",
                                     "number_of_trades", "is_final", "snapshots"]


def candle_snapshots(typed: DataFrame) -> DataFrame:
    """One row per candle with the fields of its chosen snapshot.

    Messages of symbol 'unknown' or with a start at the epoch carry no
    usable candle and are left out.
    """
    usable = typed.where(
        (F.col("symbol") != "unknown")
        & F.coalesce(F.unix_seconds("kline_start_time") != 0, F.lit(True)))
    closed = F.col("is_kline_closed")
    snap = F.struct(*SNAPSHOT_FIELDS)
    arrival = F.struct("timestamp", "partition", "offset")
    progress = F.struct("number_of_trades", "event_time", "timestamp", "partition", "offset")
    grouped = usable.groupBy(*CANDLE_KEY).agg(
        F.min_by(F.when(closed, snap), F.when(closed, arrival)).alias("_closed"),
        F.max_by(snap, progress).alias("_latest"),
        F.bool_or(closed).alias("is_final"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    chosen = F.coalesce(F.col("_closed"), F.col("_latest"))
    return grouped.select(*CANDLE_KEY, *[chosen[f].alias(f) for f in SNAPSHOT_FIELDS],
                          "is_final", "snapshots")


def final_candles(typed: DataFrame) -> DataFrame:
    """Finished candles in the published column order."""
    return candle_snapshots(typed).select(*FINAL_CANDLE_COLUMNS)


def one_minute(candles: DataFrame) -> DataFrame:
    return candles.where(F.col("interval") == "1m")


def _by_symbol_time() -> Window:
    return Window.partitionBy("symbol").orderBy(F.unix_seconds("kline_start_time"))


def feed_closes(candles: DataFrame) -> DataFrame:
    """Finished one-minute closes that can be compared with a price, one per name and start.

    ``name`` is the lower-cased symbol; of symbols that differ only by case the
    smallest gives the close.  ``known_from`` is when the minute was over.
    """
    good = one_minute(candles).where(
        F.col("is_final") & (F.col("close_price") > 0) & (F.col("close_price") < float("inf")))
    start = F.col("kline_start_time")
    return good.groupBy(F.lower("symbol").alias("name"), start).agg(
        F.min_by("close_price", "symbol").alias("close_price")).select(
        "name", start, "close_price", (start + F.expr("INTERVAL 1 MINUTE")).alias("known_from"))


def candle_gaps(candles_1m: DataFrame) -> DataFrame:
    """Missing one-minute starts between each symbol's earliest and latest candle.

    Each candle looks at the next one; a distance above one minute yields the
    minutes in between, so no calendar of all minutes is ever built.  A long gap
    is cut into days first: a far-off start makes many rows, but no long array.
    """
    w = _by_symbol_time()
    # Finished candles are unique per (symbol, interval, start), so the starts
    # of one interval need no further de-duplication.
    starts = candles_1m.select("symbol", "kline_start_time")
    nxt = starts.select("symbol", (F.unix_seconds("kline_start_time") + 60).alias("first"),
                        (F.unix_seconds(F.lead("kline_start_time").over(w)) - 60).alias("last"))
    minute, day = F.lit(60).cast("long"), F.lit(86_400).cast("long")
    days = nxt.where(F.col("first") <= F.col("last")).select(
        "symbol", "last", F.explode(F.sequence("first", "last", day)).alias("day"))
    return days.select("symbol", F.explode(F.sequence(
        "day", F.least("last", F.col("day") + day - minute), minute)).alias("minute")).select(
        "symbol", F.timestamp_seconds("minute").alias("missing_start"))


def hourly_rollup(candles_1m: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Local-hour candles per symbol from one-minute candles."""
    start = F.col("kline_start_time")
    return candles_1m.groupBy(
        "symbol", local_date(start, tz).alias("date"), local_hour(start, tz).alias("hour"),
    ).agg(
        F.min_by("open_price", start).alias("open"),
        F.max("high_price").alias("high"),
        F.min("low_price").alias("low"),
        F.max_by("close_price", start).alias("close"),
        F.sum("base_asset_volume").alias("base_volume"),
        F.sum("quote_asset_volume").alias("quote_volume"),
        F.sum("number_of_trades").alias("trades"),
        F.count(F.lit(1)).alias("minutes"),
    )


def market_breadth(hourly: DataFrame, quote_asset: str = "USDT") -> DataFrame:
    """Per local hour: how many pairs rose or fell, what was traded, and the busiest pair's share.

    Only pairs quoted in one asset are counted, so that their volumes add up.
    """
    # Compared, not subtracted: two infinite prices are equal.
    change = F.when(~F.isnan("close") & ~F.isnan("open"), F.when(F.col("close") > F.col("open"), 1).when(
        F.col("close") < F.col("open"), -1).when(F.col("close") == F.col("open"), 0))
    pairs = hourly.where(F.col("symbol").endswith(quote_asset)).select(
        "date", "hour", "symbol", change.alias("change"),
        F.coalesce(F.nanvl("quote_volume", F.lit(0.0)), F.lit(0.0)).alias("volume"))
    busiest = F.min_by(F.struct("symbol", "volume"), F.struct(0 - F.col("volume"), "symbol"))
    return pairs.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(F.col("change") > 0).alias("advancers"),
        F.count_if(F.col("change") < 0).alias("decliners"), F.count_if(F.col("change") == 0).alias("unchanged"),
        F.sum("volume").alias("quote_volume"), busiest.alias("top")).select(
        "date", "hour", "symbols", "advancers", "decliners", "unchanged", "quote_volume",
        F.col("top.symbol").alias("top_symbol"),
        F.when(F.col("quote_volume") != 0, F.col("top.volume") / F.col("quote_volume")).alias("top_share"))


def top_movers(hourly: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the largest absolute relative change per local hour."""
    moves = hourly.where((F.col("open") > 0) & F.col("close").isNotNull()).select(
        "date", "hour", "symbol", ((F.col("close") - F.col("open")) / F.col("open")).alias("change"))
    w = Window.partitionBy("date", "hour").orderBy(F.abs("change").desc(), F.col("symbol").asc())
    ranked = moves.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("date", "hour", "rank", "symbol", "change")


def vwap(candles_1m: DataFrame) -> DataFrame:
    """Volume-weighted average price of each candle and whether it lies in its range."""
    base = F.col("base_asset_volume")
    price = F.when(base != 0, F.col("quote_asset_volume") / base)
    out = candles_1m.select("symbol", "kline_start_time", price.alias("vwap"),
                            "low_price", "high_price")
    return out.select("symbol", "kline_start_time", "vwap",
                      F.when(F.col("vwap").isNotNull(),
                             (F.col("vwap") >= F.col("low_price"))
                             & (F.col("vwap") <= F.col("high_price"))).alias("in_range"))


def moving_average(candles_1m: DataFrame, minutes: int = 20) -> DataFrame:
    """Mean close over the candles starting in the ``minutes`` ending at each candle."""
    w = _by_symbol_time().rangeBetween(-(minutes * 60 - 1), 0)
    return candles_1m.select(
        "symbol", "kline_start_time",
        F.avg("close_price").over(w).alias(f"sma_{minutes}"),
        F.count("close_price").over(w).alias("points"))


def minute_returns(candles_1m: DataFrame) -> DataFrame:
    """Each priced candle's log return since the candle of the minute before; null where that is missing."""
    priced = candles_1m.where(F.col("close_price") > 0).select(
        "symbol", "kline_start_time", "close_price")
    w = _by_symbol_time()
    prev_start = F.lag("kline_start_time").over(w)
    prev_close = F.lag("close_price").over(w)
    return priced.select(
        "symbol", "kline_start_time",
        F.when(F.unix_seconds("kline_start_time") - F.unix_seconds(prev_start) == 60,
               F.log(F.col("close_price") / prev_close)).alias("return"))


def rolling_volatility(candles_1m: DataFrame, minutes: int = 60) -> DataFrame:
    """Sample standard deviation of one-minute log returns over a trailing window."""
    wr = _by_symbol_time().rangeBetween(-(minutes * 60 - 1), 0)
    return minute_returns(candles_1m).select(
        "symbol", "kline_start_time",
        F.stddev_samp("return").over(wr).alias(f"vol_{minutes}"),
        F.count("return").over(wr).alias("returns"))


# Returns closer together than this differ by rounding alone; a price's unit must not decide.
SAME_RETURN = 1e-13


def return_correlation(candles: DataFrame, least_minutes: int = 10) -> DataFrame:
    """Pearson correlation of the one-minute returns of every two symbols that share enough minutes.

    A minute meets itself once per pair of symbols, so this is for a chosen set
    of symbols, such as a universe.  Pairs are summed up where they meet, as means
    and co-moments that merge without losing digits; only one row per pair and
    task is shuffled.  Null where either symbol's returns are all equal.
    """
    finite = one_minute(candles).where(F.col("close_price") < float("inf"))  # NaN is above it
    returns = minute_returns(finite).where(F.col("return").isNotNull())
    a, b = returns.alias("a"), returns.alias("b")
    x, y = F.col("a.return"), F.col("b.return")
    pairs = a.join(b, "kline_start_time").where(F.col("a.symbol") < F.col("b.symbol")).groupBy(
        F.col("a.symbol").alias("symbol_a"), F.col("b.symbol").alias("symbol_b")).agg(
        F.count(F.lit(1)).alias("minutes"), F.covar_pop(x, y).alias("together"),
        F.stddev_pop(x).alias("alone_a"), F.stddev_pop(y).alias("alone_b"),
        F.least(F.max(x) - F.min(x), F.max(y) - F.min(y)).alias("spread"))
    correlation = F.when(F.col("spread") > SAME_RETURN,
                         F.col("together") / (F.col("alone_a") * F.col("alone_b")))
    return pairs.where(F.col("minutes") >= least_minutes).select(
        "symbol_a", "symbol_b", "minutes", correlation.alias("correlation"))


def taker_buy_ratio(snapshots_1m: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Share of base volume bought by takers per symbol and local hour."""
    start = F.col("kline_start_time")
    agg = snapshots_1m.groupBy(
        "symbol", local_date(start, tz).alias("date"), local_hour(start, tz).alias("hour"),
    ).agg(F.sum("taker_buy_base_asset_volume").alias("buy_base"),
          F.sum("base_asset_volume").alias("base"))
    return agg.withColumn("ratio", F.when(F.col("base") != 0, F.col("buy_base") / F.col("base")))


def latest_close(candles_1m: DataFrame) -> DataFrame:
    """Each symbol's latest finished close and its change over the previous hour."""
    done = candles_1m.where(F.col("is_final") & F.col("close_price").isNotNull())
    last = done.groupBy("symbol").agg(
        F.max("kline_start_time").alias("last_start"),
        F.max_by("close_price", "kline_start_time").alias("last_close"))
    ago = done.select(F.col("symbol").alias("_s"), F.col("kline_start_time").alias("_t"),
                      F.col("close_price").alias("hour_ago_close"))
    joined = last.join(ago, (last.symbol == ago._s)
                       & (ago._t == last.last_start - F.expr("INTERVAL 60 MINUTES")), "left")
    change = F.when(F.col("hour_ago_close") != 0,
                    (F.col("last_close") - F.col("hour_ago_close")) / F.col("hour_ago_close"))
    return joined.select("symbol", "last_start", "last_close", "hour_ago_close",
                         change.alias("change_1h"))


def interval_rollup_check(candles: DataFrame) -> DataFrame:
    """Compare final five-minute candles with rollups of the one-minute candles inside them.

    A one-minute candle starting in [t, t + 5 min) falls in 5-minute bucket
    floor(t / 300) or the next one, so the join is an equi-join on
    (symbol, bucket) followed by the exact range test.
    """
    five = candles.where((F.col("interval") == "5m") & F.col("is_final")).select(
        "symbol", "kline_start_time",
        F.col("high_price").alias("feed_high"), F.col("low_price").alias("feed_low"),
        F.col("base_asset_volume").alias("feed_volume"))
    five_b = five.withColumn("_bucket", F.explode(F.array(
        F.floor(F.unix_seconds("kline_start_time") / 300),
        F.floor(F.unix_seconds("kline_start_time") / 300) + 1)))
    one = candles.where(F.col("interval") == "1m").select(
        F.col("symbol").alias("_s"), F.col("kline_start_time").alias("_t"),
        "high_price", "low_price", "base_asset_volume",
        F.floor(F.unix_seconds("kline_start_time") / 300).alias("_b1"))
    joined = five_b.join(
        one,
        (five_b.symbol == one._s) & (five_b._bucket == one._b1)
        & (one._t >= five_b.kline_start_time)
        & (one._t < five_b.kline_start_time + F.expr("INTERVAL 5 MINUTES")),
        "left")
    return joined.groupBy("symbol", "kline_start_time", "feed_high", "feed_low", "feed_volume").agg(
        F.max("high_price").alias("rolled_high"),
        F.min("low_price").alias("rolled_low"),
        F.sum("base_asset_volume").alias("rolled_volume"),
        F.count("_t").alias("minutes"),
    ).select("symbol", "kline_start_time", "feed_high", "rolled_high", "feed_low", "rolled_low",
             "feed_volume", "rolled_volume", "minutes")


def close_quantiles(candles_1m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10, p50 and p90 of each symbol's one-minute closes."""
    priced = candles_1m.where(F.col("close_price").isNotNull())
    q = F.percentile_approx("close_price", [0.1, 0.5, 0.9], accuracy)
    agg = priced.groupBy("symbol").agg(F.count(F.lit(1)).alias("candles"), q.alias("_q"))
    return agg.select("symbol", "candles", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def hourly_coverage(candles_1m: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per symbol and local hour: one-minute candles present, final, and missing of 60."""
    start = F.col("kline_start_time")
    agg = candles_1m.groupBy(
        "symbol", local_date(start, tz).alias("date"), local_hour(start, tz).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("candles"), F.count_if("is_final").alias("final_candles"))
    return agg.withColumn("missing_minutes", F.greatest(F.lit(60) - F.col("candles"), F.lit(0)).cast("long"))
