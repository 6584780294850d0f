"""Choosing the symbol universe from ticker snapshots.

The feed client subscribes to the 1-minute klines of the 100 dearest pairs
that contain ``USDT``.  Here that choice is a ranked DataFrame per snapshot:
filter by substring, parse the price, drop exact repeats, rank by unit price
with list position breaking ties.  A snapshot holds one row per listed pair,
so per-snapshot windows are bounded by the exchange's pair count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.operators.asof import in_force, latest_before

_FINITE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_price(text: F.Column) -> F.Column:
    """A ticker price as a double; null unless the text is a finite decimal number."""
    return F.when(text.rlike(_FINITE), text.try_cast("double"))


def read_tickers(tickers: DataFrame) -> DataFrame:
    """Every ticker row with the raw price text and its parsed value."""
    return tickers.select("symbol", F.col("price").alias("price_text"),
                          parse_price(F.col("price")).alias("price"),
                          "position", "snapshot_time")


def filter_quote_asset(tickers: DataFrame, asset: str = "USDT") -> DataFrame:
    """Rows whose symbol contains ``asset`` anywhere, case-sensitively."""
    return tickers.where(F.col("symbol").contains(asset))


def price_rejects(tickers: DataFrame) -> DataFrame:
    """Rows whose price is missing or unreadable, with the reason."""
    price = F.col("price")
    reason = (F.when(price.isNull(), F.lit("missing"))
              .when(F.trim(price, F.lit(" \t\n\r\f\u000b")) == "", F.lit("empty"))
              .when(parse_price(price).isNull(), F.lit("unparseable")))
    return (tickers.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("symbol", "price", "position", "snapshot_time", "reason"))


def top_symbols(tickers: DataFrame, n: int = 100, per: str | None = None,
                asset: str = "USDT") -> DataFrame:
    """The ``n`` dearest ``asset`` pairs by unit price, ties kept in list order.

    ``per=None`` ranks the input as one price list; ``per`` names a column
    (such as ``snapshot_time``) whose values are ranked separately.
    """
    if per is None:
        one = tickers.withColumn("snapshot_time", F.lit(None).cast("timestamp"))
        return ranked_per_snapshot(one, n, asset).drop("snapshot_time")
    renamed = tickers.withColumnRenamed(per, "snapshot_time") if per != "snapshot_time" else tickers
    ranked = ranked_per_snapshot(renamed, n, asset)
    return ranked.withColumnRenamed("snapshot_time", per) if per != "snapshot_time" else ranked


def ranked_per_snapshot(tickers: DataFrame, n: int = 100, asset: str = "USDT") -> DataFrame:
    """The ``n`` dearest ``asset`` pairs of every snapshot, ranked from 1.

    Ties keep list order.  Exact repeats count once: a symbol appears once
    per snapshot apart from copies, so one row per (snapshot, symbol) is kept.
    Partitioning by snapshot once serves both the repeat removal and the
    ranking window.
    """
    priced = (filter_quote_asset(tickers, asset)
              .select("snapshot_time", "symbol", "position",
                      parse_price(F.col("price")).alias("price"))
              .where(F.col("price").isNotNull()))
    unique = priced.repartition("snapshot_time").dropDuplicates(["snapshot_time", "symbol"])
    w = Window.partitionBy("snapshot_time").orderBy(F.col("price").desc(), F.col("position").asc())
    ranked = unique.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("snapshot_time", "rank", "symbol", "price")


def label_streams(ranked: DataFrame, interval: str = "1m", size: int = 50) -> DataFrame:
    """Lower-cased symbol, its kline stream name and its subscription batch."""
    lower = F.lower("symbol")
    return ranked.select(
        *[c for c in ("snapshot_time",) if c in ranked.columns], "rank",
        lower.alias("symbol"),
        F.concat(lower, F.lit(f"@kline_{interval}")).alias("stream"),
        (F.floor((F.col("rank") - 1) / size) + 1).cast("long").alias("batch_id"),
        *[c for c in ("price",) if c in ranked.columns])


def latest_snapshot(tickers: DataFrame) -> DataFrame:
    """Rows of the most recent snapshot (a one-row broadcast of the latest time)."""
    latest = tickers.agg(F.max("snapshot_time").alias("_latest"))
    return tickers.join(F.broadcast(latest), F.col("snapshot_time") == F.col("_latest")).drop("_latest")


def select_universe(tickers: DataFrame, n: int = 100, asset: str = "USDT",
                    interval: str = "1m", size: int = 50) -> DataFrame:
    """The current universe: latest snapshot, ranked, with stream names and batches."""
    ranked = ranked_per_snapshot(latest_snapshot(tickers), n, asset)
    labelled = label_streams(ranked, interval, size)
    return labelled.select("symbol", "price", "rank", "stream", "batch_id")


def universe_changes(tickers: DataFrame, n: int = 100, asset: str = "USDT") -> DataFrame:
    """Symbols entering or leaving the universe between consecutive snapshots.

    Consecutive means the previous snapshot time present in the table; the
    list of snapshot times is one row per snapshot, so ordering it is cheap.
    """
    times = tickers.select("snapshot_time").distinct()
    order = Window.orderBy("snapshot_time")
    pairs = times.select("snapshot_time", F.lag("snapshot_time").over(order).alias("prev_time")) \
        .where(F.col("prev_time").isNotNull())
    ranked = ranked_per_snapshot(tickers, n, asset).select("snapshot_time", "symbol", "rank")
    now = ranked.join(pairs, "snapshot_time")
    before = ranked.select(F.col("snapshot_time").alias("prev_time"), "symbol").join(pairs, "prev_time")
    entered = now.join(before.select("snapshot_time", "symbol"), ["snapshot_time", "symbol"], "left_anti") \
        .select("snapshot_time", "symbol", F.lit("entered").alias("change"),
                F.col("rank").alias("new_rank"))
    left = before.join(now.select("snapshot_time", "symbol"), ["snapshot_time", "symbol"], "left_anti") \
        .select("snapshot_time", "symbol", F.lit("left").alias("change"),
                F.lit(None).cast("int").alias("new_rank"))
    return entered.unionByName(left)


def price_history(tickers: DataFrame) -> DataFrame:
    """One clean price series per symbol with the change since its previous snapshot."""
    clean = (read_tickers(tickers).where(F.col("price").isNotNull())
             .select("symbol", "snapshot_time", "price")
             .dropDuplicates(["symbol", "snapshot_time"]))
    w = Window.partitionBy("symbol").orderBy("snapshot_time")
    prev = F.lag("price").over(w)
    out = clean.select("symbol", "snapshot_time", "price", prev.alias("prev_price"))
    return out.withColumn("pct_change", F.when(
        F.col("prev_price") != 0, (F.col("price") - F.col("prev_price")) / F.col("prev_price")))


def restrict_to_universe(typed: DataFrame, universe: DataFrame, interval: str = "1m") -> DataFrame:
    """Messages of the universe's symbols (compared lower-cased) at the given interval.

    The universe is at most ``n`` rows (it is a ranked top-n), so it is
    broadcast and the topic is never shuffled for this filter.
    """
    keys = F.broadcast(universe.select(F.col("symbol").alias("_u")))
    return (typed.where(F.col("interval") == interval)
            .join(keys, F.lower(F.col("symbol")) == F.col("_u"), "left_semi"))


def universe_without_feed(typed: DataFrame, universe: DataFrame, interval: str = "1m") -> DataFrame:
    """Universe symbols with no message at the given interval."""
    seen = restrict_to_universe(typed, universe, interval).select(
        F.lower("symbol").alias("symbol")).distinct()
    return universe.join(seen, "symbol", "left_anti").select("symbol", "rank")


def in_valid_universe(messages: DataFrame, tickers: DataFrame, at: str = "timestamp", n: int = 100,
                      asset: str = "USDT") -> DataFrame:
    """Messages whose symbol belonged to the universe in force at their time, with snapshot and rank.

    In force is the latest snapshot at or before ``at``, also one without any
    qualifying pair.  Symbols are compared lower-cased; of several that match,
    the best rank counts.
    """
    ranked = ranked_per_snapshot(tickers, n, asset).groupBy("snapshot_time", F.lower("symbol").alias("_name")).agg(
        F.min("rank").alias("rank"))
    placed = in_force(messages.withColumn("_name", F.lower("symbol")), tickers, at, "snapshot_time")
    return placed.join(ranked, ["snapshot_time", "_name"]).drop("_name")


def price_gaps(prices: DataFrame, closes: DataFrame) -> DataFrame:
    """Ticker prices beside the newest of ``feed_closes`` known at their time, however old.

    Null where the feed had no finished close of the symbol yet.
    """
    events = prices.select("symbol", "snapshot_time", "price", F.lower("symbol").alias("name"))
    close = F.col("latest.close_price")
    age = F.floor((F.unix_micros("snapshot_time") - F.unix_micros("latest.known_from")) / 1_000_000)
    return latest_before(events, closes, "name", "snapshot_time", "known_from").select(
        "symbol", "snapshot_time", "price", "latest.kline_start_time", "latest.close_price",
        age.cast("long").alias("age_seconds"), ((F.col("price") - close) / close).alias("gap"))
