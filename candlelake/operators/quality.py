"""Data-quality checks on the topic and on silver.

Each check is a filter or a keyed aggregation over the whole topic.  Checks
that need an order (running totals, late arrivals) partition by a bounded
key - a candle, or a slice of arrival time - never by a whole symbol or the
whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake import LOCAL_TZ
from candlelake.functions import local_date, local_hour, one_object
from candlelake.functions.numbers import is_finite_decimal
from candlelake.schemas import DECIMAL_COLUMNS, SYMBOL_MAX_CHARS

# Event times outside years 2000-2099 (epoch ms) are not trusted.
MIN_EVENT_MS = 946684800000
MAX_EVENT_MS = 4102444800000


# Enough of a message to tell whether it holds a candle object.
_ENVELOPE = T.StructType([T.StructField("s", T.StringType()),
                          T.StructField("k", T.MapType(T.StringType(), T.StringType()))])


def quarantine_reason(raw: DataFrame) -> F.Column:
    """First reason a decoded message cannot become a trustworthy silver row, or null."""
    e = F.col("event_time_ms")
    bad_number = F.lit(False)
    for c in DECIMAL_COLUMNS:
        bad_number = bad_number | (F.col(c).isNotNull() & ~is_finite_decimal(F.col(c)))
    return (F.when(F.col("_envelope").isNull(), F.lit("not_json"))
            .when(F.col("_envelope.k").isNull(), F.lit("no_kline"))
            .when(e.isNull() | (e < MIN_EVENT_MS) | (e >= MAX_EVENT_MS), F.lit("bad_time"))
            .when(F.col("symbol").isNull(), F.lit("no_symbol"))
            .when(bad_number, F.lit("bad_number"))
            .when(F.char_length("symbol") > SYMBOL_MAX_CHARS, F.lit("long_symbol")))


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Decoded messages with a ``reason`` column (null for messages that pass)."""
    # Behind an explode, so that filters on the reason do not parse the text again.
    envelope = one_object(F.col("value_text"), _ENVELOPE)
    flagged = raw.select("*", F.explode(F.array(envelope)).alias("_envelope"))
    return flagged.withColumn("reason", quarantine_reason(flagged)).drop("_envelope")


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, rejected) decoded messages; together they are every message."""
    flagged = with_quarantine_reason(raw)
    passed = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", "value_text")
    return passed, rejected


def symbol_mismatches(raw: DataFrame) -> DataFrame:
    """Messages whose envelope and candle symbols are both present and differ."""
    s, ks = F.col("symbol"), F.col("kline_symbol")
    return raw.where(s.isNotNull() & ks.isNotNull() & (s != ks)).select(
        "partition", "offset", "symbol", "kline_symbol",
        (F.lower(s) == F.lower(ks)).alias("case_only"))


_PRICES = ["open_price", "high_price", "low_price", "close_price"]


def ohlc_violations(silver: DataFrame) -> DataFrame:
    """Snapshots whose non-null prices break candle logic."""
    o, h, l, c = (F.col(p) for p in _PRICES)
    present = [F.col(p).isNotNull() for p in _PRICES]
    negative_or_nan = F.lit(False)
    zero, positive = F.lit(False), F.lit(False)
    for p, ok in zip(_PRICES, present):
        col = F.col(p)
        negative_or_nan = negative_or_nan | (ok & ((col < 0) | F.isnan(col)))
        zero = zero | (ok & (col == 0))
        positive = positive | (ok & (col > 0) & ~F.isnan(col))
    high_low = F.coalesce(h < F.greatest(o, c, l), F.lit(False))
    low_high = F.coalesce(l > F.least(o, c, h), F.lit(False))
    broken = high_low | low_high | negative_or_nan | (zero & positive)
    return silver.where(broken).select("event_time", "symbol", *_PRICES[:1], "high_price",
                                       "low_price", "close_price")


_RT_ORDER = ["event_time", "last_trade_id", "timestamp", "partition", "offset"]


def running_total_violations(typed: DataFrame, value_col: str | None = None) -> DataFrame:
    """Snapshots whose running totals go backwards within their candle, with the first field.

    With ``value_col`` naming the raw message, byte-identical copies count
    once (the earliest-arriving one).  Copies decode to the same candle, so
    the rows are shuffled once by candle and both the copy removal and the
    ordered comparison run as windows on that partitioning.
    """
    msgs = typed.where(F.col("symbol") != "unknown")
    candle = ["symbol", "interval", "kline_start_time"]
    if value_col is not None:
        msgs = msgs.repartition(*candle)
        first_copy = Window.partitionBy(*candle, value_col).orderBy("timestamp", "partition", "offset")
        msgs = msgs.withColumn("_copy", F.row_number().over(first_copy)).where(F.col("_copy") == 1)
    w = Window.partitionBy(*candle).orderBy(*_RT_ORDER)
    prev = {c: F.lag(c).over(w) for c in
            ("number_of_trades", "base_asset_volume", "last_trade_id", "first_trade_id")}
    linked = msgs.select("partition", "offset", "symbol", "kline_start_time",
                         "number_of_trades", "base_asset_volume", "last_trade_id", "first_trade_id",
                         *[v.alias(f"_p_{k}") for k, v in prev.items()])
    field = (F.when(F.col("number_of_trades") < F.col("_p_number_of_trades"), F.lit("number_of_trades"))
             .when(F.col("base_asset_volume") < F.col("_p_base_asset_volume"), F.lit("base_asset_volume"))
             .when(F.col("last_trade_id") < F.col("_p_last_trade_id"), F.lit("last_trade_id"))
             .when(F.col("first_trade_id") != F.col("_p_first_trade_id"), F.lit("first_trade_id")))
    return (linked.withColumn("field", field).where(F.col("field").isNotNull())
            .select("partition", "offset", "symbol", "kline_start_time", "field"))


def duplicate_deliveries(topic: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Messages delivered more than once, byte for byte, per local hour of first arrival.

    A body is known by its SHA-256 digest, so only 32 bytes of each are shuffled.
    """
    groups = (topic.where(F.col("value").isNotNull()).groupBy(F.unhex(F.sha2("value", 256)).alias("digest"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
              .where(F.col("n") > 1))
    return groups.groupBy(local_date(F.col("first"), tz).alias("date"),
                          local_hour(F.col("first"), tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum(F.col("n") - 1).alias("extra_deliveries"),
        F.max("n").alias("max_copies"))


def late_messages(typed: DataFrame, delay_seconds: int = 60, slice_seconds: int = 60) -> DataFrame:
    """Messages more than ``delay_seconds`` of event time behind the newest earlier event.

    The high-water mark is a running maximum over the whole feed in arrival
    order.  It is computed per slice of arrival time (a window over each
    slice) and combined with the maximum of all earlier slices (a prefix
    maximum over one row per slice), so no task holds more than one slice.
    """
    arrival = ["timestamp", "partition", "offset"]
    sliced = typed.select("partition", "offset", "timestamp", "symbol", "event_time",
                          F.floor(F.unix_micros("timestamp") / (slice_seconds * 1_000_000)).alias("_slice"))
    within = Window.partitionBy("_slice").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_hw_in", F.max("event_time").over(within))
    per_slice = sliced.groupBy("_slice").agg(F.max("event_time").alias("_slice_max"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select("_slice", F.max("_slice_max").over(before).alias("_hw_before"))
    joined = local.join(carried, "_slice")
    hw = F.greatest(F.col("_hw_in"), F.col("_hw_before"))
    out = joined.withColumn("high_water", hw)
    late = out.where(F.col("event_time") < F.col("high_water") - F.expr(f"INTERVAL {delay_seconds} SECONDS"))
    return late.select("partition", "offset", "symbol", "event_time", "high_water",
                       (F.unix_seconds("high_water") - F.unix_seconds("event_time")).alias("lag_seconds"))


def missing_trades(typed: DataFrame) -> DataFrame:
    """Runs of consecutive trade ids that none of a symbol's one-minute messages covers.

    All snapshots of a candle start at the same trade, so they are first
    reduced to the farthest one; a symbol's ordered pass then holds a row a
    candle, however many messages it sent.
    """
    first, last = F.col("first_trade_id"), F.col("last_trade_id")
    covered = (typed.where((F.col("interval") == "1m") & (F.col("symbol") != "unknown")
                           & (first >= 0) & (last >= first))
               .groupBy("symbol", "first_trade_id").agg(F.max("last_trade_id").alias("last_trade_id")))
    before = Window.partitionBy("symbol").orderBy("first_trade_id").rowsBetween(Window.unboundedPreceding, -1)
    return (covered.withColumn("reached", F.max("last_trade_id").over(before))
            .where(first - F.col("reached") > 1)
            .select("symbol", (F.col("reached") + 1).alias("from_trade_id"), (first - 1).alias("to_trade_id"),
                    (first - F.col("reached") - 1).alias("missing_trades")))


def lost_closed(typed: DataFrame) -> DataFrame:
    """Final snapshots that first-arrival deduplication at one-second grain discards.

    One grouped aggregation per (event_time, symbol): the flag of the first
    arrival, the number of closed messages, and the start of the earliest
    closed one.
    """
    closed = F.col("is_kline_closed")
    arrival = F.struct("timestamp", "partition", "offset")
    agg = typed.groupBy("event_time", "symbol").agg(
        F.min_by("is_kline_closed", arrival).alias("_first_closed"),
        F.count_if(closed).alias("closed_messages"),
        F.min_by(F.when(closed, F.col("kline_start_time")), F.when(closed, arrival)).alias("kline_start_time"))
    return agg.where((F.col("closed_messages") > 0) & ~F.col("_first_closed")).select(
        "event_time", "symbol", "kline_start_time", "closed_messages")
