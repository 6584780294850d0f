"""Silver to the three gold star-schema tables, and the checks the warehouse
DDL declares but never enforces.

STATE_TRACKS is the parent: the key and closed flag of every final snapshot.
TRADE_TRACKS carries trade ids and volumes of every snapshot, open ones
included, so its open rows have no parent.  DATA_TRACKS carries candle times
and prices of final snapshots.  Gold times are wall-clock values of the
lake's local zone without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import double_to_text, instant_to_local_ntz
from candlelake.schemas import GOLD_KEY, GOLD_TABLES, SYMBOL_MAX_CHARS


def closed_rows(silver: DataFrame) -> DataFrame:
    """Final candle snapshots only; a missing flag counts as open."""
    return silver.where(F.col("is_kline_closed"))


def state_tracks(silver: DataFrame, tz: str = LOCAL_TZ, layout: bool = False) -> DataFrame:
    """STATE_TRACKS rows: key and closed flag of each final snapshot."""
    return closed_rows(silver).select(
        instant_to_local_ntz(F.col("event_time"), tz).alias("event_time"),
        "symbol", "is_kline_closed", *_layout(layout))


def trade_tracks(silver: DataFrame, tz: str = LOCAL_TZ, layout: bool = False) -> DataFrame:
    """TRADE_TRACKS rows: trade ids, counts and volumes of every snapshot."""
    return silver.select(
        instant_to_local_ntz(F.col("event_time"), tz).alias("event_time"),
        "symbol", "first_trade_id", "last_trade_id", "base_asset_volume", "number_of_trades",
        "quote_asset_volume", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume",
        *_layout(layout))


def data_tracks(silver: DataFrame, tz: str = LOCAL_TZ, layout: bool = False) -> DataFrame:
    """DATA_TRACKS rows: candle times and prices of each final snapshot."""
    return closed_rows(silver).select(
        instant_to_local_ntz(F.col("event_time"), tz).alias("event_time"),
        "symbol",
        instant_to_local_ntz(F.col("kline_start_time"), tz).alias("kline_start_time"),
        instant_to_local_ntz(F.col("kline_close_time"), tz).alias("kline_close_time"),
        "open_price", "close_price", "high_price", "low_price",
        double_to_text(F.col("ignore_field")).alias("ignore_field"),
        *_layout(layout))


def _layout(layout: bool) -> list[str]:
    return ["date", "hour"] if layout else []


BUILDERS = {
    "STATE_TRACKS": state_tracks,
    "TRADE_TRACKS": trade_tracks,
    "DATA_TRACKS": data_tracks,
}


def reject_reason(table_name: str) -> F.Column:
    """The first DDL rule a row breaks, or null when it conforms."""
    reason = (F.when(F.col("event_time").isNull() | F.col("symbol").isNull(), F.lit("null_key"))
              .when(F.char_length("symbol") > SYMBOL_MAX_CHARS, F.lit("symbol_too_long")))
    if table_name == "STATE_TRACKS":
        reason = reason.when(F.col("is_kline_closed").isNull(), F.lit("null_flag"))
    return reason


def conform(rows: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """Split gold rows into (accepted, rejected); rejected rows carry ``reason``.

    Accepted rows keep the DDL's columns and types; accepted plus rejected
    equals the input.
    """
    spec = GOLD_TABLES[table_name]
    extra = [c for c in rows.columns if c not in {n for n, _, _ in spec}]
    typed = rows.select(*[F.col(n).cast(t).alias(n) for n, t, _ in spec], *extra)
    flagged = typed.withColumn("_reason", reject_reason(table_name))
    accepted = flagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return accepted, rejected


def foreign_key_orphans(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Child rows whose key has no parent row (an anti-join on the gold key)."""
    return child.join(parent.select(*GOLD_KEY).distinct(), GOLD_KEY, "left_anti")


def primary_key_violations(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Keys occurring more than once, with their number of occurrences.

    ``weight`` names a column holding how many copies each row stands for,
    so repeated appends can be counted without materialising the copies.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return (rows.groupBy(*GOLD_KEY).agg(n.cast("long").alias("row_count"))
            .where(F.col("row_count") > 1))


def gold_key_rows(silver: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every gold row's table, key and flag, from one pass over silver.

    A silver row yields a TRADE row, and STATE and DATA rows when it is a
    final snapshot.  The silver key columns are kept, so per-key work can
    reuse the partitioning of the deduplication.
    """
    closed = F.col("is_kline_closed")
    entries = F.filter(F.array(
        F.struct(F.lit("STATE_TRACKS").alias("t"), closed.alias("present")),
        F.struct(F.lit("TRADE_TRACKS").alias("t"), F.lit(True).alias("present")),
        F.struct(F.lit("DATA_TRACKS").alias("t"), closed.alias("present")),
    ), lambda e: F.coalesce(e["present"], F.lit(False)))
    fanned = silver.select(
        F.col("event_time").alias("_instant"), "symbol",
        instant_to_local_ntz(F.col("event_time"), tz).alias("event_time"),
        "is_kline_closed", F.explode(entries).alias("_e"))
    return fanned.select(F.col("_e.t").alias("table_name"), "_instant", "event_time", "symbol",
                         "is_kline_closed")


def row_reject_reason() -> F.Column:
    """``reject_reason`` for rows of all three tables, keyed on their ``table_name``."""
    return (F.when(F.col("event_time").isNull() | F.col("symbol").isNull(), F.lit("null_key"))
            .when(F.char_length("symbol") > SYMBOL_MAX_CHARS, F.lit("symbol_too_long"))
            .when((F.col("table_name") == "STATE_TRACKS") & F.col("is_kline_closed").isNull(),
                  F.lit("null_flag")))


def hour_checks(silver_hour: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Input, accepted and rejected rows, repeated keys and STATE orphans per gold table.

    Two aggregations over the fanned-out gold rows: per key (grouped by the
    silver key, which the deduplication already partitioned), then overall.
    """
    rows = gold_key_rows(silver_hour, tz).withColumn("_ok", row_reject_reason().isNull())
    tables = ["STATE_TRACKS", "TRADE_TRACKS", "DATA_TRACKS"]
    per_key_aggs = []
    for t in tables:
        mine = F.col("table_name") == t
        per_key_aggs += [F.count_if(mine).alias(f"n_{t}"), F.count_if(mine & F.col("_ok")).alias(f"a_{t}")]
    per_key = rows.groupBy("_instant", "symbol").agg(*per_key_aggs)
    totals = []
    for t in tables:
        n, a = F.col(f"n_{t}"), F.col(f"a_{t}")
        orphans = F.lit(0) if t == "STATE_TRACKS" else F.sum(F.when(F.col("a_STATE_TRACKS") == 0, a).otherwise(0))
        totals.append(F.struct(
            F.lit(t).alias("table_name"), F.sum(n).alias("input_rows"), F.sum(a).alias("accepted"),
            F.sum(n - a).alias("rejected"), F.count_if(a > 1).alias("duplicate_keys"),
            orphans.alias("orphans")))
    overall = per_key.agg(F.array(*totals).alias("_t"))
    out = overall.select(F.inline("_t"))
    return out.select("table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                      ("input_rows", "accepted", "rejected", "duplicate_keys", "orphans")]
                      ).withColumn("balanced", F.col("accepted") + F.col("rejected") == F.col("input_rows"))


def trade_orphans_of_silver(silver: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """TRADE rows with no STATE row, computed from the silver they both come from.

    STATE holds a key exactly when silver holds a final snapshot with it, so
    the check is a window over the silver key.  Deduplication has already
    hash-partitioned and sorted silver by that key, so no shuffle is added;
    an anti-join on the gold key would shuffle both tables again.  The gold
    key is the local wall-clock time, unique per instant in a zone that never
    repeats an hour (true of Asia/Ho_Chi_Minh); for other zones use
    ``foreign_key_orphans`` on the gold rows.
    """
    has_parent = F.bool_or("is_kline_closed").over(Window.partitionBy("event_time", "symbol"))
    return trade_tracks(silver.withColumn("_parent", has_parent).where(~F.col("_parent")), tz)
