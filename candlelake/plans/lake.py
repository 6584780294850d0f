"""The whole lake in one run: received frames and price snapshots to the gold star."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import universe as U
from candlelake.operators.decode import typed_messages
from candlelake.operators.dedup import dedup_snapshots, silver_rows
from candlelake.operators.frames import bronze_values, publish
from candlelake.operators.ordering import numbered_in_order
from candlelake.plans.frames import FRAME_MESSAGES
from candlelake.plans.gold import DATA_SQL, TRADE_SQL
from candlelake.plans.load import GoldSink, load_star
from candlelake.plans.silver import read_silver, write_silver
from candlelake.plans.universe import UNIVERSE_CTE
from candlelake.schemas import GOLD_KEY
from candlelake.sources import TableSet, new_work_path, read_bronze

STAR_COLUMNS = [*GOLD_KEY, "kline_start_time", "kline_close_time", "open_price", "high_price", "low_price",
                "close_price", "first_trade_id", "last_trade_id", "number_of_trades", "base_asset_volume",
                "quote_asset_volume", "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume"]


def topic_rows(spark: SparkSession, frames: DataFrame, first_offset: int = 0) -> DataFrame:
    """The frames that are published, as rows of a one-partition topic in order of receipt.

    Offsets follow (received_at, frame_id) without gaps.
    """
    order = ["received_at", "frame_id"]
    values = bronze_values(frames, keep=tuple(order))
    return numbered_in_order(spark, values, order, "_place").select(
        F.lit(0).alias("partition"), (F.col("_place") + first_offset).alias("offset"),
        F.col("received_at").alias("timestamp"), "value")


def star_rows(spark: SparkSession, sink: GoldSink) -> DataFrame:
    """The three gold tables joined by key: one row per key that all of them hold."""
    state, trade, data = (sink.read(spark, t).drop("date", "hour") for t in
                          ("STATE_TRACKS", "TRADE_TRACKS", "DATA_TRACKS"))
    return data.join(trade, GOLD_KEY).join(state.select(*GOLD_KEY), GOLD_KEY).select(*STAR_COLUMNS)


def build_star(spark: SparkSession, frames: DataFrame, tickers: DataFrame, root: str) -> DataFrame:
    """Publish frames, build silver of the universe's one-minute candles, load gold; return the star.

    Topic, silver, gold and the refused gold rows are tables under ``root``, a new folder.  A
    frame that is received again later changes no row: the earliest message of a key stays.
    """
    topic, silver = os.path.join(root, "topic"), os.path.join(root, "silver")
    publish(topic_rows(spark, frames), topic)
    chosen = U.restrict_to_universe(typed_messages(read_bronze(spark, topic)), U.select_universe(tickers))
    write_silver(silver_rows(dedup_snapshots(chosen)), silver)
    sink = GoldSink(os.path.join(root, "gold"))
    load_star(read_silver(spark, silver), sink)
    return star_rows(spark, sink)


def frames_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the lake once over all received frames; return the gold tables joined as a star."""
    tables = TableSet(tables_dir)
    return build_star(spark, tables.frames(spark), tables.tickers(spark), new_work_path(spark, "lake"))


FRAMES_TO_STAR_SQL = "WITH " + FRAME_MESSAGES + "," + UNIVERSE_CTE + f""",
_kept AS (SELECT * FROM typed WHERE "interval" = '1m' AND lower(symbol) IN (SELECT symbol FROM universe)
          QUALIFY row_number() OVER (PARTITION BY event_time, symbol ORDER BY "timestamp", "offset") = 1),
_star AS (SELECT * FROM _kept WHERE is_kline_closed AND length(symbol) <= 20 AND event_time IS NOT NULL),
_t AS ({TRADE_SQL} FROM _star), _d AS ({DATA_SQL} FROM _star)
SELECT {', '.join(STAR_COLUMNS)} FROM _d JOIN _t USING (event_time, symbol)
"""
