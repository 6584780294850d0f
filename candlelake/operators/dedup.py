"""Snapshot deduplication at one-second grain.

Silver keeps one row per ``(event_time, symbol)``.  Event times are cut to
whole seconds first, so distinct updates of one candle can share a key; which
one survives is decided by arrival order, not left to chance.

The plan is a ``row_number() = 1`` filter.  Spark turns it into a
``WindowGroupLimit`` that keeps one row per key inside each input partition
before the shuffle and again after it, so a key holding a large share of the
rows (for example the all-default key of unreadable messages) still sends at
most one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.schemas import SILVER_COLUMNS, SILVER_KEY



def arrival_order() -> list[F.Column]:
    """Earliest broker time first, then partition and offset."""
    return [F.col("timestamp").asc(), F.col("partition").asc(), F.col("offset").asc()]


def dedup_snapshots(typed: DataFrame, keep: str = "first",
                    key: list[str] | None = None) -> DataFrame:
    """One row per key from typed messages, chosen by arrival.

    ``keep="first"`` keeps the earliest message by (timestamp, partition,
    offset).  ``keep="closed"`` keeps the earliest final snapshot when the key
    has one, so no closed candle is lost to a same-second collision.
    """
    key = SILVER_KEY if key is None else key
    if keep == "first":
        order = arrival_order()
    elif keep == "closed":
        order = [F.col("is_kline_closed").desc()] + arrival_order()
    else:
        raise ValueError(f"keep must be 'first' or 'closed', not {keep!r}")
    w = Window.partitionBy(*key).orderBy(*order)
    ranked = typed.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def silver_rows(deduped: DataFrame) -> DataFrame:
    """The 22 silver columns, in order."""
    return deduped.select(*SILVER_COLUMNS)
