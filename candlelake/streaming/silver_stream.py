"""Bronze to silver as a Structured Streaming query.

The transforms are the batch job's (decode, defaults, types, local date and
hour); deduplication becomes stateful across micro-batches.  The stream
appends to silver partitioned by date and hour and keeps its offsets and
dedup state in a checkpoint, so a restart resumes where it stopped and never
writes a key twice.

Watermark placement matters.  Declared after the dedup (``order="dedup_first"``)
the one-minute watermark changes nothing: no late row is dropped and the
dedup state is never evicted.  Declared before it (``order="watermark_first"``)
state older than the watermark is evicted and late rows are dropped; rows
with implausible event times are left out first, because one far-future time
would make every later row late.  ``implausible_rows`` is the stream of those
rows; start it beside the other one, so that none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import LOCAL_TZ
from candlelake.operators.decode import typed_messages
from candlelake.operators.quality import MAX_EVENT_MS, MIN_EVENT_MS
from candlelake.schemas import SILVER_COLUMNS, SILVER_KEY, SILVER_PARTITIONS
from candlelake.streaming.settings import micro_batch_settings


def plausible_time(col: str = "event_time") -> F.Column:
    """Event time within years 2000-2099."""
    ms = F.unix_millis(F.col(col))
    return (ms >= MIN_EVENT_MS) & (ms < MAX_EVENT_MS)


def bound_lateness(typed: DataFrame, delay: str = "1 minute",
                   reject_implausible: bool = True) -> DataFrame:
    """Declare the event-time watermark, leaving out what ``implausible_rows`` gives.

    Placed before a stateful step, it lets Spark evict that step's state and
    drop rows more than ``delay`` behind the newest event time seen.
    """
    source = typed.where(plausible_time()) if reject_implausible else typed
    return source.withWatermark("event_time", delay)


def dedup_stream(typed: DataFrame, delay: str | None = "1 minute",
                 order: str = "watermark_first", keys: list[str] | None = None,
                 reject_implausible: bool = True) -> DataFrame:
    """Stateful dedup of typed messages on ``keys`` (default event_time, symbol).

    The first row seen of a key is kept.  ``delay=None`` declares no
    watermark, which gives the same rows as ``order="dedup_first"``.  With the
    watermark first, rows outside years 2000-2099 are left out before it
    (``implausible_rows`` gives them) unless ``reject_implausible`` is false.
    """
    keys = SILVER_KEY if keys is None else keys
    if delay is None:
        return typed.dropDuplicates(keys)
    if order == "dedup_first":
        return typed.dropDuplicates(keys).withWatermark("event_time", delay)
    if order != "watermark_first":
        raise ValueError(f"order must be 'dedup_first' or 'watermark_first', not {order!r}")
    return bound_lateness(typed, delay, reject_implausible).dropDuplicates(keys)


def silver_stream(topic_stream: DataFrame, delay: str | None = "1 minute",
                  order: str = "watermark_first", tz: str = LOCAL_TZ) -> DataFrame:
    """The streaming silver rows of a streaming topic DataFrame."""
    typed = typed_messages(topic_stream, tz).select(*SILVER_COLUMNS)
    return dedup_stream(typed, delay, order)


def implausible_rows(topic_stream: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The streaming rows that watermarked streams leave out: event times that are null
    or outside years 2000-2099.  ``start_silver_stream`` can store them in a table of their own.

    They are few, so every message's time is read first, and the rest only of those that are left out."""
    left_out = ~F.coalesce(plausible_time(), F.lit(False))
    found = typed_messages(topic_stream, tz, keep_value=True, columns=["event_time"]).where(left_out)
    return typed_messages(found, tz).select(*SILVER_COLUMNS)


def start_silver_stream(silver: DataFrame, path: str, checkpoint: str,
                        processing_time: str | None = "10 minutes",
                        available_now: bool = False, fmt: str = "parquet",
                        name: str | None = None) -> StreamingQuery:
    """Append the stream to a silver table partitioned by date and hour.

    Runs a micro-batch every ``processing_time``, or, with
    ``available_now=True``, processes everything available and stops (for
    backfills and tests).  Offsets and state live under ``checkpoint``.
    """
    writer = (silver.writeStream.outputMode("append").format(fmt)
              .partitionBy(*SILVER_PARTITIONS)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    with micro_batch_settings(silver.sparkSession):
        return writer.start(path)
