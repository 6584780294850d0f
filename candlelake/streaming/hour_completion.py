"""When is a local hour of events final?  An hourly count under the watermark.

Hourly event windows are aggregated with a one-minute watermark in append
mode, so Spark emits an hour once the watermark passes its end.  Spark
drops late rows against the previous micro-batch's watermark, so a message
of that hour arriving in the very batch that emits it is still counted;
from the next batch on, the hour accepts nothing.  Each emitted hour is
stamped with the micro-batch that finalised it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import LOCAL_TZ
from candlelake.functions import local_date, local_hour
from candlelake.operators.decode import typed_messages
from candlelake.streaming.settings import micro_batch_settings
from candlelake.streaming.silver_stream import plausible_time


def hour_completion(topic_stream: DataFrame, delay: str = "1 minute", tz: str = LOCAL_TZ) -> DataFrame:
    """Streaming hourly windows of event time with message, closed and symbol counts.

    Messages that ``implausible_rows`` gives belong to no window.
    """
    typed = typed_messages(topic_stream, tz, columns=["event_time", "symbol", "is_kline_closed"]).where(plausible_time())
    hours = (typed.withWatermark("event_time", delay)
             .groupBy(F.window("event_time", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("messages"),
                  F.count_if(F.col("is_kline_closed")).alias("closed_messages"),
                  F.approx_count_distinct("symbol").alias("symbols"),
                  F.max("timestamp").alias("last_arrival")))
    return hours.select(
        local_date(F.col("w.start"), tz).alias("date"), local_hour(F.col("w.start"), tz).alias("hour"),
        F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
        "messages", "closed_messages", "symbols", "last_arrival")


def store_by_batch(rows: DataFrame, number: str, path: str, checkpoint: str,
                   processing_time: str | None, available_now: bool) -> StreamingQuery:
    """Store what each micro-batch emits, with its number in the column ``number``.

    The table is partitioned by that column; a batch that runs again after a
    failure replaces its own rows.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(number, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(number).parquet(path))

    writer = rows.writeStream.outputMode("append").foreachBatch(each_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time)
    with micro_batch_settings(rows.sparkSession):
        return writer.start()


def start_hour_completion(hours: DataFrame, path: str, checkpoint: str,
                          processing_time: str | None = "10 minutes",
                          available_now: bool = False) -> StreamingQuery:
    """Store each finalised hour, with the number and time of the batch that closed it."""
    return store_by_batch(hours.withColumn("finalized_at", F.current_timestamp()), "final_batch",
                          path, checkpoint, processing_time, available_now)
