"""Readers for the raw tables: the kline topic, ticker snapshots, socket frames
and the hourly loader's run log.

The topic can be a Kafka topic (``fmt="kafka"``) or a folder of landed topic
rows in any file format with the Kafka source's columns (``partition``,
``offset``, ``timestamp``, ``value``, ...).  Only ``value`` and the message
position are used downstream.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Consumer options the silver stream uses on a Kafka topic: start from the
# earliest offsets, keep going when offsets were lost, and cap a micro-batch
# at 100,000 messages.
KAFKA_TOPIC_OPTIONS = {
    "startingOffsets": "earliest",
    "failOnDataLoss": "false",
    "maxOffsetsPerTrigger": "100000",
}

TOPIC_COLUMNS = ["partition", "offset", "timestamp", "value"]


@dataclass(frozen=True)
class TableSet:
    """A folder holding the lake's raw tables, one ``<name>.parquet`` each."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def topic(self, spark: SparkSession) -> DataFrame:
        return read_topic(spark, self.path("kline_records"))

    def tickers(self, spark: SparkSession) -> DataFrame:
        return read_ticker_table(spark, self.path("ticker_prices"))

    def frames(self, spark: SparkSession) -> DataFrame:
        return read_frames(spark, self.path("socket_frames"))

    def load_runs(self, spark: SparkSession) -> DataFrame:
        return read_load_runs(spark, self.path("load_runs"))


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Batch-read every message of the topic, from the earliest offsets.

    For Kafka, ``path`` is the topic name and ``options`` must carry
    ``kafka.bootstrap.servers``.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "false", "subscribe": path}
        opts.update(options or {})
        opts.pop("maxOffsetsPerTrigger", None)
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).options(**(options or {})).load(path)


def read_topic_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None,
                      schema=None, max_files_per_trigger: int = 1) -> DataFrame:
    """Read the topic as a stream from its earliest offsets.

    On Kafka each micro-batch takes at most 100,000 messages and lost offsets
    do not stop the query.  A folder of landed topic files is read a few files
    per micro-batch, oldest first; land it in files of at most 100,000 rows to
    keep the same cap.
    """
    if fmt == "kafka":
        opts = dict(KAFKA_TOPIC_OPTIONS, subscribe=path)
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)}
    opts.update(options or {})
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(path)


def read_bronze(spark: SparkSession, source: str, streaming: bool = False, fmt: str = "parquet",
                options: dict[str, str] | None = None, schema=None) -> DataFrame:
    """The bronze topic, in batch or as a stream, reduced to the columns the lake uses.

    Only the message value and its position and broker time are kept; the
    message key is ignored.
    """
    if streaming:
        topic = read_topic_stream(spark, source, fmt, options, schema)
    else:
        topic = read_topic(spark, source, fmt, options)
    return topic.select(*TOPIC_COLUMNS)


def read_ticker_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed ticker snapshots: symbol, price text, list position, snapshot time."""
    return spark.read.format(fmt).load(path).select("symbol", "price", "position", "snapshot_time")


def read_frames(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Text frames the feed client received, one row per frame."""
    return spark.read.format(fmt).load(path).select(
        "frame_id", "connection_id", "received_at", "payload")


def read_load_runs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The hourly gold loader's run log, one row per attempt."""
    return spark.read.format(fmt).load(path)
