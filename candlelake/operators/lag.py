"""Delivery lag from stored hourly summaries, to choose a watermark delay from.

A summary is a KLL quantile sketch of an hour's lags.  Sketches of a fixed size merge
into one as good as if it had seen all messages, so a day is built from 24 of them and
no message is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import local_date, local_hour
from candlelake.schemas import SILVER_PARTITIONS

# Values a sketch keeps per level; ranks are off by 0.04% of the messages, in 99 cases of 100.
SKETCH_SIZE = 8192
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def lag_summaries(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per local hour of arrival: how many messages came, and a sketch of their lags.

    ``raw`` are decoded messages with an event time; lag is arrival minus event time in ms.
    """
    arrival = F.col("timestamp")
    return raw.groupBy(local_date(arrival, tz).alias("date"), local_hour(arrival, tz).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.kll_sketch_agg_bigint(F.unix_millis(arrival) - F.col("event_time_ms"), F.lit(SKETCH_SIZE)).alias("sketch"))


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Store each hour's summary; an hour that is summed up again replaces its row alone."""
    (summaries.repartition(*SILVER_PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SILVER_PARTITIONS).parquet(path))


def lag_of_last_day(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """For each stored hour, the lag percentiles over it and the hours before, ``hours`` in all.

    Each summary is sent to the hours that it counts in; no task holds more than one
    hour's share of them.
    """
    number = F.datediff("date", F.lit("1970-01-01").cast("date")) * 24 + F.col("hour")
    known = summaries.select(*SILVER_PARTITIONS, number.alias("at"))
    sent = summaries.select("messages", "sketch", F.explode(F.sequence(number, number + hours - 1)).alias("at"))
    merged = sent.join(known, "at").groupBy(*SILVER_PARTITIONS).agg(
        F.sum("messages").alias("messages"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    values = F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, PERCENTILES.values())))
    return merged.select(*SILVER_PARTITIONS, "messages", *[values[i].alias(n) for i, n in enumerate(PERCENTILES)])
