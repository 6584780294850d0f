"""The hourly loader's schedule: which local hour each run must load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import local_date, local_hour


def load_targets(runs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Each run's target: the local date and hour one hour before its scheduled time.

    At local 00:xx that is the previous day's hour 23.  Retries share their
    scheduled time and so their target.  ``loaded`` is true for successful runs.
    """
    before = F.col("scheduled_at") - F.expr("INTERVAL 1 HOUR")
    return runs.select(
        "run_id",
        local_date(before, tz).alias("target_date"),
        local_hour(before, tz).alias("target_hour"),
        (F.col("state") == "success").alias("loaded"),
        "started_at", "try_number", "state")


def attempts_per_hour(targets: DataFrame, started_only: bool = True) -> DataFrame:
    """Number of attempts per target hour (one row per hour, so bounded by time)."""
    runs = targets.where(F.col("started_at").isNotNull()) if started_only else targets
    return runs.groupBy(F.col("target_date").alias("date"), F.col("target_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.bool_or("loaded").alias("any_loaded"))
