"""Joining rows with what was newest, or in force, at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, values: DataFrame, by: str, at: str, since: str,
                  bucket_seconds: int = 3600) -> DataFrame:
    """``events`` with ``latest``: the newest row of ``values``, as a struct, of the same ``by``
    whose ``since`` is at or before the event's ``at``; null where there is none.

    Each ``by`` and ``since`` must name one row of ``values``.  Time is cut into
    buckets: inside a bucket the rows of both sides are put in order, and what was newest at a
    bucket's start comes from a table with one row per bucket.  So no task holds
    all rows of one ``by``, and a value counts however old it is.
    """
    def bucket(column: str) -> F.Column:
        return F.floor(F.unix_micros(column) / (bucket_seconds * 1_000_000))

    event, value = F.struct(*events.columns), F.struct(*values.columns)
    rows = events.select(F.col(by).alias("_by"), F.col(at).alias("_at"), bucket(at).alias("_bucket"),
                         F.lit(None).cast(values.select(value.alias("v")).schema["v"].dataType).alias("_value"),
                         event.alias("_event"))
    both = rows.unionByName(values.select(
        F.col(by).alias("_by"), F.col(since).alias("_at"), bucket(since).alias("_bucket"), value.alias("_value"),
        F.lit(None).cast(rows.schema["_event"].dataType).alias("_event")))
    # Of rows at the same time, values come before events.
    order = Window.partitionBy("_by", "_bucket").orderBy("_at", F.col("_event").isNotNull())
    near = both.withColumn("_near", F.last("_value", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0))).where(F.col("_event").isNotNull())
    value_time = F.when(F.col("_value").isNotNull(), F.col("_at"))
    ends = both.groupBy("_by", "_bucket").agg(F.max_by("_value", value_time).alias("_end"))
    earlier = Window.partitionBy("_by").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_by", "_bucket", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    return near.join(carried, ["_by", "_bucket"], "left").select(
        "_event.*", F.coalesce("_near", "_carried").alias("latest"))


def in_force(events: DataFrame, moments: DataFrame, at: str, since: str, bucket_seconds: int = 3600) -> DataFrame:
    """``events`` with the latest of ``moments`` at or before their ``at``; earlier events are left out.

    Moments become intervals, cut into buckets of time, so events look theirs up by
    bucket.  There is a row per moment and bucket: adaptive execution sends them to all tasks while
    they are few, and events are not shuffled then.
    """
    def bucket(column: F.Column) -> F.Column:
        return F.floor(F.unix_micros(column) / (bucket_seconds * 1_000_000))

    times = moments.select(since).distinct()
    last = events.agg(F.max(at).alias("_last"))
    end = F.greatest(F.col("_last"), F.col(since)) + F.expr("INTERVAL 1 SECOND")
    until = F.coalesce(F.lead(since).over(Window.orderBy(since)), end)
    held = times.join(F.broadcast(last)).select(since, until.alias("_until")).select(
        since, "_until", F.explode(F.sequence(bucket(F.col(since)), bucket(F.col("_until")))).alias("_bucket"))
    return events.withColumn("_bucket", bucket(F.col(at))).join(held, "_bucket").where(
        (F.col(at) >= F.col(since)) & (F.col(at) < F.col("_until"))).drop("_bucket", "_until")
