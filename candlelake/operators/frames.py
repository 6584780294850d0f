"""Socket frames to the bronze topic.

The feed client forwards a frame when it is one JSON object with a top-level
key ``k`` - whatever its value - and drops subscription replies, errors,
wrapped frames and broken text.  Forwarded values are the frame re-encoded as
compact UTF-8 JSON, keys and values as received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions import compact_json, has_top_level_key, is_json_object, object_field


def kline_frames(frames: DataFrame) -> DataFrame:
    """Frames that carry a top-level kline key, repeats included."""
    return frames.where(has_top_level_key(F.col("payload"), "k"))


def frame_kind(payload: F.Column) -> F.Column:
    """Why a frame is not forwarded: not_json, reply, error, wrapped or other."""
    return (F.when(~is_json_object(payload), F.lit("not_json"))
            .when(has_top_level_key(payload, "result"), F.lit("reply"))
            .when(has_top_level_key(payload, "error"), F.lit("error"))
            .when(F.map_contains_key(object_field(payload, "data"), F.lit("k")), F.lit("wrapped"))
            .otherwise(F.lit("other")))


def quarantined_frames(frames: DataFrame) -> DataFrame:
    """Frames the publisher drops, with their kind."""
    dropped = frames.where(~has_top_level_key(F.col("payload"), "k"))
    return dropped.select("frame_id", "connection_id", frame_kind(F.col("payload")).alias("kind"))


def bronze_values(frames: DataFrame, keep: tuple[str, ...] = ("frame_id",)) -> DataFrame:
    """Forwarded frames as compact UTF-8 JSON message values, without a message key."""
    return kline_frames(frames).select(
        *keep, compact_json(F.col("payload")).cast("binary").alias("value"))


def publish(values: DataFrame, sink: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Append message values to the bronze topic (Kafka) or a landing folder.

    On Kafka every write waits for all in-sync replicas and retries up to
    three times; messages carry no key.
    """
    if fmt == "kafka":
        opts = {"topic": sink, "kafka.acks": "all", "kafka.retries": "3"}
        opts.update(options or {})
        values.select("value").write.format("kafka").options(**opts).save()
        return
    values.write.mode("append").format(fmt).options(**(options or {})).save(sink)


def previous_in_sequence(rows: DataFrame, group: str, order: str, cols: list[str],
                         bucket: int = 100_000) -> DataFrame:
    """Attach each row's predecessor within ``group`` by ``order`` (``prev_<col>`` columns).

    A group can be very large (one long-lived connection), so rows are first
    split into buckets of ``order // bucket``; the window runs per bucket, and
    a bucket's first row takes the last row of the group's previous bucket
    from a one-row-per-bucket summary.  No task ever holds a whole group.
    """
    b = F.floor(F.col(order) / bucket)
    keyed = rows.withColumn("_b", b)
    w = Window.partitionBy(group, "_b").orderBy(order)
    inner = keyed.select(*rows.columns, "_b",
                         *[F.lag(c).over(w).alias(f"prev_{c}") for c in [order] + cols])
    last = keyed.groupBy(group, "_b").agg(F.max_by(F.struct(order, *cols), order).alias("_last"))
    wb = Window.partitionBy(group).orderBy("_b")
    carry = last.select(group, "_b", F.lag("_last").over(wb).alias("_carry"))
    joined = inner.join(carry, [group, "_b"], "left")
    first = F.col(f"prev_{order}").isNull()
    return joined.select(
        *rows.columns,
        *[F.when(first, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
          for c in [order] + cols])


def repeated_frames(frames: DataFrame, bucket: int = 100_000) -> DataFrame:
    """Frames whose payload equals, exactly, the previous frame of the same connection."""
    linked = previous_in_sequence(frames.select("frame_id", "connection_id", "payload"),
                                  "connection_id", "frame_id", ["payload"], bucket)
    return linked.where(F.col("payload") == F.col("prev_payload")).select(
        "frame_id", "connection_id", F.col("prev_frame_id").alias("previous_frame_id"))
