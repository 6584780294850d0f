"""Feed-client jobs over the received socket frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import frames as FR
from candlelake.plans.reference_sql import TYPED_MESSAGES
from candlelake.sources import TableSet, new_work_path


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableSet(tables_dir).frames(spark)


def filter_kline_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Socket frames that are JSON objects with a top-level key k, even when k is null."""
    return FR.kline_frames(_frames(spark, tables_dir))


_OBJECTS_CTE = """
_f AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                      THEN payload::JSON END AS j FROM socket_frames),
_k AS (SELECT *, coalesce(list_contains(json_keys(j), 'k'), false) AS has_k FROM _f)"""

FILTER_KLINE_MESSAGES_SQL = "WITH " + _OBJECTS_CTE + """
SELECT frame_id, connection_id, received_at, payload FROM _k WHERE has_k
"""


# The published frames, decoded like topic messages.
FRAME_MESSAGES = _OBJECTS_CTE + "," + TYPED_MESSAGES.replace(
    'SELECT "partition", "offset", "timestamp", decode(value) AS value_text FROM kline_records',
    'SELECT 0 AS "partition", row_number() OVER (ORDER BY received_at, frame_id) - 1 AS "offset", '
    'received_at AS "timestamp", payload AS value_text FROM _k WHERE has_k')


def frame_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frames the publisher does not forward, classified."""
    return FR.quarantined_frames(_frames(spark, tables_dir))


FRAME_QUARANTINE_SQL = "WITH " + _OBJECTS_CTE + """,
_d AS (SELECT *, CASE WHEN json_type(j, '$.data') = 'OBJECT' THEN json_extract(j, '$.data') END AS data FROM _k)
SELECT frame_id, connection_id,
  CASE WHEN j IS NULL THEN 'not_json'
       WHEN list_contains(json_keys(j), 'result') THEN 'reply'
       WHEN list_contains(json_keys(j), 'error') THEN 'error'
       WHEN coalesce(list_contains(json_keys(data), 'k'), false) THEN 'wrapped'
       ELSE 'other' END AS kind
FROM _d WHERE NOT has_k
"""


def publish_kline_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward kline frames to a bronze landing folder as UTF-8 JSON; read them back."""
    values = FR.bronze_values(_frames(spark, tables_dir))
    path = new_work_path(spark, "bronze")
    FR.publish(values, path)
    return spark.read.parquet(path)


def reconnect_repeated_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames whose payload repeats the previous frame of the same connection."""
    return FR.repeated_frames(_frames(spark, tables_dir))


RECONNECT_REPEATED_FRAMES_SQL = """
SELECT frame_id, connection_id, previous_frame_id FROM (
  SELECT frame_id, connection_id, payload,
         lag(payload) OVER (PARTITION BY connection_id ORDER BY frame_id) AS prev_payload,
         lag(frame_id) OVER (PARTITION BY connection_id ORDER BY frame_id) AS previous_frame_id
  FROM socket_frames) WHERE payload = prev_payload
"""
