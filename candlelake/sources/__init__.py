"""Readers for the lake's raw inputs and the shared work folder."""

from candlelake.sources.tables import (
    KAFKA_TOPIC_OPTIONS,
    TableSet,
    read_bronze,
    read_frames,
    read_load_runs,
    read_ticker_table,
    read_topic,
    read_topic_stream,
)
from candlelake.sources.workspace import materialize, new_work_path, path_exists, shared_folder

__all__ = [
    "KAFKA_TOPIC_OPTIONS",
    "materialize",
    "TableSet",
    "new_work_path",
    "path_exists",
    "read_bronze",
    "read_frames",
    "read_load_runs",
    "read_ticker_table",
    "read_topic",
    "read_topic_stream",
    "shared_folder",
]
