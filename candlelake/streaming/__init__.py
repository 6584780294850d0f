"""Structured Streaming jobs: silver from the topic, gold upserts, hour completion."""
from candlelake.streaming.hour_completion import hour_completion, start_hour_completion
from candlelake.streaming.silver_stream import (
    bound_lateness,
    dedup_stream,
    implausible_rows,
    silver_stream,
    start_silver_stream,
)
from candlelake.streaming.trade_orphans import start_trade_orphans, trade_orphans

__all__ = [
    "bound_lateness",
    "dedup_stream",
    "hour_completion",
    "implausible_rows",
    "silver_stream",
    "start_hour_completion",
    "start_silver_stream",
    "start_trade_orphans",
    "trade_orphans",
]
