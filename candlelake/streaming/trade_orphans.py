"""TRADE keys whose STATE row has not come by their deadline, reported by the running stream.

TRADE takes every snapshot and STATE the final ones, so a key is an orphan when no
final snapshot of it was seen.  Each key waits in the stream's state, as one flag, until
the watermark passes its event time; Spark then emits and forgets it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlelake import LOCAL_TZ
from candlelake.functions import instant_to_local_ntz
from candlelake.operators.decode import typed_messages
from candlelake.streaming.hour_completion import store_by_batch
from candlelake.streaming.silver_stream import bound_lateness


def trade_orphans(topic_stream: DataFrame, delay: str = "1 minute", tz: str = LOCAL_TZ) -> DataFrame:
    """Streaming (event_time, symbol) keys, as local times, that were due without a final snapshot.

    Late messages, and those that ``implausible_rows`` gives, take no part.
    """
    typed = typed_messages(topic_stream, tz, columns=["event_time", "symbol", "is_kline_closed"])
    keys = (bound_lateness(typed, delay).groupBy("event_time", "symbol")
            .agg(F.bool_or("is_kline_closed").alias("has_state")))
    return keys.where(~F.col("has_state")).select(
        instant_to_local_ntz(F.col("event_time"), tz).alias("event_time"), "symbol")


def start_trade_orphans(orphans: DataFrame, path: str, checkpoint: str, processing_time: str | None = "10 minutes",
                        available_now: bool = False) -> StreamingQuery:
    """Store each orphan once, with the number of the batch in which it was due as ``due_batch``."""
    return store_by_batch(orphans, "due_batch", path, checkpoint, processing_time, available_now)
