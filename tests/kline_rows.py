"""Hand-built topic rows for edge-case tests.

All messages, symbols and prices here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

TOPIC_DDL = "partition int, offset bigint, timestamp timestamp, value binary"
BASE = dt.datetime(2026, 5, 10, 12, 0, tzinfo=dt.timezone.utc)


def kline(symbol="ABCUSDT", E=1778414400123, t=None, x=False, **k):
    """A kline message as a dict; keyword overrides replace candle fields (None removes one)."""
    t = E - E % 60000 if t is None else t
    body = {"t": t, "T": t + 59999, "s": symbol, "i": "1m", "f": 10, "L": 12, "o": "1.5",
            "c": "1.7", "h": "1.9", "l": "1.4", "v": "100", "n": 3, "x": x, "q": "160.5",
            "V": "40", "Q": "64.2", "B": "0"}
    for key, val in k.items():
        if val is None:
            body.pop(key, None)
        else:
            body[key] = val
    return {"e": "kline", "E": E, "s": symbol, "k": body}


def topic(spark: SparkSession, values: list, start: dt.datetime = BASE) -> DataFrame:
    """Topic rows in arrival order, one second apart, all in partition 0."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        raw = None if v is None else v.encode("utf-8")
        rows.append((0, i, start + dt.timedelta(seconds=i), raw))
    return spark.createDataFrame(rows, TOPIC_DDL)
