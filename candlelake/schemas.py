"""Schemas of the kline lake: the wire message, silver and the three gold tables.

One field table drives the decoded column names, their defaults and the
silver types, so the batch job, the stream job and the quality reports all
agree on what a kline message holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire layout of one kline event.  Keys are case-sensitive: e/E, t/T, l/L,
# v/V and q/Q are different fields.  Decimal values travel as text.
WIRE_SCHEMA = T.StructType([
    T.StructField("e", T.StringType()),
    T.StructField("E", T.LongType()),
    T.StructField("s", T.StringType()),
    T.StructField("k", T.StructType([
        T.StructField("t", T.LongType()),
        T.StructField("T", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("i", T.StringType()),
        T.StructField("f", T.LongType()),
        T.StructField("L", T.LongType()),
        T.StructField("o", T.StringType()),
        T.StructField("c", T.StringType()),
        T.StructField("h", T.StringType()),
        T.StructField("l", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("x", T.BooleanType()),
        T.StructField("q", T.StringType()),
        T.StructField("V", T.StringType()),
        T.StructField("Q", T.StringType()),
        T.StructField("B", T.StringType()),
    ])),
])

# Where each field stands in a message, in wire order.
WIRE_PATHS = [f"$.{f.name}" for f in WIRE_SCHEMA.fields if f.name != "k"] + [
    f"$.k.{f.name}" for f in WIRE_SCHEMA["k"].dataType.fields]

# (decoded column, wire type kind) in wire order.  Kinds:
#   text     - free text, default 'unknown'
#   epoch_ms - epoch milliseconds, default 0, becomes a timestamp in silver
#   trade_id - trade id, default -1
#   count    - trade count, default 0
#   flag     - candle-is-final flag, default false
#   decimal  - decimal text, default '0.0', becomes a double in silver
ENVELOPE_FIELDS = [
    ("event_type", "text"),        # e
    ("event_time_ms", "epoch_ms"),  # E
    ("symbol", "text"),            # s
]
KLINE_FIELDS = [
    ("kline_start_ms", "epoch_ms"),                 # k.t
    ("kline_close_ms", "epoch_ms"),                 # k.T
    ("kline_symbol", "text"),                       # k.s
    ("interval", "text"),                           # k.i
    ("first_trade_id", "trade_id"),                 # k.f
    ("last_trade_id", "trade_id"),                  # k.L
    ("open_price", "decimal"),                      # k.o
    ("close_price", "decimal"),                     # k.c
    ("high_price", "decimal"),                      # k.h
    ("low_price", "decimal"),                       # k.l
    ("base_asset_volume", "decimal"),               # k.v
    ("number_of_trades", "count"),                  # k.n
    ("is_kline_closed", "flag"),                    # k.x
    ("quote_asset_volume", "decimal"),              # k.q
    ("taker_buy_base_asset_volume", "decimal"),     # k.V
    ("taker_buy_quote_asset_volume", "decimal"),    # k.Q
    ("ignore_field", "decimal"),                    # k.B
]
DECODED_FIELDS = ENVELOPE_FIELDS + KLINE_FIELDS
DECODED_COLUMNS = [name for name, _ in DECODED_FIELDS]

# Defaults the silver job gives a missing field, applied before any cast.
KIND_DEFAULTS = {
    "text": "unknown",
    "epoch_ms": 0,
    "trade_id": -1,
    "count": 0,
    "flag": False,
    "decimal": "0.0",
}
FIELD_DEFAULTS = {name: KIND_DEFAULTS[kind] for name, kind in DECODED_FIELDS}

DECIMAL_COLUMNS = [name for name, kind in DECODED_FIELDS if kind == "decimal"]
EPOCH_COLUMNS = {
    "event_time_ms": "event_time",
    "kline_start_ms": "kline_start_time",
    "kline_close_ms": "kline_close_time",
}

# A struct type of the same shape as WIRE_SCHEMA with distinct names.  A struct
# cast goes by position, so casting the parsed message to it renames the
# case-colliding keys without touching the session's case sensitivity.
_KIND_TYPES = {
    "text": T.StringType(), "epoch_ms": T.LongType(), "trade_id": T.LongType(),
    "count": T.LongType(), "flag": T.BooleanType(), "decimal": T.StringType(),
}
RENAMED_SCHEMA = T.StructType(
    [T.StructField(n, _KIND_TYPES[k]) for n, k in ENVELOPE_FIELDS]
    + [T.StructField("kline", T.StructType(
        [T.StructField(n, _KIND_TYPES[k]) for n, k in KLINE_FIELDS]))]
)


def message_schemas(columns: list[str]) -> tuple[T.StructType, T.StructType]:
    """The parts of WIRE_SCHEMA and RENAMED_SCHEMA that hold these decoded columns, and always the symbol."""
    envelope = [i for i, (name, _) in enumerate(ENVELOPE_FIELDS) if name in columns or name == "symbol"]
    kline = [i for i, (name, _) in enumerate(KLINE_FIELDS) if name in columns]

    def part(schema: T.StructType) -> T.StructType:
        inner = schema.fields[-1]
        inside = [T.StructField(inner.name, T.StructType([inner.dataType.fields[i] for i in kline]))] if kline else []
        return T.StructType([schema.fields[i] for i in envelope] + inside)

    return part(WIRE_SCHEMA), part(RENAMED_SCHEMA)


_SILVER_KIND_TYPES = {
    "text": T.StringType(), "epoch_ms": T.TimestampType(), "trade_id": T.LongType(),
    "count": T.LongType(), "flag": T.BooleanType(), "decimal": T.DoubleType(),
}
SILVER_SCHEMA = T.StructType(
    [T.StructField(EPOCH_COLUMNS.get(n, n), _SILVER_KIND_TYPES[k]) for n, k in DECODED_FIELDS]
    + [T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
SILVER_PARTITIONS = ["date", "hour"]
SILVER_KEY = ["event_time", "symbol"]

# Gold tables as the warehouse DDL declares them, parent table first.
# (column, type, nullable); event times are local wall-clock values.
GOLD_TABLES = {
    "STATE_TRACKS": [
        ("event_time", T.TimestampNTZType(), False),
        ("symbol", T.StringType(), False),
        ("is_kline_closed", T.BooleanType(), False),
    ],
    "TRADE_TRACKS": [
        ("event_time", T.TimestampNTZType(), False),
        ("symbol", T.StringType(), False),
        ("first_trade_id", T.LongType(), True),
        ("last_trade_id", T.LongType(), True),
        ("base_asset_volume", T.DoubleType(), True),
        ("number_of_trades", T.LongType(), True),
        ("quote_asset_volume", T.DoubleType(), True),
        ("taker_buy_base_asset_volume", T.DoubleType(), True),
        ("taker_buy_quote_asset_volume", T.DoubleType(), True),
    ],
    "DATA_TRACKS": [
        ("event_time", T.TimestampNTZType(), False),
        ("symbol", T.StringType(), False),
        ("kline_start_time", T.TimestampNTZType(), True),
        ("kline_close_time", T.TimestampNTZType(), True),
        ("open_price", T.DoubleType(), True),
        ("close_price", T.DoubleType(), True),
        ("high_price", T.DoubleType(), True),
        ("low_price", T.DoubleType(), True),
        ("ignore_field", T.StringType(), True),
    ],
}
GOLD_ORDER = ["STATE_TRACKS", "TRADE_TRACKS", "DATA_TRACKS"]
GOLD_KEY = ["event_time", "symbol"]
SYMBOL_MAX_CHARS = 20
