"""Bronze to typed messages: decode, default, cast and date each kline message.

Each step is a ``DataFrame -> DataFrame`` transform that keeps the message's
position (``partition``, ``offset``) and broker ``timestamp``, so later steps
can pick the earliest-arriving copy.  The same steps serve batch and stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake import LOCAL_TZ
from candlelake.functions import (
    epoch_ms_to_instant,
    local_date,
    local_hour,
    one_object,
    parse_decimal_text,
    utf8_text,
)
from candlelake.schemas import (
    DECIMAL_COLUMNS,
    DECODED_COLUMNS,
    DECODED_FIELDS,
    ENVELOPE_FIELDS,
    EPOCH_COLUMNS,
    FIELD_DEFAULTS,
    KLINE_FIELDS,
    SILVER_COLUMNS,
    WIRE_PATHS,
    message_schemas,
)

POSITION = ["partition", "offset"]
ARRIVAL = ["timestamp", "partition", "offset"]


def read_values(topic: DataFrame) -> DataFrame:
    """Message position, broker time and the value as UTF-8 text; the key is ignored."""
    return topic.select("partition", "offset", "timestamp",
                        utf8_text(F.col("value")).alias("value_text"))


_TEXT_PATHS = {name: path for (name, kind), path in zip(DECODED_FIELDS, WIRE_PATHS) if kind in ("text", "decimal")}


def mistyped_texts(text: F.Column, fields: list[str]) -> F.Column:
    """Names of those text fields whose JSON value is a number, a truth value, a list or an object.

    Null for messages without any, which is told without parsing them.
    """
    paths = {name: path for name, path in _TEXT_PATHS.items() if name in fields}
    if not paths:
        return F.lit(None).cast("array<string>")
    # One of the fields with a value that begins neither like a string nor like null, or what looks like it.
    unquoted = f'''"[{"".join(sorted({path[-1] for path in paths.values()}))}]"\\s*:\\s*[^"n\\s]'''
    message = F.try_parse_json(text)
    names = [F.when(F.schema_of_variant(F.try_variant_get(message, path, "variant")).isin("STRING", "VOID"),
                    F.lit(None)).when(F.try_variant_get(message, path, "variant").isNotNull(), F.lit(name))
             for name, path in paths.items()]
    return F.when(text.rlike(unquoted), F.array_compact(F.array(*names)))


def decode_kline(values: DataFrame, text_col: str = "value_text", keep: list[str] | None = None,
                 quoted_texts: bool = False, fields: list[str] | None = None) -> DataFrame:
    """Parse each message into its 20 named fields, or those of them in ``fields``, keeping wire types.

    Keys are matched case-sensitively.  Text that is not one JSON object gives
    all fields null, ``"k": null`` nulls the 17 candle fields, and a field of
    the wrong JSON type is null.  Decimal fields stay text as sent, also when
    sent as JSON numbers; with ``quoted_texts``, text fields not sent as JSON
    strings are null instead.
    """
    keep = POSITION + ["timestamp"] if keep is None else keep
    fields = DECODED_COLUMNS if fields is None else fields
    text = F.col(text_col)
    wire, renamed = message_schemas(fields)
    message = one_object(text, wire).cast(renamed)
    # The parsed struct is produced by a one-element explode.  Filters on the
    # decoded fields (quality checks, hour selection) cannot be pushed below a
    # generator, so the JSON is parsed once per message instead of once per
    # field reference in every pushed-down predicate.
    wrong = mistyped_texts(text, fields) if quoted_texts else F.lit(None).cast("array<string>")
    parsed = values.select(*keep, F.explode(F.array(F.struct(
        message.alias("message"), wrong.alias("wrong")))).alias("_m"))

    def field(path: str, name: str) -> F.Column:
        value = F.col(f"_m.message.{path}{name}")
        if quoted_texts and name in _TEXT_PATHS:
            value = F.when(~F.coalesce(F.array_contains("_m.wrong", name), F.lit(False)), value)
        return value.alias(name)

    return parsed.select(*keep, *[field("", name) for name, _ in ENVELOPE_FIELDS if name in fields],
                         *[field("kline.", name) for name, _ in KLINE_FIELDS if name in fields])


def fill_kline_defaults(decoded: DataFrame) -> DataFrame:
    """Replace null fields with the silver defaults, before any cast.

    Text that is present but unreadable, such as 'abc', is left as it is.
    """
    return decoded.select(*[
        F.coalesce(F.col(c), F.lit(FIELD_DEFAULTS[c])).alias(c) if c in FIELD_DEFAULTS else F.col(c)
        for c in decoded.columns
    ])


def kline_times(filled: DataFrame) -> DataFrame:
    """Turn the three epoch-millisecond fields into instants floored to seconds."""
    return filled.select(*[
        epoch_ms_to_instant(F.col(c)).alias(EPOCH_COLUMNS[c]) if c in EPOCH_COLUMNS else F.col(c)
        for c in filled.columns
    ])


def cast_kline_measures(timed: DataFrame) -> DataFrame:
    """Read the nine decimal-text fields as doubles; unreadable text becomes null."""
    return timed.select(*[
        parse_decimal_text(F.col(c)).alias(c) if c in DECIMAL_COLUMNS else F.col(c)
        for c in timed.columns
    ])


def add_local_date_hour(typed: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Add the local calendar ``date`` and ``hour`` of ``event_time`` in ``tz``."""
    return typed.withColumns({
        "date": local_date(F.col("event_time"), tz),
        "hour": local_hour(F.col("event_time"), tz),
    })


def typed_messages(topic: DataFrame, tz: str = LOCAL_TZ, keep_value: bool = False,
                   columns: list[str] | None = None) -> DataFrame:
    """Every topic message as a typed silver row plus its position and broker time.

    This is silver before deduplication: decode, defaults, times, casts and
    the local date and hour, in one projection.  ``keep_value`` also keeps
    the raw message bytes as ``value``.  With ``columns``, only these of
    silver's columns are decoded, which takes less time the fewer they are.
    """
    columns = SILVER_COLUMNS if columns is None else columns
    needed = {"event_time", *columns} if {"date", "hour"} & {*columns} else {*columns}
    fields = [name for name in DECODED_COLUMNS if EPOCH_COLUMNS.get(name, name) in needed]
    values = topic.select("partition", "offset", "timestamp", "value",
                          utf8_text(F.col("value")).alias("value_text"))
    extra = ["value"] if keep_value else []
    decoded = decode_kline(values, keep=POSITION + ["timestamp"] + extra, quoted_texts=True, fields=fields)
    typed = cast_kline_measures(kline_times(fill_kline_defaults(decoded)))
    if "event_time" in needed:
        typed = add_local_date_hour(typed, tz)
    return typed.select(*ARRIVAL, *columns, *extra)


def typed_from_raw(raw: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Typed silver rows (with arrival columns) from already decoded raw fields."""
    typed = add_local_date_hour(cast_kline_measures(kline_times(fill_kline_defaults(raw))), tz)
    return typed.select(*ARRIVAL, *SILVER_COLUMNS)


def raw_fields(topic: DataFrame) -> DataFrame:
    """Decoded fields before defaults, with position, broker time and the text."""
    return decode_kline(read_values(topic), keep=ARRIVAL + ["value_text"])


__all__ = [
    "ARRIVAL",
    "DECODED_COLUMNS",
    "POSITION",
    "add_local_date_hour",
    "cast_kline_measures",
    "decode_kline",
    "fill_kline_defaults",
    "kline_times",
    "raw_fields",
    "read_values",
    "typed_from_raw",
    "typed_messages",
]
