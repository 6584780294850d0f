"""Column expressions built only from Spark's own functions, so they stay in
whole-stage code generation and never leave the JVM."""

from candlelake.functions.json import (
    compact_json,
    has_top_level_key,
    is_json_object,
    json_keys,
    object_field,
    one_object,
)
from candlelake.functions.numbers import DECIMAL_TEXT_PATTERN, double_to_text, parse_decimal_text
from candlelake.functions.text import utf8_text
from candlelake.functions.times import (
    epoch_ms_to_instant,
    instant_to_local_ntz,
    local_date,
    local_hour,
    local_ntz_to_instant,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN",
    "compact_json",
    "double_to_text",
    "epoch_ms_to_instant",
    "has_top_level_key",
    "instant_to_local_ntz",
    "is_json_object",
    "json_keys",
    "local_date",
    "local_hour",
    "local_ntz_to_instant",
    "object_field",
    "one_object",
    "parse_decimal_text",
    "utf8_text",
]
