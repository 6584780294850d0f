"""JSON tests on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType


# JSON as the standard has it: no single quotes, no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_object(text: Column, schema: DataType) -> Column:
    """The text's single JSON object as ``schema``; null for anything else.

    ``schema`` is a map or has a text field ``s``.  The parser stops where the
    outermost value ends, so the text is read as the first element of an array
    whose second holds a mark made from the text, which it cannot hold itself.
    With anything after the object, the mark is not where it belongs.
    """
    mark = F.hex(F.xxhash64(text))
    listed = F.concat(F.lit("["), text, F.lit(',{"s":"'), mark, F.lit('"}]'))
    # As an array's element the parsed text has a name, and is parsed once for all three uses of it.
    parsed = F.array(F.from_json(listed, ArrayType(schema), STRICT))
    return F.transform(parsed, lambda found: F.when((F.size(found) == 2) & (found[1]["s"] == mark), found[0]))[0]


def object_field(text: Column, key: str) -> Column:
    """The object under a top-level key, as a map of texts; null if its value is anything else."""
    schema = StructType([StructField("s", StringType()), StructField(key, MapType(StringType(), StringType()))])
    return one_object(text, schema)[key]


def json_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null unless the text is one object."""
    return F.map_keys(one_object(text, MapType(StringType(), StringType())))


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (an empty object counts)."""
    return F.coalesce(json_keys(text).isNotNull(), F.lit(False))


def has_top_level_key(text: Column, key: str) -> Column:
    """True when the text is a JSON object with a top-level key spelled exactly ``key``.

    The key's value does not matter: ``{"k": null}`` qualifies, which a
    ``get_json_object`` null test would miss.
    """
    return F.coalesce(F.array_contains(json_keys(text), F.lit(key)), F.lit(False))


# A JSON string literal, or a run of white space outside one.  Replacing each
# match by the string group keeps strings as sent and drops the white space.
# The possessive repeats keep the match of a long string from nesting calls.
_STRING_OR_SPACE = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|[ \t\r\n]+'


def compact_json(text: Column) -> Column:
    """Remove insignificant white space from valid JSON text.

    Keys, key order, numbers and string contents (escapes included) are kept
    byte for byte, so decoding the result gives back the same JSON value.
    """
    return F.regexp_replace(text, _STRING_OR_SPACE, "$1")
