"""Text decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD and null stays null."""
    return F.make_valid_utf8(raw.cast("string"))
