"""Small helpers shared by the corpus operators: row-wise Python steps, row
numbers that survive recomputation, and ASCII lower-casing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from candlelake.sources.workspace import new_work_path

# Rows handed to a row-wise Python step at once; bounds its working memory
# when a batch is full of long texts.
ROWS_AT_ONCE = 256


def lower_ascii(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z lower-cased and all else unchanged; null reads as empty."""
    return (text or "").encode("utf-8", "replace").lower()


def append_columns(df: DataFrame, text_col: str, fields: list[StructField],
                   compute: Callable[[list[str | None]], list[pa.Array]],
                   keep: list[str] | None = None) -> DataFrame:
    """``df`` with columns that Python computes from each row's text alone.

    No shuffle and no join: each row keeps its own columns (``keep``, all by
    default), so repeated and null ids need no care.  An input column named
    like a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    types = {f.name: f for f in df.schema.fields}
    schema = StructType([types[c] for c in kept] + fields)
    width = len(kept)
    source = df.select(*[F.col(f"`{c}`") for c in kept],
                       F.col(f"`{text_col}`").alias("_text_to_read"))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                made = compute(part.column(width).to_pylist())
                yield pa.RecordBatch.from_arrays(part.columns[:width] + made, names=names)

    return source.mapInArrow(run, schema)


def numbered(spark: SparkSession, df: DataFrame, name: str, row_col: str = "_row") -> DataFrame:
    """``df`` stored once in the shared folder with a unique number on each row.

    Storing fixes the numbers: reading the table again, also after a lost
    executor, gives each row the same one.
    """
    path = new_work_path(spark, name)
    df.withColumn(row_col, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def content_key(id_col: Column, text_col: Column) -> Column:
    """A number for a row that its id and text alone decide; equal rows share it."""
    return F.xxhash64(id_col, text_col)


def fold_of(id_col: Column, folds: int) -> Column:
    """A stable fold number for each id: the CRC-32 of its text modulo ``folds``."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit(""))) % F.lit(folds)


def finite_vector(vector: Column) -> Column:
    """True for arrays with entries, none of them null or non-finite; false for all else."""
    finite = F.forall(vector.cast("array<double>"),
                      lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


# Bits of the map that thins out a table before a join; it takes 4 MB at most.
_MAP_BITS = 1 << 25


def thin_out(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``df`` without most rows whose ``key`` is not in ``wanted``, and with all that are.

    A bit map of the wanted keys' hashes goes to every task, so that a join on
    ``key`` after it moves few needless rows.  Its size is fixed; more wanted
    keys only let more rows through.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_MAP_BITS))
    maps = wanted.select(slot.alias("_slot")).groupBy(
        F.bitmap_bucket_number("_slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_map"))
    at = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("_map", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (df.withColumn("_slot", slot).withColumn("_part", F.bitmap_bucket_number("_slot"))
            .join(F.broadcast(maps), "_part")
            .where(F.call_function("getbit", byte, (at % 8).cast("int")) == 1).select(*df.columns))
