"""Exact deduplication of documents through content-defined chunk recipes.

A text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  Each chunk gets a short identifier; a text's
ordered list of identifiers is its recipe, and equal recipes mean equal texts.
Only recipes travel between machines, never the texts.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from candlelake.llm.rows import append_columns, lower_ascii
from candlelake.sources.workspace import materialize

# A chunk ends at the first line or sentence end after 2 KiB, at 16 KiB at the latest.
_CHUNK = re.compile(rb"(?s).{2047,16383}?[.\n]|.{1,16384}")


def chunks(data: bytes) -> list[bytes]:
    """Cut bytes into content-defined chunks; joined, they give the bytes back."""
    return _CHUNK.findall(data)


def _digests(texts: list[str | None]) -> list[pa.Array]:
    whole, parts = [], []
    for text in texts:
        data = lower_ascii(text)
        whole.append(hashlib.sha256(data).hexdigest())
        parts.append([hashlib.sha256(c).digest() for c in chunks(data)])
    return [pa.array(whole, pa.string()), pa.array(parts, pa.list_(pa.binary()))]


def recipes(spark: SparkSession, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``doc``, ``text_sha256`` and ``recipe``.

    A recipe lists a short identifier per chunk.  Identifiers are verified:
    where two different chunks share one, every recipe that holds it spells
    its chunks out as full digests instead, so no two texts share a recipe.
    """
    read = append_columns(
        docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), "text",
        [StructField("text_sha256", StringType()), StructField("digests", ArrayType(BinaryType()))],
        _digests, keep=["doc"])
    stored = materialize(spark, read, "chunk-digests")
    short = F.expr("transform(digests, d -> substring(d, 1, 8))")
    used = stored.select("text_sha256", F.explode("digests").alias("digest")).withColumn(
        "short", F.substring("digest", 1, 8))
    shared = (used.groupBy("short").agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
              .where("a <> b").select("short"))
    spelled = (used.join(shared, "short", "left_semi").select("text_sha256").distinct()
               .withColumn("spell_out", F.lit(True)))
    return (stored.join(spelled, "text_sha256", "left")
            .select("doc", "text_sha256",
                    F.when(F.col("spell_out"), F.col("digests")).otherwise(short).alias("recipe")))


def exact_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """For each document, which one of its exact copies stays.

    Texts are equal when identical after lower-casing A-Z.  Of equal texts the
    largest id stays.  Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    A null text is an empty text.  Repeated rows are counted one by one and,
    having one id, are kept together; an id of null stays only where no copy
    has an id.  An empty table gives no rows; other columns are not read.
    """
    rows = recipes(spark, docs, id_col, text_col)
    # Stored, so that Spark can split the join where one text has very many copies.
    groups = materialize(spark, rows.groupBy("recipe").agg(
        F.max("doc").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    return rows.join(groups, "recipe").select(
        F.col("doc").alias(id_col), "keep_id", "group_size",
        F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns kept.

    The rows follow ``exact_copies``; rows that repeat an id and its text are
    reduced to one of them.
    """
    copies = exact_copies(spark, docs, id_col, text_col)
    verdict = (copies.where("group_size > 1")
               .groupBy(F.struct(F.col(id_col).alias("id"), "text_sha256").alias("_copy"))
               .agg(F.max("kept").alias("_kept")))
    digest = append_columns(docs, text_col, [StructField("_text_sha256", StringType())],
                            lambda texts: [pa.array([hashlib.sha256(lower_ascii(t)).hexdigest()
                                                     for t in texts], pa.string())])
    key = F.struct(F.col(id_col).alias("id"), F.col("_text_sha256").alias("text_sha256"))
    return (digest.withColumn("_copy", key).join(verdict, "_copy", "left")
            .where("_kept is null or _kept").dropDuplicates(["_copy"]).select(*docs.columns))
