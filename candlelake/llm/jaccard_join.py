"""Joining documents whose word shingles overlap, by partition signatures.

Sets of similar size are cut by one hash into the same partitions of the
feature domain.  Two sets at or above the wanted similarity differ in few
features, so with near certainty some partition holds exactly the same
features in both; each partition's content is hashed into a signature, and
sets that share a signature are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.llm.components import connected_components
from candlelake.llm.rows import append_columns, lower_ascii, thin_out
from candlelake.sources.workspace import materialize

SHINGLE_WORDS = 5
# Least similarity, as shared features in 100 features of both sets.
SIMILARITY = 75
# Chance that a pair just at the least similarity shares no signature.
MISS_CHANCE = 1e-6
# Features that a partition holds at most on average; more would differ too often.
PARTITION_FEATURES = 6

# Bits of a set's sketch, which hold whether an odd number of its features falls on each.
SKETCH_BITS = 1024

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """The distinct 5-word shingles of a text, as sorted 64-bit hashes.

    A-Z is lower-cased; words are what ASCII white space separates.  Fewer
    words than five make one shingle; no words make none.
    """
    words = lower_ascii(text).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = _mix(joined * _MULTIPLIER + hashes[i:i + len(joined)])
    return np.unique(joined)


@cache
def size_band(size: int) -> int:
    """The band of a set's size.  Similar sets lie in the same or in neighbouring bands."""
    band, last = 0, 1
    while size > last:
        band, last = band + 1, (last + 1) * 100 // SIMILARITY
    return band


@cache
def partitioning(band: int) -> tuple[int, int]:
    """How many partitions, and how many times over, for sets in a band and the one below.

    The fewest signatures for which a pair at the least similarity is missed
    with ``MISS_CHANCE`` at most.  (0, 0) where only equal sets are similar.
    """
    largest = 1
    for _ in range(band):
        largest = (largest + 1) * 100 // SIMILARITY
    sizes = largest, max(1, largest * SIMILARITY ** 2 // 10_000)

    def differing(size: int) -> int:
        return 2 * size * (100 - SIMILARITY) // (100 + SIMILARITY)

    if differing(largest) == 0:
        return 0, 0

    def signatures_needed(parts: int) -> float:
        without = 1 - 1 / parts
        agree = min(without ** differing(s) * (1 - without ** (s - differing(s) // 2)) for s in sizes)
        return math.log(MISS_CHANCE) / math.log1p(-agree)

    parts = max(3, math.ceil(largest / PARTITION_FEATURES))
    while parts > 3 and signatures_needed(parts - 1) <= parts - 1:
        parts -= 1
    return parts, math.ceil(signatures_needed(parts) / parts)


def signatures(features: np.ndarray) -> np.ndarray:
    """A set's signatures: one per partition that holds any of its features, for
    its own size band and for the next, so that it meets sets of either."""
    found = []
    own = size_band(len(features))
    for band in (own, own + 1):
        parts, times = partitioning(band)
        for turn in range(times):
            salt = _mix(np.array([band * 1009 + turn + 1], np.uint64))
            mixed = _mix(features + salt)
            part = ((mixed >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
            content = np.zeros(parts, np.uint64)
            np.add.at(content, part, _mix(mixed))
            held = np.flatnonzero(np.bincount(part, minlength=parts))
            found.append(_mix(content[held] + held.astype(np.uint64) * salt))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _identity(features: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(features.tobytes()) - (1 << 63)


def _describe(texts: list[str | None]) -> list[pa.Array]:
    """Each text's set size, set identity and sketch."""
    sets = [shingles(t) for t in texts]
    odd = [np.bincount((s % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1 for s in sets]
    return [pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_identity(s) for s in sets], pa.int64()),
            pa.array([np.packbits(o.astype(bool)).view(np.int64) for o in odd], pa.list_(pa.int64()))]


def _can_be_similar() -> Column:
    """False only for sets x and y that their sizes or sketches prove too different.

    Sets differ in at least as many features as their sketches differ in bits.
    """
    bits = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]))
                for i in range(SKETCH_BITS // 64)), F.lit(0))
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    return ((F.least(x, y) * 100 >= F.greatest(x, y) * SIMILARITY)
            & (bits * (100 + SIMILARITY) <= (x + y) * (100 - SIMILARITY)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every signature with its set's identity; a task signs equal sets once."""
    seen = set()
    for batch in batches:
        signed, identities = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for text in batch.column(0):
            features = shingles(text.as_py())
            identity = _identity(features)
            if len(features) and identity not in seen:
                seen.add(identity)
                signed.append(signatures(features).view(np.int64))
                identities.append(np.full(len(signed[-1]), identity))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(signed)), pa.array(np.concatenate(identities))],
            names=["signature", "set_id"])


def _similar(docs: DataFrame, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of set identities whose sets are similar enough, compared feature by feature."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    holders = members.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc").alias("doc"))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([shingles(t).view(np.int64) for t in texts], pa.list_(pa.int64()))]

    sets = append_columns(thin_out(docs, holders, "doc").join(holders, "doc"), "text",
                          [T.StructField("features", T.ArrayType(T.LongType()))], compute,
                          keep=["set_id"]).dropDuplicates(["set_id"])
    shared = F.size(F.array_intersect("x.features", "y.features"))
    every = F.size("x.features") + F.size("y.features") - shared
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.set_id"))
            .join(sets.alias("y"), F.col("b") == F.col("y.set_id"))
            .where(shared * 100 >= every * SIMILARITY).select("a", "b"))


def similar_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of 0.75 or more.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to.  Ids must be whole numbers.

    First each set is compared with the most central partner that shares most
    signatures with it; pairs in groups that this leaves apart are all compared after.
    So a large group of near copies costs a comparison or so per member, and no
    link between groups is left out.  A text without words, null or empty, is
    linked with nothing.  Repeated rows are copies of each other; a null id
    takes part in links but is nobody's component.  Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    members = materialize(spark, append_columns(
        source, "text",
        [T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()),
         T.StructField("sketch", T.ArrayType(T.LongType()))],
        _describe, keep=["doc"]), "shingle-sets")
    named = members.where("doc is not null and n_shingles > 0").select("doc", "set_id")

    # Beside every set of a signature stands the one that shares most with the others:
    # of edited copies, the text they were made from.
    signed = source.where("doc is not null").select("text").mapInArrow(
        _sign, "signature long, set_id long")
    met = materialize(spark, signed.selectExpr(
        "signature", "set_id", "min(set_id) over (partition by signature) as low",
        "max(set_id) over (partition by signature) as high", "count(*) over (partition by signature) as n"
    ).where("low < high").select("signature", "set_id", "n").distinct(), "met-signatures")
    weight = met.groupBy("set_id").agg(F.sum("n").alias("weight"))
    central = met.join(weight, "set_id").groupBy("signature").agg(
        F.max(F.struct("weight", "set_id")).alias("most")).select("signature", F.col("most.set_id").alias("first"))
    shared = materialize(spark, met.select("signature", "set_id").join(central, "signature")
                         .where("first <> set_id"), "shared-signatures")
    partners = shared.groupBy("first", "set_id").agg(F.count(F.lit(1)).alias("n"))
    nearest = partners.groupBy("set_id").agg(F.max(F.struct("n", "first")).alias("best")).select(
        F.col("best.first").alias("a"), F.col("set_id").alias("b"))
    links = materialize(spark, _similar(source, named, nearest), "near-links")
    groups = connected_components(spark, links)

    # What shares a signature but is still apart.
    holders = shared.select("signature", "set_id").union(
        shared.select("signature", F.col("first").alias("set_id")).distinct())
    placed = holders.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "signature", "set_id", F.coalesce("component", "set_id").alias("group"))
    split = placed.groupBy("signature").agg(F.min("group").alias("low"), F.max("group").alias("high")
                                            ).where("low <> high").select("signature")
    sketches = members.select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])
    apart = materialize(spark, placed.join(split, "signature").join(sketches, "set_id"), "groups-apart")
    left = (apart.alias("x").join(apart.alias("y"), "signature").where((F.col("x.group") < F.col("y.group")) & _can_be_similar())
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"))
            .distinct().join(nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
                             ["a", "b"], "left_anti"))
    more = _similar(source, named, materialize(spark, left, "pairs-apart"))
    groups = connected_components(spark, links.union(more))

    placed = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    # Stored, so that Spark can split the join where one group is very large.
    lowest = materialize(spark, placed.where("n_shingles > 0").groupBy("group").agg(
        F.min("doc").alias("component_id")), "lowest-ids")
    return placed.join(lowest, "group", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))


def drop_similar(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group that ``similar_groups`` finds.

    The smallest id stays, with all its columns; rows with a null id stay as
    they are, as do texts without words.
    """
    gone = similar_groups(spark, docs, id_col, text_col).where(
        F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
