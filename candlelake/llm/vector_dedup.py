"""Near copies among vectors, found by the subspace pigeonhole principle.

Two unit vectors at a cosine of ``s`` or more are at most ``2 - 2 * s`` apart in
squared distance.  Rotated at random and cut into blocks of a few dimensions,
they are near each other in at least one block: within the block's share of that
distance.  So vectors are compared block by block, and only those near in any
block are compared whole.

Vectors travel in tiles of bounded size.  Tiles meet where their ranges in some
block come near enough; a pair of tiles gives one row per linked vector, never
one per link, so a large crowd of near copies costs no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.llm.components import connected_components
from candlelake.llm.rows import finite_vector, numbered
from candlelake.sources.workspace import materialize

SIMILARITY = 0.98
# Dimensions of a block.
BLOCK = 8
# Vectors of a tile; a task holds two tiles and a few matrices of this width squared.
TILE = 1024
# Added to squared distances, so that rounding rules out no pair.
SLACK = 1e-9


@cache
def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same for vectors of the same length everywhere."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive vectors of one group and length, packed, with the ranges of their rotated entries."""
    for batch in batches:
        groups, sizes = batch.column("group"), np.asarray(batch.column("dims"))
        codes = np.asarray(groups.dictionary_encode().indices)
        edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(sizes) != 0)) + 1
        starts = [s for a, b in zip([0, *edges], [*edges, len(sizes)]) for s in range(a, b, TILE)]
        ends = [*starts[1:], len(sizes)]
        made = []
        for start, end in zip(starts, ends):
            flat = batch.column("vector").slice(start, end - start).flatten()
            vectors = np.asarray(flat).reshape(end - start, -1)
            vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # squares neither vanish nor overflow
            units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            turned = units @ rotation(units.shape[1])
            made.append((np.asarray(batch.column("node"))[start:end].tobytes(),
                         np.asarray(batch.column("copies"))[start:end].tobytes(),
                         units.tobytes(), turned.min(0).tolist(), turned.max(0).tolist()))
        columns = list(zip(*made)) or [[]] * 5
        kinds = [pa.binary()] * 3 + [pa.list_(pa.float64())] * 2
        at = pa.array(starts, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [groups.take(at), batch.column("dims").take(at), *map(pa.array, columns, kinds)],
            names=["group", "dims", "nodes", "copies", "units", "low", "high"])


def _near(budget: float) -> Column:
    """Whether the ranges of tiles ``a`` and ``b`` come within a block's share of ``budget`` in any block."""
    return F.expr(f"""exists(sequence(0, (a.dims - 1) div {BLOCK}), k -> aggregate(
        slice(zip_with(zip_with(a.low, b.high, (x, y) -> x - y), zip_with(b.low, a.high, (x, y) -> x - y),
                       (x, y) -> greatest(x, y, 0D)), k * {BLOCK} + 1, {BLOCK}),
        0D, (total, gap) -> total + gap * gap)
        <= {budget!r}D * least({BLOCK}, a.dims - k * {BLOCK}) / a.dims + {SLACK!r}D)""")


def linked(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which unit vectors of ``a`` have a cosine of ``similarity`` or more with which of ``b``."""
    dims = a.shape[1]
    turned_a, turned_b = a @ rotation(dims), b @ rotation(dims)
    candidates = np.zeros((len(a), len(b)), bool)
    for start in range(0, dims, BLOCK):
        x, y = turned_a[:, start:start + BLOCK], turned_b[:, start:start + BLOCK]
        apart = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
        candidates |= apart <= (2 - 2 * similarity) * x.shape[1] / dims + SLACK
    return candidates & (a @ b.T >= similarity) if candidates.any() else candidates


def _compare(similarity: float):
    """For each linked vector of a pair of tiles: how many links it has there, and the
    smallest vector that those links lead to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = [np.frombuffer(row[f"{side}_nodes"], np.int64) for side in "ab"]
                copies = [np.frombuffer(row[f"{side}_copies"], np.int64) for side in "ab"]
                units = [np.frombuffer(row[f"{side}_units"]).reshape(len(n), -1)
                         for side, n in zip("ab", nodes)]
                links = linked(*units, similarity)
                same = nodes[0][0] == nodes[1][0]
                if same:
                    np.fill_diagonal(links, False)
                counts = [links @ copies[1], copies[0] @ links]
                roots, before = [n.copy() for n in nodes], None
                while before is None or any((x != y).any() for x, y in zip(before, roots)):
                    before = [r.copy() for r in roots]
                    roots[0] = np.minimum(roots[0], np.where(links, roots[1], np.iinfo(np.int64).max).min(1))
                    roots[1] = np.minimum(roots[1], np.where(links.T, roots[0], np.iinfo(np.int64).max).min(1))
                for side in range(1 if same else 2):
                    held = np.flatnonzero(counts[side])
                    if len(held):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x[held]) for x in (nodes[side], counts[side], roots[side])],
                            names=["node", "links", "root"])
    return run


def near_copies(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id",
                vector_col: str = "embedding", group_col: str = "label",
                similarity: float = SIMILARITY) -> DataFrame:
    """Vectors linked by a cosine of ``similarity`` or more to others of their group.

    Returns one row per input row: the id, ``n_links`` (how many other rows it is
    linked with), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (whether that is its own).

    Vectors of different length are not linked.  A vector that is null, empty or
    all zeros, or holds a null or non-finite entry, is linked with nothing, as is one whose group is
    null.  Repeated rows are linked with each other and share ``kept``; a null id takes part in links
    but is nobody's component unless it is alone.  Other columns are not read; no rows give none.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), vector.alias("vector"))
    comparable = rows.where(finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0)
                            & F.col("group").isNotNull())
    # Equal vectors are compared once, however many there are.
    distinct = numbered(spark, comparable.groupBy("group", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("lowest")), "distinct-vectors", "node")
    order = ["group", "dims", "first"]
    kind = distinct.schema["group"].dataType
    tiles = numbered(spark, distinct.select(
        "group", F.size("vector").alias("dims"), F.col("vector")[0].alias("first"), "node", "copies", "vector")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_tiles, T.StructType(
            [T.StructField("group", kind), T.StructField("dims", T.IntegerType())]
            + [T.StructField(n, T.BinaryType()) for n in ("nodes", "copies", "units")]
            + [T.StructField(n, T.ArrayType(T.DoubleType())) for n in ("low", "high")])), "vector-tiles", "tile")
    ranges = tiles.select("group", "dims", "tile", "low", "high")
    meet = ranges.alias("a").join(ranges.alias("b"), ["group", "dims"]).where(
        (F.col("a.tile") <= F.col("b.tile")) & _near(2 - 2 * similarity)).select(
        F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))
    for side in "ab":
        meet = meet.join(tiles.select(F.col("tile").alias(side), *[
            F.col(c).alias(f"{side}_{c}") for c in ("nodes", "copies", "units")]), side)
    found = materialize(spark, meet.drop("a", "b").mapInArrow(
        _compare(similarity), "node long, links long, root long"), "vector-links")

    groups = connected_components(spark, found.select("node", "root"))
    placed = (distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    # Stored, so that Spark can split the join where one vector is very common.
    named = materialize(spark, placed.join(lowest, "component").select(
        "group", "vector", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-vectors")
    component = F.coalesce("component_id", "id")
    return rows.join(named, ["group", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
