"""Keeping a gold table's files in the declared order of symbol and event time.

Hourly appends each cover all symbols, so after a day a symbol's rows lie in every
file.  A sweep finds the files whose key ranges overlap, or that are badly filled, and
rewrites only these.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators.ordering import numbered_in_order
from candlelake.sources.swap import finish_swaps, replace_files

CLUSTER_KEY = ["symbol", "event_time"]


def file_name() -> F.Column:
    return F.element_at(F.split(F.input_file_name(), "/"), -1)


@dataclass
class Group:
    """Files that stand next to each other in key order, to be kept (one file) or rewritten together."""

    files: list[str]
    rows: int
    last: tuple

    def parts(self, limit: int) -> int:
        return -(-self.rows // limit)

    def fullest(self, limit: int) -> int:
        return -(-self.rows // self.parts(limit))


def plan_groups(files: list[tuple[str, int, tuple, tuple]], limit: int) -> list[Group]:
    """Group (name, rows, first key, last key) so that no two groups overlap and neighbours do not fit in one file.

    Neighbouring files then hold more than ``limit`` rows together, so there are fewer than
    twice as many as full ones would need.
    """
    groups: list[Group] = []

    def add(group: Group) -> None:
        while groups and groups[-1].fullest(limit) + group.fullest(limit) <= limit:
            before = groups.pop()
            group = Group(before.files + group.files, before.rows + group.rows, max(before.last, group.last))
        groups.append(group)

    for name, rows, first, last in sorted(files, key=lambda f: (f[2], f[3])):
        group = Group([name], rows, last)
        while groups and first < groups[-1].last:
            before = groups.pop()
            group = Group(before.files + group.files, before.rows + group.rows, max(before.last, group.last))
        add(group)
    return groups


def recluster(spark: SparkSession, path: str, limit: int = 20_000) -> list[str]:
    """One sweep over the table at ``path``; returns the names of the files it replaced.

    Afterwards no two files' key ranges overlap, none holds more than ``limit``
    rows, and there are at most twice as many as full ones would need.  A second
    sweep changes nothing.  Rows whose key is null come first.
    """
    finish_swaps(spark, path)
    table = spark.read.parquet(path)
    key = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CLUSTER_KEY])
    # One row per file reaches this process: its range and size, not its rows.
    files = [(r["file"], r["rows"], *[tuple(x.encode() for x in r[end]) for end in ("first", "last")])
             for r in table.groupBy(file_name().alias("file")).agg(
                 F.count(F.lit(1)).alias("rows"), F.min(key).alias("first"), F.max(key).alias("last")).collect()]
    work = [g for g in plan_groups(files, limit) if len(g.files) > 1 or g.rows > limit]
    if not work:
        return []
    plan, start, part = [], 0, 0
    for number, group in enumerate(work):
        plan += [(f, number, start, group.rows, part, group.parts(limit)) for f in group.files]
        start, part = start + group.rows, part + group.parts(limit)
    planned = spark.createDataFrame(plan, "_file string, _group int, _start long, _rows long, _part int, _parts int")
    replaced = [row[0] for row in plan]
    rows = spark.read.schema(table.schema).parquet(*[f"{path}/{f}" for f in replaced]).withColumn("_file", file_name())
    placed = numbered_in_order(spark, rows.join(planned, "_file"), ["_group", *CLUSTER_KEY], "_place")
    target = F.col("_part") + F.floor((F.col("_place") - F.col("_start")) * F.col("_parts") / F.col("_rows"))
    replace_files(spark, path, replaced, placed.withColumn("_target", target.cast("int"))
                  .repartitionById(part, F.col("_target")).sortWithinPartitions(*CLUSTER_KEY).select(*table.columns))
    return replaced


def with_file(table: DataFrame) -> DataFrame:
    """A table's rows with the name of the ``file`` that holds each."""
    return table.withColumn("file", file_name())
