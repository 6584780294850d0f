"""Numbering rows in order without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.sources.workspace import materialize


def numbered_in_order(spark: SparkSession, rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: each row's place by ``order``, from 0 and without gaps.

    Each task numbers a range of its own; a range starts where the rows of all
    earlier ones end, which a count per task tells.
    """
    # Stored, so that a task that runs again finds the rows in the ranges they had.
    ranged = materialize(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_row_in_task", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("_row_in_task", 33)
    before = Window.orderBy("_numbering_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(task.alias("_numbering_task")).count().select(
        "_numbering_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_rows_before"))
    return ranged.withColumn("_numbering_task", task).join(starts, "_numbering_task").select(
        *rows.columns, (F.col("_rows_before") + F.col("_row_in_task") - F.shiftleft("_numbering_task", 33)).alias(name))
