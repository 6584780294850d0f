"""Replacing some of a table's files by new ones, so that a job that dies leaves no half table behind."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from candlelake.sources.workspace import file_system


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Carry out the swaps in the table folder ``path`` that were decided but cut short."""
    fs, at = file_system(spark, path)
    for status in fs.listStatus(at(path)):
        name = status.getPath().getName()
        if name.startswith("_swap-") and fs.exists(at(os.path.join(path, name, "replaced", "_SUCCESS"))):
            _swap(spark, path, os.path.join(path, name))


def replace_files(spark: SparkSession, path: str, files: list[str], rows: DataFrame) -> None:
    """Put ``rows``, written as they are partitioned, in the place of the table's named files.

    The new files are written in a hidden folder of the table first.  If the job
    dies before they are complete, the table is as before; if it dies while they
    are swapped in, ``finish_swaps`` goes on where it stopped.
    """
    folder = os.path.join(path, f"_swap-{uuid.uuid4().hex}")
    rows.write.parquet(os.path.join(folder, "new"))
    # The list comes last: with it the swap is decided.
    spark.createDataFrame([(f,) for f in files], "value string").coalesce(1).write.text(
        os.path.join(folder, "replaced"))
    _swap(spark, path, folder)


def _swap(spark: SparkSession, path: str, folder: str) -> None:
    """Move the replaced files out and the new ones in; each moves once.

    Files moved out stay in ``folder``, where readers do not look.
    """
    fs, at = file_system(spark, path)
    for row in spark.read.text(os.path.join(folder, "replaced")).collect():
        old = at(os.path.join(path, row.value))
        if fs.exists(old):
            fs.rename(old, at(os.path.join(folder, f"old-{row.value}")))
    for status in fs.listStatus(at(os.path.join(folder, "new"))):
        name = status.getPath().getName()
        if name.startswith("part-"):
            fs.rename(status.getPath(), at(os.path.join(path, name)))
    fs.rename(at(folder), at(folder.replace("_swap-", "_swapped-")))
