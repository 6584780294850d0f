"""The shared folder where jobs write intermediate and output tables.

Jobs that write tables (silver, gold, compaction, stream checkpoints) put
them under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach, in a new sub-folder per run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return os.path.join(shared_folder(spark), "candlelake", f"{name}-{uuid.uuid4().hex}")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that ``path`` lies in, and the constructor of its paths."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    fs, at = file_system(spark, path)
    return bool(fs.exists(at(path)))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Cuts the lineage: later steps (and recomputation after a lost executor)
    read the stored rows instead of recomputing their plan, which matters
    when that plan reads a table the job is about to change.
    """
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
