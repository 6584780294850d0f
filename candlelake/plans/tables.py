"""Silver table upkeep: schema evolution, compaction and insert-only merges.

All three work on a silver table stored as files partitioned by local
``date`` and ``hour``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators.dedup import dedup_snapshots
from candlelake.plans.load import hours_predicate
from candlelake.schemas import SILVER_COLUMNS, SILVER_KEY, SILVER_PARTITIONS
from candlelake.sources import materialize


def append_silver(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a silver table; rows may carry columns older files lack.

    Existing files are never rewritten: readers merge the schemas.
    """
    (rows.repartition(*SILVER_PARTITIONS)
     .write.mode("append").partitionBy(*SILVER_PARTITIONS).format(fmt).save(path))


def read_evolved(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table whose later writes added columns; older rows read null in them.

    Columns come back in silver order, then the added ones.
    """
    df = spark.read.format(fmt).option("mergeSchema", "true").load(path)
    added = [c for c in df.columns if c not in SILVER_COLUMNS]
    return df.select(*SILVER_COLUMNS, *added)


def compact_partitions(spark: SparkSession, src: str, dst: str,
                       finished_before: str | None = None,
                       max_records_per_file: int | None = None,
                       fmt: str = "parquet",
                       hours: list[tuple] | None = None) -> DataFrame:
    """Copy ``src`` to the separate table ``dst``, its finished hours in fewer, larger files.

    An hour is finished when it ends at or before ``finished_before``
    ('YYYY-MM-DD HH:MM', local); by default every hour is.  ``hours`` limits
    the copy to the listed (date, hour) partitions.  A finished hour gets one
    file; only if that would exceed ``max_records_per_file`` is it split, by a
    hash of its keys, so that several tasks write a very large hour.
    Unfinished hours keep as many files as they had.
    Raises when an hour's row count differs from its source.  Returns a row per
    hour: date, hour, rows, finished, files_before, files_after.
    """
    source = spark.read.format(fmt).load(src).withColumn("_file", F.input_file_name())
    if hours is not None:
        source = source.where(hours_predicate(hours))
    finished = F.lit(True)
    if finished_before is not None:
        start = F.to_timestamp_ntz(F.concat_ws(" ", F.col("date").cast("string"),
                                               F.format_string("%02d:00", F.col("hour"))))
        finished = start + F.expr("INTERVAL 1 HOUR") <= F.lit(finished_before).cast("timestamp_ntz")
        finished = F.coalesce(finished, F.lit(False))
    stats = source.groupBy(*SILVER_PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("_file").alias("files_before")).withColumn(
        "finished", finished)
    files = F.ceil(F.col("rows") / F.lit(max_records_per_file)) if max_records_per_file else F.lit(1)
    # One plan row per hour; adaptive execution broadcasts it while it is small.
    # An hour without event time has a null date and hour.
    plan = stats.select(*[F.col(c).alias(f"_{c}") for c in SILVER_PARTITIONS], "finished", files.alias("_files"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SILVER_PARTITIONS]
    planned = source.join(plan, same)
    compacted = (planned.where("finished")
                 .withColumn("_part", F.pmod(F.xxhash64(*SILVER_KEY), F.col("_files")))
                 .repartition(*SILVER_PARTITIONS, "_part")
                 .sortWithinPartitions(*SILVER_PARTITIONS, "symbol", "event_time"))
    # One task for each file of the few hours that are still being written.
    current = sorted(r[0] for r in planned.where("not finished").select("_file").distinct().collect())
    carried = (planned.join(spark.createDataFrame(list(enumerate(current)), "_number int, _file string"), "_file")
               .repartitionById(max(1, len(current)), F.col("_number")))
    for rows in (compacted, carried) if current else (compacted,):
        writer = (rows.select(*[c for c in source.columns if c != "_file"])
                  .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy(*SILVER_PARTITIONS).format(fmt))
        if max_records_per_file and rows is compacted:
            writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
        writer.save(dst)
    after = (spark.read.format(fmt).load(dst).withColumn("_file", F.input_file_name())
             .groupBy(*[F.col(c).alias(f"_{c}") for c in SILVER_PARTITIONS]).agg(
                 F.count(F.lit(1)).alias("rows_after"), F.countDistinct("_file").alias("files_after")))
    report = stats.join(after, same, "left")
    bad = report.where(F.coalesce(F.col("rows_after"), F.lit(0)) != F.col("rows")).limit(1).collect()
    if bad:
        raise RuntimeError(f"compaction changed the row count of partition {bad[0].asDict()}")
    return report.select(*SILVER_PARTITIONS, "rows", "finished", "files_before", "files_after")


def merge_new_keys(spark: SparkSession, silver_path: str, typed_batch: DataFrame,
                   fmt: str = "parquet") -> DataFrame:
    """Insert-only merge of a batch of typed messages into an existing silver table.

    A key already in silver keeps its row; a new key is inserted from its
    earliest message in the batch.  New rows are appended to their own
    partitions, so only partitions receiving keys change, and merging the
    same batch again inserts nothing.  Returns the inserted rows' count per
    partition.
    """
    candidates = materialize(spark, dedup_snapshots(typed_batch).select(*SILVER_COLUMNS), "merge_candidates")
    hours = [tuple(r) for r in candidates.select(*SILVER_PARTITIONS).distinct().collect()]
    existing = (spark.read.format(fmt).load(silver_path).where(hours_predicate(hours))
                .select(*[F.col(c).alias(f"_{c}") for c in SILVER_KEY]))
    # An event time out of range is null in both, and still the same key.
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SILVER_KEY]
    fresh = candidates.join(existing, same, "left_anti")
    # The new rows are computed from the table they are appended to, so they
    # are stored in the shared folder first: a lost executor then rereads
    # them, never recomputes them from the half-written table.
    staged = materialize(spark, fresh, "merge_batch")
    counts = staged.groupBy(*SILVER_PARTITIONS).count().collect()
    if counts:
        append_silver(staged, silver_path, fmt)
    return spark.createDataFrame([(r["date"], r["hour"], r["count"]) for r in counts],
                                 "date date, hour int, inserted bigint")
