"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.sources.workspace import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each linked ``node`` with the smallest node it can reach, as ``component``.

    ``links`` has two columns of node numbers.  Every step hangs each node's
    neighbours under the smallest node among them, first the larger ones, then
    the smaller ones, until only stars are left; the number of steps grows with
    the logarithm of the longest path.  No links give no rows.
    """
    a, b = links.columns
    stars = materialize(spark, links.select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    ).where("node <> component").distinct(), "links")
    before = None
    while True:
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.min("component").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        larger = (both.join(lowest, "node").where("component > node")
                  .select(F.col("component").alias("node"), F.col("low").alias("component"))
                  .distinct())
        low = larger.groupBy("node").agg(F.min("component").alias("low"))
        smaller = (larger.join(low, "node")
                   .select(F.explode(F.array(
                       F.struct("node", F.col("low").alias("component")),
                       F.struct(F.col("component").alias("node"), F.col("low").alias("component"))))
                       .alias("link"))
                   .select("link.*").where("node <> component").distinct())
        stars = materialize(spark, smaller, "links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
