"""Removing runs of lines that an earlier text, or the same one further up, already has.

The smallest line digest of every few adjacent lines is a fingerprint, so two
texts that share so many lines in a row always share a fingerprint.  Around the
fingerprints that stand in several places, a match grows line by line both ways
for as long as the lines it takes in have occurred before in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.sources.workspace import materialize

# Lines in a row that must have occurred before, and so the shortest run that is deleted.
LEAST_LINES = 2
# Characters but blanks in the shortest run that is deleted; closing brackets and the like stay.
LEAST_CHARS = 80


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", least_lines: int = LEAST_LINES,
                        least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without the runs of lines that occurred before.

    Texts are ordered by id, lines by their place.  A line is repeated if it is
    one of ``least_lines`` adjacent lines that also stand further up, in an
    earlier text or in the same one without overlapping.  Repeated lines next to
    each other are a run; it is deleted if it has ``least_chars`` characters
    that are not blanks.  Returns the id, the text that is left, ``n_lines`` and
    ``n_removed``.

    Rows that repeat an id and its text are one document and get the same
    result.  A null text stays null and an empty one is a single empty line; an
    empty table gives no rows.  Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    # Two hashes, as one of 64 bits would clash among billions of texts.
    source = source.withColumn("key", F.struct(F.xxhash64("doc", "text").alias("a"), F.xxhash64("text", "doc").alias("b")))
    # 128 bits of SHA-256 stand for a line from here on: equal digests are equal lines.
    lined = materialize(spark, source.where("text is not null").select("doc", "key", F.expr(
        r"transform(split(text, '\n', -1), l -> substring(unhex(sha2(l, 256)), 1, 16))").alias("lines")
    ).where(F.size("lines") >= least_lines), "lines")

    smallest = f"""array_distinct(transform(sequence(0, size(lines) - {least_lines}), s -> array_min(
        transform(sequence(s, s + {least_lines - 1}), i -> struct(lines[i] as line, i as at))).at))"""
    marks = materialize(spark, lined.select("key", F.explode(F.expr(
        f"transform({smallest}, i -> struct(lines[i] as mark, i as at))")).alias("m")).select("key", "m.*"), "line-marks")
    place = F.struct("key", "at")
    shared = materialize(spark, marks.groupBy("mark").agg(F.min(place).alias("one"), F.max(place).alias("other"))
                         .where("one <> other").select("mark"), "shared-marks")
    spots = marks.join(shared, "mark", "left_semi").groupBy("key").agg(F.collect_set("at").alias("spots"))

    # Every few adjacent lines that hold a shared fingerprint, with all their digests.
    starts = f"""array_distinct(flatten(transform(spots, p -> sequence(
        greatest(0, p - {least_lines - 1}), least(p, size(lines) - {least_lines})))))"""
    groups = materialize(spark, lined.dropDuplicates(["key"]).join(spots, "key").select("doc", "key", F.explode(F.expr(
        f"transform({starts}, s -> struct(s as at, slice(lines, s + 1, {least_lines}) as lines))")).alias("g")
    ).select("doc", "key", "g.*"), "line-groups")
    place = F.struct("doc", "key", "at")
    # Stored, so that Spark can split the join where very many texts hold the same lines.
    first = materialize(spark, groups.groupBy("lines").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first <> last").select("lines", "first"), "first-lines")
    again = groups.join(first, "lines").where(f"key <> first.key or at >= first.at + {least_lines}").select("key", "at")

    in_text = Window.partitionBy("key").orderBy("at")
    gap = F.coalesce(F.col("at") > F.lag("at").over(in_text) + least_lines, F.lit(False))
    runs = (again.withColumn("gap", gap.cast("int")).withColumn("run", F.sum("gap").over(in_text))
            .groupBy("key", "run").agg(F.min("at").alias("start"), (F.max("at") + least_lines).alias("end"))
            .groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("runs")))

    # The outer transform names the lines, to split a text once.
    kept = F.expr(rf"""transform(array(split(text, '\n', -1)), lines -> transform(array_except(
        sequence(0, size(lines) - 1), flatten(transform(filter(runs, r -> length(translate(array_join(
            slice(lines, r.start + 1, r.end - r.start), ''), ' \t\r', '')) >= {least_chars}),
            r -> sequence(r.start, r.end - 1)))), i -> lines[i]))[0]""")
    judged = source.join(runs, "key", "left").withColumn("kept", F.when(F.col("runs").isNotNull(), kept))
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0))
    return judged.select(
        F.col("doc").alias(id_col),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(text_col),
        n_lines.cast("long").alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_removed"))
