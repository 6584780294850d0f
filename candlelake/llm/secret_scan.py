"""Finding credentials in texts, and telling live ones from copied examples.

Patterns find the candidates.  How many owners and repositories hold the same
value then says what it is: a key in many owners' texts is an example that
people copy, one that a single owner has looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.rows import numbered
from candlelake.sources.workspace import materialize

# Kinds of secrets in the order in which they are listed: name, pattern, the
# group that holds the value, and the least length of that value.
KINDS = [
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of 16 or more is what remains of all runs once the shorter ones are dropped.
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# Long mixed tokens that no pattern names; they count as secrets only if few owners have them.
OWNED = ("owned", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+", 0, 20)
# A value that more owners than this hold is a copied example.
MOST_OWNERS = 3

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, number: int, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern as (start, kind, end, digest of the value), by start.

    Positions add up from the lengths of the matches and of the text between them.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        value = F.regexp_extract(part["hit"], pattern, group) if group else part["hit"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"),
                        F.sha2(value, 256).alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(value) >= least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind[0]) for kind in [*KINDS, OWNED]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source", repository_col: str = "doc_id") -> DataFrame:
    """The secrets in each whole text, and how many look live.

    Returns one row per input row: the id; ``n_assign``, ``n_access`` and
    ``n_hex``; ``base``, what the patterns found, as ``kind:start:end`` in code
    points by start and kind; ``spans``, the same with mixed tokens of 20
    characters or more that at most three owners hold; ``n_live`` and
    ``n_examples``, the spans whose value at most three owners hold, and the rest;
    ``holders``, for each of ``spans`` how many owners and repositories hold its value.

    Every row counts towards its own owner and repository.  Null owners count as
    one owner, a null text as an empty one; a text without secrets has zeros
    and empty lists.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [_spans(text, i, *kind[1:]) for i, kind in enumerate([*KINDS, OWNED])]
    stored = numbered(spark, docs.select(
        F.col(id_col).alias("doc"), F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        *[f.alias(kind[0]) for f, kind in zip(found, [*KINDS, OWNED])]), "secret-spans")
    base = F.array_sort(F.concat(*[F.col(kind[0]) for kind in KINDS]))

    # A mixed token inside a span that a pattern found adds nothing.
    new = F.filter(OWNED[0], lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"])))
    rows = stored.withColumn("base", base).withColumn("all", F.concat("base", new))
    spans = rows.where(F.size("all") > 0).select("_row", "owner", "repository", F.explode("all").alias("span"))
    # Stored, so that Spark can split the join where very many texts hold one value.
    holders = materialize(spark, spans.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
                          .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
                          .groupBy("value").agg(F.count(F.lit(1)).alias("owners"),
                                                F.sum("repositories").alias("repositories")), "secret-holders")
    judged = (spans.withColumn("value", F.col("span.value")).join(holders, "value")
              .withColumn("live", F.col("owners") <= MOST_OWNERS)
              .where(F.col("live") | (F.col("span.kind") < len(KINDS)))
              .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "owners", "repositories"))).alias("judged"),
                                   F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_examples")))
    return rows.join(judged, "_row", "left").select(
        F.col("doc").alias(id_col),
        *[F.size(kind[0]).cast("long").alias(f"n_{kind[0]}") for kind in KINDS],
        _listed(F.col("base")).alias("base"), F.coalesce(_listed(F.col("judged")), F.lit("")).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
        F.coalesce(F.transform("judged", lambda s: F.struct(s["owners"], s["repositories"])),
                   F.array().cast("array<struct<owners:long,repositories:long>>")).alias("holders"))
