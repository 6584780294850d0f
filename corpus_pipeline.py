"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of
``docs``; its result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import (decontamination, exact_dedup, jaccard_join, language_id, queries,
                            segmentation)
from candlelake.llm.pieces import learn_scores, read_model
from candlelake.sources.tables import TableSet
from candlelake.sources.workspace import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in no language: null, empty or without a letter."""
    profiles = language_id.learn_profiles(docs)
    # The prediction stands beside the columns of docs, whatever these are called.
    named = language_id.identify(docs.select("text", F.struct("*").alias("doc")), profiles)
    return named.where(F.col("lang_pred") != language_id.UNDETERMINED).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its word shingles."""
    return jaccard_join.drop_similar(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = TableSet(tables_dir).read(spark, "benchmark")
    searched = decontamination.find_passages(docs.select("text", F.struct("*").alias("doc")), benchmark)
    return searched.where(F.size("leaks") == 0).select("doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn each text into vocabulary piece ids, with its next best segmentations."""
    return segmentation.encode(docs, learn_scores(docs, read_model(queries.vocabulary_path())),
                               keep=["doc_id", "lang", "source"])


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``, each stored in the shared folder."""
    docs = TableSet(tables_dir).read(spark, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
