"""The corpus operators applied to a folder's whole ``documents`` table.

Each function takes (spark, folder) and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm import (decontamination, exact_dedup, jaccard_join, language_id,
                            line_dedup, secret_scan, segmentation,
                            token_counts, vector_dedup)
from candlelake.llm.pieces import learn_scores, read_model
from candlelake.llm.rows import fold_of
from candlelake.sources.tables import TableSet

# The vocabulary file read from the folder that TOKENIZER_DIR names.
VOCABULARY_FILE = "piece_bpe_32k.model"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for the case of A-Z."""
    return exact_dedup.exact_copies(spark, TableSet(tables_dir).read(spark, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that nothing was learned from, so that
    accuracy can be read off them.
    """
    docs = TableSet(tables_dir).read(spark, "documents").select(
        "doc_id", "text", "lang", (fold_of(F.col("doc_id"), 4) == 2).alias("held_out"))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    return language_id.identify(docs, profiles, keep=["doc_id", "held_out"])


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's three best segmentations into vocabulary pieces, and whether it decodes."""
    docs = TableSet(tables_dir).read(spark, "documents")
    return segmentation.encode(docs, learn_scores(docs, read_model(vocabulary_path())), keep=["doc_id"])


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens every document has."""
    docs = TableSet(tables_dir).read(spark, "documents")
    return token_counts.count_tokens(docs, learn_scores(docs, read_model(vocabulary_path())), keep=["doc_id"])


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: texts that share three quarters of their shingles."""
    return jaccard_join.similar_groups(spark, TableSet(tables_dir).read(spark, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold a benchmark passage, small edits included; one row per place."""
    tables = TableSet(tables_dir)
    found = decontamination.find_passages(tables.read(spark, "documents"),
                                          tables.read(spark, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").cast("long").alias("item_id"), "leak.start", "leak.end", "leak.edits")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document; a source counts as the owner, a document as its repository."""
    found = secret_scan.find_secrets(spark, TableSet(tables_dir).read(spark, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_live", "n_examples", "holders")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one already has."""
    return line_dedup.drop_repeated_lines(spark, TableSet(tables_dir).read(spark, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's group of near copies among those with its label."""
    return vector_dedup.near_copies(spark, TableSet(tables_dir).read(spark, "embeddings"))
