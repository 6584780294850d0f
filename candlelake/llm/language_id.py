"""Language identification by rank-order n-gram profiles.

A language's profile ranks its most frequent letter n-grams.  A document gets
such a ranking too and is given the language whose profile puts the document's
n-grams least out of place.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from candlelake.llm.rows import append_columns

PROFILE_SIZE = 300
UNDETERMINED = "und"

_BOUNDARY = 1          # stands for everything between two words
_CHAR_BITS = 21        # a code point fits; three of them fit a 64-bit key
_COUNTED_AT_ONCE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """All 1- to 3-grams of a text's lower-cased words, as 64-bit keys; empty without letters.

    Every run of other characters counts as one word boundary.
    """
    data = (text or "").lower().encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(data, "<u4").astype(np.int64)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, _BOUNDARY)
    codes = np.concatenate(([_BOUNDARY], codes, [_BOUNDARY]))
    inside = codes != _BOUNDARY
    codes = codes[np.concatenate(([True], inside[1:] | inside[:-1]))]
    pairs = (codes[:-1] << _CHAR_BITS) | codes[1:]
    triples = (pairs[:-1] << _CHAR_BITS) | codes[2:]
    return np.concatenate((codes[codes != _BOUNDARY], pairs, triples))


def _ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent keys, most frequent first; ties by key."""
    keys, counts = np.unique(grams, return_counts=True)
    if len(keys) > size:
        least = -np.partition(-counts, size - 1)[size - 1]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.argsort(-counts, kind="stable")][:size]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum n-gram counts by language within a task before anything is shuffled.

    The n-grams that wait to be counted are bounded over all languages together.
    """
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = defaultdict(list)
    held: dict[str, int] = defaultdict(int)
    waits = 0

    def fold(lang: str) -> None:
        keys, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in totals:
            all_keys = np.concatenate((totals[lang][0], keys))
            keys, where = np.unique(all_keys, return_inverse=True)
            counts = np.bincount(where, np.concatenate((totals[lang][1], counts)))
        totals[lang] = keys, counts.astype(np.int64)
        held[lang] = 0

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            grams = ngrams(text.as_py())
            waiting[lang].append(grams)
            held[lang] += len(grams)
            waits += len(grams)
            while waits >= _COUNTED_AT_ONCE:
                most = max(held, key=held.__getitem__)
                waits -= held[most]
                fold(most)
    for lang in list(waiting):
        fold(lang)
    for lang, (keys, counts) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
            names=["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, over all labelled texts.

    Rows without a language or without letters teach nothing.  The result
    holds ``size`` numbers per language, however many documents there are.
    """
    counts = (labelled.where(F.col(lang_col).isNotNull())
              .select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .mapInArrow(_count_ngrams, "lang string, gram long, n long"))
    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= size))
    profiles: dict[str, list[int]] = defaultdict(list)
    for row in top.orderBy("lang", "rank").collect():
        profiles[row["lang"]].append(row["gram"])
    return dict(profiles)


def identify(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text",
             keep: list[str] | None = None, size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, read from each whole text.

    ``score`` is 1 for a text whose n-grams rank exactly as in the language's
    profile and 0 for one that shares none of them.  Of equally near languages
    the first by name is given.  A text that is null or has no letter gets
    ``und`` and 0, as does every text when nothing was learned.
    """
    langs = sorted(profiles)
    known = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.int64))
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)  # the last row: n-grams unknown to all
    for i, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def one(text: str | None) -> tuple[str, float]:
        own = _ranked(ngrams(text), size)
        if not len(own) or not len(known):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        theirs = ranks[np.where(known[at] == own, at, len(known))]
        apart = np.abs(theirs - np.arange(len(own))[:, None])
        distance = np.where(theirs < 0, size, apart).sum(axis=0)
        best = int(distance.argmin())
        return langs[best], float(1 - distance[best] / (size * len(own)))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = [one(t) for t in texts]
        return [pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64())]

    return append_columns(docs, text_col, [StructField("lang_pred", StringType()),
                                           StructField("score", DoubleType())], compute, keep)
