"""Counting a text's tokens without building them.

An Aho-Corasick automaton finds every vocabulary piece in one reading of a
word; the Viterbi recurrence then carries only the best score and its number
of pieces.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from candlelake.llm.pieces import Vocabulary, vocabulary
from candlelake.llm.rows import append_columns

# Words whose count a Python process remembers; a full memory is emptied.
REMEMBERED_WORDS = 500_000
_LOWEST = float("-inf")


class PieceCounter(dict):
    """The number of pieces in each word's best segmentation, remembered by word."""

    def __init__(self, vocab: Vocabulary):
        super().__init__()
        self.vocab = vocab

    def __missing__(self, word: str) -> int:
        """Best score wins; of equal scores the way whose last piece starts first.

        The automaton reports the pieces that end at a place longest first, so a
        later one replaces an earlier one only with a better score.
        """
        best, pieces = [_LOWEST] * (len(word) + 1), [0] * (len(word) + 1)
        best[0] = 0.0
        for last, (length, score) in self.vocab.pieces_in(word):
            start = last + 1 - length
            reached = best[start] + score
            if reached > best[last + 1]:
                known = word[start:last + 1] in self.vocab.scores
                best[last + 1] = reached
                pieces[last + 1] = pieces[start] + (
                    1 if known else len(self.vocab.unknown(word[start])))
        self[word] = pieces[-1]
        return pieces[-1]

    def count(self, text: str | None) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, self.vocab.segments(self.vocab.normalize(text))))


@lru_cache(maxsize=1)
def _counter(model: bytes) -> PieceCounter:
    """The latest model's counter; an earlier one's remembered words are let go."""
    return PieceCounter(vocabulary(model))


def count_tokens(docs: DataFrame, model: bytes, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the pieces in each whole text's best segmentation.

    It equals the number of ids that encoding the text gives.  A null or empty
    text has none.
    """
    def compute(texts: list[str | None]) -> list[pa.Array]:
        counter = _counter(model)
        return [pa.array([counter.count(t) for t in texts], pa.int64())]

    return append_columns(docs, text_col, [StructField("n_tokens", LongType())], compute, keep)
