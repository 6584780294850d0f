"""Finding benchmark passages in a corpus, small edits included.

By the q-gram lemma a passage of m characters that was changed by at most k
edits still shares m - q + 1 - q * k of its q-grams with the original, and
these lie within k diagonals of each other.  Counting shared q-grams in
overlapping diagonal bands therefore finds every region that can be a copy;
a banded alignment decides which ones are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.llm.rows import append_columns

Q = 10
# Edits allowed per character of a passage.
EDIT_RATE = 0.08
# Characters of benchmark text searched for in one pass over the corpus; more text takes more passes.
BLOCK_CHARS = 4_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_FAR = 1 << 30


def plain_codes(text: str | None) -> np.ndarray:
    """Code points with A-Z lower-cased and every white-space character a space; same length."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    codes += np.uint32(32) * ((codes >= 65) & (codes <= 90))
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each position on.

    Hashes of spans are joined pairwise: 2, 4, 8 characters and the last 2.
    """
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    two = codes[:-1] * _MULTIPLIER + codes[1:]
    four = two[:-2] * _MULTIPLIER + two[2:]
    eight = four[:-4] * _MULTIPLIER + four[4:]
    return (eight[:-2] * _MULTIPLIER + two[8:]) * _MULTIPLIER


@dataclass(frozen=True)
class Passages:
    """A block of benchmark passages, indexed by q-gram."""

    codes: list[np.ndarray]
    sizes: np.ndarray
    budgets: np.ndarray    # edits allowed for each passage
    hashes: np.ndarray     # sorted q-gram hashes ...
    owner: np.ndarray      # ... the passage each comes from
    offset: np.ndarray     # ... and its position there
    present: np.ndarray    # which leading bits occur among the hashes

    @classmethod
    def build(cls, texts: list[str]) -> Passages:
        codes = [plain_codes(t) for t in texts]
        grams = [qgram_hashes(c) for c in codes]
        hashes = np.concatenate(grams)
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        sizes = np.array([len(c) for c in codes])
        # A short passage allows fewer edits, so that one shared q-gram at least is required.
        budgets = np.minimum((sizes * EDIT_RATE).astype(int), (sizes - Q) // Q)
        return cls(codes, sizes, np.maximum(budgets, 0), hashes[order],
                   np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order],
                   np.concatenate([np.arange(len(g)) for g in grams])[order], present)

    def regions(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """Passages and the diagonals (position in the text less position in the passage;
        first and past the last) that share enough q-grams for a copy within the budget."""
        grams = qgram_hashes(codes)
        at = np.flatnonzero(self.present[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.hashes, grams[at], "left")
        hits = np.searchsorted(self.hashes, grams[at], "right") - first
        if not hits.any():
            return []
        each = np.repeat(first - np.concatenate(([0], np.cumsum(hits)[:-1])), hits) + np.arange(hits.sum())
        owner = self.owner[each]
        diagonal = np.repeat(at, hits) - self.offset[each]
        # Bands are 2k + 2 diagonals wide and start every k + 1, so any k + 1 neighbours share one.
        step = self.budgets[owner] + 1
        band = diagonal // step
        keys = np.stack((np.concatenate((owner, owner)), np.concatenate((band, band - 1))))
        order = np.lexsort(keys[::-1])
        owner, band = keys[:, order]
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(band) != 0))))
        shared = np.diff(np.concatenate((starts, [len(owner)])))
        owner, band = owner[starts], band[starts]
        budget = self.budgets[owner]
        enough = shared >= self.sizes[owner] - Q + 1 - Q * budget
        regions: list[tuple[int, int, int]] = []
        for o, b in zip(owner[enough].tolist(), band[enough].tolist()):
            if regions and regions[-1][0] == o and b <= regions[-1][2] + 2:
                regions[-1] = o, regions[-1][1], b
            else:
                regions.append((o, b, b))
        steps = self.budgets + 1
        return [(o, int(b * steps[o]), int((last + 2) * steps[o])) for o, b, last in regions]

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Copies in a text as (passage, start, end, edits), one per passage and place."""
        codes = plain_codes(text)
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for owner, first, past in self.regions(codes):
            passage, budget = self.codes[owner], int(self.budgets[owner])
            low = max(0, first - budget)
            window = codes[low:max(low, past + budget + len(passage))]
            edits, end = align(passage, window, first - budget - low, past - first + 2 * budget)
            if edits <= budget:
                found = owner, max(0, low + end - len(passage)), low + end, edits
                place = owner, (low + end) // max(1, len(passage))
                if place not in best or edits < best[place][3]:
                    best[place] = found
        return sorted(best.values(), key=lambda m: (m[1], m[0]))


def align(passage: np.ndarray, window: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into some part of the window, and where that part ends.

    Only alignments on the ``width`` diagonals from ``low`` on are looked at.
    """
    exact = window.tobytes().find(passage.tobytes())
    if exact >= 0 and exact % passage.itemsize == 0:
        return 0, exact // passage.itemsize + len(passage)
    span = np.arange(width)
    row = np.where((low + span >= 0) & (low + span <= len(window)), 0, _FAR)
    padded = np.append(window, window.dtype.type(0))
    for i, char in enumerate(passage):
        column = low + i + span            # characters of the window used before this step
        inside = (column >= 0) & (column < len(window))
        same = padded[np.where(inside, column, len(window))] == char
        kept = np.where(inside, row + ~same, _FAR)
        dropped = np.concatenate((row[1:], [_FAR])) + 1
        row = np.minimum(kept, dropped)
        row = np.minimum.accumulate(row - span) + span
        row[(column + 1 > len(window)) | (column + 1 < 0)] = _FAR
    end = int(row.argmin())
    return int(row[end]), low + len(passage) + end


_MATCH = T.StructType([T.StructField("item", T.StringType()), T.StructField("start", T.IntegerType()),
                       T.StructField("end", T.IntegerType()), T.StructField("edits", T.IntegerType())])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str):
    """The benchmark's texts in blocks of bounded size; one block is held at a time."""
    held, chars = [], 0
    texts = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(
        F.length(text_col) >= Q).distinct()
    for item, text in texts.toLocalIterator():
        held.append((item, text))
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``leaks``: the benchmark passages that each whole text holds.

    A leak has the item's id, the place in the text (the start is exact up to
    the edits) and the number of edits, at most 8 in 100 characters.  Case of
    A-Z and kinds of white space make no difference.  Passages shorter than 10
    characters are not searched for.  Null and empty texts, and any text when
    there is no benchmark, have an empty list.
    """
    found = docs.withColumn("leaks", F.array().cast(T.ArrayType(_MATCH)))
    for i, block in enumerate(_blocks(benchmark, item_id_col, item_text_col)):
        items = [b[0] for b in block]
        passages = Passages.build([b[1] for b in block])

        def compute(texts, items=items, passages=passages):
            return [pa.array([[{"item": items[m[0]], "start": m[1], "end": m[2], "edits": m[3]}
                               for m in passages.matches(t)] for t in texts],
                             pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()),
                                                 ("end", pa.int32()), ("edits", pa.int32())])))]

        more = f"_leaks_{i}"
        found = append_columns(found, text_col, [T.StructField(more, T.ArrayType(_MATCH))], compute)
        found = found.withColumn("leaks", F.concat("leaks", more)).drop(more)
    return found if keep is None else found.select(*keep, "leaks")
