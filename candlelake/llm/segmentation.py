"""SentencePiece encoding with the N best segmentations, and decoding.

All ways to cut a text into vocabulary pieces form a lattice.  A forward
Viterbi pass gives the best score of reaching each position; a backward A*
search uses these scores as exact estimates of what is left, so it finishes
the best segmentations first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from heapq import heappop, heappush, nsmallest
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlelake.llm.pieces import Vocabulary, vocabulary
from candlelake.llm.rows import append_columns

# Words whose segmentation a Python process remembers; a full memory is emptied.
REMEMBERED_WORDS = 400_000
# Characters of the words that are segmented together, and how long one of these may be.
CHARACTERS_AT_ONCE = 1 << 15
LONG_WORD = 1000
_LOWEST = float("-inf")
# Pieces are looked up by 64-bit hashes, of which the first bits name a slot.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 18
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)
_PIECE, _BEGINNING = np.uint8(1), np.uint8(2)


def forward_scores(word: str, pieces: Iterable[tuple[int, tuple[int, float]]]) -> tuple[list[float], list[int], float]:
    """Viterbi pass over the pieces found in a word: best score of reaching each position, where its last piece
    starts, and how far the second-best way through the word is behind.

    Of equally good ways the one whose last piece starts first (is longest) wins.
    """
    size = len(word)
    best, second, start_of = [_LOWEST] * (size + 1), [_LOWEST] * (size + 1), [0] * (size + 1)
    best[0] = 0.0
    for last, (length, score) in pieces:
        end = last + 1
        start = end - length
        reached = best[start] + score
        behind = second[start] + score
        if reached > best[end]:
            if best[end] > behind:
                behind = best[end]
            best[end], start_of[end] = reached, start
        elif reached > behind:
            behind = reached
        if behind > second[end]:
            second[end] = behind
    return best, start_of, best[size] - second[size]


def _spell(word: str, starts: list[int], vocab: Vocabulary) -> list[int]:
    ids: list[int] = []
    for start, end in zip(starts, starts[1:] + [len(word)]):
        piece = word[start:end]
        ids.extend([vocab.ids[piece]] if piece in vocab.ids else vocab.unknown(piece))
    return ids


def n_best(word: str, n: int, vocab: Vocabulary) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of a word as (score, piece ids), best first.

    Backward A* from the word's end.  Fewer are returned where the word has fewer.
    """
    pieces = list(vocab.pieces_in(word))
    best, _, _ = forward_scores(word, pieces)
    ends: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
    for last, (length, score) in pieces:
        ends[last + 1].append((last + 1 - length, score))
    order, found = count(), []
    agenda = [(-best[-1], len(word), next(order), 0.0, ())]
    while agenda and len(found) < n:
        _, at, _, behind, starts = heappop(agenda)
        if at == 0:
            found.append((behind, _spell(word, _unlink(starts), vocab)))
            continue
        for start, score in ends[at]:
            heappush(agenda, (-(best[start] + score + behind), start, next(order),
                              score + behind, (start, starts)))
    return found


def _unlink(path: tuple) -> list[int]:
    """The piece starts of a finished path, which shares its tail with other paths."""
    starts = []
    while path:
        start, path = path
        starts.append(start)
    return starts


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _with_room(held: np.ndarray, size: int) -> np.ndarray:
    """An array with ``size`` entries at least, doubled where it has fewer."""
    return held if size <= len(held) else np.append(held, np.empty(max(size, 2 * len(held)) - len(held), held.dtype))


class _Ways(NamedTuple):
    """The best segmentation of each of some words."""

    ids: np.ndarray      # of all words, one after another
    sizes: np.ndarray    # how many ids each word has
    scores: np.ndarray
    gaps: np.ndarray     # how far each word's second-best way is behind
    decodes: np.ndarray  # whether the ids write the word


class _Encoder:
    """Segments many words at once and remembers them: a Viterbi pass takes one step in all of them together."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        # The last entries are those of a character outside the vocabulary.
        self.unknown = vocab.processor.get_piece_size()
        self.lengths, self.scores = np.ones(self.unknown + 1, np.int64), np.full(self.unknown + 1, vocab.unknown_score)
        by_length = defaultdict(list)
        for piece, i in vocab.ids.items():
            self.lengths[i], self.scores[i] = len(piece), vocab.scores[piece]
            by_length[len(piece)].append(piece)
        self.longest = max(by_length)
        # By length: what each hash slot holds, its first piece and the most in one; the sorted hashes and their ids.
        slots = [np.zeros(1 << _SLOT_BITS, np.uint8) for _ in range(self.longest)]
        self.pieces = []
        for length in range(1, self.longest + 1):
            pieces, hashes = by_length[length], np.zeros(len(by_length[length]), np.uint64)
            for size, column in enumerate(_characters("".join(pieces)).reshape(-1, length).T, 1):
                hashes = (hashes + column) * _MULTIPLIER
                slots[size - 1][hashes >> _SLOT_SHIFT] |= _PIECE if size == length else _BEGINNING
            order = np.argsort(hashes)
            firsts = np.searchsorted(hashes[order] >> _SLOT_SHIFT, np.arange(1 << _SLOT_BITS)).astype(np.int32)
            most = np.bincount((hashes >> _SLOT_SHIFT).astype(np.int64), minlength=1).max()
            ids = np.array([vocab.ids[p] for p in pieces], np.int64)[order]
            known = np.append(hashes[order], np.zeros(most, np.uint64))
            self.pieces.append((slots[length - 1], firsts, int(most), known, ids))
        self.forget()

    def _found(self, joined: str, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each piece found in the joined words, ``longest`` at most, ends, and its id; by end, longest first."""
        codes = _characters(joined)
        found = np.zeros((len(codes) + 1, self.longest), np.int32)  # ids plus 1 by end, longest first
        found[1:, -1] = self.unknown + 1
        found[ends + 1, -1] = 0
        # From every place, read on for as long as a piece may begin like this.
        end, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for length, (slots, firsts, most, known, ids) in enumerate(self.pieces[:longest], 1):
            hashes = (hashes + codes[end]) * _MULTIPLIER
            end = end + 1
            slot = (hashes >> _SLOT_SHIFT).astype(np.int64)
            held = slots[slot]
            at = np.flatnonzero(held & _PIECE)
            place, wanted = firsts[slot[at]], hashes[at]
            for nth in range(most):
                same = np.flatnonzero(known[place + nth] == wanted)
                found[end[at[same]], -length] = ids[place[same] + nth] + 1
            more = np.flatnonzero(held & _BEGINNING)
            end, hashes = end[more], hashes[more]
            if len(end) and end[-1] == len(codes):
                end, hashes = end[:-1], hashes[:-1]
        at = np.flatnonzero(found)
        return at // self.longest, found.ravel()[at].astype(np.int64) - 1

    def _together(self, words: list[str]) -> _Ways:
        """``forward_scores`` and the way back for words that are not too long."""
        joined = " ".join(words) + " "  # a normalised text has no space
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        firsts = ends - lengths
        place = (np.arange(len(joined)) - np.repeat(firsts, lengths + 1)).astype(np.uint16)
        end, piece = self._found(joined, ends, int(lengths.max()))
        order = np.argsort(place[end], kind="stable")
        end, piece = end[order], piece[order]
        start, gain = end - self.lengths[piece], self.scores[piece]
        best, second = np.full(len(joined), _LOWEST), np.full(len(joined), _LOWEST)
        best[firsts] = 0.0
        last = np.zeros(len(joined), np.int64)  # the piece found that ends the best way to a place
        steps = np.searchsorted(place[end], np.arange(1, lengths.max() + 2))
        for low, high in zip(steps, steps[1:]):
            here, since, more = end[low:high], start[low:high], gain[low:high]
            reached, behind = best[since] + more, second[since] + more
            new = np.append(True, here[1:] != here[:-1])
            group, owner = np.flatnonzero(new), np.cumsum(new) - 1
            top = np.maximum.reduceat(reached, group)
            equal = np.flatnonzero(reached == top[owner])
            chosen = equal[np.append(True, owner[equal[1:]] != owner[equal[:-1]])]
            reached[chosen] = _LOWEST
            best[here[group]], last[here[group]] = top, chosen + low
            second[here[group]] = np.maximum.reduceat(np.maximum(reached, behind), group)
        used, at = np.zeros(len(joined), bool), ends
        while len(at):
            used[at] = True
            at = start[last[at]]
            at = at[place[at] > 0]
        at = np.flatnonzero(used)
        return self._written(words, joined, at, piece[last[at]], np.add.reduceat(used, firsts, dtype=np.int64),
                             best[ends], best[ends] - second[ends])

    def _written(self, words: list[str], joined: str, ends: np.ndarray, ids: np.ndarray, sizes: np.ndarray,
                 scores: np.ndarray, gaps: np.ndarray) -> _Ways:
        """The segmentations, with the ids that write characters outside the vocabulary."""
        decodes = np.ones(len(words), bool)
        strange = ids == self.unknown
        if strange.any():
            spelt = [self.vocab.unknown(joined[end - 1]) for end in ends[strange]]
            wide = np.ones(len(ids), np.int64)
            wide[strange] = list(map(len, spelt))
            firsts = np.cumsum(sizes) - sizes
            odd = np.flatnonzero(np.logical_or.reduceat(strange, firsts))
            ids, sizes = np.repeat(ids, wide), np.add.reduceat(wide, firsts)
            ids[np.repeat(strange, wide)] = list(chain.from_iterable(spelt))
            stops = np.cumsum(sizes)
            for i in odd:
                decodes[i] = self.vocab.writes(ids[stops[i] - sizes[i]:stops[i]].tolist(), words[i])
        return _Ways(ids.astype(np.int32), sizes, scores, gaps, decodes)

    def _alone(self, word: str) -> _Ways:
        """The same for one word of any length."""
        best, start_of, gap = forward_scores(word, self.vocab.pieces_in(word))
        starts, at = [], len(word)
        while at:
            at = start_of[at]
            starts.append(at)
        ids = _spell(word, starts[::-1], self.vocab)
        return _Ways(np.array(ids, np.int32), np.array([len(ids)]), np.array([best[-1]]), np.array([gap]),
                     np.array([self.vocab.writes(ids, word)]))

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        # Filled by word number, the ids one after another; both have room for more.
        self.ways = _Ways(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0), np.empty(0), np.empty(0, bool))
        self.firsts, self.written = np.empty(0, np.int64), 0
        self.others: dict[str, tuple[int, list[tuple[float, list[int]]]]] = {}

    def look_up(self, texts: list[list[str]]) -> np.ndarray:
        """The numbers of all texts' words; new ones are segmented, those of like length together."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), np.int64)
        new = list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1]
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        order = np.argsort(lengths, kind="stable")
        new, lengths = list(map(new.__getitem__, order.tolist())), lengths[order]
        long = int(np.searchsorted(lengths, LONG_WORD, "right"))
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths[:long]) // CHARACTERS_AT_ONCE)) + 1
        bounds = [0, *cuts, long] if long else []
        parts = [self._together(new[a:b]) for a, b in zip(bounds, bounds[1:])] + list(map(self._alone, new[long:]))
        if parts:
            ids, *columns = map(np.concatenate, zip(*parts))
            self.ways = _Ways(*[_with_room(c, size) for c, size in zip(
                self.ways, (self.written + len(ids), *[known + len(new)] * len(columns)))])
            self.firsts = _with_room(self.firsts, known + len(new))
            self.ways.ids[self.written:self.written + len(ids)] = ids
            for held, made in zip((self.firsts, *self.ways[1:]), (
                    self.written + np.cumsum(columns[0]) - columns[0], *columns)):
                held[known + order] = made
            self.written += len(ids)
        return numbers

    def other_ways(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """A word's segmentations from the second-best to the n-th, remembered too."""
        found = self.others.get(word)
        if found is None or found[0] < n:
            found = self.others[word] = n, n_best(word, n, self.vocab)[1:]
        return found[1][:n - 1]

    def alternatives(self, words: list[str], sizes: np.ndarray, scores: np.ndarray, gaps: np.ndarray,
                     n: int) -> list[dict]:
        """How the next ``n`` - 1 segmentations of a text differ from its best one.

        The n-th best segmentation changes only words among the ``n`` - 1 with
        the smallest gap to their second-best way, so A* runs on those alone.
        """
        ways = [(0.0, ())]
        closest = []
        for _ in range(min(n - 1, len(words))):
            closest.append(int(gaps.argmin()))
            gaps[closest[-1]] = np.inf
        for at in sorted(closest):
            first = int(sizes[:at].sum())
            changes = [(float(scores[at]) - score, {"first": first, "removed": int(sizes[at]), "ids": new})
                       for score, new in self.other_ways(words[at], n)]
            ways = nsmallest(n, [*ways, *((loss + more, (*done, change)) for loss, done in ways
                                          for more, change in changes)], key=lambda w: w[0])
        return [{"loss": loss, "changes": list(done)} for loss, done in ways[1:]]

    def encode(self, plain: list[str], n: int) -> tuple[np.ndarray, np.ndarray, list[float], list, list[bool]]:
        """Normalised texts' best piece ids, all in one; where each text's ids end; their scores; how
        the next ``n`` - 1 segmentations differ; and whether the ids decode to the text."""
        texts = list(map(self.vocab.segments, plain))
        stops = np.cumsum(list(map(len, texts)), dtype=np.int64)
        if not len(stops) or not stops[-1]:
            return (np.empty(0, np.int32), np.zeros(len(texts), np.int64), [0.0] * len(texts), [[] for _ in texts],
                    [True] * len(texts))
        words, ways = self.look_up(texts), self.ways
        sizes, scores, gaps, decodes = (column[words] for column in ways[1:])
        written = np.cumsum(sizes)
        ids = ways.ids[np.repeat(self.firsts[words] - written + sizes, sizes) + np.arange(written[-1])]
        parts = [slice(stop - len(text), stop) for stop, text in zip(stops, texts)]
        return (ids, np.append(0, written)[stops], [float(scores[p].sum()) for p in parts],
                [self.alternatives(text, sizes[p], scores[p], gaps[p], n) for text, p in zip(texts, parts)],
                [bool(decodes[p].all()) for p in parts])


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> _Encoder:
    """The latest model's encoder; an earlier one's remembered words are let go."""
    return _Encoder(vocabulary(model))


_CHANGE = pa.struct([("first", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])
_WAY = pa.struct([("loss", pa.float64()), ("changes", pa.list_(_CHANGE))])
FIELDS = [
    T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
    T.StructField("n_pieces", T.LongType()),
    T.StructField("piece_score", T.DoubleType()),
    T.StructField("alternatives", T.ArrayType(T.StructType([
        T.StructField("loss", T.DoubleType()),
        T.StructField("changes", T.ArrayType(T.StructType([
            T.StructField("first", T.IntegerType()), T.StructField("removed", T.IntegerType()),
            T.StructField("ids", T.ArrayType(T.IntegerType()))])))]))),
    T.StructField("decodes", T.BooleanType()),
]


def encode(docs: DataFrame, model: bytes, text_col: str = "text", n: int = 3,
           keep: list[str] | None = None) -> DataFrame:
    """``docs`` with each whole text's ``n`` best segmentations into vocabulary pieces.

    ``piece_ids``, ``n_pieces`` and ``piece_score`` give the best one.
    ``alternatives`` lists the next ones by how much they score below it
    (``loss``) and where they differ: ``removed`` ids from index ``first`` on
    give way to ``ids``.  ``decodes`` tells whether the ids decode to the
    normalised text.  A null or empty text has no pieces and a score of 0.
    """
    def compute(texts: list[str | None]) -> list[pa.Array]:
        encoder = _encoder(model)
        ids, ends, scores, alternatives, decodes = encoder.encode(list(map(encoder.vocab.normalize, texts)), n)
        offsets = np.append(0, ends)
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32())),
                pa.array(np.diff(offsets)), pa.array(scores, pa.float64()),
                pa.array(alternatives, pa.list_(_WAY)), pa.array(decodes, pa.bool_())]

    return append_columns(docs, text_col, FIELDS, compute, keep)


def decode(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids",
           text_col: str = "text") -> DataFrame:
    """``encoded`` with the text that its piece ids write; null ids write an empty text."""
    def compute(rows: list[list[int] | None]) -> list[pa.Array]:
        return [pa.array([vocabulary(model).decode(ids or []) for ids in rows], pa.string())]

    return append_columns(encoded, ids_col, [T.StructField(text_col, T.StringType())], compute)
