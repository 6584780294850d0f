"""Stretches of words that repeat with a short period, found in grammar-compressed text.

Re-Pair replaces pairs of neighbouring symbols that occur again by new symbols, the
more frequent first, until no pair occurs twice; what is left is joined up pair by
pair.  Every place between two words is then the boundary of exactly one symbol, so
every run crosses the boundary of the smallest symbol that holds it whole.  Runs are
searched once per distinct symbol, copied to all places it stands for, and parts of
the same run are merged into the longest.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from candlelake.llm.rows import append_columns

# A run has at least this many words, and this many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4

# Stretches of words are compared by hashes modulo two primes; different ones pass for equal with a chance of 2^-60.
_PRIMES = np.array([[2147483647], [2147483629]])
_BASES = (911382323, 972663749)

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def pair_up(symbols: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """A grammar for the words of several texts; no symbol spans two of them.

    ``text`` numbers each word's text.  Returns an entry for each place between
    two words of a text: the symbol whose boundary it is, and where that
    symbol's words start, part and end; and each symbol's first entry.
    """
    start = np.arange(len(symbols))
    end = start + 1
    fresh = int(symbols.max(initial=0)) + 1
    made: list[tuple[np.ndarray, ...]] = []
    unsettled, number = np.ones(len(symbols), bool), np.zeros(len(symbols), np.int64)
    repeated = True
    while True:
        inside = text[start[1:]] == text[start[:-1]]
        if not inside.any():
            break
        if repeated:
            # A pair that occurred once stays alone, so only the others and new ones are counted.
            counted = np.flatnonzero(inside & unsettled[:-1])
            pairs = symbols[counted] * fresh + symbols[counted + 1]
            _, number[counted], times = np.unique(pairs, return_inverse=True, return_counts=True)
            often = times[number[counted]]
            unsettled[:] = False
            unsettled[counted] = often > 1
            # Each round takes all pairs that go before the pairs they overlap.  In
            # stretches of one word every other pair is taken.
            rank = np.zeros(len(symbols) + 1, np.int64)
            rank[counted + 1] = np.where(often > 1, often * (len(times) + 1) + number[counted] + 1, 0)
            peak = (rank[1:-1] > 0) & (rank[1:-1] >= rank[:-2]) & (rank[1:-1] >= rank[2:])
            repeated = bool(peak.any())
        if not repeated:
            # Nothing occurs twice any more: join neighbours two by two within each text.
            first = np.r_[True, text[start[1:]] != text[start[:-1]]]
            place = np.arange(len(start)) - np.maximum.accumulate(np.where(first, np.arange(len(start)), 0))
            peak, number = inside & (place[:-1] % 2 == 0), np.arange(len(symbols))
        at = np.flatnonzero(peak)
        streak = np.arange(len(at)) - np.maximum.accumulate(
            np.where(np.r_[True, np.diff(at) != 1], np.arange(len(at)), 0))
        at = at[streak % 2 == 0]
        new = number[at] + fresh
        made.append((new, start[at], end[at], end[at + 1]))
        fresh += len(inside) + 1
        symbols[at], end[at] = new, end[at + 1]
        unsettled[at] = unsettled[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, start, end, unsettled, number = (x[kept] for x in (symbols, start, end, unsettled, number))
    if not made:
        return (np.empty(0, np.int64),) * 5
    new, start, middle, end = map(np.concatenate, zip(*made))
    _, one, which = np.unique(new, return_index=True, return_inverse=True)
    return which, start, middle, end, one


class Stretches:
    """Compares stretches of one sequence of words by their hashes."""

    def __init__(self, words: np.ndarray):
        self.length = len(words)
        powers = np.ones((2, 1), np.int64)
        while powers.shape[1] <= self.length:
            step = np.array([[pow(b, powers.shape[1], int(p[0]))] for b, p in zip(_BASES, _PRIMES)])
            powers = np.concatenate([powers, powers * step % _PRIMES], axis=1)
        self.powers = powers[:, :self.length + 1]
        mixed = np.random.default_rng(1).permutation(np.arange(1, int(words.max(initial=0)) + 2))[words]
        sums = np.cumsum(mixed * self.powers[:, :-1] % _PRIMES, axis=1) % _PRIMES
        self.sums = np.concatenate([np.zeros((2, 1), np.int64), sums], axis=1)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` and, further on, from ``b`` are the same for ``length`` words."""
        x = (self.sums[:, a + length] - self.sums[:, a]) % _PRIMES
        y = (self.sums[:, b + length] - self.sums[:, b]) % _PRIMES
        return (x * self.powers[:, b - a] % _PRIMES == y).all(0)

    def reach(self, at: np.ndarray, period: np.ndarray, limit: np.ndarray, onward: bool) -> np.ndarray:
        """For how many words, at most ``limit``, what stands before or after ``at`` repeats a period further."""
        low, high = np.zeros_like(at), np.maximum(limit, 0)
        while (low < high).any():
            middle = (low + high + 1) // 2
            from_ = at if onward else at - middle - period
            good = self.same(from_, from_ + period, middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def crossing(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs in words ``start`` to ``end`` that hold the words on both sides of ``middle``.

    Returns the entry that each run belongs to, and its start, end and period.
    A run has two periods or more on one side of the middle, so its period is
    the distance to where the words at the middle occur again on that side.
    """
    stretches, total = Stretches(words), len(words)
    found: list[tuple[np.ndarray, ...]] = []
    # Three words together are found by their hash and place; shorter periods are tried at once.
    padded = np.r_[words, -1, -2].astype(np.uint64)
    three = padded[:-2] * np.uint64(0x9E3779B97F4A7C15) + padded[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + padded[2:]
    three = ((three * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(33)).astype(np.int64)
    keys = three * (total + 1) + np.arange(total)
    places = np.sort(keys)
    for onward in (True, False):
        entry = np.flatnonzero(end - start >= LEAST_WORDS)
        period = np.ones_like(entry)
        while len(entry):
            s, m, e = start[entry], middle[entry], end[entry]
            room = (e - m if onward else m - s) // 2
            # Periods from three words on: go to the next place with the same three words.
            far = np.flatnonzero((period >= 3) & (period <= room))
            anchor = m[far] if onward else m[far] - 3
            wanted = three[anchor] * (total + 1) + (anchor + period[far] if onward else anchor - period[far])
            spot = np.searchsorted(places, wanted) if onward else np.searchsorted(places, wanted, side="right") - 1
            hit = places[np.clip(spot, 0, total - 1)]
            real = (spot >= 0) & (spot < total) & (hit // (total + 1) == three[anchor])
            period[far] = np.where(real, np.abs(hit % (total + 1) - anchor), total + 1)
            live = period <= room
            entry, period, s, m, e, room = (x[live] for x in (entry, period, s, m, e, room))
            if not len(entry):
                break
            from_ = m if onward else m - 2 * period
            good = stretches.same(from_, from_ + period, period)
            x, q = entry[good], period[good]
            # How far the words go on repeating on this side, and then across the middle.
            if onward:
                after = middle[x] + q + stretches.reach(middle[x], q, end[x] - middle[x] - q, True)
                before = middle[x] - stretches.reach(middle[x] + q, q, middle[x] - start[x], False)
                reached = after - middle[x]
            else:
                before = middle[x] - q - stretches.reach(middle[x], q, middle[x] - start[x] - q, False)
                after = middle[x] + stretches.reach(middle[x] - q, q, end[x] - middle[x], True)
                reached = middle[x] - before
            full = ((after - before >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q))
                    & (before < middle[x]) & (after > middle[x]))
            found.append((x[full], before[full], after[full], q[full]))
            # Another run here has a period of over half of what this one covers on this side.
            period += 1
            period[good] = np.maximum(period[good], reached // 2 + 1)
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64),) * 4


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs in the texts that ``text`` numbers, as rows of start, end and period.

    A run is a stretch with a smallest period that no neighbouring word continues,
    with ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods at least.
    """
    which, start, middle, end, one = pair_up(words.copy(), text)
    symbol, before, after, period = crossing(words, start[one], middle[one], end[one])
    # From one place of each symbol to all of its places.
    places = np.argsort(which, kind="stable")
    times = np.bincount(which, minlength=len(one))
    first = np.cumsum(times) - times
    repeat = times[symbol]
    run = np.repeat(np.arange(len(symbol)), repeat)
    at = places[np.repeat(first[symbol], repeat) + np.arange(len(run)) - np.repeat(np.cumsum(repeat) - repeat, repeat)]
    shift = start[at] - start[one][symbol[run]]
    runs = np.column_stack([before[run] + shift, after[run] + shift, period[run]])
    # Parts of a run lie inside it and have its period.
    runs = runs[np.lexsort([-runs[:, 1], runs[:, 0], runs[:, 2]])]
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    runs = runs[reach > np.r_[-1, np.maximum.accumulate(reach)[:-1]]]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _compute(texts: list[str | None]) -> list[pa.Array]:
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    split = [(t or "").encode("utf-8", "replace").split() for t in texts]
    sizes = np.array([len(s) for s in split])
    offsets = np.r_[0, np.cumsum(sizes)]
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, offsets[-1])
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped)[:-1] == 0
    short = np.add.reduceat(np.r_[~kept, False], offsets[:-1]) * (sizes > 0) > 0
    collapsed = [b" ".join(w for w, k in zip(s, kept[a:]) if k) if cut else b" ".join(s)
                 for s, a, cut in zip(split, offsets, short)]
    fields = [runs[:, 0] - offsets[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], names=RUN.names)
    return [pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), rows),
            pa.array([c.decode("utf-8") for c in collapsed], pa.string())]


def periodic_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the runs of words that repeat with a short period in each text.

    Words are what ASCII white space separates, numbered from 0.  New columns:
    ``n_words``; ``runs``, by start and then period; and ``collapsed``, the text
    with one period left of each run, its words joined by one space.

    A null or empty text has no words, no runs and an empty ``collapsed``.  Each row
    is read by itself, so repeated rows and null ids need no care; an input column
    named like a new one is replaced, and no rows give none.
    """
    return append_columns(docs, text_col, [
        T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)),
        T.StructField("collapsed", T.StringType())], _compute, keep)
