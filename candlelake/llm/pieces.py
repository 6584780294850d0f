"""The pieces and scores of a SentencePiece vocabulary file, as the operators use them."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"  # stands for a space in pieces
# How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
# Words that a task counts before it encodes them.
REMEMBERED_WORDS = 400_000
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary:
    """Scored pieces, and the rule for text outside them.

    A character that is no piece of its own scores ``UNKNOWN_PENALTY`` below the
    worst piece and is written as its UTF-8 bytes where the vocabulary has byte
    pieces, else as the unknown piece.
    """

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(p.get_piece_size())
        self.ids = {p.id_to_piece(i): i for i in every
                    if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(p.id_to_piece(i)[3:-1], 16): i for i in every if p.is_byte(i)}
        self.unknown_id = p.unk_id()
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self._known = frozenset(p for p in self.scores if len(p) == 1)
        self._found = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            self._found.add_word(piece, (len(piece), score))
        self._found.make_automaton()
        self._by_words = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self._written = {i: piece.encode() for piece, i in self.ids.items()}
        self._written.update({i: bytes([b]) for b, i in self.bytes.items()})
        self._written[self.unknown_id] = "�".encode()

    def normalize(self, text: str | None) -> str:
        """The text as the vocabulary sees it, with its sign for spaces."""
        return self.processor.normalize(text or "")

    def segments(self, plain: str) -> list[str]:
        """A normalised text, cut where no piece can reach across (before each run of spaces).

        The best way to cut a text into pieces joins the best ways for its
        segments.  A vocabulary with pieces across words gives one segment.
        """
        if self._by_words and SPACE * 2 not in plain:
            return [s for s in plain.replace(SPACE, " " + SPACE).split(" ") if s]
        if self._by_words:
            return _SEGMENT.findall(plain)
        return [plain] if plain else []

    def pieces_in(self, word: str) -> Iterable[tuple[int, tuple[int, float]]]:
        """Every piece found in a word as (last index, (length, score)), by last index, longest first.

        A character outside the vocabulary counts as a piece.
        """
        found = self._found.iter(word)
        if self._known.issuperset(word):
            return found
        strange = [(i, (1, self.unknown_score)) for i, c in enumerate(word) if c not in self.scores]
        return sorted([*found, *strange], key=lambda f: (f[0], -f[1][0]))

    def unknown(self, char: str) -> list[int]:
        """The ids that write a character outside the vocabulary."""
        if self.bytes:
            return [self.bytes[b] for b in char.encode("utf-8", "replace")]
        return [self.unknown_id]

    def own_encoding(self, segments: list[str]) -> list[list[int]]:
        """How the vocabulary's own encoder writes segments that begin with a space's sign.

        The encoder puts one such sign before any text.
        """
        return self.processor.encode([s.removeprefix(SPACE).replace(SPACE, " ") for s in segments], num_threads=1)

    def writes(self, ids: list[int], plain: str) -> bool:
        """Whether the ids write just this part of a normalised text."""
        return b"".join(map(self._written.__getitem__, ids)) == plain.encode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The normalised text that the ids write, without the space put before its first word."""
        written = b"".join(map(self._written.__getitem__, ids)).decode("utf-8", "replace")
        return written.replace(SPACE, " ").removeprefix(" ")


def read_model(path: str) -> bytes:
    """A vocabulary file's bytes; they travel with the tasks, so only the caller needs the file."""
    with open(path, "rb") as f:
        return f.read()


def learn_scores(docs: DataFrame, model: bytes, text_col: str = "text") -> bytes:
    """The vocabulary as a unigram model: each piece's score is its log frequency in ``docs``.

    The scores of a BPE vocabulary are merge ranks, which cannot be added up
    along a text.  Its own encoding is counted over all texts, and one is added
    to each count, so that every piece stays possible.  A task encodes each word
    once and counts it as often as it occurs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, words = vocabulary(model), Counter()
        seen = np.zeros(vocab.processor.get_piece_size(), np.int64)

        def settle() -> None:
            encoded = vocab.own_encoding(list(words))
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(e) for e in encoded])
            np.add.at(seen, np.fromiter(chain.from_iterable(encoded), np.int64, len(times)), times)
            words.clear()

        for batch in batches:
            for text in batch.column(0):
                words.update(vocab.segments(vocab.normalize(text.as_py())))
                if len(words) > REMEMBERED_WORDS:
                    settle()
        settle()
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], names=["piece", "n"])

    counts = dict(map(tuple, docs.select(text_col).where(F.length(text_col) > 0).mapInArrow(
        count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect()))
    learned = sentencepiece_model_pb2.ModelProto.FromString(model)
    learned.trainer_spec.model_type = learned.trainer_spec.UNIGRAM
    scored = vocabulary(model).ids.values()
    total = sum(counts.get(i, 0) for i in scored) + len(scored)
    for i in scored:
        learned.pieces[i].score = math.log((counts.get(i, 0) + 1) / total)
    return learned.SerializeToString(deterministic=True)


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary, built once in each Python process, which keeps a file's own and one with learned scores."""
    return Vocabulary(model)
