"""Packing of token ids into sequences under several limits at once.

A sequence holds at most so many tokens, so many segments (pieces of texts, which attention
must keep apart) and so many tokens that bear loss.  Each text is a vector of these three
sizes, and packing is vector bin packing by the dot-product heuristic: of the waiting pieces
that fit, the one whose sizes agree best with what is left of the sequence goes in.

Each task packs the texts it reads, with a bounded number of pieces waiting, so nothing is
shuffled and a task that is run again gives the same sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_store import WordEncoder

#: Pieces that wait in a task at a time; more of them leave smaller gaps and take longer.
WAITING = 2048
#: Bytes of ids in a batch that a task hands on.
BATCH_BYTES = 8 << 20
#: Sequences of a task are numbered from its number times this.
NUMBERS = 1 << 40
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, n_loss long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What a sequence may hold."""

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("each limit must be at least 1")


@dataclass(frozen=True)
class Piece:
    """``length`` tokens of a text from ``start`` on.  Tokens from ``loss_from`` on bear loss."""

    text: Any
    start: int
    length: int
    loss_from: int = 0

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.loss_from))

    def fitting(self, tokens: int, loss: int) -> int:
        """The longest beginning with at most so many tokens and tokens that bear loss."""
        return min(self.length, tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return replace(self, length=length), replace(self, start=self.start + length, length=self.length - length)


class Packer:
    """Takes pieces and gives back full sequences, as lists of pieces.

    With ``cut`` a gap of ``least`` tokens or more is filled with the beginning of a waiting
    piece, and a sequence that still has such a gap is parted at powers of two.  Without it,
    only pieces that fit no sequence are cut."""

    def __init__(self, limits: Limits, cut: bool = True, least: int = 16, waiting: int = WAITING):
        self.limits, self.cut, self.least = limits, cut, least
        self.whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.sizes = np.zeros((3, waiting))
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while piece.length:
            n = piece.fitting(self.limits.tokens, self.limits.loss_tokens)
            first, piece = piece.cut(n)
            if n == self.limits.tokens:
                yield [first]
                continue
            if len(self.pieces) == self.sizes.shape[1]:
                yield from self._next()
            self._wait(first)

    def finish(self) -> Iterator[list[Piece]]:
        while self.pieces:
            yield from self._next()

    def _wait(self, piece: Piece) -> None:
        self.sizes[:, len(self.pieces)] = piece.length, 1, piece.loss
        self.pieces.append(piece)

    def _take(self, at: int) -> Piece:
        piece, last = self.pieces[at], self.pieces.pop()
        if at < len(self.pieces):
            self.pieces[at] = last
            self.sizes[:, at] = self.sizes[:, len(self.pieces)]
        return piece

    def _next(self) -> Iterator[list[Piece]]:
        room, chosen = self.whole.copy(), []
        while self.pieces and room[0] and room[1]:
            tokens, segments, loss = sizes = self.sizes[:, : len(self.pieces)]
            fits = (tokens <= room[0]) & (loss <= room[2])
            scores = np.where(fits, (room / self.whole**2) @ sizes, -1.0)
            best = int(scores.argmax())
            if scores[best] < 0:
                break
            room -= sizes[:, best]
            chosen.append(self._take(best))
        if self.cut and self.pieces and room[0] >= self.least and room[1]:
            longest = int(self.sizes[0, : len(self.pieces)].argmax())
            n = self.pieces[longest].fitting(int(room[0]), int(room[2]))
            if self.least <= n <= self.pieces[longest].length - self.least:
                first, rest = self._take(longest).cut(n)
                chosen.append(first)
                room[0] -= n
                self._wait(rest)
        if self.cut and room[0] >= self.least:
            yield from at_powers_of_two(chosen)
        else:
            yield chosen


def at_powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Parts a sequence into ones whose lengths are powers of two, the longest first."""
    left = sum(p.length for p in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            piece = waiting.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            part.append(piece)
            room -= piece.length
        yield part


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: Limits = Limits(),
    prompt_column: str | None = None,
    cut: bool = True,
) -> DataFrame:
    """Packs the ids of ``docs`` (``doc_id``, ``text``), each text with ``end_id`` behind it.

    One row for each piece: ``start`` and ``length`` in its text, its ``ids`` (little-endian, 32
    bits each), all tokens of the text, those of the piece that bear loss, and ``offset`` in its
    sequence.  Ids of ``prompt_column``, if given, come first and bear no loss.

    Null texts are empty and give a piece with the end id alone.  Repeated rows and null ids are
    texts like any other; other columns are ignored, and no rows give no sequences."""
    prompt = F.col(prompt_column) if prompt_column else F.lit(None).cast("string")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        packer = Packer(limits, cut)
        number = TaskContext.get().partitionId() * NUMBERS
        out = _Rows(number)
        for batch in batches:
            for doc_id, text, before in zip(*(batch.column(c) for c in ("doc_id", "text", "prompt")), strict=True):
                first = np.frombuffer(encoder.encode(before.as_py()), encoder.dtype) if before.is_valid else np.array([], encoder.dtype)
                ids = np.concatenate([first, np.frombuffer(encoder.encode(text.as_py() or ""), encoder.dtype), [end_id]]).astype("<u4")
                for sequence in packer.add(Piece((doc_id.as_py(), ids), 0, len(ids), len(first))):
                    yield from out.add(sequence)
        for sequence in packer.finish():
            yield from out.add(sequence)
        yield from out.flush()

    return docs.select(F.col("doc_id").cast("long"), "text", prompt.alias("prompt")).mapInArrow(pack, PIECES)


class _Rows:
    """Collects the rows of sequences into batches of bounded size."""

    def __init__(self, number: int):
        self.number, self.rows, self.size = number, [], 0

    def add(self, sequence: list[Piece]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for p in sequence:
            doc_id, ids = p.text
            self.rows.append((doc_id, p.start, p.length, ids[p.start : p.start + p.length].tobytes(), len(ids), p.loss, self.number, offset))
            offset += p.length
        self.number, self.size = self.number + 1, self.size + 4 * offset
        if self.size >= BATCH_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            names = [c.split()[0] for c in PIECES.split(", ")]
            kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*self.rows, strict=True), kinds, strict=True)], names)
        self.rows, self.size = [], 0


def packed_documents(spark, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_texts(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file, end_id=2)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
