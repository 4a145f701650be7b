"""Packing tokenised examples into training sequences under several limits at once.

Each example is a vector: its tokens, one segment, and its loss-bearing tokens. It goes to the open
sequence with room for it whose free space points most in the same direction (largest dot product of
demand and room, both as shares of the limits). If none has room, the fullest is filled up with a piece of it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sudsworks.llm.common import read
from sudsworks.llm.tokens import encoder, tokenizer_file

PIECE = "key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass
class Limits:
    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048


@dataclass
class Piece:
    key: int | None
    ids: bytes
    start: int  #: ids of the same example before this piece
    total: int
    silent: int  #: leading ids of the piece that bear no loss

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first `n` ids, and the rest."""
        return (
            Piece(self.key, self.ids[: 4 * n], self.start, self.total, min(n, self.silent)),
            Piece(self.key, self.ids[4 * n :], self.start + n, self.total, max(0, self.silent - n)),
        )


@dataclass
class Open:
    tokens: int
    segments: int
    loss_tokens: int
    pieces: list[Piece] = field(default_factory=list)

    def room(self, piece: Piece) -> int:
        """How many ids of `piece` fit."""
        return min(len(piece), self.tokens, piece.silent + self.loss_tokens) if self.segments else 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.tokens -= len(piece)
        self.segments -= 1
        self.loss_tokens -= len(piece) - piece.silent


class Packer:
    """Packs a stream of examples; holds `width` open sequences at most."""

    def __init__(self, limits: Limits, width: int = 16):
        self.limits, self.width, self.open = limits, width, []

    def new(self) -> Open:
        return Open(self.limits.tokens, self.limits.segments, self.limits.loss_tokens)

    def fit(self, piece: Piece, bins: list[Open]) -> Open | None:
        top, loss = self.limits, len(piece) - piece.silent
        weights = len(piece) / top.tokens**2, 1 / top.segments**2, loss / top.loss_tokens**2
        having = [b for b in bins if b.segments and b.tokens >= len(piece) and b.loss_tokens >= loss]
        return max(having, key=lambda b: weights[0] * b.tokens + weights[1] * b.segments + weights[2] * b.loss_tokens, default=None)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place one example; yields the sequences that this completes."""
        while len(piece):
            if not (to := self.fit(piece, self.open)):
                if len(self.open) < self.width:
                    self.open.append(self.new())
                    to = self.open[-1]
                else:
                    to = min(self.open, key=lambda b: b.tokens)
            n = to.room(piece)
            if n:
                part, piece = piece.cut(n)
                to.add(part)
            if not (to.tokens and to.segments and to.loss_tokens):
                self.open.remove(to)
                yield from self.unpadded(to.pieces)
            elif len(piece):
                self.open.remove(to)
                yield from self.unpadded(to.pieces)

    def finish(self) -> Iterator[list[Piece]]:
        """Pour what is left in the open sequences together."""
        rest, to = [p for b in self.open for p in b.pieces], self.new()
        for piece in rest:
            while len(piece):
                n = to.room(piece)
                if n:
                    part, piece = piece.cut(n)
                    to.add(part)
                if len(piece) or not to.tokens:
                    yield from self.unpadded(to.pieces)
                    to = self.new()
        self.open = []
        yield from self.unpadded(to.pieces)

    def unpadded(self, pieces: list[Piece]) -> Iterator[list[Piece]]:
        """A full sequence as it is; a shorter one as sequences whose lengths are powers of two, which need no padding."""
        left = sum(map(len, pieces))
        pieces = pieces[::-1]
        while left:
            want = self.limits.tokens if left == self.limits.tokens else 1 << (left.bit_length() - 1)
            left, out = left - want, []
            while want:
                piece = pieces.pop()
                if len(piece) > want:
                    piece, rest = piece.cut(want)
                    pieces.append(rest)
                out.append(piece)
                want -= len(piece)
            yield out


def pack_texts(df: DataFrame, key: str, text: str, tokenizer: str, end_id: int, limits: Limits | None = None, prompt: str | None = None) -> DataFrame:
    """Token ids of every text, cut and packed into sequences: one row for each piece, with its ids.

    Each example is the ids of `prompt` (if given; they bear no loss), those of `text`, and `end_id`. Null texts
    are empty, so every row gives at least one id. Sequences are filled within a partition of the input and
    are numbered uniquely, not without gaps. Repeated rows are packed as often as they occur.
    """
    limits = limits or Limits()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, packer = encoder(tokenizer).encode, struct.pack("<I", end_id), Packer(limits)
        number, rows, size = TaskContext.get().partitionId() << 33, [], 0

        def examples() -> Iterator[Piece]:
            for batch in batches:
                for k, t, p in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
                    first = encode(p.as_py())
                    ids = first + encode(t.as_py()) + end
                    yield Piece(k, ids, 0, len(ids) // 4, len(first) // 4)

        def sequences() -> Iterator[list[Piece]]:
            for example in examples():
                yield from packer.add(example)
            yield from packer.finish()

        def made() -> pa.RecordBatch:
            names = [c.split()[0] for c in PIECE.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

        for pieces in sequences():
            offset = 0
            for p in pieces:
                rows.append((p.key, p.start, len(p), p.total, number, offset, p.ids))
                offset += len(p)
            number, size = number + 1, size + offset
            if size > 1_000_000:
                yield made()
                rows, size = [], 0
        if rows:
            yield made()

    texts = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    return texts.mapInArrow(pack, PIECE)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece went."""
    return packed(read(spark, data_dir, "documents"))


def packed(documents: DataFrame) -> DataFrame:
    pieces = pack_texts(documents, "doc_id", "text", tokenizer_file(), 1)
    return pieces.select(F.col("key").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
