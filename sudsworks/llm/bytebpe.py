"""Byte-level BPE: texts to token ids and back, without loss.

A rank file lists byte strings in the order in which they were merged. It becomes a sentencepiece model as it
is: each byte is written as one character, a piece's score is minus its rank, and nothing is normalised. The
model's best merge is then the lowest-ranked one. A text is cut by the split pattern of the vocabulary and each cut is
encoded by itself; decoding looks up each id's bytes.
"""

from __future__ import annotations

import base64
import struct

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sudsworks.llm.common import free_name, read
from sudsworks.llm.tokens import tokenizer_file

#: How texts are cut before merging: English endings, words, numbers, other signs, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Cuts remembered by one worker; about 150 bytes each.
REMEMBERED = 400_000
#: Each byte as a character that no normaliser or special piece knows.
AS_CHARACTER = [chr(256 + b) for b in range(256)]

BPE_MODEL, UNKNOWN_PIECE = 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank. Raises `ValueError` unless the ranks are 0, 1, 2, ... and every byte has one."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in file if line.strip())}
    pieces = [ranks.get(i) for i in range(len(ranks))]
    if None in pieces or not {bytes([b]) for b in range(256)} <= set(pieces):
        raise ValueError(f"{path} does not rank all bytes without gaps")
    return pieces


def _number(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _number(number << 3 | 2) + _number(len(value)) + value
    return _number(number << 3 | 5) + struct.pack("<f", value) if isinstance(value, float) else _number(number << 3) + _number(value)


def characters(data: bytes) -> str:
    return "".join(map(AS_CHARACTER.__getitem__, data))


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """The vocabulary as a serialised sentencepiece model, in which a piece's id is its rank. The last id stands for the unknown, which never occurs."""
    listed = b"".join(_field(1, _field(1, characters(p).encode()) + _field(2, float(-rank))) for rank, p in enumerate(pieces))
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN_PIECE))
    trainer = _field(3, BPE_MODEL) + _field(40, len(pieces))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # adds no space, keeps and does not rewrite those there are
    return listed + unknown + _field(2, trainer) + _field(3, normaliser)


class ByteEncoder(dict):
    """Ids of each cut, as little-endian unsigned 32-bit integers; frequent cuts are remembered."""

    def __init__(self, path: str, split: str = SPLIT):
        super().__init__()
        from sentencepiece import SentencePieceProcessor

        self.pieces = read_ranks(path)
        self.whole = {p: struct.pack("<I", rank) for rank, p in enumerate(self.pieces)}
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.pieces))
        self.split = regex.compile(split)

    def __missing__(self, cut: str) -> bytes:
        data = cut.encode()
        ids = self.whole.get(data) or np.array(self.model.encode(characters(data)), "<u4").tobytes()
        if len(self) < REMEMBERED and len(data) < 50:
            self[cut] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.split.findall(text or "")))

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


_ENCODERS: dict[tuple[str, str], ByteEncoder] = {}


def byte_encoder(path: str, split: str = SPLIT) -> ByteEncoder:
    """This worker's encoder for the rank file at `path`."""
    if (path, split) not in _ENCODERS:
        _ENCODERS[path, split] = ByteEncoder(path, split)
    return _ENCODERS[path, split]


def encoded(text: Column, path: str, split: str = SPLIT) -> Column:
    """Token ids of a text as bytes, four for each id (little-endian). A null or empty text has none."""

    @pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        own = byte_encoder(path, split)
        return pd.Series([own.encode(t) for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The bytes that `encoded` ids stand for; null ids give none. An id that the vocabulary lacks raises an error."""

    @pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        own = byte_encoder(path)
        return pd.Series([own.decode(i) for i in column], dtype=object)

    return decode(ids)


def round_trip(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """`df` with `ids`, the encoded `text`, and `decoded`, the bytes made from these ids again. Columns of these names are replaced; every row is kept.

    Both are made in one pass, so a task needs one Python worker with one vocabulary.
    """

    @pandas_udf("ids binary, decoded binary")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        own = byte_encoder(path)
        ids = [own.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [own.decode(i) for i in ids]}, dtype=object)

    both = free_name(df, "both")
    return df.withColumn(both, there_and_back(F.col(text))).withColumns({c: F.col(both)[c] for c in ("ids", "decoded")}).drop(both)


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level tokens: how many, with checksums of the ids and of the text decoded from them."""
    done = round_trip(read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return done.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
