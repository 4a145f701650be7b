"""Byte-level BPE against another library that reads the same rank file, and back to the text."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from sudsworks.llm import bytebpe
from sudsworks.llm.tokens import tokenizer_file

RANKS = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    signs = "".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x3000, 0x9FFF), rng.randrange(0x1F300, 0x1F700)])) for _ in range(3000))
    odd = ["it's we'll DON'T", "a  b   c \n\n d ", "x" * 20_000, " " * 5000, "<|endoftext|> <unk> ▁a", "12345 6.7e-8", "\x00\x1c\x85  é é", "Straße 東京 naïve"]
    return [None, "", " ", *odd, odd[0], signs, " ".join(rng.choice(["laundry", "the", "Zq", "été", "9"]) + rng.choice(",.!\n ") for _ in range(4000))]


@pytest.mark.parametrize("name", RANKS)
def test_ids_equal_those_of_the_vocabularys_own_library(name):
    pieces = bytebpe.read_ranks(tokenizer_file(name))
    plain = tiktoken.Encoding("plain", pat_str=bytebpe.SPLIT, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    own = bytebpe.byte_encoder(tokenizer_file(name))
    for text in texts():
        ids = own.encode(text)
        assert ids == b"".join(i.to_bytes(4, "little") for i in plain.encode_ordinary(text or ""))
        assert own.decode(ids) == (text or "").encode()


def test_a_file_with_gaps_is_refused(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        bytebpe.read_ranks(str(tmp_path / "ranks"))


def test_every_document_gets_its_tokens(spark, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame([*rows, rows[3]], "doc_id long, text string").withColumn("ids", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    out = bytebpe.document_byte_tokens(spark, str(tmp_path))
    assert out.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    own, got = bytebpe.byte_encoder(tokenizer_file(RANKS[0])), out.collect()
    assert len(got) == len(rows) + 1
    for r in got:
        text = rows[r.doc_id][1] or ""
        ids = own.encode(text)
        assert tuple(r)[1:] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert bytebpe.round_trip(spark.createDataFrame([], "text string"), tokenizer_file(RANKS[0])).count() == 0
