"""From raw documents to packed training sequences, stage by stage.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR holds `documents`, `labels` and `benchmark` as Parquet tables. Each stage takes the documents that
the one before it kept and is written before the next begins.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sudsworks.llm.common import read, stored
from sudsworks.llm.decontamination import clean_of_benchmark
from sudsworks.llm.neardup import first_of_each_group
from sudsworks.llm.packing import packed
from sudsworks.llm.quality import good_documents
from sudsworks.llm.secrets import redact_secrets

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of poor quality."""
    return good_documents(docs, read(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which have 80% of their word shingles in common."""
    return first_of_each_group(docs, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return clean_of_benchmark(docs, read(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return packed(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_benchmark),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` in `data_dir`; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
