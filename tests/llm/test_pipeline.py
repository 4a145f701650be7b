"""The pipeline's stages keep clean documents as they are, on tables with clashing columns and without rows."""

import corpus_pipeline
from pyspark.sql import functions as F

from sudsworks.llm.neardup import first_of_each_group

PROSE = " ".join(f"word{i * 37 % 101}" for i in range(90))
LEAK = " ".join(f"item{i}" for i in range(15))


def tables(spark, folder):
    docs = [(1, PROSE), (2, PROSE + " more"), (3, f"{PROSE[::-1]} {LEAK}"), (4, "password = made4upvalue " + PROSE[100:400]), (5, None), (6, "")]
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(docs, "doc_id long, text string").withColumn("Score", F.lit("x")).withColumn("hits", F.lit(1)).withColumn("copy", F.lit(2)).write.parquet(f"{folder}/documents.parquet")


def test_stages(spark, tmp_path):
    tables(spark, tmp_path)
    docs = whole = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == whole.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality"]) == {1, 2, 3, 4, 5, 6}
    assert set(kept["near duplicates"]) == {1, 3, 4, 5, 6}
    assert set(kept["benchmark passages"]) == {1, 4, 5, 6}
    assert kept["secrets"][1] == PROSE and kept["secrets"][4].startswith("[SECRET] ")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 4, 5, 6}


def test_no_documents(spark, tmp_path):
    tables(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    other = " ".join(f"other{i}" for i in range(50))
    docs = [(1, PROSE), (1, PROSE), (2, PROSE), (2, other), (None, other + " more"), (None, LEAK), (None, LEAK), (3, None)]
    kept = first_of_each_group(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, PROSE), (2, other), (0, LEAK), (3, "")])


def test_copies_from_80_percent_on_are_dropped(spark):
    words = [f"word{i}" for i in range(104)]  # 100 shingles; the copy has 90 of them and 10 others
    copy = [*words[:94], *(f"new{i}" for i in range(10))]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()] == [1]
    assert first_of_each_group(docs).count() == 2
