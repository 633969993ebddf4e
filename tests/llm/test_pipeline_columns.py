"""Pipeline stages leave the documents' own columns alone, and take empty tables. All texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages' operators give to columns of their own.
CLASHING = ["row_key", "toxic", "scores", "kept", "removed", "hits", "items", "n_words", "component_id", "_doc"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, "".join(f"{k * j} word{j} " for j in range(20)) + ("vile " * 3 if k % 2 else "")) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).cast("int").alias("toxic")).write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, "one two three " * 5)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_own_columns_stay(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns(
        {c: F.concat(F.lit(c), F.col("doc_id")) for c in CLASHING}
    )
    rows = stage(spark, docs, tables).collect()
    assert rows and rows[0].__fields__ == docs.columns
    assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)


def test_empty_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name
