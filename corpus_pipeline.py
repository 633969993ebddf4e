"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the
last return the columns of the documents table, so stages can be left out or put
in another order. `run` writes each stage's result to the shared folder and reads
it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.llm.decontamination import find_benchmark_passages
from tocweave.llm.packing import pack_documents
from tocweave.llm.repeated_text import decoded, remove_repeated_text
from tocweave.llm.simhash import simhash_groups
from tocweave.llm.storage import saved
from tocweave.llm.token_counts import default_tokenizer
from tocweave.llm.toxicity import known_labels, score_toxicity


def _set_aside(docs: DataFrame) -> DataFrame:
    """The documents with all columns but doc_id and text in one, where no column that an operator adds can clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True), *others).alias("_others"))


def _restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents as they were."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the classifier chain finds toxic. Documents without words stay."""
    scored = score_toxicity(_set_aside(docs), known_labels(spark, tables_dir), ["poor", "toxic"])
    return _restored(scored.where("NOT toxic"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, the one with the smallest doc_id.

    Rows are told apart by a key of their own, so a repeated row is a copy like
    any other. A row with a NULL doc_id is kept only if its whole group has none.
    """
    rows = saved(_set_aside(docs).withColumn("row_key", F.monotonically_increasing_id()), "near-duplicates")
    groups = simhash_groups(rows, id_col="row_key").join(rows.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("row_key")
    kept = saved(groups.groupBy("component_id").agg(first).select("row_key"), "near-duplicates")
    others = saved(rows.select("row_key").join(kept, "row_key", "left_anti"), "near-duplicates")
    return _restored(rows.join(others, "row_key", "left_anti"), docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that occur more than once in the corpus.

    A character that loses some of its bytes is cut whole. All documents stay, with
    n_chars counted anew; a NULL text stays NULL.
    """
    text = F.when(F.col("text").isNotNull(), decoded(F.col("kept")))
    cut = _restored(remove_repeated_text(_set_aside(docs)).withColumn("text", text), docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that share ten consecutive words, or a whole shorter item, with the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_benchmark_passages(_set_aside(docs), benchmark)
    return _restored(found.where(F.size("hits") == 0), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
