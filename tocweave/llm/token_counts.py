"""Token counts of whole texts, for budgeting and for finding documents over a context limit."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.llm.bpe import ByteBPE
from tocweave.llm.ragged import slices, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"


@functools.cache
def load_tokenizer(path: str) -> ByteBPE:
    """The tokenizer of a file, read once per Python worker."""
    return ByteBPE(path)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit (n_tokens > limit) to every row.

    `tokenizer` is the path of a byte-level BPE file that every executor can
    open. Whole texts are counted, without begin or end tokens. A NULL text
    counts as empty: 0 bytes, 0 tokens. Columns that already have one of the
    three names are replaced; repeated rows are counted each on its own.
    """

    @F.arrow_udf("struct<n_bytes: long, n_tokens: long>")
    def sizes(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_tokenizer(tokenizer)
        for column in columns:
            n_bytes = np.diff(text_bytes(column)[1])
            n_tokens = [bpe.count(part) for part in slices(column)] or [np.zeros(0, np.int64)]
            yield pa.StructArray.from_arrays(
                [pa.array(n_bytes, pa.int64()), pa.array(np.concatenate(n_tokens), pa.int64())],
                ["n_bytes", "n_tokens"],
            )

    size = "_token_sizes"
    return (
        docs.withColumn(size, sizes(F.col(text)))
        .withColumns({"n_bytes": F.col(f"{size}.n_bytes"), "n_tokens": F.col(f"{size}.n_tokens")})
        .withColumn("over_limit", F.col("n_tokens") > limit)
        .drop(size)
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, default_tokenizer()).select("doc_id", "n_bytes", "n_tokens", "over_limit")
