"""Toxicity scores from a chain of linear classifiers.

The chain predicts one category after another. Each model sees the words of the
text and the scores of the categories before it. For training, those scores come
from models that were fitted without the row in question (out of fold), so later
models learn from scores as unsure as the ones they will meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocweave.llm.decontamination import word_hashes
from tocweave.llm.ragged import free_memory, slices

MAX_LABELLED = 4096
# Longer texts are not fitted on, so the driver never holds more than MAX_LABELLED times this.
MAX_LABELLED_BYTES = 64 << 10
FOLDS = 3
FEATURE_BITS = 18
FEATURES = 256
RIDGE = 1.0
# Whole words, and the beginnings that inflected forms share.
PREFIXES = (4, 5)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word and word beginning, repeats included."""
    rows, found = [], []
    for size in (None, *PREFIXES):
        hashes, offsets = word_hashes(column, size)
        found.append((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
        rows.append(np.repeat(np.arange(len(column)), np.diff(offsets)))
    return np.concatenate(rows), np.concatenate(found)


@dataclass
class LinearModel:
    """Logistic regression on the presence of chosen features and on earlier scores."""

    features: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def inputs(self, rows: np.ndarray, found: np.ndarray, count: int, earlier: np.ndarray) -> np.ndarray:
        place = np.full(1 << FEATURE_BITS, -1)
        place[self.features] = np.arange(len(self.features))
        at = place[found]
        present = np.zeros((count, len(self.features)))
        present[rows[at >= 0], at[at >= 0]] = 1
        return np.concatenate([present, earlier, np.ones((count, 1))], axis=1)

    def score(self, rows: np.ndarray, found: np.ndarray, count: int, earlier: np.ndarray) -> np.ndarray:
        margin = self.inputs(rows, found, count, earlier) @ self.weights
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_model(rows: np.ndarray, found: np.ndarray, truth: np.ndarray, earlier: np.ndarray) -> LinearModel:
    """Keeps the features that differ most between the classes and fits them by Newton steps.

    Each (text, feature) occurs once.
    """
    totals = np.array([(~truth).sum(), truth.sum()])
    counts = np.stack([np.bincount(found[truth[rows] == c], minlength=1 << FEATURE_BITS) for c in (False, True)])
    share = (counts.sum(axis=0) + 1) / (totals.sum() + 2)
    rates = (counts + share) / (totals[:, None] + 1)
    apart = np.abs(rates[1] - rates[0]) / np.sqrt(share * (1 - share))
    model = LinearModel(np.sort(np.argpartition(-apart, FEATURES)[:FEATURES]))
    inputs = model.inputs(rows, found, len(truth), earlier)
    penalty = np.full(inputs.shape[1], RIDGE)
    penalty[-1] = 1e-3
    model.weights = np.zeros(inputs.shape[1])
    for _ in range(12):
        score = 1 / (1 + np.exp(-np.clip(inputs @ model.weights, -30, 30)))
        slope = inputs.T @ (score - truth) + penalty * model.weights
        curve = (inputs * (score * (1 - score))[:, None]).T @ inputs + np.diag(penalty)
        model.weights -= np.linalg.solve(curve, slope)
    return model


def fit_chain(texts: pa.Array, truths: list[np.ndarray], folds: int = FOLDS) -> list[LinearModel]:
    """One model per category, in order; truths[k] holds category k of every text."""
    parts, begin = [], 0
    for part in slices(texts):
        rows, found = _features(part)
        parts.append(np.unique(rows + begin << FEATURE_BITS | found))
        begin += len(part)
    pairs = np.concatenate(parts)
    rows, found = pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)
    fold = np.random.default_rng(0).integers(0, folds, len(texts))
    earlier, models = np.zeros((len(texts), 0)), []
    for truth in truths:
        models.append(fit_model(rows, found, truth, earlier))
        unseen = np.zeros(len(texts))
        for k in range(folds):
            place = np.cumsum(fold != k) - 1
            inside = fold[rows] != k
            model = fit_model(place[rows[inside]], found[inside], truth[fold != k], earlier[fold != k])
            unseen[fold == k] = model.score(rows, found, len(texts), earlier)[fold == k]
        earlier = np.concatenate([earlier, unseen[:, None]], axis=1)
    return models


def labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = MAX_LABELLED
) -> tuple[pa.Array, list[np.ndarray]]:
    """Texts and categories of at most max_rows labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.dropna(subset=["doc_id", *categories])
        .select("doc_id", *(F.col(c).cast("boolean").alias(f"_{k}") for k, c in enumerate(categories)))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    # At most max_rows short rows, so the documents need no shuffle.
    short = F.coalesce(F.octet_length("text"), F.lit(0)) <= MAX_LABELLED_BYTES
    table = docs.select("doc_id", "text").where(short).join(F.broadcast(chosen), "doc_id").toArrow()
    texts = table.column("text").combine_chunks()
    return texts, [table.column(f"_{k}").to_numpy() for k in range(len(categories))]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    least: float = 0.5,
    max_rows: int = MAX_LABELLED,
) -> DataFrame:
    """Adds scores (one probability per category, in order) and toxic to every document.

    `labels` has doc_id and a 0/1 column per category; the last category decides
    whether a document is toxic, from probability `least` on. Models are fitted on
    at most max_rows labelled documents of at most MAX_LABELLED_BYTES, and every whole
    text is scored. Rows with a NULL label are not used for fitting. Without any labelled document every
    score is 0. A NULL text has no words. Columns named scores or toxic are
    replaced.
    """
    texts, truths = labelled_texts(docs, labels, categories, max_rows)
    models = fit_chain(texts, truths) if len(texts) else []
    del texts, truths
    free_memory()

    @F.arrow_udf("array<double>")
    def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [np.zeros((0, len(categories)))]
            for part in slices(column):
                rows, found = _features(part)
                earlier = np.zeros((len(part), 0))
                for model in models:
                    new = model.score(rows, found, len(part), earlier)
                    earlier = np.concatenate([earlier, new[:, None]], axis=1)
                parts.append(earlier if models else np.zeros((len(part), len(categories))))
            yield pa.array(np.concatenate(parts).tolist(), pa.list_(pa.float64()))

    return docs.withColumn("scores", scores("text")).withColumn("toxic", F.element_at("scores", -1) >= least)


def known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels table with the categories of the chain: poor text, then toxic text."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of poor and of toxic text, and the verdict, for every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, known_labels(spark, tables_dir), ["poor", "toxic"])
    return scored.select(
        "doc_id", F.col("scores")[0].alias("p_poor"), F.col("scores")[1].alias("p_toxic"), "toxic"
    )
