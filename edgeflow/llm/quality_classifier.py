"""Quality classifier: a factorisation machine over hashed words and text structure.

Features are the document's lower-case words, hashed into ``WORD_BUCKETS``
counts of unit length, and statistics of its structure and length.  Besides a
weight each feature has ``FACTORS`` latent factors whose products weigh pairs
of features.  The sum over all pairs equals half of (squared sum minus sum of
squares) per factor, so scoring takes time linear in the number of features.

The model is fitted on at most ``TRAINING_ROWS`` labelled documents, drawn by a
hash of their ids.  Language, source and id are never features.  Null and empty
texts have no words and are scored by the remaining terms.  Null labels are
ignored; without any labelled document every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.quality_rules import text_statistics
from edgeflow.llm.text_arrays import LOWER, RollingHash, Texts, slices

WORD_BUCKETS = 1 << 13
FACTORS = 8
TRAINING_ROWS = 8000
EPOCHS = 6
THRESHOLD = 0.3
_ROWS = 256
_STRUCTURE = ("n_symbols", "n_marks", "n_capitals", "n_repeat_words", "n_dup_lines")
_WIDTH = WORD_BUCKETS + len(_STRUCTURE) + 2


def features(texts: Texts) -> np.ndarray:
    """Feature matrix of a slice of texts."""
    starts, ends, first = texts.words()
    bucket = (RollingHash(LOWER[texts.data]).spans(starts, ends) >> np.uint64(64 - 13)).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    out = np.zeros((len(texts), _WIDTH), np.float32)
    words = out[:, :WORD_BUCKETS]
    words[:] = np.bincount(row * WORD_BUCKETS + bucket, minlength=len(texts) * WORD_BUCKETS).reshape(len(texts), -1)
    words /= np.maximum(np.sqrt((words * words).sum(axis=1, keepdims=True)), 1)
    counts = text_statistics(texts)
    size = {"n_repeat_words": counts["n_words"], "n_dup_lines": counts["n_lines"]}
    for k, name in enumerate(_STRUCTURE):
        out[:, WORD_BUCKETS + k] = np.sqrt(counts[name] / np.maximum(size.get(name, counts["word_chars"]), 1))
    out[:, -2] = np.log1p(counts["n_words"]) / 10
    out[:, -1] = np.minimum(counts["word_chars"] / np.maximum(counts["n_words"], 1), 20) / 20
    return out


class FactorisationMachine:
    """Weights and latent factors of the features."""

    def __init__(self, width: int, factors: int = FACTORS, seed: int = 11):
        random = np.random.default_rng(seed)
        self.step = 0
        self.parts = [np.zeros(1, np.float32), np.zeros(width, np.float32), random.normal(0, 0.05, (width, factors)).astype(np.float32)]
        self.first, self.second = ([np.zeros_like(p) for p in self.parts] for _ in range(2))

    def scores(self, x: np.ndarray) -> np.ndarray:
        bias, weights, factors = self.parts
        pairs = ((x @ factors) ** 2 - (x * x) @ (factors * factors)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(bias + x @ weights + pairs, -30, 30)))

    def fit(self, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float = 0.02) -> None:
        """One pass of Adam on the logistic loss; every batch is ``(features, labels)``."""
        for x, label in batches:
            self.step += 1
            error = ((self.scores(x) - label) / len(label)).astype(np.float32)
            factors = self.parts[2]
            pair = x.T @ (error[:, None] * (x @ factors)) - ((x * x).T @ error)[:, None] * factors
            for k, slope in enumerate((error.sum(keepdims=True), x.T @ error, pair + 1e-5 * factors)):
                self.first[k] = 0.9 * self.first[k] + 0.1 * slope
                self.second[k] = 0.999 * self.second[k] + 0.001 * slope * slope
                size = np.sqrt(self.second[k] / (1 - 0.999**self.step)) + 1e-8
                self.parts[k] -= rate * (self.first[k] / (1 - 0.9**self.step)) / size


def _training_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Non-zero features of each document: positions and values."""
    for batch in rows:
        for texts in slices(batch.column(1), rows=_ROWS):
            row, at = np.nonzero(x := features(texts))
            cut = np.searchsorted(row, np.arange(len(texts) + 1))
            parts = [[v[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)] for v in (at.astype(np.uint16), x[row, at].astype(np.float16))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), *(pa.array(p, pa.binary()) for p in parts)], names=["label", "at", "value"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit the model on a bounded sample of labelled documents; ``labels`` holds ``doc_id`` and ``label``."""
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    rows = texts.select(F.col("label").cast("double"), "text").mapInArrow(_training_batches, "label double, at binary, value binary").collect()
    model = FactorisationMachine(_WIDTH)
    order = np.random.default_rng(3).permutation(len(rows))

    def dense(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((len(part), _WIDTH), np.float32)
        for k, i in enumerate(part):
            x[k, np.frombuffer(rows[i]["at"], np.uint16)] = np.frombuffer(rows[i]["value"], np.float16)
        return x, np.array([rows[i]["label"] for i in part])

    parts = [order[i : i + _ROWS] for i in range(0, len(order), _ROWS)]
    for _ in range(EPOCHS):
        model.fit(map(dense, parts))
    return model


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Score between 0 and 1 of every document's whole text."""
    def score(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for texts in slices(batch.column(1), rows=_ROWS):
                scores = model.scores(features(texts)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(score, f"doc_id {kind}, score double")


def remainder(modulus: int) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder(5) != 0)
    model = fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = quality_scores(docs, model)
    return scored.select("doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
