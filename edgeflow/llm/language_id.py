"""Language identification by nearest centroid.

A text is the TF-IDF vector of its three-byte sequences in lower case, hashed
into ``GRAMS`` dimensions and scaled to unit length.  Each language is learned
as ``CENTROIDS`` clusters, since one language holds several kinds of text, and
a text gets the language of the centroid with the largest cosine.  Texts
farther from that centroid than nearly all learned ones are marked ``rejected``.

Document frequencies count all documents learned from; the clusters are fitted
on about ``ROWS_PER_LANGUAGE`` of each language, drawn by a hash of id and text,
with one task per language.  What is sent to the tasks is 64 KB per language.

Null texts and texts without a letter are ``und`` with score 0.  Rows without a
language are not learned from.  If nothing can be learned, all texts are ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.quality_classifier import remainder
from edgeflow.llm.text_arrays import LOWER, Texts, slices

GRAMS = 1 << 12
CENTROIDS = 4
ROWS_PER_LANGUAGE = 800
#: Share of the learned texts that lie beyond the distance at which a text is rejected.
REJECTED = 0.002
_ROWS = 256
_PLAIN = LOWER.copy()
_PLAIN[:65] = _PLAIN[91:97] = _PLAIN[123:128] = 32


def gram_counts(texts: Texts) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in each text; digits and punctuation count as spaces."""
    data = _PLAIN[texts.data].astype(np.uint32)
    gram = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    inside = row[:-2] == row[2:]
    key = (row[:-2] * GRAMS + gram)[inside]
    return np.bincount(key, minlength=len(texts) * GRAMS).reshape(len(texts), GRAMS)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.log1p(counts, dtype=np.float32) * idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _document_frequencies(learn: DataFrame) -> tuple[np.ndarray, int]:
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(GRAMS, np.int64), 0
        for batch in rows:
            for texts in slices(batch.column(0), rows=_ROWS):
                total += (gram_counts(texts) > 0).sum(axis=0)
                n += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(np.append(total, n))], names=["gram", "n"])

    totals = np.zeros(GRAMS + 1, np.int64)
    for gram, n in learn.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n")).collect():
        totals[gram] = n
    return totals[:-1], int(totals[-1])


def cluster(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Unit centroids of ``k`` clusters under cosine, started from texts far apart."""
    centres = x[:1]
    while len(centres) < min(k, len(x)):
        centres = np.concatenate([centres, x[[np.argmin((x @ centres.T).max(axis=1))]]])
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        sums = np.stack([x[own == c].sum(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


class Centroids:
    """Learned languages: centroids, their languages and least accepted cosines."""

    def __init__(self, idf: np.ndarray, languages: list[str], centres: np.ndarray, least: np.ndarray):
        self.idf, self.languages, self.centres, self.least = idf, languages, centres, least

    def nearest(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of each text's nearest centroid."""
        cosine = _weighted(gram_counts(texts), self.idf) @ self.centres.T
        return cosine.argmax(axis=1), np.clip(cosine.max(axis=1), 0, 1).astype(np.float64)


def learn_languages(docs: DataFrame) -> Centroids | None:
    """Learn centroids from the text and language of documents."""
    learn = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    frequency, n = _document_frequencies(learn)
    idf = np.log((1 + n) / (1 + frequency)).astype(np.float32) + np.float32(0.1)

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("text")  # a repeated task finds the same clusters
        x = np.concatenate([_weighted(gram_counts(t), idf) for t in slices(pa.array(frame["text"], pa.large_string()), rows=_ROWS)])
        centres = cluster(x, CENTROIDS)
        least = np.quantile((x @ centres.T).max(axis=1), REJECTED)
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres], "least": least})

    # one row per language, as few as the centroids that the driver collects below
    sizes = F.broadcast(learn.groupBy("lang").agg(F.count("*").alias("n")))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / F.lit(1 << 40)
    chosen = learn.join(sizes, "lang").where(place * F.col("n") < ROWS_PER_LANGUAGE).select("lang", "text")
    rows = chosen.groupBy("lang").applyInPandas(fit, "lang string, centre binary, least double").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["centre"])))
    centres = np.stack([np.frombuffer(r["centre"], np.float32) for r in rows])
    return Centroids(idf, [r["lang"] for r in rows], centres, np.array([r["least"] for r in rows]))


def identify(docs: DataFrame, model: Centroids | None) -> DataFrame:
    """Language of every document's whole text, the cosine as ``score``, and whether it was ``rejected``."""
    def predict(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for texts in slices(batch.column(1), rows=_ROWS):
                ids, lettered = (batch.column(c).slice(texts.row, len(texts)) for c in (0, 2))
                known = np.asarray(lettered) if model else np.zeros(len(texts), bool)
                at, score = model.nearest(texts) if model else (np.zeros(len(texts), int), np.zeros(len(texts)))
                names = [model.languages[i] if k else "und" for i, k in zip(at, known, strict=True)]
                rejected = ~known | (score < (model.least[at] if model else 0))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(rejected)], names=["doc_id", "lang_pred", "score", "rejected"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    narrow = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), lettered)
    return narrow.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(docs.where(F.coalesce(remainder(4) != 2, F.lit(False))))
    return identify(docs, model).select("doc_id", F.coalesce(remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
