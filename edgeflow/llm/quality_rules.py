"""Quality rules: robust multivariate outliers among documents.

Each document becomes a short vector of transformed text statistics.  Within
every language and source a minimum-covariance-determinant estimate finds the
centre and spread of the tightest ``SUPPORT`` share of the documents, and a
document whose Mahalanobis distance from that centre is beyond a chi-squared
quantile is rejected.

The estimate starts from medians and absolute deviations and is refined by
concentration steps over all documents: distances, their quantile, then mean
and covariance of the documents within it.  Every step is a grouped aggregate
with map-side combining, so one large source does not become one large task.
A group with fewer than ``MIN_GROUP`` documents takes the estimate of its
language, and a small language that of the corpus.

Null and empty texts have no words, fail the basic rule and take no part in
the estimate.  Null languages and sources form groups of their own.  Repeated
rows are judged alike.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.storage import stored
from edgeflow.llm.text_arrays import RollingHash, Texts, repeats, slices, word_windows

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SUPPORT = 0.75
MIN_GROUP = 200
STEPS = 4
#: Share of well-behaved documents that a normal distribution would reject.
TAIL = 1e-7

_FLAGS = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in {
    "symbols": b"#*$%&|<>", "marks": b"!?", "capitals": bytes(range(65, 91)),
}.items()}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals")

#: Each statistic of the vector, and the least standard deviation it is given.  Most clean texts have no symbol
#: or repeated line at all; without a floor the smallest deviation from zero would be infinitely far out.
STATISTICS = {"size": 0.5, "word_length": 0.05, "symbols": 0.02, "marks": 0.02, "capitals": 0.03, "lines": 0.2, "repeats": 0.12}


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Counts of words, characters, lines and repeats for each text of a slice."""
    data, offsets = texts.data, texts.offsets
    starts, ends, first = texts.words()
    hashed = RollingHash(data)
    words = hashed.spans(starts, ends)
    keys, at, text = word_windows(words, first, 3)
    found, _ = repeats(keys, text)
    covered = np.zeros(len(words), bool)
    for j in range(3):
        covered[at[found] + j] = True
    totals = np.zeros(len(words) + 1, np.int64)
    np.cumsum(covered, out=totals[1:])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], offsets[line_text + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_text = line_starts[worded], line_ends[worded], line_text[worded]
    _, later = repeats(hashed.spans(line_starts, line_ends), line_text)

    character = (data & 0xC0) != 0x80
    out = {
        "n_words": np.diff(first),
        "word_chars": texts.per_text(character) - texts.per_text(np.isin(data, [9, 10, 11, 12, 13, 32])),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(texts)),
        "n_repeat_words": np.diff(totals[first]),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
    }
    return out | {f"n_{name}": texts.per_text(flags[data]) for name, flags in _FLAGS.items()}


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [text_statistics(t) for t in slices(batch.column(batch.num_columns - 1))]
        counts = [np.concatenate([p[c] for p in parts]) if parts else np.zeros(0, np.int64) for c in _COUNTS]
        kept = batch.columns[:-1]
        yield pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(c, pa.int64()) for c in counts)], names=[*batch.schema.names[:-1], *_COUNTS]
        )


def document_statistics(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated phrases of every document's whole text."""
    narrow = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1])
    return narrow.mapInArrow(_count_batches, types + "".join(f", {c} bigint" for c in _COUNTS))


def base_failed() -> Column:
    """True for texts with too few words, or mostly repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _vector() -> list[Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    values = {
        "size": F.log(words),
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "marks": F.sqrt(F.col("n_marks") / chars),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "lines": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }
    return [values[s].cast("double").alias(s) for s in STATISTICS]


def _distance() -> Column:
    """Squared Mahalanobis distance of the row's statistics from ``centre`` under ``inverse``."""
    names = list(STATISTICS)
    off = [F.col(s) - F.col("centre")[i] for i, s in enumerate(names)]
    terms = [
        off[i] * off[j] * F.col("inverse")[i * len(names) + j] * (1 if i == j else 2)
        for i in range(len(names)) for j in range(i, len(names))
    ]
    return sum(terms[1:], terms[0])


def _estimates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums of values and products."""
    names = list(STATISTICS)
    floor = np.array(list(STATISTICS.values())) ** 2
    for frame in frames:
        centres, inverses = [], []
        for n, sums, products in zip(frame["n"], frame["sums"], frame["products"], strict=True):
            centre = np.asarray(sums, float) / n
            upper = np.zeros((len(names), len(names)))
            upper[np.triu_indices(len(names))] = np.asarray(products, float) / n
            spread = np.triu(upper) + np.triu(upper, 1).T - np.outer(centre, centre)
            spread *= _CONSISTENCY
            # the floor widens the narrow directions and leaves the others as measured
            spread += np.diag(np.maximum(0, floor - np.diag(spread)) + 1e-3 * floor)
            centres.append(centre)
            inverses.append(np.linalg.inv(spread).ravel())
        yield pd.DataFrame({"fit": frame["fit"], "centre": centres, "inverse": inverses})


def chi_squared_share(x: float, degrees: int) -> float:
    """Share of a chi-squared distribution below ``x``, from the series of the incomplete gamma function."""
    half = degrees / 2
    term = total = 1 / half
    k = 0
    while term > total * 1e-16:
        k += 1
        term *= (x / 2) / (half + k)
        total += term
    return total * math.exp(-x / 2 + half * math.log(x / 2) - math.lgamma(half))


def chi_squared(share: float, degrees: int) -> float:
    """Quantile of the chi-squared distribution, by bisection."""
    low, high = 1e-9, 500.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared_share(middle, degrees) < share else (low, middle)
    return high


#: Makes the covariance of the central share that of the whole, for normal data.
_CONSISTENCY = SUPPORT / chi_squared_share(chi_squared(SUPPORT, len(STATISTICS)), len(STATISTICS) + 2)


def _with_fit_group(vectors: DataFrame) -> DataFrame:
    """Name the group whose estimate judges each row: its language and source, its language, or all."""
    lang, source = F.coalesce("lang", F.lit("\0")), F.coalesce("source", F.lit("\0"))
    sizes = vectors.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n_own"))
    by_lang = sizes.groupBy("lang").agg(F.sum("n_own").alias("n_lang"))
    sizes = sizes.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")), "left").select(
        F.col("s.lang").alias("g_lang"), F.col("s.source").alias("g_source"), "n_own", "n_lang"
    )
    own = F.to_json(F.array(lang, source))
    fit = F.when(F.col("n_own") >= MIN_GROUP, own).when(F.col("n_lang") >= MIN_GROUP, F.to_json(F.array(lang))).otherwise("[]")
    joined = vectors.join(
        sizes, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left"
    )
    return joined.withColumn("fit", fit).drop("g_lang", "g_source", "n_own", "n_lang")


def _moments(rows: DataFrame) -> DataFrame:
    names = list(STATISTICS)
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.groupBy("fit").agg(
        F.count("*").alias("n"), F.array(*[F.sum(s) for s in names]).alias("sums"), F.array(*products).alias("products")
    )
    return sums.mapInPandas(_estimates, "fit string, centre array<double>, inverse array<double>")


def covariance_estimates(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant centre and inverse covariance of every ``fit`` group."""
    names = list(STATISTICS)
    middle = vectors.groupBy("fit").agg(*[F.percentile_approx(s, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias(s) for s in names])
    d = len(names)
    # the spread between quartiles of a normal distribution is 1.349 standard deviations
    weight = [1 / F.greatest(F.pow((F.col(s)[2] - F.col(s)[0]) / 1.349, 2), F.lit(STATISTICS[s] ** 2)) for s in names]
    estimate = middle.select(
        "fit", F.array(*[F.col(s)[1] for s in names]).alias("centre"),
        F.array(*[weight[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d)]).alias("inverse"),
    )
    estimate = stored(estimate, "covariance")
    for _ in range(steps):
        far = vectors.join(estimate, "fit").withColumn("distance", _distance())
        cut = stored(far.groupBy("fit").agg(F.percentile_approx("distance", F.lit(SUPPORT), F.lit(1000)).alias("cut")), "distance-cuts")
        near = far.join(cut, "fit").where(F.col("distance") <= F.col("cut"))
        estimate = stored(_moments(near), "covariance")
    return estimate


def judge(docs: DataFrame) -> DataFrame:
    """Judge every document: its counts, ``base_failed``, squared ``distance`` and whether it is ``kept``."""
    vectors = document_statistics(docs).withColumn("base_failed", base_failed()).select("*", *_vector())
    vectors = stored(vectors, "statistics")
    vectors = _with_fit_group(vectors)
    estimate = covariance_estimates(vectors.where(~F.col("base_failed")))
    cut = chi_squared(1 - TAIL, len(STATISTICS))
    judged = vectors.join(estimate, "fit", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= cut, F.lit(True))
    return judged.withColumn("kept", kept).select("doc_id", *_COUNTS[:5], "base_failed", "kept", "distance", *STATISTICS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document in ``documents``."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
