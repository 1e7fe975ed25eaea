"""Benchmark passages inside training documents, found with spaced seeds.

A spaced seed is a fixed mask over a window of words.  It hashes only the words
under the mask, so two windows still meet when words at the ignored positions
were replaced.  Every window of every document is looked up among the seeds of
the benchmark items, and each hit is verified by aligning the document with the
item around it: the longest run that agrees in at least ``MIN_PERCENT`` of its
words must be long enough.

Benchmark items are sent to the tasks in blocks of at most ``BLOCK_WORDS``
words, and documents are read once for each block, so a benchmark of any size
is searched whole with bounded memory.

Words are compared in lower case without punctuation around them.  Items of
fewer than ``SHORTEST`` words are too common to count and match nothing; items
shorter than a mask are looked up whole.  Null and empty texts match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.text_arrays import LOWER, RollingHash, Texts, mix, random_words, slices

#: 1 marks a compared word, 0 an ignored one.
MASKS = ("11111111", "1101100111", "1110010111", "10110111011", "111001001111")
SHORTEST = 5
MIN_WORDS = 12
MIN_PERCENT = 80
BLOCK_WORDS = 500_000

_POSITION = random_words(16, 8)
#: ASCII punctuation does not belong to a word's edge.
_EDGE = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def plain_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text without punctuation around them, and where each text's begin."""
    starts, ends, first = texts.words()
    mark = _EDGE[texts.data]
    solid = np.flatnonzero(~mark)
    if not len(solid) or not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    # from each edge to the nearest byte that is no punctuation
    left = solid[np.minimum(np.searchsorted(solid, starts), len(solid) - 1)]
    right = solid[np.maximum(np.searchsorted(solid, ends) - 1, 0)] + 1
    real = (left >= starts) & (left < ends)
    hashes = RollingHash(LOWER[texts.data]).spans(left[real], right[real])
    return hashes, np.concatenate([[0], np.cumsum(real)])[first]


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the masked words of every window."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, np.uint64(int(mask, 2)))
    for p, used in enumerate(mask):
        if used == "1":
            total += words[p : p + n] * _POSITION[p]
    return mix(total)


class ItemIndex:
    """Seed hashes of a block of benchmark items."""

    def __init__(self, ids: list, words: list[np.ndarray]):
        self.ids, self.words = ids, words
        short = {"1" * len(w) for w in words if SHORTEST <= len(w) < max(map(len, MASKS))}
        found = {mask: [] for mask in (*MASKS, *sorted(short - set(MASKS)))}
        for k, own in enumerate(words):
            for mask, hits in found.items():
                if len(own) >= SHORTEST and (mask in MASKS or len(mask) == len(own)):
                    seeds = _seeds(own, mask)
                    hits.append(np.stack([seeds, np.full(len(seeds), k, np.uint64), np.arange(len(seeds), dtype=np.uint64)]))
        self.masks = {}
        for mask, hits in found.items():
            if hits and (table := np.concatenate(hits, axis=1)).size:
                table = table[:, np.argsort(table[0], kind="stable")]
                maybe = np.zeros(1 << 22, bool)
                maybe[table[0] >> np.uint64(42)] = True
                self.masks[mask] = (table, maybe)

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct ``(item, shift)`` pairs at which a seed of the words meets one of an item."""
        out = [np.zeros((2, 0), np.int64)]
        for mask, (table, maybe) in self.masks.items():
            seeds = _seeds(words, mask)
            at = np.flatnonzero(maybe[seeds >> np.uint64(42)])
            low = np.searchsorted(table[0], seeds[at])
            count = np.searchsorted(table[0], seeds[at], side="right") - low
            hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            out.append(np.stack([table[1][hit], np.repeat(at, count) - table[2][hit].astype(np.int64)]).astype(np.int64))
        return np.unique(np.concatenate(out, axis=1), axis=1).T


def best_run(equal: np.ndarray) -> tuple[int, int]:
    """Longest run of an alignment that agrees in at least ``MIN_PERCENT`` of its words."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 100 - MIN_PERCENT, -MIN_PERCENT))])
    # a run qualifies if the score does not fall over it: from each start to the last end that is no lower
    highest = np.maximum.accumulate(score[::-1])[::-1]
    ends = np.searchsorted(-highest, -score, side="right") - 1
    start = int(np.argmax(ends - np.arange(len(score))))
    return start, int(ends[start])


def _search(index: ItemIndex):
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for texts in slices(batch.column(1)):
                words, first = plain_words(texts)
                best: dict[tuple[int, int], tuple] = {}
                for item, shift in index.alignments(words):
                    own = index.words[item]
                    # a seed may span two texts; each text is aligned on its own
                    low, high = max(0, shift), min(len(words), shift + len(own))
                    for t in range(np.searchsorted(first, low, side="right") - 1, np.searchsorted(first, high)):
                        a, b = max(low, first[t]), min(high, first[t + 1])
                        if b - a < SHORTEST:
                            continue
                        equal = words[a:b] == own[a - shift : b - shift]
                        i, j = best_run(equal)
                        if j - i >= min(MIN_WORDS, len(own)) and (row := (int(equal[i:j].sum()), j - i, int(a - first[t] + i))) > best.get((t, item), (0,)):
                            best[t, item] = row
                found += [(batch.column(0)[texts.row + t].as_py(), index.ids[item], *row) for (t, item), row in best.items()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["doc_id", "item_id", "n_equal", "n_words", "start_word"])
    return batches


def _item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Items in blocks of bounded size; only one block at a time is held here."""
    ids, words, size = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        own = [plain_words(t)[0] for t in slices(pa.array([row["text"]]))][0]
        ids.append(row["item_id"])
        words.append(own)
        size += len(own)
        if size >= BLOCK_WORDS:
            yield ItemIndex(ids, words)
            ids, words, size = [], [], 0
    yield ItemIndex(ids, words)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage.

    ``start_word`` and ``n_words`` say where the passage lies in the document,
    ``n_equal`` how many of its words agree with the item.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, n_equal bigint, n_words bigint, start_word bigint"
    texts = docs.where("text is not null").select("doc_id", "text")
    return reduce(DataFrame.union, [texts.mapInArrow(_search(index), schema) for index in _item_blocks(benchmark)])


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` items in all ``documents``."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
