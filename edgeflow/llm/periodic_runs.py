"""Periodic runs: stretches of a text in which the same words repeat over and over.

A run has a smallest period of ``q`` words, spans at least two periods and
``MIN_WORDS`` words, and cannot be extended.  Runs are found by internal
pattern matching.  Every text is cut into blocks of 3, 6, 12, ... words.  A
run of period ``q`` holds a block of at least ``q / 4`` words together with
the block's repetition ``q`` words later, so each block is looked up in a
window of twice its length that lies one to four block lengths ahead:

* doubling factor names sort the texts' positions by what follows them, so the
  occurrences of a block are an interval of this suffix array;
* a wavelet tree over the array answers which of them comes next after a
  given position;
* occurrences that overlap by half or more form an arithmetic progression, a
  short run of its own.  It gives two candidate periods, from its ends, unless
  it touches the block's own progression; then each member is a candidate.

Candidates are extended with the factor names.  Only positions whose next three
words occur twice in their text take part, so ordinary prose costs little.

Null, empty and short texts have no runs.  Repeated rows each get their own result,
other columns are ignored, and an empty table gives an empty result.  Whole texts are
read; a text of ``n`` words takes memory in proportion to ``n log n``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.text_arrays import RollingHash, Texts, mix, repeats, slices, word_windows

MIN_WORDS = 12
#: Words in the shortest blocks, and the longest period that these find.
BLOCK, SHORT_PERIODS = 3, 10
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class RangeSuccessor:
    """A wavelet tree over a permutation of ``0 .. n-1``."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.levels = []
        for bit in reversed(range(max(1, int(self.n - 1).bit_length()))):
            high = (values >> bit) & 1
            ones = np.zeros(self.n + 1, np.int64)
            np.cumsum(high, out=ones[1:])
            self.levels.append((1 << bit, ones, self.n - int(ones[-1])))
            values = np.concatenate([values[high == 0], values[high == 1]])

    def next(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value from ``least`` on at each of the places ``low .. high-1``, or ``n``."""
        a, b, below = low, high, np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            up, oa, ob = (least & bit) > 0, ones[a], ones[b]
            below += np.where(up, (b - ob) - (a - oa), 0)
            a, b = np.where(up, zeros + oa, a - oa), np.where(up, zeros + ob, b - ob)
        found = (below < high - low) & (least < self.n)
        a, b, k, value = low, high, np.where(found, below, 0), np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            oa, ob = ones[a], ones[b]
            small = (b - ob) - (a - oa)
            up = k >= small
            k, value = k - np.where(up, small, 0), value + np.where(up, bit, 0)
            a, b = np.where(up, zeros + oa, a - oa), np.where(up, zeros + ob, b - ob)
        return np.where(found, value, self.n)


class FactorNames:
    """Names of all factors of 3, 6, 12, ... words that occur again in their text, and the suffix array they sort."""

    def __init__(self, words: np.ndarray, first: np.ndarray):
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.words, self.begin, self.stop = words, first[text], first[text + 1]
        keys, at, owner = word_windows(words, first, BLOCK)
        again, _ = repeats(keys, owner)
        self.at = at[again]
        keys = mix(keys[again] ^ mix(owner[again].astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        self.order, keys = self.at[order], keys[order]
        place = np.arange(len(keys))
        start = np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]][: len(keys)], place, 0))
        self.names, self.sizes = [], []
        name, span = np.full(len(words), -1, np.int32), BLOCK
        name[self.order] = start
        while len(start):
            size = np.bincount(start, minlength=len(start))
            self.names.append(name)
            self.sizes.append(size)
            shared = np.flatnonzero(size[start] > 1)
            if not len(shared):
                return
            here = self.order[shared]
            after = np.minimum(here + span, len(words) - 1)
            inside = (here + span < self.stop[here]) & (name[after] >= 0)
            second = np.where(inside, name[after], -1 - here)
            order = np.lexsort((second, start[shared]))
            here, second, group = here[order], second[order], start[shared]
            fresh = np.r_[True, (group[1:] != group[:-1]) | (second[1:] != second[:-1])]
            self.order[shared] = here
            start[shared] = np.maximum.accumulate(np.where(fresh, shared, 0))
            name = name.copy()
            name[here] = start[shared]
            span *= 2

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from ``a`` and from the later ``b`` on."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            same += self._equal(self.names[k], a + same, b + same, b + same < self.stop[a]) * (BLOCK << k)
        for _ in range(BLOCK - 1):
            same += self._equal(self.words, a + same, b + same, b + same < self.stop[a])
        return same

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that end right before ``a`` and before the later ``b``."""
        same = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            span = BLOCK << k
            same += self._equal(self.names[k], a - same - span, b - same - span, a - same - span >= self.begin[a]) * span
        for _ in range(BLOCK - 1):
            same += self._equal(self.words, a - same - 1, b - same - 1, a - same > self.begin[a])
        return same

    def _equal(self, values: np.ndarray, a: np.ndarray, b: np.ndarray, inside: np.ndarray) -> np.ndarray:
        x, y = values[np.where(inside, a, 0)], values[np.where(inside, b, 0)]
        known = x >= 0 if values.dtype == np.int32 else True
        return inside & (x == y) & known


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period; ``first`` holds where each text's words begin."""
    none = np.zeros(0, np.int64)
    factors = FactorNames(words, first)
    if not len(factors.at):
        return none, none, none
    tree = RangeSuccessor(np.searchsorted(factors.at, factors.order))
    parts = []
    for k, (name, size) in enumerate(zip(factors.names, factors.sizes, strict=True)):
        span = BLOCK << k
        p = factors.at[(factors.at - factors.begin[factors.at]) % span == 0]
        p = p[size[name[p]] > 1]
        near, far = (1, SHORT_PERIODS) if k == 0 else (2 * span - 1, 4 * span - 2)
        parts.append((p, name[p].astype(np.int64), name[p] + size[name[p]], p + near, p + far, np.full(len(p), span)))
    block, low, high, look, last, span = (np.concatenate(x) for x in zip(*parts, strict=True))
    positions = np.append(factors.at, np.iinfo(np.int64).max // 4)

    def after(low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        return positions[tree.next(low, high, np.searchsorted(factors.at, least))]

    found = [(none, none)]
    while len(block):
        hit = after(low, high, look)
        near = hit <= last
        block, low, high, last, span, hit = (x[near] for x in (block, low, high, last, span, hit))
        step = after(low, high, hit + 1) - hit
        row = np.flatnonzero((span > BLOCK) & (2 * step <= span))
        p, q, r = block[row], hit[row], step[row]
        begin, end = p - factors.behind(p, p + r), p + r + factors.ahead(p, p + r)
        begin2, end2 = q - factors.behind(q, q + r), q + r + factors.ahead(q, q + r)
        whole = (begin == begin2) | (end < begin2)  # progressions that need no look at their members
        apart = end < begin2
        found += [(p[apart], begin2[apart] - begin[apart]), (p[apart], end2[apart] - end[apart])]
        single = np.ones(len(block), bool)
        single[row[whole]] = False
        found.append((block[single], hit[single] - block[single]))
        look = hit + 1
        look[row[whole]] = end2[whole] - span[row[whole]] + 1
    p, period = (np.concatenate(x) for x in zip(*found, strict=True))
    real = (period > 0) & (p + period < factors.stop[p])
    p, period = p[real], period[real]
    before = factors.behind(p, p + period)
    start, length = p - before, before + factors.ahead(p, p + period) + period
    long = length >= np.maximum(MIN_WORDS, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(texts: Texts, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    text = np.repeat(np.arange(len(texts)), np.diff(first))[keep]
    starts, sizes = starts[keep], (ends - starts)[keep]
    sizes = sizes + np.r_[text[1:] == text[:-1], np.zeros(min(1, len(text)), bool)]
    place = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=place[1:])
    source = np.repeat(starts - place[:-1], sizes) + np.arange(place[-1])
    data = np.append(texts.data, np.uint8(0x20))[source]
    spaces = np.flatnonzero(np.r_[text[1:] == text[:-1], np.zeros(min(1, len(text)), bool)])
    data[place[spaces + 1] - 1] = 0x20
    offsets = place[np.searchsorted(text, np.arange(len(texts) + 1))].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _collapse(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for texts in slices(batch.column(1)):
            starts, ends, first = texts.words()
            start, length, period = find_runs(RollingHash(texts.data).spans(starts, ends), first)
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            cut = np.searchsorted(start, first)
            fields = [pa.array(x) for x in (start - np.repeat(first[:-1], np.diff(cut)), length, period)]
            runs = pa.ListArray.from_arrays(pa.array(cut.astype(np.int32)), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            kept = _joined(texts, starts, ends, first, np.cumsum(change[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), runs, kept], names=["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's ``runs`` and its ``text`` with each run cut down to one period.

    Runs are counted in words from 0 and sorted by start, then period.  The remaining words are joined by spaces.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_collapse, f"doc_id {kind}, runs {RUNS}, text string")
