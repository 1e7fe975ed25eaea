"""Removal of long strings that occur more than once in a corpus.

A byte is removed if a string of a given length covers it that also starts
anywhere else.  The length is counted in bytes or in words (see ``Window``).
Every such string, or window, is named by its anchor: the smallest hash among
the short strings, or grams, inside it.  Equal windows have equal
anchors at equal places, so only windows whose anchor occurs twice can repeat.

The windows of one anchor that follow each other in a text form a piece.  Pieces
of an anchor are aligned at it, and a column-wise construction of their
Burrows-Wheeler transform (``column_transform``) finds the windows that two of
them have in common.  Of equal pieces only two take part; what is found in them
holds for the others.

An anchor may have any number of different pieces, such as a phrase that a third
of all documents use.  With more than ``LARGEST_GROUP`` its windows are counted by
their hashes instead, in blocks of neighbouring starts.
All windows of a block share a core and lie in a cover.  If the core is unique,
none of them repeats; if the cover repeats, all do.  What remains are blocks at
the edge of a repeated passage, and their windows are counted one by one.  Each
step is a grouped count with map-side combining, so no group of copies
meets in one task, and the work grows with the text, not with pairs of copies.

Of each group of equal documents only two take part, which is enough to find
all that repeats in them; the others are removed with them.

Null and empty texts have nothing to remove.  Matches never cross documents.
Two strings count as equal if their 64-bit hashes are.  Documents are told apart
by ``doc_id`` and text together.  Rows equal in both count as copies of each other,
and rows without an id are returned untouched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.column_transform import repeated_strings
from edgeflow.llm.storage import stored
from edgeflow.llm.text_arrays import SPACE, RollingHash, Texts, mix, slices


class Window(NamedTuple):
    """Shortest string to remove, and the grams and blocks it is searched by, in bytes or in words."""

    length: int
    gram: int
    block: int
    words: bool = False


BYTES_400 = Window(400, 64, 32)
#: Every passage of over 50 words.
WORDS_51 = Window(51, 8, 8, words=True)

#: First two bytes of characters in scripts without spaces: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = np.zeros(1 << 16, bool)
for _first, _last in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF)):
    _UNSPACED[_first : _last + 1] = True
#: Longer words, such as encoded data, count as one word for every ``PIECE`` bytes.
LONG_WORD, PIECE = 64, 8
#: Most different pieces of one anchor whose transform is built in one task: about 3 MB of text.
LARGEST_GROUP = 4096
_NOTHING = hashlib.sha256(b"").hexdigest()


def counted_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text.

    Each character of a script without spaces counts as a word.
    """
    starts, ends, _ = texts.words()
    data = texts.data
    alone = np.flatnonzero(_UNSPACED[data[:-1].astype(np.uint16) << 8 | data[1:]])
    begin = np.zeros(len(data) + 3, bool)
    for places in (starts, alone, alone + 3):
        begin[places] = True
    begin = np.flatnonzero(begin[: len(data)] & ~SPACE[data])
    end = np.minimum(np.append(begin[1:], len(data))[: len(begin)], ends[np.searchsorted(starts, begin, side="right") - 1])
    pieces = np.where(end - begin > LONG_WORD, -(-(end - begin) // PIECE), 1)
    which = np.repeat(np.arange(len(begin)), pieces)
    start = begin[which] + PIECE * (np.arange(len(which)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.where(pieces[which] > 1, np.minimum(start + PIECE, end[which]), end[which])
    return start, end, np.searchsorted(start, texts.offsets)


def units(texts: Texts, window: Window) -> Texts:
    """The texts as arrays of what the window counts: their bytes, or hashes of their words."""
    if not window.words:
        return texts
    starts, ends, first = counted_words(texts)
    return Texts(RollingHash(texts.data).spans(starts, ends), first, texts.row)


def anchors(texts: Texts, hashed: RollingHash, window: Window) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a slice: hash, position, and first and last start of the windows that have it."""
    n, width = len(texts.data), window.length - window.gram + 1
    none = np.zeros(0, np.int64)
    if n < window.length:
        return none.astype(np.uint64), none, none, none
    at = np.arange(n - window.gram + 1)
    grams = hashed.spans(at, at + window.gram)
    # order by hash, then by position: 36 and 28 bits
    order = (grams >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
    rows = -(-len(order) // width)
    padded = np.full(rows * width, 2**64 - 1, np.uint64)
    padded[: len(order)] = order
    table = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - window.length + 1
    place = (np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts]) & np.uint64((1 << 28) - 1)).astype(np.int64)
    # windows that reach over the end of their text do not count
    whole = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:starts] - np.arange(starts) >= window.length
    edge = np.ones(starts, bool)
    edge[1:] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(edge)
    last = np.append(first[1:], starts) - 1
    first, last = first[whole[first]], last[whole[first]]
    return grams[place[first]], place[first], first, last


def document_key() -> Column:
    """Tells documents apart, also where several texts have the same id."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def _batch(keys: pa.Array, row: np.ndarray, names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([keys.take(pa.array(row)), *map(pa.array, columns)], names=names)


def _scan(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, checksum and distinct anchors of each text."""
    for batch in batches:
        for texts in slices(batch.column(1)):
            counted = units(texts, window)
            hashes, place, _, _ = anchors(counted, RollingHash(counted.data), window)
            cut = np.searchsorted(place, counted.offsets)
            raw, offsets = memoryview(np.ascontiguousarray(texts.data)), texts.offsets.tolist()
            own = [hashes[a:b].view(np.int64) for a, b in zip(cut[:-1], cut[1:], strict=True)]
            columns = [
                pa.array(np.diff(texts.offsets)),
                pa.array(np.diff(counted.offsets)),
                pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.string()),
                pa.array(own, pa.list_(pa.int64())),
            ]
            ids, keys = (batch.column(c).slice(texts.row, len(texts)) for c in (2, 0))
            yield pa.RecordBatch.from_arrays([ids, keys, *columns], names=["doc_id", "key", "n_bytes", "length", "sha256", "anchors"])


def _wanted(hashes: np.ndarray, anchors_of_texts: pa.Array) -> np.ndarray:
    """Whether anchors are among those listed for their texts."""
    return np.isin(hashes, anchors_of_texts.flatten().to_numpy().view(np.uint64))


def _pieces(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of texts whose anchor is among the text's repeated ones, given in the third column."""
    for batch in batches:
        for texts in (units(t, window) for t in slices(batch.column(1))):
            hashed = RollingHash(texts.data)
            hashes, place, first, last = anchors(texts, hashed, window)
            keep = _wanted(hashes, batch.column(2).slice(texts.row, len(texts)))
            hashes, place, first, last = hashes[keep], place[keep], first[keep], last[keep]
            row = np.searchsorted(texts.offsets, first, side="right") - 1
            piece = hashed.spans(first, last + window.length)
            columns = (hashes.view(np.int64), piece.view(np.int64), first - texts.offsets[row], last - texts.offsets[row], place - first)
            yield _batch(batch.column(0), row + texts.row, ["key", "anchor", "piece", "first", "last", "lead"], *columns)


def _piece_symbols(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the window counts in each of the pieces given in the third column."""
    for batch in batches:
        for texts in (units(t, window) for t in slices(batch.column(1))):
            wanted = batch.column(2).slice(texts.row, len(texts))
            row = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy())
            pieces = pa.RecordBatch.from_struct_array(wanted.flatten())
            start = (pieces["first"].to_numpy() + texts.offsets[row]).tolist()
            end = (pieces["last"].to_numpy() + texts.offsets[row] + window.length).tolist()
            symbols = pa.array([texts.data[a:b].tobytes() for a, b in zip(start, end, strict=True)], pa.binary())
            kept = [pieces[name] for name in ("anchor", "piece", "lead", "copied")]
            yield pa.RecordBatch.from_arrays([*kept, symbols], names=["anchor", "piece", "lead", "copied", "symbols"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by their first column into tables of whole groups, with at most ``LARGEST_GROUP`` rows each."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, table]).combine_chunks() if rest else table
        groups = rest.column(0).to_numpy()
        begin = 0
        while len(groups) - begin > LARGEST_GROUP:
            end = int(np.searchsorted(groups, groups[begin + LARGEST_GROUP]))
            yield rest.slice(begin, end - begin)
            begin = end
        rest = rest.slice(begin)
    if rest:
        yield rest


def _aligned(window: Window, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of pieces, aligned at their anchors, and the column in which each piece begins."""
    starts = window.length - window.gram + 1
    pieces = table["symbols"].combine_chunks()
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint64 if window.words else np.uint8)
    size = pc.binary_length(pieces).to_numpy() // data.itemsize
    if window.words:
        data = np.unique(data, return_inverse=True)[1]
    begin = starts - 1 - table["lead"].to_numpy()
    which = np.repeat(np.arange(len(size)), size)
    symbols = np.zeros((starts - 1 + window.length, len(size)), np.int32 if window.words else np.uint16)
    symbols[np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size) + begin[which], which] = data.astype(symbols.dtype) + 1
    return symbols, begin


def _shared_windows(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows, counted from the start of their piece, that occur in another piece or a copy of it."""
    for table in _whole_groups(batches):
        symbols, begin = _aligned(window, table)
        rows = np.repeat(np.arange(len(begin)), 1 + table["copied"].to_numpy())
        group = np.unique(table["anchor"].to_numpy(), return_inverse=True)[1]
        found = repeated_strings(symbols[:, rows], group[rows], window.length)
        own = np.searchsorted(rows, np.arange(len(begin)))
        edges = np.zeros((len(begin), len(found) + 2), np.int8)
        edges[:, 1:-1] = found[:, own].T
        edges = np.diff(edges, axis=1)
        piece, first = np.nonzero(edges > 0)
        last = np.nonzero(edges < 0)[1] - 1
        columns = [table["piece"].to_numpy()[piece], first - begin[piece], last - begin[piece]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["piece", "start", "stop"])


def _blocks(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of windows whose anchor is among the text's repeated ones, given in the third column."""
    names = ["key", "core", "cover", "block_start", "first", "last"]
    for batch in batches:
        for texts in (units(t, window) for t in slices(batch.column(1))):
            hashed, offsets = RollingHash(texts.data), texts.offsets
            hashes, place, first, last = anchors(texts, hashed, window)
            keep = _wanted(hashes, batch.column(2).slice(texts.row, len(texts)))
            place, first, last = place[keep], first[keep], last[keep]
            low, high = (place - last) // window.block, (place - first) // window.block
            count = high - low + 1
            which = np.repeat(np.arange(len(place)), count)
            block = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
            begin = place[which] - block * window.block - window.block + 1  # of the first window of the block
            row = np.searchsorted(offsets, first[which], side="right") - 1
            salt = mix(block.astype(np.uint64) + np.uint64(1))
            core = hashed.spans(begin + window.block - 1, begin + window.length) ^ salt
            inside = (begin >= offsets[row]) & (begin + window.block - 1 + window.length <= offsets[row + 1])
            at = np.where(inside, begin, 0)
            cover = hashed.spans(at, np.where(inside, begin + window.block - 1 + window.length, 0)) ^ salt
            starts = [v - offsets[row] for v in (begin, np.maximum(begin, first[which]), np.minimum(begin + window.block - 1, last[which]))]
            out = _batch(batch.column(0), row + texts.row, names, core.view(np.int64), cover.view(np.int64), *starts)
            yield out.set_column(2, "cover", pa.array(cover.view(np.int64), mask=~inside))


def _windows(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every window in the ranges of starts given in the third column."""
    for batch in batches:
        for texts in (units(t, window) for t in slices(batch.column(1))):
            hashed = RollingHash(texts.data)
            ranges = batch.column(2).slice(texts.row, len(texts))
            row = np.repeat(np.arange(len(texts)), ranges.value_lengths().to_numpy())
            first, last, known = (f.to_numpy(zero_copy_only=False) for f in ranges.flatten().flatten())
            count = last - first + 1
            which = np.repeat(np.arange(len(first)), count)
            start = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + first[which]
            at = start + texts.offsets[row[which]]
            hashes = hashed.spans(at, at + window.length).view(np.int64)
            yield _batch(batch.column(0), row[which] + texts.row, ["key", "window", "start", "known"], hashes, start, known[which])


def _cut(window: Window, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by windows that start in the ranges of the third column."""
    for batch in batches:
        texts_out, removed, spans = [], [], []
        for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edges = np.arange(len(data) + 1)
            if window.words:  # the space after a word goes with it
                edges = np.append(counted_words(Texts(data, np.array([0, len(data)]), 0))[0], len(data))
            change = np.zeros(len(edges), np.int32)
            if len(ranges):
                first, last = (f.to_numpy() for f in ranges.values.flatten())
                np.add.at(change, first, 1)
                np.add.at(change, last + window.length, -1)
            gone = np.zeros(len(data), bool)
            gone[edges[0] :] = np.repeat(np.cumsum(change[:-1]) > 0, np.diff(edges))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            texts_out.append(data[~gone].tobytes())
        columns = [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(texts_out, pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "n_removed", "n_spans", "kept"])


def _repeated_starts(texts: DataFrame, window: Window) -> DataFrame:
    """Ranges of starts of repeated windows, for texts with their repeated anchors."""
    pieces = stored(texts.mapInArrow(partial(_pieces, window), "key bigint, anchor bigint, piece bigint, first bigint, last bigint, lead bigint"), "pieces")
    one = F.min(F.struct("key", "first", "last", "lead")).alias("one")
    different = stored(pieces.groupBy("anchor", "piece").agg((F.count("*") > 1).alias("copied"), one), "different-pieces")
    groups = stored(different.groupBy("anchor").agg(F.count("*").alias("n"), F.max("copied").alias("copied")).where("n > 1 or copied"), "piece-groups")
    large = groups.where(F.col("n") > LARGEST_GROUP).select("anchor")

    aligned = different.join(groups.where(F.col("n") <= LARGEST_GROUP).select("anchor"), "anchor", "left_semi")
    wanted = aligned.groupBy("one.key").agg(F.collect_list(F.struct("anchor", "piece", "one.first", "one.last", "one.lead", "copied")).alias("pieces"))
    symbols = texts.select("key", "text").join(wanted, "key").mapInArrow(
        partial(_piece_symbols, window), "anchor bigint, piece bigint, lead bigint, copied boolean, symbols binary"
    )
    symbols = symbols.repartition("anchor").sortWithinPartitions("anchor")
    shared = stored(symbols.mapInArrow(partial(_shared_windows, window), "piece bigint, start bigint, stop bigint"), "shared-windows")
    starts = pieces.join(shared, "piece").select("key", F.col("first") + F.col("start"), F.col("first") + F.col("stop"))
    if large.isEmpty():
        return starts
    chosen = pieces.join(large, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    return starts.union(_counted_starts(texts.select("key", "text").join(chosen, "key"), window))


def _counted_starts(texts: DataFrame, window: Window) -> DataFrame:
    """The same for anchors with any number of different pieces, by counts of hashes."""
    columns = "key bigint, core bigint, cover bigint, block_start bigint, first bigint, last bigint"
    blocks = stored(texts.mapInArrow(partial(_blocks, window), columns), "window-blocks")
    cores = stored(blocks.groupBy("core").count().where("count > 1").select("core"), "repeated-cores")
    blocks = stored(blocks.join(cores, "core", "left_semi"), "window-blocks")
    one = F.min(F.struct("core", "key", "block_start")).alias("one")
    covers = stored(blocks.where("cover is not null").groupBy("cover").agg(F.count("*").alias("n"), one).where("n > 1"), "covers")
    whole = blocks.join(covers, "cover", "left_semi").select("key", "first", "last")

    # at the edges of passages single windows decide, against one copy of each repeated cover
    edges = blocks.join(covers.select("cover"), "cover", "left_anti")
    copies = covers.select("one.*").join(edges.select("core").distinct(), "core", "left_semi")
    copies = copies.select("key", F.col("block_start").alias("first"), (F.col("block_start") + window.block - 1).alias("last"), F.lit(True).alias("known"))
    ranges = edges.select("key", "first", "last", F.lit(False).alias("known")).union(copies)
    ranges = ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last", "known")).alias("ranges"))
    windows = texts.select("key", "text").join(ranges, "key").mapInArrow(partial(_windows, window), "key bigint, window bigint, start bigint, known boolean")
    windows = stored(windows, "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("n"), F.max("known").alias("any_known")).where("n > 1 or any_known").select("window")
    again = stored(again, "repeated-windows")
    single = windows.where("not known").join(again, "window", "left_semi")
    return whole.union(single.select("key", "start", "start"))


def remove_repeats(docs: DataFrame, window: Window = BYTES_400) -> DataFrame:
    """Remove strings that fill the window and are repeated from every document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256``, ``kept``, the remaining bytes of documents that lost some
    but not all, else null, and the ``document_key`` as ``key``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    raw = docs.select(document_key().alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), "doc_id")
    scanned = stored(raw.mapInArrow(partial(_scan, window), f"doc_id {kind}, key bigint, n_bytes bigint, length bigint, sha256 string, anchors array<bigint>"), "anchors")
    long = scanned.where(F.col("doc_id").isNotNull() & (F.col("length") >= window.length))
    equal = stored(long.groupBy("sha256").agg(F.min("key").alias("a"), F.max("key").alias("b"), F.count("*").alias("copies")), "equal-texts")
    chosen = equal.select(F.explode(F.array_distinct(F.array("a", "b"))).alias("key"), "copies")
    found = stored(long.select("key", F.explode("anchors").alias("anchor")).join(chosen, "key", "left_semi"), "chosen-anchors")
    repeated = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    found = found.join(repeated, "anchor", "left_semi").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    texts = stored(raw.select("key", "text").join(found, "key"), "candidate-texts")

    # copies go whole; every other text has a key of its own
    starts = _repeated_starts(texts, window).toDF("key", "first", "last").join(chosen.where("copies > 1"), "key", "left_anti")
    starts = starts.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    cut = texts.select("key", "text").join(starts, "key").mapInArrow(partial(_cut, window), "key bigint, n_removed bigint, n_spans bigint, kept binary")
    out = scanned.drop("anchors").join(cut, "key", "left").join(equal.where("copies > 1").select("sha256", F.lit(True).alias("copied")), "sha256", "left")
    whole = F.col("copied").isNotNull() & F.col("doc_id").isNotNull()
    return out.select(
        "doc_id", "n_bytes",
        F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(whole, F.lit(_NOTHING)).when(F.col("kept").isNotNull(), F.sha2("kept", 256)).otherwise(F.col("sha256")).alias("kept_sha256"),
        F.when(~whole, F.col("kept")).alias("kept"),
        "key",
    )


def _whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py().decode(errors="ignore") for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["key", "text"])


def remaining_text(cut: DataFrame) -> DataFrame:
    """Text left of shortened documents, by key; characters of which only some bytes are left go too."""
    return cut.dropDuplicates(["key"]).select("key", F.coalesce("kept", F.lit(b""))).mapInArrow(_whole_characters, "key bigint, text string")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What removal of repeated strings does to every document in ``documents``, and the text that it leaves."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = remove_repeats(docs).drop("doc_id").dropDuplicates(["key"])
    left = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.make_valid_utf8(F.coalesce("kept", F.lit(b"")).cast("string")))
    texts = docs.select("doc_id", "text", document_key().alias("key"))
    return texts.join(cut, "key").select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", left.alias("text"))
