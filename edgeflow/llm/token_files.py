"""Token ids in patched frame-of-reference files.

Documents are ordered by id, encoded with a public tokenizer, closed with an end id
and written as segments.  A segment holds the ids of whole documents in blocks of
``BLOCK``: each block's minimum is subtracted and the rest packed at the width
that fits ``FITTING`` of its values.  The high bits of the others go to an exception
list.  An index of block starts lets a reader unpack any block alone.

    header       magic, number of ids, documents, blocks and exceptions (5 x uint32)
    documents    lengths in ids (uint32 each)
    blocks       first packed word (uint32), minimum (uint32), width (uint8)
    exceptions   position (uint32) and high bits (uint32)
    packed       64-bit words

All numbers are little-endian.  Segments are rows of a Parquet table, in a
binary column, so they can be written to any storage that Spark reaches and a
task that fails leaves nothing behind.

Null and empty texts hold the end id alone.  Repeated ids keep all their rows,
and documents without an id come first.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgeflow.llm.storage import stored
from edgeflow.llm.text_arrays import slices
from edgeflow.llm.word_cache import WordCache

BLOCK = 256
FITTING = 0.9
SEGMENT_IDS = 1 << 20
_MAGIC = 0x31524650


def pack(ids: np.ndarray, lengths: np.ndarray) -> bytes:
    """One segment from the ids of whole documents."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1, initial=2**32 - 1) if blocks else np.zeros(0, np.uint32)
    offsets = table - least[:, None]
    fitting = np.partition(offsets, int(BLOCK * FITTING) - 1, axis=1)[:, int(BLOCK * FITTING) - 1]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    high = offsets >> width[:, None].astype(np.uint32) if blocks else offsets
    high = np.where(width[:, None] == 32, 0, high)
    at = np.flatnonzero(high)
    low = (offsets - (high.astype(np.uint64) << width[:, None].astype(np.uint64)).astype(np.uint32)).astype(np.uint64)
    words = width.astype(np.int64) * (BLOCK // 64)
    start = np.cumsum(words) - words
    packed = np.zeros(int(words.sum()), np.uint64)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        columns, out = np.ascontiguousarray(low[own].T), np.zeros((int(w) * BLOCK // 64, len(own)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * int(w), 64)
            out[word] |= columns[i] << np.uint64(shift)
            if shift + w > 64:
                out[word + 1] |= columns[i] >> np.uint64(64 - shift)
        packed[start[own][:, None] + np.arange(len(out))] = out.T
    head = np.array([_MAGIC, len(ids), len(lengths), blocks, len(at)], np.uint32)
    parts = [head, lengths.astype(np.uint32), start.astype(np.uint32), least.astype(np.uint32), width, at.astype(np.uint32), high.ravel()[at].astype(np.uint32), packed]
    return b"".join(p.tobytes() for p in parts)


def unpack(segment: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and document lengths of a segment."""
    magic, n, documents, blocks, exceptions = np.frombuffer(segment, np.uint32, 5).tolist()
    if magic != _MAGIC:
        raise ValueError("not a token segment")
    place = 20

    def take(kind, count: int) -> np.ndarray:
        nonlocal place
        out = np.frombuffer(segment, kind, count, place)
        place += out.nbytes
        return out

    lengths, start, least, width = take(np.uint32, documents), take(np.uint32, blocks), take(np.uint32, blocks), take(np.uint8, blocks)
    at, high = take(np.uint32, exceptions), take(np.uint32, exceptions)
    packed = take(np.uint64, (len(segment) - place) // 8)
    out = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        words = np.ascontiguousarray(packed[start[own].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 64)].T)
        columns, mask = np.empty((BLOCK, len(own)), np.uint32), np.uint64((1 << int(w)) - 1)
        for i in range(BLOCK):
            word, shift = divmod(i * int(w), 64)
            value = words[word] >> np.uint64(shift)
            if shift + w > 64:
                value |= words[word + 1] << np.uint64(64 - shift)
            columns[i] = value & mask
        out[own] = columns.T
    flat = out.ravel()
    flat[at] += high << width[at // BLOCK].astype(np.uint32)
    out += least[:, None]
    return flat[:n], lengths


class WordEncoder:
    """Encodes words of texts; their ids in a row are those of the text.

    This holds because the tokenizer drops white space and none of its tokens
    reaches over it.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark = np.array(self._ids("\0"), "<u4")
        self.cache = WordCache(self.encode_words)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Ids of each word as little-endian 32-bit integers.

        Words are encoded together with a null character between them, which
        costs less than one call for each.
        """
        for at in range(0, len(words), 2000):
            some = [w.decode() for w in words[at : at + 2000]]
            ids = np.array(self._ids(" \0 ".join(some)), "<u4")
            ends = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(ends) == len(some) - 1:
                raw = ids.tobytes()
                yield from (raw[a:b] for a, b in zip([0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(raw)], strict=True))
            else:  # a word has a null character of its own
                yield from (np.array(self._ids(w), "<u4").tobytes() for w in some)


def _words(text: bytes) -> list[bytes]:
    """Words of a text, in lower case unless it may hold special tokens, which the tokenizer finds first."""
    return (text if b"<|" in text else text.lower()).split()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def _segments(definition: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition), np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0

        def segment() -> pa.RecordBatch:
            data = pack(np.frombuffer(b"".join(ids), np.uint32), np.array([len(i) // 4 for i in ids]))
            columns = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([size // 4]), pa.array([docs], pa.list_(pa.int64())), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["part", "number", "n_ids", "doc_ids", "data"])

        for batch in batches:
            for texts in slices(batch.column(1)):
                whole, cut = texts.data.tobytes(), texts.offsets.tolist()
                encoded = encoder.cache.joined([_words(whole[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)])
                for doc, own in zip(batch.column(0).slice(texts.row, len(texts)).to_pylist(), encoded, strict=True):
                    docs.append(doc)
                    ids.append(own + end)
                    size += len(own) + 4
                    if size >= 4 * SEGMENT_IDS:
                        yield segment()
                        number += 1
                        docs, ids, size = [], [], 0
        if docs:
            yield segment()
    return write


def write_token_files(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Encode all documents in ascending order of id and write their segments.

    ``definition`` is the tokenizer's JSON text.  Returns the table of segments:
    ``part``, ``number`` within it, ``n_ids``, ``doc_ids`` and ``data``.
    """
    ordered = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part int, number int, n_ids bigint, doc_ids array<bigint>, data binary"
    return stored(ordered.mapInArrow(_segments(definition, end_id), schema), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, number, docs, data = (batch.column(c)[row] for c in range(4))
            ids, lengths = unpack(data.as_py())
            ends = np.cumsum(lengths, dtype=np.int64)
            raw = memoryview(ids.astype("<u4").tobytes())
            checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
            place = [pa.array(np.full(len(ends), p.as_py(), np.int32)) for p in (part, number)]
            columns = [*place, docs.values, pa.array(ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "number", "doc_id", "inside", "n_tokens", "ids_crc32"])


def read_token_files(segments: DataFrame) -> DataFrame:
    """Unpack segments: place, length and checksum of every document's ids."""
    schema = "part int, number int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"
    docs = segments.select("part", "number", "doc_ids", "data").mapInArrow(_read, schema)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    starts = segments.select("part", "number", within.alias("within")).join(parts, "part")
    start = F.col("before") + F.col("within") + F.col("inside")
    return docs.join(starts, ["part", "number"]).select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all ``documents`` as token files and read them back.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, by default that in ``TOKENIZER_DIR``.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return read_token_files(write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), definition, end_id))
