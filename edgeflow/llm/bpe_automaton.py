"""Byte-pair encoding and decoding with an automaton over tokens.

The automaton reads a word as a path of tokens, and its state is the last one.
It starts as the automaton of single bytes, in which any byte may follow any
other.  Each merge of ``u`` and ``v`` into ``w`` then adds a gadget: the arc from ``u``
under ``v`` is cut, ``w`` takes the place of ``v`` before whatever may follow it, and
of ``u`` after whatever may precede it.  After the last merge exactly one path
spells each word, and that path is its encoding.

For 50,000 merges the full arc table would have billions of entries.  An arc
exists unless one of the gadgets cut it, which only the merges between the last
parts of its first token and the first parts of its second can have done, so
arcs are compiled when first used and kept in a table.

All new words of a slice advance through the automaton together, one byte
position at a time.  Decoding emits the label of each arc.

Null and empty texts have no tokens.  The strings of special tokens in a text
are encoded as those tokens, as the tokenizers library does by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.text_arrays import RollingHash, Texts, mix, slices
from edgeflow.llm.word_cache import WordCache

#: The pattern by which this kind of tokenizer splits a text before encoding.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SOLID = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 28, 29, 30, 31, 32])
#: First bytes of spaces beyond ASCII; pieces around characters that start so are left whole.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Words of more bytes are encoded alone, a stretch of positions at a time.
_LONG, _STRETCH = 1000, 1 << 15
_NEVER = np.int64(1 << 40)
_ARC_SLOTS = 1 << 21


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary's strings."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class _Table:
    """Looks up 64-bit keys of an array at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[mix(self.keys) >> np.uint64(44)] = True

    def find(self, keys: np.ndarray, missing: int) -> np.ndarray:
        out = np.full(len(keys), missing, np.int64)
        at = np.flatnonzero(self.maybe[mix(keys) >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        same = self.keys[place] == keys[at]
        out[at[same]] = self.values[place[same]]
        return out


class TokenAutomaton:
    """States, arcs and labels compiled from a byte-level BPE vocabulary."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, symbols = model["model"]["vocab"], byte_symbols()
        self.special = {t["content"].encode(): t["id"] for t in model["added_tokens"]}
        marks = sorted(self.special, key=len, reverse=True)
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, marks)) + b")") if marks else None
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.labels = [b""] * size
        for token, i in vocabulary.items():
            self.labels[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            self.labels[i] = token

        # the gadget of each merge: when it was added, the tokens it joins and the one it makes
        self.made = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        pairs = np.zeros(len(model["model"]["merges"]), np.uint64)
        for rank, (u, v) in enumerate(model["model"]["merges"]):
            w, u, v = vocabulary[u + v], vocabulary[u], vocabulary[v]
            pairs[rank] = (u << 32) | v
            if self.made[w] < 0:
                self.made[w], self.left[w], self.right[w] = rank, u, v
        self.gadgets = _Table(pairs, np.arange(len(pairs)))

        # a token is reached only if its own parts lead to it; others are never emitted
        labels = [self.labels[i] for i in vocabulary.values()]
        ends = np.cumsum([len(x) for x in labels])
        starts = ends - [len(x) for x in labels]
        self.tokens = _Table(RollingHash(np.frombuffer(b"".join(labels), np.uint8)).spans(starts, ends), np.array(list(vocabulary.values())))
        self.lengths = sorted({len(x) for x in labels})
        self.arc_keys, self.arc_open = np.full(_ARC_SLOTS, 2**64 - 1, np.uint64), np.zeros(_ARC_SLOTS, bool)

    def compile_arcs(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the arc from each state under each token outlived all gadgets.

        The two tokens are taken apart in the reverse order of their making.  A
        gadget that joins the parts then side by side cut the arc if it came
        before those parts were joined to anything else.
        """
        x, y = state.copy(), token.copy()
        until_x, until_y = np.full(len(x), _NEVER), np.full(len(y), _NEVER)
        is_open, live = np.ones(len(x), bool), np.arange(len(x))
        while len(live):
            a, b = x[live], y[live]
            cut = self.gadgets.find((a.astype(np.uint64) << np.uint64(32)) | b.astype(np.uint64), int(_NEVER))
            # of two equal merges in a row the left one is made first
            closed = (cut < until_x[live]) & (cut <= until_y[live]) & (cut < _NEVER)
            is_open[live[closed]] = False
            live = live[~closed & ((self.made[a] >= 0) | (self.made[b] >= 0))]
            first = self.made[x[live]] > self.made[y[live]]
            p, q = live[first], live[~first]
            until_x[p], x[p] = self.made[x[p]], self.right[x[p]]
            until_y[q], y[q] = self.made[y[q]], self.left[y[q]]
        return is_open

    def arcs(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each arc exists, from the table; unknown ones are compiled into it."""
        key = (state.astype(np.uint64) << np.uint64(32)) | token.astype(np.uint64)
        slot = mix(key) >> np.uint64(43)
        known = self.arc_keys[slot] == key
        out = self.arc_open[slot]
        if not known.all():
            new = np.flatnonzero(~known)
            out[new] = self.compile_arcs(state[new], token[new])
            self.arc_keys[slot[new]] = key[new]
            self.arc_open[slot[new]] = out[new]
            # two new arcs may share a slot, whose entries must not mix
            mixed = self.arc_keys[slot[new]] != key[new]
            self.arc_keys[slot[new[mixed]]] = 2**64 - 1
        return out

    def encode_long(self, word: bytes) -> np.ndarray:
        """Token ids of one long word.

        All tokens that end at each position, and the arcs between them, are looked up for a stretch
        of positions at once.  Following the arcs then takes one step for each byte.
        """
        size, hashed = len(word), RollingHash(np.frombuffer(word, np.uint8))
        first = np.zeros(size + 2, np.int64)  # where the tokens that end at each position are listed
        chosen, token_at, length_at = [-1] * (size + 1), [0] * (size + 1), [0] * (size + 1)
        before, listed = np.zeros(0, np.int64), 0
        for low in range(1, size + 1, _STRETCH):
            ends = np.arange(low, min(low + _STRETCH, size + 1))
            found = []
            for n in self.lengths:
                end = ends[ends >= n]
                token = self.tokens.find(hashed.spans(end - n, end), -1)
                found.append((end[token >= 0], np.full(np.count_nonzero(token >= 0), n), token[token >= 0]))
            end, length, token = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((length, end))
            end, length, token = end[order], length[order], token[order]
            first[low : ends[-1] + 2] = listed + np.searchsorted(end, np.arange(low, ends[-1] + 2))
            earlier = end - length
            states = np.where(earlier > 0, first[earlier + 1] - first[earlier], 0)
            offset = np.cumsum(states) - states
            state = np.repeat(first[earlier] - offset, states) + np.arange(states.sum())
            known = np.concatenate([before, token])
            is_open = self.arcs(known[state - (listed - len(before))], np.repeat(token, states)).tolist()
            # the arc from the state chosen at the earlier position, by its place among that position's tokens
            shift, start = (offset - first[earlier]).tolist(), earlier.tolist()
            for j, e in enumerate(end.tolist()):
                if chosen[e] < 0 and (start[j] == 0 or (chosen[start[j]] >= 0 and is_open[shift[j] + chosen[start[j]]])):
                    chosen[e], token_at[e], length_at[e] = listed + j, int(token[j]), e - start[j]
            before, listed = token, listed + len(token)
        out, at = [], size
        while at:
            out.append(token_at[at])
            at -= length_at[at]
        return np.array(out[::-1], "<u4")

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word, one byte position of all words at a time; long words are encoded alone."""
        if any(len(w) > _LONG for w in words):
            short = iter(self.encode_words([w for w in words if len(w) <= _LONG]))
            return [self.encode_long(w) if len(w) > _LONG else next(short) for w in words]
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        size = np.array([len(words[i]) for i in order], np.int64)
        data = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        start = np.cumsum(size) - size
        hashed = RollingHash(data)
        longest = int(size[0]) if len(size) else 0
        last = [np.full(len(words), -1, np.int64)]
        for end in range(1, longest + 1):
            active = int(np.searchsorted(-size, -end, side="right"))
            state, left = np.full(active, -1, np.int64), np.arange(active)
            for n in self.lengths:
                if n > end or not len(left):
                    break
                token = self.tokens.find(hashed.spans(start[left] + end - n, start[left] + end), -1)
                at = np.flatnonzero(token >= 0)
                rows, token = left[at], token[at]
                good = np.ones(len(rows), bool) if n == end else self.arcs(last[end - n][rows], token)
                state[rows[good]] = token[good]
                keep = np.ones(len(left), bool)
                keep[at[good]] = False
                left = left[keep]
            last.append(state)

        out: list[np.ndarray] = [np.zeros(0, "<u4")] * len(words)
        lengths = np.array([len(x) for x in self.labels])
        steps, place, live = [], size.copy(), np.flatnonzero(size)
        table, row_of = np.concatenate(last), np.cumsum([0, *map(len, last)])
        while len(live):
            token = table[row_of[place[live]] + live]
            steps.append((live, token))
            place[live] -= lengths[token]
            live = live[place[live] > 0]
        if steps:
            row, token = (np.concatenate([s[k] for s in reversed(steps)]) for k in (0, 1))
            by_word = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[by_word], np.arange(len(words) + 1))
            token = token[by_word].astype("<u4")
            for k, i in enumerate(order):
                out[i] = token[cuts[k] : cuts[k + 1]]
        return out

    def split(self, piece: bytes) -> list[bytes]:
        """Pre-split words of a piece of text; special tokens stand alone."""
        parts = self.marks.split(piece) if self.marks else [piece]
        if len(parts) > 1:
            return [w for part in parts if part for w in ([part] if part in self.special else self.split(part))]
        text = piece.decode()
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return [piece]
        return [w.encode() for w in SPLIT.findall(text)]

    def encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        split = [self.split(p) for p in pieces]
        words = list({w for words in split for w in words} - self.special.keys())
        ids = {w: np.array([i], "<u4").tobytes() for w, i in self.special.items()}
        for at in range(0, len(words), 100_000):
            some = words[at : at + 100_000]
            ids.update((w, i.tobytes()) for w, i in zip(some, self.encode_words(some), strict=True))
        return (b"".join(map(ids.__getitem__, words)) for words in split)


def pieces(texts: Texts) -> list[list[bytes]]:
    """Cut texts before single spaces between two words, where the split pattern always ends a word."""
    data = texts.data
    padded = np.concatenate([np.full(3, 32, np.uint8), data, np.full(1, 32, np.uint8)])
    before, after = padded[2:-2], padded[4:]
    solid, wide = _SOLID[padded], _WIDE[padded]
    cut = (data == 32) & solid[2:-2] & solid[4:] & ~wide[4:] & ((before < 128) | ~(wide[1:-3] | wide[:-4]))
    places = np.append(cut, False)
    places[texts.offsets] = True
    places = np.flatnonzero(places)
    first = np.searchsorted(places, texts.offsets)
    whole, places = data.tobytes(), places.tolist()
    every = [whole[a:b] for a, b in zip(places[:-1], places[1:], strict=True)]
    return [every[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]


@lru_cache(maxsize=1)
def _automaton(definition: str) -> tuple[TokenAutomaton, WordCache]:
    automaton = TokenAutomaton(definition)
    # workers keep it for later tasks
    return automaton, WordCache(automaton.encode_pieces, 100_000)


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Turn ``(doc_id, text)`` into ``(doc_id, ids)``."""
    _, cache = _automaton(definition)
    for batch in batches:
        for texts in slices(batch.column(1), 2 << 20):
            ids = cache.joined(pieces(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    """Add number, checksum and text of the ids to ``(doc_id, ids)``."""
    labels = _automaton(definition)[0].labels
    label, decimal = labels.__getitem__, [str(i) for i in range(len(labels))].__getitem__
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            rows = [np.frombuffer(i.as_buffer(), "<u4").tolist() for i in part.column(1)]
            texts = [b"".join(map(label, ids)).decode(errors="replace") for ids in rows]
            columns = [
                pa.array([len(ids) for ids in rows], pa.int64()),
                pa.array([hashlib.sha256(",".join(map(decimal, ids)).encode()).hexdigest() for ids in rows], pa.string()),
                pa.array(texts, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], names=["doc_id", "ids", "n_tokens", "ids_sha256", "text"])


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    """Id and text of every document, and the type of the id."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), docs.schema["doc_id"].dataType.simpleString()


_DECODED = "ids binary, n_tokens bigint, ids_sha256 string, text string"


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of every document, as ``doc_id`` and ``ids`` (little-endian 32-bit integers)."""
    texts, kind = _texts(docs)
    return texts.mapInArrow(lambda batches: _encoded(batches, definition), f"doc_id {kind}, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """Text of every document from its ``ids``, with their number and checksum."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, definition), f"doc_id {kind}, {_DECODED}")


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """The same as decoding what ``encode_documents`` returns, with one Python worker and one automaton for each task instead of two."""
    texts, kind = _texts(docs)
    return texts.mapInArrow(lambda batches: _decoded(_encoded(batches, definition), definition), f"doc_id {kind}, {_DECODED}")


def tokenizer_definition(tokenizers: str | None = None) -> str:
    """JSON text of ``byte_bpe_50k.json`` in a folder, by default that in ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with checksums of the ids and of the decoded text."""
    definition = tokenizer_definition(tokenizers)
    decoded = encode_and_decode(spark.read.parquet(f"{folder}/documents.parquet"), definition)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
