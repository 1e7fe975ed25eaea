"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns (role and text).  The conversations that
start with it are its members.  Conversations are cut into shards of at most ``MEMBERS``,
and each shard keeps vertical bitmaps: for every (position, turn) the set of
conversations that have this turn there.  The trie is walked depth first.  The set of a
node, intersected with the bitmap of the next turn of one of its conversations, is a
child; its bits are the child's members, and those with no further turn end there.

Parts of one node from several shards meet by a 128-bit hash of the sequence.  Sums over
subtrees are found by doubling pointers, in as many rounds as the depth of shared
openings has binary digits.  Conversations longer than ``DEPTH`` turns continue in shards of
their own, so a shard is bounded whatever the longest conversation.

Turns are ordered by ``turn`` (null first), then role and text, so that ties and repeated
rows have a fixed place.  Null roles and texts count as empty, rows without a
conversation are left out, other columns are ignored.  Without conversations the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeflow.llm.storage import stored

MEMBERS, DEPTH, ROWS = 2048, 1024, 1 << 18
_PARTS = "a long, b long, up_a long, up_b long, depth long, conv_id long, n_convs long, chars long, n_ends long, ends string"
_EMPTY = hashlib.sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, role, text``, the turn's ``place`` from 1 on and the conversation's number of ``turns``.

    Turns are sorted over the whole cluster and counted for each sorted part, so one
    conversation may span many tasks.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = ["conv_id", "turn", "role", "text"]
    at = F.monotonically_increasing_id()
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text", at.alias("at")), "sorted-turns")
    part = F.shiftright("at", 33).alias("part")
    counts = rows.groupBy("conv_id", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    one = Window.partitionBy("conv_id")
    counts = counts.withColumn("before", F.sum("n").over(one.orderBy("part")) - F.col("n")).withColumn("turns", F.sum("n").over(one))
    counts = stored(counts, "turn-counts")
    place = (F.col("at") - F.col("first") + F.col("before") + 1).alias("place")
    return rows.withColumn("part", part).join(counts, ["conv_id", "part"]).select("conv_id", "role", "text", place, "turns")


def _shard(columns: list[np.ndarray]) -> Iterator[tuple]:
    """Nodes among a few conversations, whose rows are sorted by conversation and place."""
    conv, place, a, b, chars, last = columns
    begin = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]])
    member = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(conv)])).tolist()
    ids = conv[begin].tolist()
    place, a, b, chars, last = (x.tolist() for x in (place, a, b, chars, last))
    start, openings = begin.tolist(), {}
    for i, j in enumerate(start):
        key = (0, 0)
        if place[j] < 0:  # the hash of what earlier shards hold of this conversation
            key, start[i] = (a[j], b[j]), j + 1
        openings[key] = openings.get(key, 0) | 1 << i
    base = place[start[0]]
    postings: dict[tuple, int] = {}
    longer: dict[int, int] = {}
    ending: dict[int, int] = {}
    for i, at, x, y, end in zip(member, place, a, b, last, strict=True):
        if at >= 0:
            bit = 1 << i
            postings[at, x, y] = postings.get((at, x, y), 0) | bit
            longer[at] = longer.get(at, 0) | bit
            if end:
                ending[at] = ending.get(at, 0) | bit
    stack = [(members, base, *key) for key, members in openings.items()]
    while stack:
        members, at, up_a, up_b = stack.pop()
        rest = members & longer.get(at, 0)
        while rest:
            i = (rest & -rest).bit_length() - 1
            j = start[i] + at - base
            child = rest & postings[at, a[j], b[j]]
            rest ^= child
            node = (up_a ^ a[j], up_b ^ b[j])
            done, ends = child & ending.get(at, 0), []
            while done:
                low = done & -done
                ends.append(ids[low.bit_length() - 1])
                done ^= low
            yield *node, up_a, up_b, at, ids[i], child.bit_count(), chars[j], len(ends), ",".join(map(str, ends))
            stack.append((child, at + 1, *node))


def _nodes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted turns into shards and list the nodes of each."""
    def listed(held: list[np.ndarray], stop: int) -> Iterator[pa.RecordBatch]:
        block, conv = held[0][:stop], held[1][:stop]
        begin = np.flatnonzero(np.r_[True, (block[1:] != block[:-1]) | (conv[1:] != conv[:-1])])
        first = np.flatnonzero(np.r_[True, block[begin[1:]] != block[begin[:-1]]])
        for low, high in zip(first, [*first[1:], len(begin)], strict=True):
            for k in range(low, high, MEMBERS):
                end = begin[min(k + MEMBERS, high)] if min(k + MEMBERS, high) < len(begin) else stop
                columns = list(zip(*_shard([c[begin[k] : end] for c in held[1:]]), strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _PARTS.split(", ")])

    held = None
    for batch in rows:
        if batch.num_rows:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = new if held is None else [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            if len(held[0]) >= ROWS:
                # the last conversation may go on in the next batch
                stop = int(np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))[-1]) + 1
                yield from listed(held, stop)
                held = [c[stop:] for c in held]
    if held is not None:
        yield from listed(held, len(held[0]))


def _digests(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksum of each node's ends, which arrive in order and are never held together."""
    node, digest = None, None
    for batch in rows:
        done = []
        for a, b, ends in zip(*(batch.column(k).to_pylist() for k in (0, 1, 3)), strict=True):
            if (a, b) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), d, strict=True)) for d in done], _DIGEST)
    if node:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], _DIGEST)


_DIGEST = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add up ``leaves`` and ``saved`` of ``node`` over everything below it; ``up`` is the parent or null."""
    nodes = stored(nodes, "subtree-sums")
    while not nodes.where("up is not null").isEmpty():
        below = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("more"), F.sum("saved").alias("extra"))
        above = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"))
        nodes = nodes.join(below, "node", "left").join(above, "up", "left").select(
            "node", F.col("next").alias("up"),
            (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"), (F.col("saved") + F.coalesce("extra", F.lit(0))).alias("saved"),
        )
        nodes = stored(nodes, "subtree-sums")
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may list further ids in a column ``conv_id``: conversations
    without turns.  Nodes are named by their smallest member and depth.  ``saved_tokens``
    counts the characters that need not be read again when shared openings are read once.
    """
    placed = numbered_turns(turns)
    hashes = [F.xxhash64("place", F.lit(seed), "role", "text").alias(name) for seed, name in ((1, "a"), (2, "b"))]
    placed = placed.select("conv_id", "place", *hashes, F.char_length("text").cast("long").alias("chars"), (F.col("place") == F.col("turns")).alias("last"))
    placed = stored(placed, "hashed-turns")
    zero = F.lit(0).cast("long")
    ids = placed.where("place = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ids = ids.union(named.join(ids, "conv_id", "left_anti").select("conv_id", F.lit(True)))
    tops = ids.select("conv_id", zero.alias("place"), zero.alias("a"), zero.alias("b"), zero.alias("chars"), "last")
    block = F.floor(F.col("place") / DEPTH)
    rows = placed.union(tops).select(block.alias("block"), "*")
    long = placed.where(F.col("place") >= DEPTH).select("conv_id").distinct()
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.join(long, "conv_id", "left_semi").groupBy("conv_id", block.alias("block")).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    sums = sums.select("block", "conv_id", F.lit(-1).cast("long"), F.bit_xor("a").over(earlier), F.bit_xor("b").over(earlier), zero, F.lit(False))
    rows = rows.union(sums.where("block > 0"))
    rows = rows.repartitionByRange("block", "conv_id").sortWithinPartitions("block", "conv_id", "place")
    parts = stored(rows.mapInArrow(_nodes, _PARTS), "trie-parts")

    node, up = F.struct("a", "b").alias("node"), F.when(F.col("depth") > 0, F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b"))).alias("up")
    nodes = parts.groupBy(node).agg(
        F.min(up).alias("up"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("chars").alias("chars"), F.sum("n_ends").alias("n_ends"),
    )
    nodes = stored(nodes, "trie-nodes")
    # below a node with one member there is only the rest of that conversation
    children = nodes.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    shared = nodes.where("n_convs > 1").join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero))
    shared = stored(shared, "shared-nodes")
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("single")).cast("long")
    sums = _subtree_sums(shared.select("node", "up", leaves.alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))
    ends = parts.where("n_ends > 0").join(shared.select("node.*"), ["a", "b"], "left_semi")
    first_end = F.split_part("ends", F.lit(","), F.lit(1)).cast("long")
    ends = ends.select("a", "b", first_end.alias("first"), "ends").repartition("a", "b").sortWithinPartitions("a", "b", "first")
    digests = ends.mapInArrow(_digests, "a long, b long, ends_sha256 string").select(node, "ends_sha256")
    shared = shared.join(sums.drop("up"), "node").join(digests, "node", "left").select(
        "node", "up", "conv_id", "depth", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256"),
    )
    shared = stored(shared, "shared-nodes")
    ended = F.when(F.col("n_ends") > 0, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(_EMPTY)
    single = nodes.where("n_convs = 1").select(
        "node", "up", "conv_id", "depth", "n_convs", (1 - F.col("n_ends")).alias("n_children"), F.lit(1).cast("long"), zero, ended
    )
    parents = shared.select(F.col("node").alias("up"), F.col("conv_id").alias("parent"))
    parent = F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id")
    return shared.union(single).join(parents, "up", "left").select(
        "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
