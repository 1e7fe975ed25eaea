"""Near-duplicate documents by MinHash.

A document is the set of its distinct five-word shingles.  Equal sets are
merged first, so that thousands of copies count as one document.  Each
remaining set gets ``ROWS`` minima for each band under universal hash functions, and
sets that agree on a whole band meet in a bucket.  Candidates whose signatures
agree often enough are confirmed on their full sets, and confirmed links are
joined into components by star contraction.

Within a bucket every set is first compared with the smallest id alone, which
joins a group of copies without forming its pairs.  Where a bucket still holds
several components, the sets outside the main one are searched against all of
it in tiles of bounded size, so no link is lost.  The lower the threshold, the more bands there are: a pair that
just reaches it is missed with a probability below one in a million.

Null, empty and blank texts have no shingles and link with nothing.  A text of
fewer than five words counts as one shingle.  Documents without an id are kept
and never linked.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.llm.star_components import components
from edgeflow.llm.storage import stored
from edgeflow.llm.text_arrays import LOWER, RollingHash, Texts, mix, random_words, slices, word_windows

SHINGLE_WORDS = 5
ROWS = 5
MIN_PERCENT = 85
#: Largest share of pairs at the threshold that may agree on no band.
MISSED = 5e-7

#: Most documents on either side of one comparison task.
TILE = 1000
BITMAP_BITS = 1 << 25


def band_count(min_percent: int) -> int:
    """Fewest bands with which no more than ``MISSED`` of the pairs at the threshold agree on none."""
    return max(1, math.ceil(math.log(MISSED) / math.log1p(-((min(min_percent, 99) / 100) ** ROWS))))


def least_agreeing(min_percent: int) -> int:
    """Equal minima six standard deviations below what a pair at the threshold has."""
    n, share = band_count(min_percent) * ROWS, min_percent / 100
    return int(n * (share - 6 * (share * (1 - share) / n) ** 0.5))


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin and end."""
    starts, ends, first = texts.words()
    words = RollingHash(LOWER[texts.data]).spans(starts, ends)
    hashes, _, text = word_windows(words, first, SHINGLE_WORDS)
    count = np.diff(first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        whole = [mix(np.sum(random_words(count[t], 4) * words[first[t] : first[t + 1]], keepdims=True, dtype=np.uint64)) for t in short]
        hashes, text = np.concatenate([hashes, *whole]), np.concatenate([text, short])
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[fresh], text[fresh]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column from the rows of a matrix."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def _signing(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each text a signature of ``n`` minima."""
    factors = (random_words(n, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    shifts = (random_words(n, 3) >> np.uint64(32)).astype(np.uint32)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, bounds = shingle_sets(texts)
                size = np.diff(bounds)
                held = np.flatnonzero(size)
                sums = []
                for seed in (5, 6):
                    total = np.zeros(len(hashes) + 1, np.uint64)
                    np.cumsum(mix(hashes ^ random_words(1, seed)), out=total[1:])
                    sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                minima = np.zeros((len(texts), n), np.uint32)
                if len(held):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for k in range(n):
                        minima[held, k] = np.minimum.reduceat(short * factors[k] + shifts[k], bounds[held])
                ids = batch.column(0).slice(texts.row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(size, pa.int64()), *map(pa.array, sums), _binary(minima)], names=["doc_id", "n_shingles", "key_a", "key_b", "minima"])

    return signed


def signatures(docs: DataFrame, n_minima: int) -> DataFrame:
    """Size, fingerprint and minima of every document's shingle set."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _signing(n_minima), f"doc_id {kind}, n_shingles bigint, key_a bigint, key_b bigint, minima binary"
    )


def _agreeing(min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep pairs whose signatures agree often enough."""
    least = least_agreeing(min_percent)

    def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in (2, 3))
                near = (a == b).sum(axis=1) >= least
                yield batch.select([0, 1]).filter(pa.array(near))

    return near_pairs


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full shingle sets of the wanted documents, as ``(id, shingles)``.

    A bitmap of fixed size, with one bit for the hash of each wanted id, lets the
    tasks pass over most other texts, so that only few sets are shuffled.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_BITS)) + 1
    rows = wanted.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bitmap = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for k, bits in rows.collect():
        bitmap[k - 1] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.ravel()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy() - 1
            batch = batch.filter(pa.array((bitmap[at >> 3] >> (at & 7)) & 1 > 0))
            for texts in slices(batch.column(1)):
                hashes, bounds = shingle_sets(texts)
                own = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.row, len(texts)), pa.array(own, pa.binary())], names=["id", "shingles"])

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text", place.alias("place"))
    found = texts.mapInArrow(sets, f"id {kind}, shingles binary")
    return found.join(wanted.toDF("id"), "id", "left_semi").dropDuplicates(["id"])


def _confirmed(min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep pairs whose full shingle sets reach the threshold."""
    def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate([a, b])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                near.append(100 * shared >= min_percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return near_pairs


def _star_links(pairs: DataFrame, minima: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Confirm candidate pairs, first on signatures, then on full sets."""
    kind = pairs.schema["a"].dataType.simpleString()
    schema = f"a {kind}, b {kind}"
    near = (
        pairs.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
        .select("a", "b", "minima_a", "minima_b").mapInArrow(_agreeing(min_percent), schema)
    )
    full = near.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return stored(full.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(min_percent), schema), "links")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Runs of rows with the same tile, of at most ``TILE`` queries and as many members."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["tile"] != held[0]["tile"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _search_tiles(min_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link each query of a tile with one similar member of every other component."""
    def links_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _tiles(batches):
            members = [r for r in tile if not r["query"]]
            if not members:
                continue
            sets = [np.frombuffer(r["shingles"], np.uint64) for r in members]
            sizes, groups = np.array([len(s) for s in sets]), np.array([r["component"] for r in members])
            owner, posted = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
            order = np.argsort(posted, kind="stable")
            owner, posted = owner[order], posted[order]
            links = []
            for row in (r for r in tile if r["query"]):
                own = np.frombuffer(row["shingles"], np.uint64)
                low, high = np.searchsorted(posted, own), np.searchsorted(posted, own, side="right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                shared = np.bincount(owner[at], minlength=len(sets))
                near = np.flatnonzero((100 * shared >= min_percent * (sizes + len(own) - shared)) & (groups != row["component"]))
                _, one = np.unique(groups[near], return_index=True)
                links += [(row["id"], members[m]["id"]) for m in near[one]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*links, strict=True)], names=["a", "b"])

    return links_of


def _links_between_groups(members: DataFrame, found: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links between different components that meet in a bucket.

    Buckets that still hold several components are merged into clumps.  In each
    clump the documents outside its main component are compared with all of
    it, in tiles of bounded size that spread over the cluster.
    """
    members = members.where("n > 2").join(found, "id", "left").select("bucket", "leader", "id", F.coalesce("component", "id").alias("component"))
    split = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    members = stored(members.join(split.select("bucket"), "bucket", "left_semi").select("leader", "id", "component").distinct(), "split-buckets")
    clumps = components(members.select("leader", "id")).toDF("id", "clump")
    members = members.select("id", "component").distinct().join(clumps, "id")
    sizes = members.groupBy("clump", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("clump").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("n"), F.max("n").alias("n_main"))
    members = members.join(sizes, "clump").join(sets, "id")

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.ceil(F.col(count) / TILE)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), (F.ceil(F.col(count) / TILE) - 1).cast("int")))

    members = members.withColumn("outside", F.col("n") - F.col("n_main"))
    columns = ["query", "id", "component", "shingles"]
    queries = members.where("component != main").withColumns({"q": part("outside"), "query": F.lit(True)}).withColumn("m", every("n"))
    others = members.withColumns({"m": part("n"), "query": F.lit(False)}).withColumn("q", every("outside"))
    tiles = queries.unionByName(others).select(F.struct("clump", "q", "m").alias("tile"), *columns)
    kind = members.schema["id"].dataType.simpleString()
    return stored(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_search_tiles(min_percent), f"a {kind}, b {kind}"), "links")


def near_duplicate_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group every document with its near copies.

    Two documents are near copies if they share at least ``min_percent`` of all their shingles.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept``, true for the one document of each group that stays.
    """
    n_bands = band_count(min_percent)
    signed = stored(signatures(docs, n_bands * ROWS), "signatures")
    key = ["key_a", "key_b", "n_shingles"]
    distinct = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("id"), F.min_by("minima", "doc_id").alias("minima")
    )
    distinct = stored(distinct, "distinct-sets")
    width = 4 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("minima", 1 + i * width, width)) for i in range(n_bands)])
    members = distinct.select("id", F.explode(bands).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")

    sets = stored(_shingles_of(docs, members.select(F.col("id").alias("doc_id")).distinct()), "shingle-sets")

    stars = members.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = _star_links(stars, distinct.select("id", "minima"), sets, min_percent)
    found = components(links)
    more = _links_between_groups(members, found, sets, min_percent)
    if not more.isEmpty():
        found = components(links.union(more))

    groups = distinct.join(found, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    out = signed.drop("minima").join(groups, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document in ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
