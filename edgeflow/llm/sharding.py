"""Uniform shuffle into shards of exactly equal row counts.

A communication matrix says how many rows each input part sends to each shard.
It is drawn row by row from the multivariate hypergeometric distribution, as a
uniform permutation of all rows would fill it, so every shard receives its
exact size.  Each part permutes its rows and deals them out by its row of the
matrix; each shard then permutes what it received.

Random keys are hashes of the row's key, so a task that runs again deals the
same rows to the same shards.  The only data on the driver are row counts, one
per part of about ``PART_ROWS`` rows.  Null and repeated keys are allowed, an
empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeflow.llm.storage import stored

PART_ROWS = 250_000
SHARDS = 40
#: numpy draws from fewer rows than this.
NUMPY_LIMIT = 1_000_000_000


def _one_shard(random: np.random.Generator, room: int, others: int, rows: int) -> int:
    """How many of ``rows`` go to a shard with ``room`` places, beside ``others`` elsewhere, for any number of places.

    The chances around the most likely number follow from one another.  Beyond twelve standard
    deviations they are too small to matter to a floating-point sum.
    """
    total = room + others
    if total < NUMPY_LIMIT:
        return int(random.hypergeometric(room, others, rows)) if total else 0
    least, most = max(0, rows - others), min(room, rows)
    mode = min(most, max(least, (rows + 1) * (room + 1) // (total + 2)))
    reach = 20 + int(12 * (rows * (room / total) * (others / total)) ** 0.5)
    k = np.arange(max(least, mode - reach), min(most, mode + reach) + 1, dtype=np.float64)
    steps = np.log(room - k[:-1]) + np.log(rows - k[:-1]) - np.log(k[1:]) - np.log(others - rows + k[1:])
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(k[np.searchsorted(chance, random.random() * chance[-1], side="right")])


def communication_matrix(part_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each part to each shard, under a uniform random permutation."""
    total = sum(part_sizes)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(part_sizes), shards), np.int64)
    for i, size in enumerate(part_sizes):
        if room.sum() < NUMPY_LIMIT:
            matrix[i] = random.multivariate_hypergeometric(room, size, method="marginals")
        else:
            for s in range(shards):
                matrix[i, s] = _one_shard(random, int(room[s]), int(room[s + 1 :].sum()), int(size - matrix[i].sum()))
        room -= matrix[i]
    return matrix


def uniform_shards(rows: DataFrame, key: list[str], shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` within it to every row.

    ``key`` names the columns that tell rows apart; rows equal in all of them
    may swap places.  Columns ``shard`` and ``slot`` that the rows bring along are replaced.
    """
    def draw(step: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(step), *key)

    n = rows.count()
    parts = -(-n // PART_ROWS) or 1
    rows = rows.withColumn("_part", F.pmod(draw(0), F.lit(parts)).cast("int"))
    sizes = {r["_part"]: r["count"] for r in rows.groupBy("_part").count().collect()}
    matrix = communication_matrix([sizes.get(p, 0) for p in range(parts)], shards, seed)
    bounds = rows.sparkSession.createDataFrame(
        [(p, np.cumsum(row).tolist()) for p, row in enumerate(matrix)], "_part int, _bounds array<bigint>"
    )
    # permute each part and deal it out by its row of the matrix
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(draw(1), *key))
    dealt = rows.withColumn("_rank", rank).join(bounds, "_part")
    shard = F.size(F.filter("_bounds", lambda b: b < F.col("_rank"))).cast("int")
    dealt = dealt.withColumn("shard", shard).drop("_part", "_rank", "_bounds")

    # permute each shard, in pieces that follow one another
    pieces = -(-n // (shards * PART_ROWS)) or 1
    dealt = stored(dealt.withColumn("_piece", F.pmod(draw(2), F.lit(pieces)).cast("int")), "dealt-rows")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_piece")) - F.col("count")
    starts = dealt.groupBy("shard", "_piece").count().select("shard", "_piece", before.alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(draw(3), *key))
    slot = (F.col("_start") + F.col("_place") - 1).cast("int")
    return dealt.withColumn("_place", place).join(starts, ["shard", "_piece"]).withColumn("slot", slot).drop("_piece", "_place", "_start")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = uniform_shards(stored(docs, "document-sizes"), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
