"""Join helpers: size-checked broadcast and skew-aware partitioning of edges.

A broadcast ships a whole table to every task, so it is only safe for a
side whose size is known to be bounded.  :func:`broadcast_if_small` counts
the rows first and falls back to a shuffle join when the bound is exceeded.

:func:`partition_by_src` prepares an edge table for repeated joins on its
source vertex (rank or distance propagation).  Edges are hash-partitioned on
``(src, salt)`` once and cached, so each round only shuffles the small
per-vertex side.  A vertex whose out-edges exceed one partition's fair share is
split across several salts by a hash of the target, and the per-vertex side is
replicated once per salt of that vertex with :func:`spread_to_salts`; no task
ever holds more than about one fair share of a hot vertex's edges.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


#: Rows that a task sorts or groups at once, about; they need up to some 400 bytes each.
ROWS_PER_TASK = 1_000_000


def partition_by_keys(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, hash-partitioned on ``keys`` into more parts the more rows there are.

    A task then needs no more memory when the table grows.
    """
    return df.repartition(max(shuffle_partitions(df), -(-rows // ROWS_PER_TASK)), *keys)


#: Edges that a partition holds at least, unless some cores would stay idle.  Sums by target
#: that a partition forms before it sends them are fewer the more edges it holds.
MIN_SHARE = 2_000_000


def partition_by_src(
    edges: DataFrame, num_partitions: int | None = None, out_degrees: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Caches ``edges`` hash-partitioned on ``(src, salt)``; returns it and the salt table.

    The salt table ``(id, salts)`` lists every vertex with more than one fair
    share (``total / num_partitions``) of the edges.  Shares add up to the
    total, so there are at most ``num_partitions`` such vertices: the table is
    bounded by the partition count, not by the data, and is safe to broadcast.
    Few edges get few partitions, since every round starts a task for each.

    ``out_degrees`` (``id, n``) spares counting the edges of each source where that is known already.
    It may count repeated edges that ``edges`` holds once.
    """
    if out_degrees is None:
        # The input is read twice (degrees, then the partitioned copy); keep it until the copy exists.
        edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
        total = edges.count()
        out_degrees = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    else:
        total = out_degrees.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    fewest = max(edges.sparkSession.sparkContext.defaultParallelism, -(-int(total) // MIN_SHARE))
    p = num_partitions or min(shuffle_partitions(edges), fewest)
    share = max(1, -(-int(total) // p))
    salts = (
        out_degrees.where(F.col("n") > share)
        .select("id", F.ceil(F.col("n") / F.lit(share)).cast("int").alias("salts"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    salted = (
        edges.join(F.broadcast(salts), edges["src"] == salts["id"], "left")
        .select(
            *[edges[c] for c in edges.columns],
            F.when(F.col("salts").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64("dst"), F.col("salts")))
            .cast("int")
            .alias("salt"),
        )
        .repartition(p, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    salted.count()
    edges.unpersist()
    return salted, salts


def spread_to_salts(vertex_df: DataFrame, salts: DataFrame, id_col: str = "id") -> DataFrame:
    """Adds ``salt``: one row per salt of a split vertex, salt 0 for all others."""
    j = vertex_df.join(F.broadcast(salts.withColumnRenamed("id", id_col)), id_col, "left")
    return j.select(
        *[j[c] for c in vertex_df.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)).alias("salt"),
    )
