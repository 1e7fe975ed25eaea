"""A synthetic chain graph, generated in parallel.

``k`` chains of ``k`` vertices: ids ``1 .. k*k``, with ``i -> i + 1`` inside a
chain and the last vertex of every chain (``i % k == 0``) pointing to the sink
vertex 0.  Its PageRank has a closed form, which makes it a handy test graph.
Rows come from ``spark.range``, so generation is spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def chain_edges(spark: SparkSession, n: int, k: int = 100, sink_id: int = 0) -> DataFrame:
    """One edge for each vertex ``1 .. n``: to the next one, or to ``sink_id`` from every ``k``-th and the last."""
    last = (F.col("id") % k == 0) | (F.col("id") == n)
    return spark.range(1, n + 1).select(
        F.col("id").alias("src"), F.when(last, F.lit(sink_id)).otherwise(F.col("id") + 1).cast("bigint").alias("dst")
    )


def chain_graph(spark: SparkSession, k: int, sink_id: int = 0) -> DataFrame:
    """Edges ``(src, dst)`` of ``k`` chains of length ``k`` ending in ``sink_id``."""
    return chain_edges(spark, k * k, k, sink_id)
