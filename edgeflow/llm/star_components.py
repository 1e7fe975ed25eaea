"""Connected components by alternating large-star and small-star steps.

Every step links each vertex to the smallest neighbour it knows, so the links
turn into stars around the smallest vertex of each component in a number of
steps that grows with the logarithm of the component's size.  A step is a
grouped minimum, combined map-side, and a join; no vertex's neighbours are
ever gathered in one place.  The minima are stored before the join, because
Spark splits a vertex with very many neighbours only if neither side is grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    both = links.union(links.select("low", "high")).toDF("u", "v")
    least = stored(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least-neighbours")
    return both.join(least, "u").where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("m"))
    around = links.join(least, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return around.union(least.select("high", F.col("m").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex, as ``(id, component)``, named by its smallest vertex.

    ``links`` holds pairs of ids in its first two columns.  Repeated, reversed
    and self links are allowed, links with a null end are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where((a != b)).distinct()
    links = stored(links, "components")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                links.select("low", "low").distinct()
            )
        before = now
