"""Multi-source shortest paths (hop distances) by frontier expansion.

All sources advance together: a row ``(source, id, dist)`` says ``id`` is
``dist`` edges from ``source``.  A source is seeded only when it follows
someone; it then sits at distance 0 from itself.  Each round joins the
frontier (rows found in the previous round) with the edges on
``id = src``, removes ids already reached from that source, and keeps the rest
as the next frontier.  Only newly reached rows move, and the search stops
early when the frontier is empty, which gives the same distances as
re-sending every known distance each round.

Edges are reduced to distinct pairs without self-follows (multiplicity and
loops never shorten a path), hash-partitioned on the source once and cached,
with hot sources split across salts (see :mod:`edgeflow.operators.joins`).
Each finished round is written to a :class:`~edgeflow.plans.durable.RoundStore`,
which also cuts the plan and lets a stopped run resume.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeflow.operators.edges import simple_edges
from edgeflow.operators.joins import partition_by_src, spread_to_salts
from edgeflow.plans.durable import RoundStore, checkpoint_root

DIST_SCHEMA = "source bigint, id bigint, dist int"

# DuckDB over ``follows``: hop distances from sources 1 and 2, at most 10 hops.
SHORTEST_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL),
w(source, id, dist) AS (
  SELECT DISTINCT src, src, 0 FROM e WHERE src IN (1, 2)
  UNION
  SELECT w.source, e.dst, w.dist + 1 FROM w JOIN e ON e.src = w.id WHERE w.dist < 10)
SELECT source, id, min(dist)::INT AS dist FROM w GROUP BY 1, 2
"""


def sources_frame(spark: SparkSession, sources: Iterable[int]) -> DataFrame:
    """The requested sources, deduplicated, as ``source``."""
    ids = sorted({int(s) for s in sources})
    return spark.createDataFrame([(s,) for s in ids], "source bigint")


def seed_distances(edges: DataFrame, sources: Iterable[int]) -> DataFrame:
    """``(s, s, 0)`` for every requested source that is the ``src`` of some edge.

    The sources are a short parameter list, so they become an ``IN`` filter
    that reaches the scan (row groups without them are skipped) instead of a
    join against every edge.
    """
    ids = sorted({int(s) for s in sources})
    seeded = edges.where(F.col("src").isin(ids)).select(F.col("src").alias("source")).distinct()
    return seeded.select("source", F.col("source").alias("id"), F.lit(0).alias("dist"))


def expand_distances(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Offers ``dist + 1`` along every edge out of a frontier row (a bag: parallel edges repeat)."""
    f = frontier.select("source", F.col("id").alias("src"), "dist")
    e = edges.select("src", F.col("dst").alias("to"))
    return f.join(e, "src").select("source", F.col("to").alias("id"), (F.col("dist") + 1).cast("int").alias("dist"))


def merge_distances(known: DataFrame, offered: DataFrame) -> DataFrame:
    """Union of known and offered distances, keeping the smallest per ``(source, id)``."""
    return known.select("source", "id", "dist").unionByName(offered.select("source", "id", "dist")).groupBy(
        "source", "id"
    ).agg(F.min("dist").cast("int").alias("dist"))


def shortest_paths(
    edges: DataFrame,
    sources: Iterable[int] = (1, 2),
    max_hops: int | None = 10,
    store: RoundStore | None = None,
) -> DataFrame:
    """``(source, id, dist)`` for every vertex reached within ``max_hops`` (None: no limit)."""
    spark = edges.sparkSession
    if store is None:
        store = RoundStore(spark, f"{checkpoint_root(spark)}/rounds/bfs-{uuid.uuid4().hex[:12]}")
    last = store.last_finished()
    if last is not None and max_hops is not None:
        last = min(last, max_hops)
    if last is not None and (last == max_hops or store.load(last).isEmpty()):
        return store.load_all(last).select("source", "id", "dist")
    salted, salts = partition_by_src(simple_edges(edges))
    if last is None:
        frontier = store.save(0, seed_distances(edges, sources))
        last = 0
    else:
        frontier = store.load(last)
    hop = last
    while (max_hops is None or hop < max_hops) and frontier.limit(1).count() > 0:
        hop += 1
        reached = store.load_all(hop - 1).select("source", "id")
        front = spread_to_salts(frontier.select("source", F.col("id").alias("src")), salts, "src")
        offered = (
            salted.join(front.hint("shuffle_hash"), ["src", "salt"])
            .select("source", F.col("dst").alias("id"))
            .distinct()
        )
        new = offered.join(reached.hint("shuffle_hash"), ["source", "id"], "left_anti").select(
            "source", "id", F.lit(hop).cast("int").alias("dist")
        )
        frontier = store.save(hop, new)
    salted.unpersist()
    salts.unpersist()
    return store.load_all(hop).select("source", "id", "dist")


def distance_table(distances: DataFrame, graph_vertices: DataFrame, sources: dict[str, int]) -> DataFrame:
    """Wide view: one row per vertex, one column per ``{name: source}``, -1 when unreached."""
    cols = [F.min(F.when(F.col("source") == F.lit(s), F.col("dist"))).alias(name) for name, s in sources.items()]
    wanted = distances.where(F.col("source").isin(list(sources.values())))
    wide = wanted.groupBy("id").agg(*cols)
    out = graph_vertices.join(wide, "id", "left")
    return out.select("id", *[F.coalesce(F.col(n), F.lit(-1)).cast("int").alias(n) for n in sources])


def labelled_distances(wide: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Long view of a wide table: one row per vertex and ``{column: label}``."""
    stacked = wide.unpivot("id", list(labels), "col", "dist")
    mapping = F.create_map(*[x for kv in labels.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return stacked.select("id", mapping[F.col("col")].alias("label"), F.col("dist").cast("int"))


def max_distance(distances: DataFrame, sources: Iterable[int]) -> DataFrame:
    """One row per requested source: farthest distance reached, -1 when not seeded."""
    srcs = sources_frame(distances.sparkSession, sources)
    far = distances.groupBy("source").agg(F.max("dist").alias("max_dist"))
    return srcs.join(far, "source", "left").select(
        "source", F.coalesce("max_dist", F.lit(-1)).cast("int").alias("max_dist")
    )


def reached_counts(distances: DataFrame, sources: Iterable[int]) -> DataFrame:
    """One row per requested source: vertices reached (itself included), 0 when not seeded."""
    srcs = sources_frame(distances.sparkSession, sources)
    n = distances.groupBy("source").agg(F.count(F.lit(1)).alias("reached"))
    return srcs.join(n, "source", "left").select("source", F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached"))


def distance_distribution(distances: DataFrame) -> DataFrame:
    """How many vertices lie at each distance from each source."""
    return distances.groupBy("source", "dist").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))

