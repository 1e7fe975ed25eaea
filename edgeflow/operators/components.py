"""Weakly connected components by alternating large-star and small-star rounds.

The graph is kept as undirected pairs ``(lo, hi)`` with ``lo < hi``.  For a
vertex ``u`` let ``m(u)`` be the smallest of ``u`` and its neighbours; since
every pair ``(u, hi)`` has ``hi > u``, ``m(u)`` is the minimum over pairs
``(lo, u)``, one grouped ``min`` with partial aggregation.

* large-star links every larger neighbour ``hi`` of ``lo`` to ``m(lo)``;
* small-star links every smaller neighbour of ``hi``, and ``hi`` itself, to ``m(hi)``.

Both keep components intact and shrink their depth; the alternation reaches
a forest of stars centred on each component's smallest id in ``O(log^2 n)``
rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
instead of the diameter-many rounds of plain label propagation.  A star
forest is recognised exactly: every ``hi`` has one pair and no ``lo`` is
another pair's ``hi``.  Rounds are written to a
:class:`~edgeflow.plans.durable.RoundStore` so a stopped run resumes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.edges import vertices
from edgeflow.plans.durable import RoundStore, checkpoint_root, save_table

# DuckDB over ``follows``: components as the smallest id reachable ignoring direction.
WEAKLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
v AS (SELECT a AS id FROM u UNION SELECT b FROM u),
r(id, c) AS (SELECT id, id FROM v UNION SELECT u.b, r.c FROM r JOIN u ON u.a = r.id)
SELECT id, min(c) AS component FROM r GROUP BY id
"""


def _pairs(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"))
        .distinct()
    )


def _min_below(pairs: DataFrame) -> DataFrame:
    """``x``, ``m``: smallest neighbour of every vertex that has a smaller one."""
    # stored, so that Spark can split the pairs of a hub in the joins with it
    return save_table(pairs.groupBy(F.col("hi").alias("x")).agg(F.min("lo").alias("m")), "smallest-neighbours")


def large_star(pairs: DataFrame) -> DataFrame:
    mins = _min_below(pairs)
    j = pairs.join(mins, pairs["lo"] == mins["x"], "left")
    return j.select(F.coalesce(mins["m"], pairs["lo"]).alias("lo"), pairs["hi"]).distinct()


def small_star(pairs: DataFrame) -> DataFrame:
    mins = _min_below(pairs)
    j = pairs.join(mins, pairs["hi"] == mins["x"])
    to_smaller = j.where(pairs["lo"] != mins["m"]).select(mins["m"].alias("lo"), pairs["lo"].alias("hi"))
    to_self = j.select(mins["m"].alias("lo"), pairs["hi"].alias("hi"))
    return to_smaller.union(to_self).distinct()


def is_star_forest(pairs: DataFrame) -> bool:
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("hi").alias("h")).collect()[0]
    if stats["n"] != stats["h"]:
        return False
    centres_with_parent = pairs.select(F.col("lo").alias("v")).join(
        pairs.select(F.col("hi").alias("v")), "v", "left_semi"
    )
    return centres_with_parent.limit(1).count() == 0


def weakly_connected_components(edges: DataFrame, store: RoundStore | None = None, max_rounds: int = 200) -> DataFrame:
    """``id``, ``component``: every vertex with the smallest id of its component."""
    spark = edges.sparkSession
    if store is None:
        store = RoundStore(spark, f"{checkpoint_root(spark)}/rounds/wcc-{uuid.uuid4().hex[:12]}")
    last = store.last_finished()
    if last is None:
        pairs = store.save(0, _pairs(edges))
        last = 0
    else:
        pairs = store.load(last)
    while not is_star_forest(pairs):
        if last >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        last += 1
        pairs = store.save(last, small_star(save_table(large_star(pairs), "large-star")))
    parent = pairs.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return vertices(edges).join(parent, "id", "left").select(
        "id", F.coalesce("component", "id").cast("bigint").alias("component")
    )
