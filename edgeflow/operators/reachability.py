"""Who can reach whom along directed follows: strongly connected components and earliest timed reach.

Searches send only what changed in the last round.  Every round is written to
the shared folder, so plans stay short, a lost executor repeats one round at most, and
both sides of each join come from storage, which lets Spark split the rows of a hub.
The number of rounds grows with the longest shortest path, not with the number of accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.edges import vertices
from edgeflow.operators.joins import partition_by_src, spread_to_salts
from edgeflow.plans.durable import WorkTables, save_table

# DuckDB over ``follows``: the smallest id among those that each account reaches and is reached by.
STRONGLY_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
r(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.dst FROM r JOIN e ON e.src = r.b)
SELECT x.a AS id, min(x.b) AS component FROM r x JOIN r y ON x.a = y.b AND x.b = y.a GROUP BY 1
"""


def _trimmed(edges: DataFrame, work: WorkTables) -> DataFrame:
    """Edges that may lie on a cycle: their source is followed, and their target follows someone.

    Each pass reads all edges, so it ends when a pass drops under one percent of them.  What is
    left on no cycle is told apart by its colours.
    """
    before = None
    while (n := edges.count()) and (before is None or n < 0.99 * before):
        before = n
        followed, following = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = work.save(edges.join(followed, "src", "left_semi").join(following, "dst", "left_semi").select("src", "dst"))
    return edges


def _colours(edges: DataFrame, work: WorkTables) -> DataFrame:
    """``id, colour``: the best connected account from which each account can be reached."""
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).union(edges.select("dst", F.lit(0), F.lit(1)))
    weight = F.least(F.sum("o"), F.sum("i")).alias("weight")
    own = ends.groupBy("id").agg(weight).select("id", F.struct("weight", "id").alias("colour"))
    colours = work.save(own)
    changed = colours
    # partitioned once, so that a round only shuffles colours
    edges, salts = partition_by_src(edges)
    while not changed.isEmpty():
        passed = spread_to_salts(changed.withColumnRenamed("id", "src"), salts, "src").hint("shuffle_hash")
        sent = edges.join(passed, ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(F.max("colour").alias("new"))
        colours = work.save(colours.join(sent, "id", "left").select(
            "id", F.greatest("colour", "new").alias("colour"), F.coalesce(F.col("new") > F.col("colour"), F.lit(False)).alias("changed")
        ))
        changed, colours = colours.where("changed").drop("changed"), colours.drop("changed")
    edges.unpersist()
    salts.unpersist()
    return colours.select("id", F.col("colour.id").alias("colour"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``id``, ``component``: every account with the smallest id among those it reaches and is reached by.

    Accounts on no cycle are trimmed away.  Each other account takes the colour of the best
    connected account that reaches it; those that can go back to it within their colour are
    its component.  The rest, without edges between colours, is searched again.
    """
    spark = edges.sparkSession
    with WorkTables(spark, "strong-components") as work:
        left = work.save(edges.select("src", "dst").where("src != dst").distinct())
        parts = []
        while not (left := _trimmed(left, work)).isEmpty():
            colours = _colours(left, work)
            start = left.join(colours.toDF("src", "colour"), "src").join(colours.toDF("dst", "other"), "dst")
            inner = work.save(start.where("colour = other").select("src", "dst", "colour"))
            found = new = work.save(colours.where("id = colour"))
            while not new.isEmpty():
                back = inner.join(new.select(F.col("id").alias("dst")), "dst", "left_semi").select(F.col("src").alias("id"), "colour").distinct()
                new = work.save(back.join(found.select("id"), "id", "left_anti"))
                found = work.save(found.union(new))
            parts.append(found)
            ids = found.select("id")
            rest = inner.join(ids.toDF("src"), "src", "left_anti").join(ids.toDF("dst"), "dst", "left_anti")
            left = work.save(rest.select("src", "dst"))
        alone = vertices(edges).select("id", F.col("id").alias("component"))
        if not parts:
            return save_table(alone, "strong-components-result")
        members = parts[0]
        for part in parts[1:]:
            members = members.union(part)
        names = work.save(members.groupBy("colour").agg(F.min("id").alias("smallest")))
        members = members.join(names, "colour").select("id", "smallest")
        out = alone.join(members, "id", "left").select("id", F.coalesce("smallest", "component").alias("component"))
        return save_table(out, "strong-components-result")


def earliest_reach(follows: DataFrame, sources: list[int]) -> DataFrame:
    """``source, id, reached_at``: when a chain of follows, each later than the last, first led to an account.

    ``follows`` holds ``src, dst, followed_at``; rows without a target or a time are left out.
    """
    spark = follows.sparkSession
    with WorkTables(spark, "earliest-reach") as work:
        steps = work.save(follows.where("dst is not null and followed_at is not null").select("src", "dst", "followed_at").distinct())
        starts = spark.createDataFrame([(int(s),) for s in sorted(set(sources))], "source bigint")
        first = steps.join(F.broadcast(starts), F.col("src") == F.col("source")).where("dst != source")
        reached = new = work.save(first.groupBy("source", F.col("dst").alias("id")).agg(F.min("followed_at").alias("reached_at")))
        while not new.isEmpty():
            next_steps = steps.join(new.withColumnRenamed("id", "src"), "src").where("followed_at > reached_at and dst != source")
            offers = next_steps.groupBy("source", F.col("dst").alias("id")).agg(F.min("followed_at").alias("offer"))
            better = work.save(offers.join(reached, ["source", "id"], "left").where("reached_at is null or offer < reached_at").select(
                "source", "id", F.col("offer").alias("reached_at")
            ))
            reached = work.save(reached.join(better.select("source", "id"), ["source", "id"], "left_anti").unionByName(better))
            new = better
        return save_table(reached, "earliest-reach-result")
