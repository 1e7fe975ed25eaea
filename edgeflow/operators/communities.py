"""Communities of accounts that follow each other, by label propagation.

Each account starts with its own id as label.  In every round all accounts at
once take the label most frequent among their own and their friends' labels,
and the smallest of equally frequent ones.  Votes are counted map-side, so an
account with very many friends does not gather them in one task.  Each round is
written to the shared folder, which keeps the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.plans.durable import save_table


def friends(edges: DataFrame) -> DataFrame:
    """``id, friend``: pairs of different accounts that follow each other, in both directions."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("id"), F.col("dst").alias("friend")).distinct()
    return pairs.join(pairs.select(F.col("friend").alias("id"), F.col("id").alias("friend")), ["id", "friend"], "left_semi")


def friend_communities(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``id, community``: label of every account with a friend after ``rounds`` rounds."""
    pairs = save_table(friends(edges), "friends")
    labels = pairs.select("id", F.col("id").alias("community")).distinct()
    for _ in range(rounds):
        heard = pairs.join(labels.withColumnRenamed("id", "friend"), "friend").select("id", "community")
        votes = heard.union(labels).groupBy("id", "community").agg(F.count("*").alias("n"))
        best = F.max(F.struct("n", (-F.col("community")).alias("least"))).alias("best")
        labels = save_table(votes.groupBy("id").agg(best).select("id", (-F.col("best.least")).alias("community")), "labels")
    return labels
