"""Follower and following counts.

``follower_count`` keeps five formulations of the same count side by side,
because comparing them is instructive: they all return the same table, but
their physical plans differ.

* ``count``     - grouped ``count(*)``; partial aggregation before the shuffle.
* ``reduce``    - grouped sum of ones; the same plan as ``count``.
* ``fold``      - sum of ones from an explicit zero; the same plan again.
* ``aggregate`` - an explicit in-partition count per (key, partition) followed
                  by a merge of the partial counts; one extra exchange.
* ``group``     - gathers the values of a key into lists before summing them;
                  every value crosses the shuffle.  Lists hold at most
                  ``GROUP_CHUNK`` values (consecutive rows of one task), so a
                  hub becomes many bounded lists that are summed afterwards.
                  Kept for comparison; never the default.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from edgeflow.functions.events import strip_ws
from edgeflow.operators.edges import vertex_degrees
from edgeflow.plans.durable import WorkTables, save_table

METHODS = ("count", "reduce", "fold", "aggregate", "group")

# Largest list the ``group`` method gathers for one key.
GROUP_CHUNK = 10_000

# DuckDB over the table ``follows``: followers per followed account.
FOLLOWER_COUNT_SQL = """
SELECT dst AS id, count(*) AS followers
FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY dst
"""


def follower_count(edges: DataFrame, method: str = "count") -> DataFrame:
    """``id``, ``followers``: number of edges into every vertex that has one."""
    key = F.col("dst").alias("id")
    if method == "count":
        out = edges.groupBy(key).agg(F.count(F.lit(1)).alias("followers"))
    elif method == "reduce":
        out = edges.groupBy(key).agg(F.sum(F.lit(1)).alias("followers"))
    elif method == "fold":
        out = edges.groupBy(key).agg(F.coalesce(F.sum(F.lit(1)), F.lit(0)).alias("followers"))
    elif method == "aggregate":
        local = edges.groupBy(F.col("dst"), F.spark_partition_id().alias("part")).agg(
            F.count(F.lit(1)).alias("n")
        )
        out = local.groupBy(key).agg(F.sum("n").alias("followers"))
    elif method == "group":
        chunk = F.floor(F.monotonically_increasing_id() / F.lit(GROUP_CHUNK)).alias("chunk")
        ones = edges.groupBy(key, chunk).agg(F.collect_list(F.lit(1)).alias("ones"))
        sums = ones.select("id", F.aggregate("ones", F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("n"))
        out = sums.groupBy("id").agg(F.sum("n").alias("followers"))
    else:
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    return out.select("id", F.col("followers").cast("bigint"))


def follower_count_strategies(edges: DataFrame) -> DataFrame:
    """Each way of counting followers, timed on its own and compared with the plain grouped count account by account.

    Columns: ``method, accounts, edges, max_followers, differing, seconds``.
    """
    spark, rows = edges.sparkSession, []
    with WorkTables(spark, "follower-counts") as work:
        plain = None
        for name, method in (("dataset", "count"), *((m, m) for m in METHODS if m != "count")):
            began = time.perf_counter()
            counts = work.save(follower_count(edges, method))
            seconds = time.perf_counter() - began
            plain = plain or counts.toDF("id", "expected")
            both = counts.join(plain, "id", "full")
            rows.append((name, *both.agg(
                F.count("followers"), F.coalesce(F.sum("followers"), F.lit(0)), F.coalesce(F.max("followers"), F.lit(0)),
                F.count_if(~F.col("followers").eqNullSafe(F.col("expected"))),
            ).first(), seconds))
    return spark.createDataFrame(rows, "method string, accounts bigint, edges bigint, max_followers bigint, differing bigint, seconds double")


def following_count(edges: DataFrame) -> DataFrame:
    """``id``, ``following``: number of edges out of every vertex that has one."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("bigint").alias("following"))


def degree_table(edges: DataFrame) -> DataFrame:
    """Every vertex with ``followers`` and ``following``, zeros included."""
    return vertex_degrees(edges)


def follower_count_histogram(edges: DataFrame) -> DataFrame:
    """How many vertices have each follower count, zero included."""
    return (
        vertex_degrees(edges)
        .groupBy("followers")
        .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))
    )


def top_by(df: DataFrame, value: str, n: int, id_col: str = "id") -> DataFrame:
    """The ``n`` rows with the largest ``value`` (ties by smaller id), with ``rank`` 1..n.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): every
    partition keeps only its own best ``n`` before anything moves, so no global sort.
    The rank is then numbered over those at most ``n`` rows.
    """
    top = df.orderBy(F.col(value).desc(), F.col(id_col).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(id_col).asc())
    return top.withColumn("rank", F.row_number().over(w))


def with_handles(top: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Add trimmed handles to a short list of accounts (null when unknown).

    The list's ids are sent to the accounts, so that only its own rows are moved.
    """
    top = save_table(top, "top-accounts")
    handles = accounts_df.select(F.col("account_id").alias("id"), strip_ws(F.col("handle")).alias("handle"))
    return top.join(handles.join(F.broadcast(top.select("id")), "id"), "id", "left").orderBy("rank")


def top_followed_accounts(edges: DataFrame, accounts_df: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-followed vertices with their trimmed handle (null when unknown)."""
    top = top_by(follower_count(edges), "followers", n)
    return with_handles(top, accounts_df).select(
        F.col("rank").cast("int"), "id", "followers", "handle"
    )

# DuckDB over ``follows``: edges out of every follower.
FOLLOWING_COUNT_SQL = """
SELECT src AS id, count(*) AS following
FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY src
"""

# Every vertex with its in- and out-degree, zeros included.
DEGREE_TABLE_SQL = """
WITH e AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL),
t AS (SELECT src AS id, 0 AS i, 1 AS o FROM e UNION ALL SELECT dst, 1, 0 FROM e)
SELECT id, sum(i)::BIGINT AS followers, sum(o)::BIGINT AS following FROM t GROUP BY id
"""

# How many vertices have each follower count.
FOLLOWER_COUNT_HISTOGRAM_SQL = """
WITH e AS (SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL),
t AS (SELECT src AS id, 0 AS i FROM e UNION ALL SELECT dst, 1 FROM e),
d AS (SELECT id, sum(i)::BIGINT AS followers FROM t GROUP BY id)
SELECT followers, count(*) AS accounts FROM d GROUP BY followers
"""

# The 100 most-followed accounts, ties by smaller id, with trimmed handles.
TOP_FOLLOWED_ACCOUNTS_SQL = r"""
WITH c AS (SELECT dst AS id, count(*) AS followers FROM follows
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst),
r AS (SELECT row_number() OVER (ORDER BY followers DESC, id) AS rank, id, followers FROM c)
SELECT rank::INT AS rank, r.id, followers, regexp_replace(a.handle, '^\s+|\s+$', '', 'g') AS handle
FROM r LEFT JOIN accounts a ON a.account_id = r.id WHERE rank <= 100
"""
