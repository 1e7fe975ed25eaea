"""Edge-table operators: vertices, filters, reshaping and data-quality views.

Edges are ``(src, dst)`` BIGINT rows of a multigraph; ``src`` follows ``dst``.
All operators are plain DataFrame transformations, so caps and projections
reach the Parquet scan and aggregations run with map-side partial combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeflow.operators.joins import partition_by_keys
from edgeflow.plans.durable import save_table


def vertices(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of an edge, as ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """One row per vertex: ``id``, ``followers`` (in-degree), ``following`` (out-degree).

    One shuffle: both ends are tagged and summed, with partial aggregation
    before the exchange, so a hub with a huge in-degree costs one row per map task.
    """
    tagged = edges.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")).union(
        edges.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o"))
    )
    return tagged.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("followers"), F.sum("o").cast("bigint").alias("following")
    )


def filter_max_id(edges: DataFrame, max_id: int | None) -> DataFrame:
    """Edges whose both ends are at most ``max_id`` (inclusive); all edges when None."""
    if max_id is None:
        return edges
    return edges.where((F.col("src") <= F.lit(max_id)) & (F.col("dst") <= F.lit(max_id)))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Flips every edge; multiplicity is kept."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def distinct_sources(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).distinct()


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Vertices with no outgoing edge (they occur only as ``dst``)."""
    return vertex_degrees(edges).where(F.col("following") == 0).select("id")


def vertices_without_followers(edges: DataFrame) -> DataFrame:
    """Vertices with no incoming edge (they occur only as ``src``)."""
    return vertex_degrees(edges).where(F.col("followers") == 0).select("id")


def adjacency_list(edges: DataFrame) -> DataFrame:
    """``id``, ``nbrs``: every followed id of a follower, duplicates kept, ascending.

    The array of a vertex holds its whole out-neighbourhood, so this is a
    presentation view; graph operators in this package never build it.
    """
    return edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("nbrs"))


def edge_multiplicity(follows_df: DataFrame) -> DataFrame:
    """Distinct pairs with ``n`` parallel edges and the earliest known ``followed_at``."""
    return (
        follows_df.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n"), F.min("followed_at").alias("first_followed_at"))
    )


def weighted_edges(edges: DataFrame) -> DataFrame:
    """Distinct pairs ``(src, dst)`` with their multiplicity ``m``."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct pairs without self-follows: the simple directed graph under the edges."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def self_follows(edges: DataFrame) -> DataFrame:
    """Accounts that follow themselves and how many such rows each has."""
    return edges.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("n")
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Unordered pairs ``a < b`` with edges both ways.

    Each pair is keyed by its smaller end, so a single aggregation over the
    distinct pairs finds both directions without a self-join.
    """
    pairs = simple_edges(edges)
    return (
        pairs.select(
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("dirs"))
        .where(F.col("dirs") == 2)
        .select("a", "b")
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """One row: distinct non-loop ``pairs``, those followed back (``reciprocated``), ``ratio``."""
    per_pair = (
        simple_edges(edges)
        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("dirs"))
    )
    out = per_pair.agg(
        F.coalesce(F.sum("dirs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("dirs") == 2, F.lit(2)).otherwise(F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("reciprocated"),
    )
    return out.withColumn(
        "ratio", F.when(F.col("pairs") > 0, F.col("reciprocated") / F.col("pairs")).cast("double")
    )


def edge_quality_report(follows_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """One-row validation summary of a follow snapshot against the account table.

    Rows are first collapsed to distinct ``(src, dst, followed_at)`` with a
    count, then to pairs.  Account ids are joined with the number of rows at
    each id, so an account with a third of all rows is one row there.
    """
    f = follows_df.select("src", "dst", "followed_at")
    ids = accounts_df.select(F.col("account_id").alias("id")).distinct()
    # one shuffle serves both groupings
    by_pair = partition_by_keys(f, f.count(), "src", "dst")
    per_row = by_pair.groupBy("src", "dst", "followed_at").agg(F.count(F.lit(1)).alias("c"))
    per_pair = per_row.groupBy("src", "dst").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("followed_at").isNull(), F.col("c")).otherwise(F.lit(0))).alias("null_time"),
    )

    def unknown(end: str) -> DataFrame:
        ends = f.where(F.col(end).isNotNull()).groupBy(F.col(end).alias("id")).agg(F.count("*").alias("n"))
        return ends.join(ids, "id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias(f"unknown_{end}_rows"))

    has_dst = F.col("dst").isNotNull()
    zero = F.lit(0)
    out = per_pair.agg(
        F.coalesce(F.sum("rows"), zero).alias("total_rows"),
        F.coalesce(F.sum(F.when(~has_dst, F.col("rows"))), zero).alias("null_dst_rows"),
        F.coalesce(F.sum("null_time"), zero).alias("null_time_rows"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("rows"))), zero).alias("self_follow_rows"),
        F.coalesce(F.sum("rows") - F.sum("distinct_rows"), zero).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(has_dst, F.col("rows") - 1)), zero).alias("extra_pair_rows"),
    )
    out = out.crossJoin(unknown("src")).crossJoin(unknown("dst"))
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


def orphan_edges(follows_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Edges with an end missing from the account table, and which end (``src``, ``dst``, ``both``)."""
    ids = accounts_df.select(F.col("account_id").alias("id")).distinct()
    e = follows_df.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst", "followed_at")
    # stored, so that Spark can split the edges of an unknown hub in the joins
    unknown = save_table(vertices(e).join(ids, "id", "left_anti"), "unknown-accounts")
    flagged = e.join(unknown.select(F.col("id").alias("src"), F.lit(True).alias("no_src")), "src", "left")
    flagged = flagged.join(unknown.select(F.col("id").alias("dst"), F.lit(True).alias("no_dst")), "dst", "left")
    missing = (
        F.when(F.col("no_src") & F.col("no_dst"), F.lit("both"))
        .when(F.col("no_src"), F.lit("src"))
        .when(F.col("no_dst"), F.lit("dst"))
    )
    return flagged.select("src", "dst", "followed_at", missing.alias("missing")).where(F.col("missing").isNotNull())


def new_follows_per_month(follows_df: DataFrame) -> DataFrame:
    """Per calendar month of ``followed_at``: edge rows and distinct followers."""
    e = follows_df.where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("followed_at").isNotNull()
    )
    return e.groupBy(F.trunc(F.col("followed_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("follows"), F.countDistinct("src").alias("followers")
    )


# DuckDB oracles over the table ``follows`` (and ``accounts``), one per view above.
_EDGES = "(SELECT src, dst FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL)"

GRAPH_VERTICES_SQL = f"SELECT src AS id FROM {_EDGES} UNION SELECT dst FROM {_EDGES}"

DANGLING_VERTICES_SQL = f"SELECT dst AS id FROM {_EDGES} EXCEPT SELECT src FROM {_EDGES}"

VERTICES_WITHOUT_FOLLOWERS_SQL = f"SELECT src AS id FROM {_EDGES} EXCEPT SELECT dst FROM {_EDGES}"

DISTINCT_SOURCES_SQL = f"SELECT DISTINCT src AS id FROM {_EDGES}"

CAPPED_SUBGRAPH_SQL = f"SELECT src, dst FROM {_EDGES} WHERE src <= 65000 AND dst <= 65000"

REVERSED_EDGES_SQL = f"SELECT dst AS src, src AS dst FROM {_EDGES}"

EDGE_MULTIPLICITY_SQL = """
SELECT src, dst, count(*) AS n, min(followed_at) AS first_followed_at
FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
"""

SELF_FOLLOWS_SQL = f"SELECT src AS id, count(*) AS n FROM {_EDGES} WHERE src = dst GROUP BY src"

MUTUAL_FOLLOWS_SQL = f"""
SELECT DISTINCT a.src AS a, a.dst AS b FROM {_EDGES} a JOIN {_EDGES} b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

RECIPROCITY_SQL = f"""
WITH p AS (SELECT DISTINCT src, dst FROM {_EDGES} WHERE src <> dst),
r AS (SELECT count(*) AS pairs,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)) AS reciprocated
      FROM p)
SELECT pairs, reciprocated, CASE WHEN pairs > 0 THEN reciprocated / pairs END AS ratio FROM r
"""

NEW_FOLLOWS_PER_MONTH_SQL = """
SELECT date_trunc('month', followed_at)::DATE AS month, count(*) AS follows, count(DISTINCT src) AS followers
FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL AND followed_at IS NOT NULL GROUP BY 1
"""

EDGE_QUALITY_REPORT_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE dst IS NULL) AS null_dst_rows,
       count(*) FILTER (WHERE followed_at IS NULL) AS null_time_rows,
       count(*) FILTER (WHERE src = dst) AS self_follow_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, followed_at FROM follows)) AS repeated_rows,
       count(dst) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL))
         AS extra_pair_rows,
       count(*) FILTER (WHERE src NOT IN (SELECT account_id FROM accounts)) AS unknown_src_rows,
       count(*) FILTER (WHERE dst IS NOT NULL AND dst NOT IN (SELECT account_id FROM accounts)) AS unknown_dst_rows
FROM follows
"""

ORPHAN_EDGES_SQL = """
SELECT f.src, f.dst, f.followed_at,
       CASE WHEN s.account_id IS NULL AND d.account_id IS NULL THEN 'both'
            WHEN s.account_id IS NULL THEN 'src' ELSE 'dst' END AS missing
FROM follows f LEFT JOIN accounts s ON s.account_id = f.src LEFT JOIN accounts d ON d.account_id = f.dst
WHERE f.src IS NOT NULL AND f.dst IS NOT NULL AND (s.account_id IS NULL OR d.account_id IS NULL)
"""
