"""Readers for the snapshot tables of a follow network.

Every reader selects only the columns it needs so the Parquet scan reads
no more than that (``ReadSchema`` in the plan), and leaves filters to
Catalyst so they reach the scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def follows(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The follow snapshot: ``src``, ``dst`` (nullable), ``followed_at``."""
    return read_table(spark, folder, "follows", columns)


def accounts(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "accounts", columns)


def follow_events(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, "follow_events", columns)


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw edge-file lines: ``path``, ``line_no``, ``value``, ``arrived_at``."""
    return read_table(spark, folder, "edge_lines")


def edges_of(follows_df: DataFrame) -> DataFrame:
    """Edges of the follow graph: one ``(src, dst)`` row per follows row with both ends set.

    Repeated rows, re-follows and self-follows stay separate edges.
    """
    return follows_df.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select(
        F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst")
    )


def follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges ``(src, dst)`` read from the ``follows`` table of ``folder``."""
    return edges_of(follows(spark, folder, ["src", "dst"]))
