"""Shared test helpers: small edge tables and comparisons against DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = ("follows", "accounts", "follow_events", "edge_lines")


def edges_df(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "src bigint, dst bigint")


def follows_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "src bigint, dst bigint, followed_at timestamp_ntz")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_rows(folder: str, sql: str) -> list[tuple]:
    return duck(folder).execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, list):
        return tuple(v)
    return v


def normalise(rows, places: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df: DataFrame, expected_rows, places: int = 9) -> None:
    got = normalise(spark_rows(df), places)
    exp = normalise(expected_rows, places)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    assert got == exp


def assert_matches_sql(df: DataFrame, folder: str, sql: str, places: int = 9) -> None:
    assert_same_bag(df, duck_rows(folder, sql), places)
