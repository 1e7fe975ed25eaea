"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeflow.plans.durable import fresh_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new shared folder and read it back.

    This computes the table once, cuts its lineage and lets later stages start
    over after an executor is lost without repeating earlier ones.  A grouped table
    that is joined with its own rows is stored first: Spark then knows its size,
    sends it to all tasks if it is small, and else can split a key with very many rows.
    """
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
