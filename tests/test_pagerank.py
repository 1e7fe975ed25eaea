import random
from fractions import Fraction

import pytest

from helpers import assert_same_bag, edges_df


def chain_ranks(k: int, t: int) -> dict[int, float]:
    """Closed form of t undamped rounds on k chains of k vertices, edges into 0 left out."""
    q = Fraction(k + 1, k)
    out = {}
    for c in range(k):
        for p in range(1, k + 1):
            i = c * k + p
            out[i] = float((q**t - q ** (t - p)) / k**2) if p <= t else float(q**t / k**2)
    return out


def test_few_edges_get_few_partitions(spark):
    from edgeflow.operators.joins import partition_by_src

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        salted, salts = partition_by_src(edges_df(spark, [(1, 2), (2, 3), (3, 1)]))
        assert salted.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        salted.unpersist()
        salts.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_known_degrees_spare_counting_edges(spark):
    from edgeflow.operators.joins import partition_by_src

    rows = [(1, i) for i in range(2, 400)] + [(i, 1) for i in range(2, 100)]
    degrees = spark.createDataFrame([(1, 398)] + [(i, 1) for i in range(2, 100)], "id long, n long")
    salted, salts = partition_by_src(edges_df(spark, rows), 4, degrees)
    assert [r["id"] for r in salts.collect()] == [1]
    assert salted.where("src = 1").select("salt").distinct().count() > 1
    assert_same_bag(salted.select("src", "dst"), rows)
    salted.unpersist()
    salts.unpersist()
