from edgeflow.operators.components import WEAKLY_CONNECTED_COMPONENTS_SQL, weakly_connected_components
from edgeflow.plans import queries as Q

from helpers import assert_matches_sql, assert_same_bag, edges_df


def test_small_components(spark):
    e = edges_df(spark, [(5, 4), (4, 3), (7, 7), (9, 8), (8, 10), (10, 3), (20, 21), (22, 21)])
    assert_same_bag(
        weakly_connected_components(e),
        [(3, 3), (4, 3), (5, 3), (8, 3), (9, 3), (10, 3), (7, 7), (20, 20), (21, 20), (22, 20)],
    )


def test_long_chain(spark):
    e = edges_df(spark, [(i + 1, i) for i in range(1, 40)] + [(100, 41)])
    rows = weakly_connected_components(e).collect()
    assert {r["component"] for r in rows if r["id"] <= 40} == {1}
    assert {r["component"] for r in rows if r["id"] > 40} == {41}


def test_components_match_sql(spark, sf_small):
    assert_matches_sql(Q.weakly_connected_components(spark, sf_small), sf_small, WEAKLY_CONNECTED_COMPONENTS_SQL)
