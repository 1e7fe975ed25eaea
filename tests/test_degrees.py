import pytest

from edgeflow.operators import degrees
from edgeflow.operators.degrees import FOLLOWER_COUNT_SQL
from edgeflow.plans import queries as Q

from helpers import assert_matches_sql, assert_same_bag, edges_df


def test_follower_count_small_graph(spark):
    e = edges_df(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (2, 3)])
    assert_same_bag(degrees.follower_count(e), [(2, 4), (3, 1)])


@pytest.mark.parametrize("method", degrees.METHODS)
def test_follower_count_methods_agree(spark, sf_small, method):
    e = Q._edges(spark, sf_small)
    assert_matches_sql(degrees.follower_count(e, method), sf_small, FOLLOWER_COUNT_SQL)


def test_follower_count_matches_sql(spark, sf_mid):
    assert_matches_sql(Q.follower_count(spark, sf_mid), sf_mid, FOLLOWER_COUNT_SQL)


def test_following_and_degree_table(spark, sf_mid):
    assert_matches_sql(
        Q.following_count(spark, sf_mid),
        sf_mid,
        "SELECT src, count(*) FROM follows WHERE dst IS NOT NULL GROUP BY 1",
    )
    assert_matches_sql(
        Q.degree_table(spark, sf_mid),
        sf_mid,
        """WITH e AS (SELECT src, dst FROM follows WHERE dst IS NOT NULL),
           v AS (SELECT src id FROM e UNION SELECT dst FROM e)
           SELECT id, (SELECT count(*) FROM e WHERE dst = id), (SELECT count(*) FROM e WHERE src = id) FROM v""",
    )


def test_histogram_sums_to_vertices(spark, sf_mid):
    h = Q.follower_count_histogram(spark, sf_mid).collect()
    n_vertices = Q.graph_vertices(spark, sf_mid).count()
    assert sum(r["accounts"] for r in h) == n_vertices
    assert any(r["followers"] == 0 for r in h)


def test_top_followed_accounts(spark, sf_mid):
    df = Q.top_followed_accounts(spark, sf_mid)
    assert_matches_sql(
        df,
        sf_mid,
        """WITH c AS (SELECT dst id, count(*) n FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1),
           r AS (SELECT row_number() OVER (ORDER BY n DESC, id) rk, id, n FROM c)
           SELECT rk::INT, r.id, n, trim(a.handle) FROM r LEFT JOIN accounts a ON a.account_id = r.id WHERE rk <= 100""",
    )


def test_strategies_agree(spark):
    rows = degrees.follower_count_strategies(edges_df(spark, [(1, 2), (1, 2), (3, 2), (2, 2), (5, 1)])).collect()
    assert {r.method for r in rows} == {"dataset", "reduce", "fold", "aggregate", "group"}
    assert all((r.accounts, r.edges, r.max_followers, r.differing) == (2, 5, 4, 0) and r.seconds > 0 for r in rows)
    assert {r.edges for r in degrees.follower_count_strategies(edges_df(spark, [])).collect()} == {0}
