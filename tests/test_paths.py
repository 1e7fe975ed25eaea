import pytest

from edgeflow.operators import paths as P
from edgeflow.operators.edges import vertices
from edgeflow.plans import queries as Q
from edgeflow.plans.durable import RoundStore

from helpers import assert_matches_sql, assert_same_bag, duck_rows, edges_df

CASES = [
    ("diamond", [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (6, 1)], 3, 2),
    ("source 2 has no out-edge", [(1, 2)], 1, -1),
    ("sources absent", [(3, 4)], -1, -1),
    ("source reaches only itself", [(1, 1), (2, 1)], 0, 1),
    ("hop limit", [(i, i + 1) for i in range(1, 15)], 10, 10),
]


@pytest.mark.parametrize("name,pairs,m1,m2", CASES, ids=[c[0] for c in CASES])
def test_max_distance_cases(spark, name, pairs, m1, m2):
    e = edges_df(spark, pairs)
    d = P.shortest_paths(e, [1, 2, 2], 10)
    assert_same_bag(P.max_distance(d, [1, 2]), [(1, m1), (2, m2)])


def test_distance_table_lists_every_vertex(spark):
    e = edges_df(spark, [(3, 4)])
    d = P.shortest_paths(e, [1, 2], 10)
    wide = P.distance_table(d, vertices(e), {"d1": 1, "d2": 2})
    assert_same_bag(wide, [(3, -1, -1), (4, -1, -1)])
    assert_same_bag(P.labelled_distances(wide, {"d1": "D1", "d2": "D2"}),
                    [(3, "D1", -1), (3, "D2", -1), (4, "D1", -1), (4, "D2", -1)])


def test_unbounded_reaches_the_end_of_a_chain(spark):
    e = edges_df(spark, [(i, i + 1) for i in range(1, 15)])
    d = P.shortest_paths(e, [1], None)
    assert_same_bag(P.max_distance(d, [1]), [(1, 14)])


def test_resume_after_a_stop(spark, scratch_dir):
    e = edges_df(spark, [(i, i + 1) for i in range(1, 15)])
    store = RoundStore(spark, scratch_dir + "/bfs")
    P.shortest_paths(e, [1], 4, store)
    assert store.last_finished() == 4
    d = P.shortest_paths(e, [1], 10, store)
    assert store.last_finished() == 10
    assert_same_bag(d, [(1, i, i - 1) for i in range(1, 12)])


def test_shortest_paths_match_sql(spark, sf_mid):
    assert_matches_sql(Q.shortest_paths(spark, sf_mid), sf_mid, P.SHORTEST_PATHS_SQL)


def test_distance_views_agree(spark, sf_mid):
    d = {(r["source"], r["id"]): r["dist"] for r in Q.shortest_paths(spark, sf_mid).collect()}
    maxes = {r["source"]: r["max_dist"] for r in Q.max_distance(spark, sf_mid).collect()}
    for s in (1, 2):
        ds = [v for (src, _), v in d.items() if src == s]
        assert maxes[s] == (max(ds) if ds else -1)
    reached = {r["source"]: r["reached"] for r in Q.reached_counts(spark, sf_mid).collect()}
    assert reached == {s: sum(1 for (src, _) in d if src == s) for s in (1, 2)}
    dist = Q.distance_distribution(spark, sf_mid).collect()
    assert sum(r["accounts"] for r in dist) == len(d)
    n_vertices = duck_rows(sf_mid, "SELECT count(*) FROM (SELECT src FROM follows WHERE dst IS NOT NULL UNION "
                                   "SELECT dst FROM follows WHERE dst IS NOT NULL)")[0][0]
    assert Q.distance_table(spark, sf_mid).count() == n_vertices
    assert Q.labelled_distances(spark, sf_mid).count() == 2 * n_vertices
    unbounded = Q.shortest_paths_unbounded(spark, sf_mid).collect()
    assert len(unbounded) >= len(d)


def test_one_round_views(spark, sf_mid):
    seeds = Q.seed_distances(spark, sf_mid).collect()
    assert sorted(tuple(r) for r in seeds) == [(1, 1, 0), (2, 2, 0)]
    assert_matches_sql(
        Q.expand_distances(spark, sf_mid),
        sf_mid,
        "SELECT src, dst, 1 FROM follows WHERE dst IS NOT NULL AND src IN (1, 2)",
    )
    assert_matches_sql(
        Q.merge_distances_one_round(spark, sf_mid),
        sf_mid,
        """SELECT s, s, 0 FROM (VALUES (1), (2)) t(s) UNION
           SELECT DISTINCT src, dst, 1 FROM follows WHERE dst IS NOT NULL AND src IN (1, 2) AND src <> dst""",
    )
