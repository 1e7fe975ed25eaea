"""Reachability, cohesion and separation against brute force on small random graphs."""

import datetime
import random

import pytest
from helpers import assert_matches_sql, edges_df, follows_df

from edgeflow.operators import reachability
from edgeflow.plans import queries as Q
from edgeflow.plans.durable import WorkTables


def _random_edges(seed, n=40, m=70):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(m)]


def _distances(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set())
    out = {}
    for s in near:
        out[s, s], wave = 0, [s]
        while wave:
            after = {w for v in wave for w in near[v] if (s, w) not in out}
            out.update({(s, w): out[s, wave[0]] + 1 for w in after})
            wave = list(after)
    return out


def test_long_chains_are_not_trimmed_link_by_link(spark):
    ring = [(i, (i + 1) % 3000) for i in range(3000)] + [(i, i ^ 1) for i in range(3000)]
    chain = [(5000 + i, 5001 + i) for i in range(12)]
    with WorkTables(spark, "trim-test") as work:
        left = reachability._trimmed(edges_df(spark, ring + chain), work)
        assert work.count == 1 and set(ring) <= set(map(tuple, left.collect()))
    hub = [(i, i % 5) for i in range(600)] + [(0, i) for i in range(0, 600, 7)]
    got = dict(map(tuple, reachability.strongly_connected_components(edges_df(spark, hub + chain)).collect()))
    dist = _distances(hub + chain)
    assert got == {a: min(b for b in {x for e in hub + chain for x in e} if (a, b) in dist and (b, a) in dist) for a in got}


def test_strong_components_match_sql(spark, sf_small):
    assert_matches_sql(Q.strongly_connected_components(spark, sf_small), sf_small, reachability.STRONGLY_CONNECTED_COMPONENTS_SQL)


def test_earliest_reach_matches_search_in_time_order(spark):
    rng = random.Random(3)
    day = datetime.datetime(2020, 1, 1)
    rows = [(rng.randrange(12), rng.choice([None, *range(12)]), rng.choice([None, *(day + datetime.timedelta(rng.randrange(20)) for _ in range(9))])) for _ in range(90)]
    expected = {}
    for source in (1, 2):
        reached = {source: datetime.datetime.min}
        for at in sorted({t for _, _, t in rows if t}):
            now = {b for a, b, t in rows if t == at and b is not None and reached.get(a, at) < at}
            for b in now:
                reached.setdefault(b, at)
        expected |= {(source, b): t for b, t in reached.items() if b != source}
    got = reachability.earliest_reach(follows_df(spark, rows), [1, 2, 2]).collect()
    assert {(r.source, r.id): r.reached_at for r in got} == expected
