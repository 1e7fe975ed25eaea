"""Jobs, stored rounds and reruns on small hand-made graphs."""

import datetime as dt
import random
from collections import Counter

import numpy as np
from helpers import edges_df

from edgeflow.operators import communities
from edgeflow.plans.durable import RoundStore, input_fingerprint

# a 3-cycle with a repeated line, a self-follow, a mutual pair and a tail
PAIRS = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 5), (5, 4), (5, 6)]
LINES = [f"{a},{b}" for a, b in PAIRS] + ["", "x,1"]


def _lines(spark, folder):
    path = f"{folder}/lines.parquet"
    spark.createDataFrame([("f.csv", i, v) for i, v in enumerate(LINES)], "path string, line_no bigint, value string").write.parquet(path)
    return path


def _power_iteration(pairs, rounds, damping=1.0):
    ids = sorted({x for p in pairs for x in p})
    out = {i: sum(a == i for a, _ in pairs) for i in ids}
    rank = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(rounds):
        lost = sum(rank[i] for i in ids if not out[i])
        new = dict.fromkeys(ids, (1 - damping) / len(ids) + damping * lost / len(ids))
        for a, b in pairs:
            new[b] += damping * rank[a] / out[a]
        rank = new
    return rank


def test_two_writers_of_a_round_do_not_disturb_each_other(spark, scratch_dir):
    one, two = (RoundStore(spark, f"{scratch_dir}/r") for _ in range(2))
    first = one.save(0, spark.range(3))
    second = two.save(0, spark.range(3))
    assert first.count() == second.count() == one.load(0).count() == one.load_all(0).count() == 3


def test_fingerprint_follows_the_files(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/t")
    before = input_fingerprint(spark, f"{scratch_dir}/t")
    assert before == input_fingerprint(spark, f"{scratch_dir}/t")
    spark.range(3).write.mode("append").parquet(f"{scratch_dir}/t")
    assert before != input_fingerprint(spark, f"{scratch_dir}/t")


def _event(i, src, dst, action, minute, ingest):
    start = dt.datetime(2026, 12, 1)
    return i, src, dst, action, start + dt.timedelta(minutes=minute), start + dt.timedelta(minutes=ingest)


def test_communities_match_plain_label_propagation(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(500)] + [(50, 51), (51, 50), (60, 61)]
    near = {}
    for a, b in set(pairs):
        if a != b and (b, a) in set(pairs):
            near.setdefault(a, set()).add(b)
    labels = {a: a for a in near}
    for _ in range(3):
        votes = {a: Counter([labels[a], *(labels[b] for b in near[a])]) for a in near}
        labels = {a: min(v, key=lambda x: (-v[x], x)) for a, v in votes.items()}
    assert {r.id: r.community for r in communities.friend_communities(edges_df(spark, pairs), 3).collect()} == labels
    assert labels[51] == 50 and 60 not in labels
