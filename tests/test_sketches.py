import re

import pytest

from edgeflow.operators import joins, scoring
from edgeflow.sources import tables as T

from helpers import  edges_df

REACH_SQL = """
WITH s AS (SELECT DISTINCT src, dst FROM follows WHERE dst IS NOT NULL AND src <> dst),
r AS (SELECT src a, dst c FROM s UNION SELECT x.src, y.dst FROM s x JOIN s y ON x.dst = y.src WHERE x.src <> y.dst),
v AS (SELECT DISTINCT src id FROM follows WHERE dst IS NOT NULL)
SELECT v.id, (SELECT count(*) FROM r WHERE r.a = v.id) FROM v
"""


def within(est, exact, rel, slack_below=10):
    if exact < slack_below:
        return abs(est - exact) <= max(1, rel * exact)
    return abs(est - exact) <= rel * exact


def test_suspension_scoring_holds_out_and_ranks(spark, sf_mid):
    scores, auc = scoring.suspended_account_scoring(T.accounts(spark, sf_mid), T.follows(spark, sf_mid, ["src", "dst"]))
    n_accounts = T.accounts(spark, sf_mid).count()
    rows = scores.collect()
    assert len(rows) == n_accounts and all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert auc is not None and auc >= 0.85


def test_follow_back_prediction_runs(spark, sf_small):
    scores, auc = scoring.follow_back_prediction(
        T.follows(spark, sf_small, ["src", "dst"]), T.follow_events(spark, sf_small), T.accounts(spark, sf_small)
    )
    rows = scores.collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)


def test_follow_back_rows_get_partitions_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    e = edges_df(spark, [(a, b) for a in range(1, 11) for b in (1, 11, a % 10 + 1)])
    accounts = spark.range(1, 12).selectExpr(
        "id AS account_id", "timestamp'2024-01-01' + make_dt_interval(int(id)) AS created_at", "'' AS bio", "'en' AS lang", "'name' AS display_name"
    )
    events = spark.createDataFrame([(1, 11, 1, "follow")], "event_id bigint, src bigint, dst bigint, action string")
    scores, _ = scoring.follow_back_prediction(e, events, accounts)
    assert scores.rdd.getNumPartitions() == 15
    assert {r["src"] for r in scores.collect() if r["label"] == 1} == {1}
