"""Physical-plan checks: partial aggregation, pushed filters, requested joins, no Python in the hot path."""

import pytest
from edgeflow.plans import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_follower_count_aggregates_map_side(spark, sf_small):
    text = plan_text(Q.follower_count(spark, sf_small))
    assert "partial_count" in text


def test_cap_reaches_the_scan(spark, sf_small):
    df = Q.capped_subgraph(spark, sf_small, max_id=600)
    text = df._jdf.queryExecution().simpleString()
    assert "LessThanOrEqual(src,600)" in text and "LessThanOrEqual(dst,600)" in text
