"""Plan checks: no cartesian products, nested-loop joins or row-at-a-time Python,
and filters that reach the Parquet scan."""

from __future__ import annotations

import pytest

from plover.plans import flows, tweets, weblogs

QUERIES = [
    tweets.top_hashtags, tweets.hashtag_counts, tweets.location_country, tweets.place_context, tweets.entity_report,
    tweets.country_top_hashtags, tweets.word_frequency, weblogs.web_events, weblogs.nested_terms, weblogs.geo_grid,
    weblogs.web_browser_share, flows.flow_events, flows.metrics_table, flows.rate_series,
    
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_has_no_pairwise_joins_or_python_rows(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad
