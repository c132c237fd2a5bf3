"""Requests and replies are joined sorted, however small Spark takes them to be."""

from __future__ import annotations

import pytest

from tocoline.plans import reconcile


@pytest.mark.parametrize(
    "job",
    [
        reconcile.end_to_end_latency,
        reconcile.orphan_replies,
        reconcile.replayed_results,
    ],
)
def test_requests_are_not_sent_through_the_driver(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "offset#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
