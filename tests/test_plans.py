"""Plan shape of the batch reports: pruned scans, one shuffle, no Python evaluation."""

from __future__ import annotations

import pytest

from postflow.plans import insights as I
from postflow.plans import reports as RP

SINGLE_SHUFFLE = [
    RP.activity_by_reposts, RP.viral_activity, RP.activity_by_favorites, RP.overall_activity,
    RP.influential_posts, RP.repost_split, RP.language_counts, RP.location_counts, RP.hashtag_counts,
    RP.place_counts,
    I.distinct_authors, I.repost_ratio, I.mention_edges, I.author_activity,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SINGLE_SHUFFLE, ids=lambda f: f.__name__)
def test_report_plan_shape(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    shuffles = plan.count("Exchange hashpartitioning")
    assert shuffles == (2 if job is I.distinct_authors else 1), plan


@pytest.mark.parametrize("job", SINGLE_SHUFFLE, ids=lambda f: f.__name__)
def test_scan_reads_only_the_value(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "struct<value:binary>" in plan, plan


def test_json_parsed_once(spark, small_dir):
    plan = _plan(RP.activity_by_reposts(spark, small_dir))
    assert plan.count("from_json") == 1, plan
