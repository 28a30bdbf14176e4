"""Plan shape: pruning and pushdown reach the scans, top-k is a bounded
sort, and no batch job evaluates Python per row."""

from __future__ import annotations

import pytest

from takedown_lens.operators import breakdowns, kpis, rankings, scorecards, trends, urls
from takedown_lens.operators.filters import FindingsFilter


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source(data_root):
    return str(data_root / "sf0.001")


def test_scans_read_only_needed_columns(spark, source):
    plan = plan_text(kpis.summary_kpis_job(spark, source))
    assert "remarks" not in plan and "channelsubscribers" not in plan
    assert "BroadcastHashJoin" in plan


def test_sheet_filter_is_pushed_into_every_scan(spark, source):
    df = kpis.telegram_kpis_job(spark, source)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("EqualTo(tab_pos,2)") >= 5


def test_top_k_is_a_bounded_sort(spark, source):
    df = rankings.top_fixtures_job(spark, source)
    df.collect()
    plan = plan_text(df)
    assert "TakeOrderedAndProject(limit=5" in plan
    # Partial aggregation runs before each shuffle.
    assert plan.count("partial_") >= 2


@pytest.mark.parametrize(
    "job",
    [kpis.summary_kpis_job, kpis.telegram_kpis_job, breakdowns.sheet_totals_job, rankings.top_domains_job,
     trends.monthly_trend_job, scorecards.property_scorecard_job, urls.repeat_infringers_job,
     urls.open_takedowns_job, trends.matchday_totals_job],
)
def test_no_python_evaluation(spark, source, job):
    plan = plan_text(job(spark, source))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_combine_into_one_predicate(spark, source):
    flt = FindingsFilter(property="Unknown", fixtures=("a", "b"), start="2024-01-01", end="2024-12-31")
    plan = kpis.summary_kpis_job(spark, source, flt)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Filter") <= 6


def test_property_filter_reaches_the_scans(spark, source):
    df = kpis.summary_kpis_job(spark, source, FindingsFilter(property="Meridian Cup"))
    assert plan_text(df).count("EqualTo(propertyname,Meridian Cup)") >= 5
