"""Physical plans: pushdown, pruning, top-k, partial limits, hash aggregation."""

import contextlib
import io

import pytest

from epipanel import queries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


REPORTS = [
    "location_top_deaths",
    "location_top_cases",
    "location_bottom_cases",
    "continent_peak_deaths",
    "continent_peak_cases",
    "continent_peak_vaccinations",
    "snapshot_top_cases",
    "snapshot_bottom_cases",
    "global_bottom_cases",
    "global_top_cases",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_rank_without_a_full_sort_or_python(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_reaches_the_scan_as_text(spark, sf001):
    plan = _plan(queries.snapshot_top_cases(spark, sf001))
    assert "PushedFilters: [In(date, [05/02/2021,05/2/2021,5/02/2021,5/2/2021]" in plan
    assert "ReadSchema: struct<location:string,date:string,total_cases:double>" in plan


def test_location_filter_and_pruning(spark, sf001):
    plan = _plan(queries.location_top_deaths(spark, sf001))
    assert "EqualTo(location,Renkalo Islands)" in plan
    assert "ReadSchema: struct<location:string,date:string,total_deaths:double>" in plan


def test_continent_reports_push_not_null(spark, sf001):
    plan = _plan(queries.continent_peak_vaccinations(spark, sf001))
    assert "IsNotNull(continent)" in plan
    assert "ReadSchema: struct<continent:string,total_vaccinations:double>" in plan


@pytest.mark.parametrize("name", ["top_deaths_every_location", "daily_top_locations", "daily_bottom_locations"])
def test_per_group_top_k_limits_before_the_shuffle(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name", ["as_of_snapshot", "vaccination_coverage_latest", "case_fatality_latest", "monthly_totals"]
)
def test_latest_values_use_hash_aggregation(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_weekly_growth_shuffles_twice(spark, sf001):
    plan = _plan(queries.weekly_growth_ratio(spark, sf001))
    assert plan.split("\n\n")[0].count("Exchange") == 2
