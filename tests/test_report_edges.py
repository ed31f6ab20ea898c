"""The eleven reports on a small hand-made panel with the awkward cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epipanel.plans import reports
from epipanel.sources.landing import with_day

COLUMNS = (
    "iso_code string, continent string, location string, date string, total_cases double, "
    "new_cases double, total_deaths double, new_deaths double, total_vaccinations double, people_vaccinated double"
)

# Made-up rows for the test.
ROWS = [
    # Two identical rows of one location-day.
    ("QAAD", "North America", "Renkalo Islands", "5/1/2021", 100.0, 5.0, 10.0, 1.0, 50.0, 40.0),
    ("QAAD", "North America", "Renkalo Islands", "5/1/2021", 100.0, 5.0, 10.0, 1.0, 50.0, 40.0),
    # One location-day with two values (a revision).
    ("QAAD", "North America", "Renkalo Islands", "5/2/2021", 110.0, 10.0, 12.0, 2.0, 60.0, 45.0),
    ("QAAD", "North America", "Renkalo Islands", "05/02/2021", 105.0, 10.0, 11.0, 2.0, 60.0, 45.0),
    # A day without cases, and a bad day text.
    ("QAAD", "North America", "Renkalo Islands", "4/30/2021", None, 0.0, None, 0.0, None, None),
    ("QAAD", "North America", "Renkalo Islands", "2/30/2021", 1.0, 1.0, 1.0, 1.0, None, None),
    # A second country in the continent, revised downwards later.
    ("CAN", "North America", "Canada", "5/1/2021", 300.0, 3.0, 30.0, 3.0, 70.0, 60.0),
    ("CAN", "North America", "Canada", "5/2/2021", 250.0, -50.0, 25.0, 0.0, 75.0, 61.0),
    # Negative and zero cumulative cases.
    ("NEG", "Oceania", "Negland", "5/2/2021", -5.0, 0.0, None, None, None, None),
    ("ZER", "Oceania", "Zeroland", "5/2/2021", 0.0, 0.0, None, None, None, None),
    # A continent whose doses are all NULL.
    ("ANT", "Antarctica", "Iceshelf", "5/2/2021", 2.0, 2.0, 0.0, 0.0, None, None),
    # Aggregates without a continent.
    ("AGG_W", None, "World", "5/2/2021", 5000.0, 100.0, 500.0, 10.0, 9000.0, 8000.0),
    ("AGG_H", None, "High income", "5/2/2021", 4000.0, 80.0, 400.0, 8.0, None, None),
    ("AGG_L", None, "Low income", "5/2/2021", 900.0, 9.0, 90.0, 1.0, None, None),
    # No location; a name with an apostrophe and a comma.
    (None, "Asia", None, "5/2/2021", 7.0, 1.0, None, None, None, None),
    ("CIV", "Africa", "Côte d'Ivoire, Republic", "5/2/2021", 3.0, 1.0, None, None, None, None),
]

MAY1, MAY2, APR30 = dt.date(2021, 5, 1), dt.date(2021, 5, 2), dt.date(2021, 4, 30)


@pytest.fixture(scope="module")
def landed(spark):
    return with_day(spark.createDataFrame(ROWS, COLUMNS))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_deaths_keeps_copies(landed):
    got = rows(reports.location_top_deaths(landed))
    assert got == [
        ("Renkalo Islands", MAY2, 12.0),
        ("Renkalo Islands", MAY2, 11.0),
        ("Renkalo Islands", MAY1, 10.0),
        ("Renkalo Islands", MAY1, 10.0),
        ("Renkalo Islands", None, 1.0),
        ("Renkalo Islands", APR30, None),
    ]


def test_top_and_bottom_cases_collapse_days(landed):
    assert rows(reports.location_top_cases(landed)) == [
        ("Renkalo Islands", MAY2, 110.0),
        ("Renkalo Islands", MAY1, 100.0),
        ("Renkalo Islands", None, 1.0),
        ("Renkalo Islands", APR30, None),
    ]
    assert rows(reports.location_bottom_cases(landed)) == [
        ("Renkalo Islands", APR30, None),
        ("Renkalo Islands", None, 1.0),
        ("Renkalo Islands", MAY1, 100.0),
        ("Renkalo Islands", MAY2, 105.0),
    ]


def test_continent_peaks_are_single_values_not_sums(landed):
    assert rows(reports.continent_peak_cases(landed)) == [
        ("North America", 300.0),
        ("Asia", 7.0),
        ("Africa", 3.0),
        ("Antarctica", 2.0),
        ("Oceania", 0.0),
    ]
    vacc = rows(reports.continent_peak_vaccinations(landed))
    assert vacc[-1] == ("Oceania", None) and ("Antarctica", None) in vacc
    assert vacc[0] == ("North America", 75.0)


def test_snapshot_top_excludes_income_groups_keeps_world(landed):
    got = rows(reports.snapshot_top_cases(landed))
    names = [r[0] for r in got]
    assert names[:2] == ["World", "Low income"]
    assert "High income" not in names and None not in names
    assert ("Renkalo Islands", MAY2, 110.0) in got


def test_snapshot_bottom_drops_negative_keeps_zero_and_null_location(landed):
    got = rows(reports.snapshot_bottom_cases(landed))
    assert got[0] == ("Zeroland", MAY2, 0.0)
    assert ("Negland", MAY2, -5.0) not in got
    assert (None, MAY2, 7.0) in got
    assert ("Renkalo Islands", MAY2, 105.0) in got


def test_global_bottom_keeps_both_values_of_a_day(landed):
    got = rows(reports.global_bottom_cases(landed, k=20))
    assert ("Renkalo Islands", MAY2, 105.0) in got and ("Renkalo Islands", MAY2, 110.0) in got
    assert got[0] == ("Zeroland", MAY2, 0.0)
    assert len([r for r in got if r == ("Renkalo Islands", MAY1, 100.0)]) == 1


def test_global_top_takes_the_larger_value(landed):
    got = rows(reports.global_top_cases(landed, k=3))
    assert got == [("World", MAY2, 5000.0), ("High income", MAY2, 4000.0), ("Low income", MAY2, 900.0)]


def test_sampled_trend_repeats_once_and_missing_days_give_nothing(landed):
    got = rows(reports.sampled_trend(landed, dates=["2021-05-01", "2021-05-02", "2021-05-03"]))
    assert got == [("QAAD", MAY1, 5.0, 40.0, 1.0), ("QAAD", MAY2, 10.0, 45.0, 2.0)]


def test_reports_do_not_depend_on_partitioning(landed):
    for n in (1, 3, 7):
        shuffled = landed.repartition(n, F.rand(seed=n))
        for _, (name, fn) in reports.REPORTS.items():
            assert rows(fn(shuffled)) == rows(fn(landed)), name


def test_top_k_is_a_prefix_of_top_k_plus_one(landed):
    for name in ("global_top_cases", "global_bottom_cases", "continent_peak_cases", "location_top_deaths"):
        fn = getattr(reports, name)
        for k in range(1, 6):
            assert rows(fn(landed, k=k)) == rows(fn(landed, k=k + 1))[:k], (name, k)


def test_empty_panel_gives_empty_reports_with_their_columns(spark):
    empty = with_day(spark.createDataFrame([], COLUMNS))
    for _, (name, fn) in reports.REPORTS.items():
        df = fn(empty)
        assert df.count() == 0 and len(df.columns) >= 2, name
