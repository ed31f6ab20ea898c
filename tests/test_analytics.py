import pytest

from epipanel import queries
from epipanel.plans import audit, charts, rankings, series, snapshots
from epipanel.sources.landing import with_day
from tests.oracle import assert_matches

UNORDERED = [
    ("chart_cases_by_continent", charts.CHART_CASES_BY_CONTINENT_SQL),
    ("monthly_totals", series.MONTHLY_TOTALS_SQL),
    ("yearly_totals", series.YEARLY_TOTALS_SQL),
    ("seven_day_average", series.SEVEN_DAY_AVERAGE_SQL),
    ("weekly_growth_ratio", series.WEEKLY_GROWTH_RATIO_SQL),
    ("test_positivity_weekly", series.TEST_POSITIVITY_WEEKLY_SQL),
    ("cumulative_breaks", series.CUMULATIVE_BREAKS_SQL),
    ("missing_days", series.MISSING_DAYS_SQL),
    ("per_location_peak_day", series.PER_LOCATION_PEAK_DAY_SQL),
    ("continent_daily_totals", series.CONTINENT_DAILY_TOTALS_SQL),
    ("world_vs_countries", series.WORLD_VS_COUNTRIES_SQL),
    ("doubling_days", series.DOUBLING_DAYS_SQL),
    ("weekly_deaths_per_million", series.WEEKLY_DEATHS_PER_MILLION_SQL),
    ("continent_share_of_world", series.CONTINENT_SHARE_OF_WORLD_SQL),
    ("vaccination_pace", series.VACCINATION_PACE_SQL),
    ("tests_per_thousand_weekly", series.TESTS_PER_THOUSAND_WEEKLY_SQL),
    ("wave_periods", series.WAVE_PERIODS_SQL),
    ("growth_streak_alerts", series.GROWTH_STREAK_ALERTS_SQL),
    ("as_of_snapshot", snapshots.AS_OF_SNAPSHOT_SQL),
    ("vaccination_coverage_latest", snapshots.VACCINATION_COVERAGE_LATEST_SQL),
    ("case_fatality_latest", snapshots.CASE_FATALITY_LATEST_SQL),
    ("continent_peaks_all_measures", snapshots.CONTINENT_PEAKS_ALL_MEASURES_SQL),
    ("top_deaths_every_location", rankings.TOP_DEATHS_EVERY_LOCATION_SQL),
    ("daily_top_locations", rankings.DAILY_TOP_LOCATIONS_SQL),
    ("daily_bottom_locations", rankings.DAILY_BOTTOM_LOCATIONS_SQL),
    ("revision_audit", audit.REVISION_AUDIT_SQL),
    ("location_profile", audit.LOCATION_PROFILE_SQL),
    ("arrival_lag_distribution", audit.ARRIVAL_LAG_DISTRIBUTION_SQL),
    ("late_revision_impact", audit.LATE_REVISION_IMPACT_SQL),
]

ORDERED = [
    ("chart_deaths_by_continent", charts.CHART_DEATHS_BY_CONTINENT_SQL),
    ("chart_vaccinations_by_continent", charts.CHART_VACCINATIONS_BY_CONTINENT_SQL),
    ("chart_monthly_deaths", charts.CHART_MONTHLY_DEATHS_SQL),
    ("cases_per_million_snapshot", snapshots.CASES_PER_MILLION_SNAPSHOT_SQL),
    ("sampled_trend_all_codes", rankings.SAMPLED_TREND_ALL_CODES_SQL),
    ("approx_top_locations_by_rows", audit.APPROX_TOP_LOCATIONS_BY_ROWS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("name,sql", UNORDERED)
def test_matches_duckdb_sql(spark, tables, name, sql):
    assert_matches(getattr(queries, name)(spark, tables), tables, sql, ordered=False)


@pytest.mark.parametrize("name,sql", ORDERED)
def test_matches_duckdb_sql_in_order(spark, tables, name, sql):
    assert_matches(getattr(queries, name)(spark, tables), tables, sql, ordered=True)


def test_vaccination_pace_counts_the_days_of_a_gap(spark):
    # Made-up rows: 100 people in the 28 days between the two reports, 800 left.
    rows = [("A", "5/3/2021", None, 100.0, 1000.0), ("A", "5/31/2021", None, 200.0, 1000.0)]
    columns = "location string, date string, total_vaccinations double, people_fully_vaccinated double, population double"
    found = series.vaccination_pace(with_day(spark.createDataFrame(rows, columns))).orderBy("week_start").collect()
    assert [r["days_to_full_coverage"] for r in found] == [None, pytest.approx(800 / (100 / 28))]
