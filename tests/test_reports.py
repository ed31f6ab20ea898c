import pytest

from epipanel import queries
from epipanel.plans import reports
from tests.oracle import assert_matches

CASES = [
    ("location_top_deaths", reports.LOCATION_TOP_DEATHS_SQL),
    ("location_top_cases", reports.LOCATION_TOP_CASES_SQL),
    ("location_bottom_cases", reports.LOCATION_BOTTOM_CASES_SQL),
    ("continent_peak_deaths", reports.CONTINENT_PEAK_DEATHS_SQL),
    ("continent_peak_cases", reports.CONTINENT_PEAK_CASES_SQL),
    ("continent_peak_vaccinations", reports.CONTINENT_PEAK_VACCINATIONS_SQL),
    ("snapshot_top_cases", reports.SNAPSHOT_TOP_CASES_SQL),
    ("snapshot_bottom_cases", reports.SNAPSHOT_BOTTOM_CASES_SQL),
    ("global_bottom_cases", reports.GLOBAL_BOTTOM_CASES_SQL),
    ("global_top_cases", reports.GLOBAL_TOP_CASES_SQL),
    ("sampled_trend", reports.SAMPLED_TREND_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_duckdb_sql(spark, sf001, name, sql):
    df = getattr(queries, name)(spark, sf001)
    assert_matches(df, sf001, sql, ordered=True)


def _location_with_most_rows(tables):
    from tests.oracle import duck

    _, rows = duck(tables, "SELECT location FROM daily_reports WHERE continent IS NOT NULL "
                           "GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1")
    return rows[0][0]


@pytest.mark.parametrize("name,sql", CASES[:3])
def test_location_reports_on_a_real_location(spark, sf001, name, sql):
    loc = _location_with_most_rows(sf001)
    df = getattr(queries, name)(spark, sf001, location=loc)
    assert df.count() == 10
    assert_matches(df, sf001, sql.replace("'Renkalo Islands'", "'" + loc.replace("'", "''") + "'"), ordered=True)


def test_sampled_trend_on_world_code(spark, sf001):
    df = queries.sampled_trend(spark, sf001, iso_code="AGG_WLD")
    assert df.count() > 0
    assert_matches(df, sf001, reports.SAMPLED_TREND_SQL.replace("'QAAD'", "'AGG_WLD'"), ordered=True)


def _landed_rows(spark, rows):
    from epipanel.sources.landing import with_day

    return with_day(spark.createDataFrame(rows, "location string, date string, total_cases double"))


@pytest.mark.parametrize("name", ["global_top_cases", "global_bottom_cases"])
def test_bounded_global_rankings_equal_full_aggregation(spark, name, data_root):
    from epipanel.sources.landing import landed_reports

    for scale in ("sf0.01", "odd"):
        landed = landed_reports(spark, str(data_root / scale))
        fn = getattr(reports, name)
        assert fn(landed, bounded=True).collect() == fn(landed, bounded=False).collect()


@pytest.mark.parametrize("name", ["global_top_cases", "global_bottom_cases"])
def test_bounded_rankings_fall_back_when_copies_fill_the_probe(spark, name):
    # Made-up rows: copies of three location-days outnumber the probe.
    rows = [("Hot", "5/1/2021", 9000.0)] * 300 + [("Hot", "5/2/2021", 9.0)] * 300 + [("Warm", "5/1/2021", 1.0)] * 300
    rows += [(f"L{i}", "5/3/2021", float(100 + i)) for i in range(15)] + [(None, "5/3/2021", 50.0), ("Nul", None, 0.0)]
    landed = _landed_rows(spark, rows)
    fn = getattr(reports, name)
    got = fn(landed, k=10).collect()
    assert got == fn(landed, k=10, bounded=False).collect()
    assert len(got) == 10


def test_bounded_rankings_with_ties_at_the_bound(spark):
    # Made-up rows: more tied location-days than k at the boundary value.
    rows = [(f"T{i:02d}", "5/1/2021", 500.0) for i in range(30)] + [(f"U{i}", "5/2/2021", 900.0 + i) for i in range(5)]
    landed = _landed_rows(spark, rows)
    for name in ("global_top_cases", "global_bottom_cases"):
        fn = getattr(reports, name)
        assert fn(landed, k=10).collect() == fn(landed, k=10, bounded=False).collect()
