"""Hospital pressure, consistent counts, the history of versions and the daily briefing."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from epipanel import queries
from epipanel.plans import history, hospitals, ingest, places
from epipanel.sources.landing import landed_reports, read_table
from tests.oracle import assert_matches, rows_of

SQL = {
    "consistent_daily_counts": places.CONSISTENT_DAILY_COUNTS_SQL,
    "hospital_capacity_pressure": hospitals.HOSPITAL_CAPACITY_PRESSURE_SQL,
    "panel_history": history.PANEL_HISTORY_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_whole_tables_match_sql(spark, data_root, name, tables):
    folder = str(data_root / tables)
    assert_matches(getattr(queries, name)(spark, folder), folder, SQL[name])


def test_history_does_not_depend_on_the_order_of_runs(spark, data_root, scratch):
    landed = landed_reports(spark, str(data_root / "odd")).withColumn("_part", F.pmod(F.xxhash64("received_at"), F.lit(3)))
    want = sorted(map(str, queries.panel_history(spark, str(data_root / "odd")).collect()))
    for order in ([2, 0, 1], [1, 1, 2, 0]):
        root = str(scratch / f"history-{len(order)}")
        added = [history.record_arrivals(landed.where(F.col("_part") == part).drop("_part"), root) for part in order]
        assert added.count(True) == 3
        assert sorted(map(str, history.panel_history(spark, root).collect())) == want


def test_a_past_panel_is_what_had_arrived_by_then(spark, data_root):
    folder = str(data_root / "odd")
    landed = landed_reports(spark, folder)
    (moments,) = landed.selectExpr("percentile_approx(received_at, array(0.2, 0.6, 1.0)) AS at").first()
    versions = queries.panel_history(spark, folder).persist()
    for moment in moments:
        then = history.panel_as_of(versions, moment).drop("date").withColumnRenamed("day", "date")
        want = ingest.curate_panel(landed.where(F.col("received_at") <= F.lit(moment))).drop("received_at")
        assert want.count() == then.count() > 0
        assert then.select(want.columns).exceptAll(want).isEmpty()
    versions.unpersist()


def test_pressure_runs_end_with_a_calm_or_missing_day(spark):
    day = lambda i: dt.date(2021, 3, 1) + dt.timedelta(i)
    # Made-up reports: a critical week, a calm day after a correction, a gap, a hospital without intensive care.
    rows = [(1, 1, "A", day(0), 10, 5, 10, 9), (2, 1, "A", day(8), 10, 8, 10, 9), (3, 1, "A", day(8), 10, 8, 10, 2), (4, 1, "A", day(9), 10, 8, 10, 10)]
    rows += [(5, 2, "A", day(2), 30, 35, None, 4), (6, 3, "B", day(0), 0, 0, 0, 0), (7, 3, None, day(0), 1, 1, 1, 1), (8, 3, "B", None, 1, 1, 1, 1)]
    schema = "report_id long, hospital_id long, location string, report_day date, beds long, patients long, icu_beds long, icu_patients long, received_at timestamp"
    reports = spark.createDataFrame([(*row, dt.datetime(2021, 4, 1)) for row in rows], schema)
    found = {(r.location, (r.date - day(0)).days): r for r in hospitals.hospital_capacity_pressure(reports).collect()}
    assert sorted(i for name, i in found if name == "A") == list(range(16))
    assert [found["A", i].pressure_days for i in range(16)] == [1, 2, 3, 4, 5, 6, 7, 0, 0, 1, 2, 3, 4, 5, 6, 7]
    assert (found["A", 2].hospitals, found["A", 2].occupancy, found["A", 2].icu_occupancy) == (2, 1.0, 0.9)
    assert (found["A", 7].hospitals, found["A", 7].icu_occupancy) == (1, None)
    assert (found["B", 0].occupancy, found["B", 0].icu_occupancy, found["B", 0].pressure_days) == (None, None, 0)


def test_counts_without_gaps_or_falls_stay(spark):
    draw = random.Random(1)
    totals, total = [], 0.0
    for _ in range(40):
        total += draw.randint(0, 9)
        totals.append(total)
    rows = [("A", f"1/{i + 1}/2021" if i < 31 else f"2/{i - 30}/2021", n, None, None, None) for i, n in enumerate(totals)]
    # Made-up gap and fall: 10, nothing for two days, 40, then corrected to 25.
    rows += [("B", "1/1/2021", 10.0, None, None, None), ("B", "1/4/2021", 40.0, None, None, None), ("B", "1/5/2021", 25.0, None, None, None)]
    landed = spark.createDataFrame(rows, "location string, date string, total_cases double, total_deaths double, total_vaccinations double, iso_code string")
    found = places.consistent_daily_counts(landed).orderBy("location", "date").collect()
    assert [r.cumulative for r in found if r.location == "A"] == totals
    assert [(r.cumulative, r.daily) for r in found if r.location == "B"] == [(10, 10), (15, 5), (20, 5), (25, 5), (25, 0)]


def test_briefing_matches_its_parts(spark, sf001, scratch):
    day = dt.date(2021, 5, 2)
    found = {r.location: r for r in queries.situation_report(spark, sf001, str(scratch / "briefing"), day=day).collect()}
    assert len({name.strip().lower() for name in found}) == len(found) > 10
    series, seen = {}, places.complete_daily_series(read_table(spark, sf001, "daily_reports").where("true"))
    for r in seen.where(F.col("date").between(day - dt.timedelta(13), day) & F.col("reported")).collect():
        series.setdefault(r.location, {})[(day - r.date).days] = r
    mean = lambda values: None if not (known := [v for v in values if v is not None]) else pytest.approx(sum(known) / len(known))
    recent = {name: days for name, days in series.items() if min(days) < 7}
    assert set(recent) == set(found)
    for name, days in recent.items():
        assert found[name].new_cases_7d == mean([r.new_cases for ago, r in days.items() if ago < 7])
        assert found[name].previous_cases_7d == mean([r.new_cases for ago, r in days.items() if ago >= 7])
        assert found[name].new_deaths_7d == mean([r.new_deaths for ago, r in days.items() if ago < 7])
    pressure = queries.hospital_capacity_pressure(spark, sf001).where(F.col("date") == F.lit(day)).collect()
    placed = {r.location: (r.icu_occupancy, r.pressure_days) for r in pressure if r.location in found}
    assert {name: (r.icu_occupancy, r.pressure_days) for name, r in found.items() if name in placed} == placed != {}
    past = read_table(spark, sf001, "daily_reports").where("try_to_date(date, 'M/d/yyyy') <= DATE '2021-05-02'")
    assert rows_of(queries.briefing.situation_report(past, read_table(spark, sf001, "hospital_reports"), day).orderBy("location")) == rows_of(
        queries.situation_report(spark, sf001).orderBy("location")
    )
