import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epipanel import queries
from epipanel.operators.collapse import collapse_days
from epipanel.sources.landing import landed_reports
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_distinct_locations_per_day_within_bounds(spark, tables):
    got = {r["date"]: r["locations_estimate"] for r in queries.approx_distinct_locations_per_day(spark, tables).collect()}
    landed = landed_reports(spark, tables).where(F.col("day").isNotNull() & F.col("location").isNotNull())
    exact = {r["day"]: r["n"] for r in landed.groupBy("day").agg(F.count_distinct("location").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_distinct_estimate_exact_for_small_counts(spark):
    # Made-up location names: 1 to 100 distinct per day, with repeats.
    rows = [(f"loc-{i % n}", f"1/{n % 28 + 1}/2021") for n in range(1, 101) for i in range(2 * n)]
    df = spark.createDataFrame(rows, "location string, date string").withColumn(
        "day", F.try_to_date("date", "M/d/yyyy")
    )
    from epipanel.plans import audit

    got = audit.approx_distinct_locations_per_day(df).collect()
    per_day = {}
    for loc, date in rows:
        per_day.setdefault(date, set()).add(loc)
    assert {r["date"].day: r["locations_estimate"] for r in got} == {
        int(d.split("/")[1]): len(s) for d, s in per_day.items()
    }


def test_quantiles_within_rank_error(spark, tables):
    got = {r["continent"]: r for r in queries.approx_median_new_cases_by_continent(spark, tables).collect()}
    days = collapse_days(landed_reports(spark, tables), ["new_cases"], keys=("continent", "location", "day"))
    values = {}
    for r in days.where(F.col("new_cases").isNotNull()).collect():
        values.setdefault(r["continent"], []).append(r["new_cases"])
    assert set(got) == set(values)
    for cont, v in values.items():
        v.sort()
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got[cont][col]]
            assert ranks, (cont, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_top_locations_by_rows(spark, tables):
    got = queries.approx_top_locations_by_rows(spark, tables).collect()
    _, exact = duck(tables, "SELECT location, count(*) FROM daily_reports WHERE location IS NOT NULL GROUP BY 1")
    counts = dict(exact)
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    names = {r["location"] for r in got}
    assert len(got) == min(10, len(counts))
    for r in got:
        assert abs(r["rows_estimate"] - counts[r["location"]]) <= 0.001 * n
    for loc, c in counts.items():
        if c > kth + 0.002 * n:
            assert loc in names


def test_preview_is_contained_in_the_table(spark, tables):
    got = queries.preview_panel(spark, tables, n=25).collect()
    _, rows = duck(tables, "SELECT continent, location, total_cases FROM daily_reports")
    assert len(got) == min(25, len(rows))
    have = Counter(tuple(r) for r in rows)
    for row, c in Counter(tuple(r) for r in got).items():
        assert have[row] >= c
