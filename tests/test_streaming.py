import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epipanel import queries
from epipanel.plans import batch, ingest
from epipanel.sources.landing import landed_reports, read_table, with_day
from epipanel.streaming import jobs
from epipanel.streaming.common import stream_table
from tests.oracle import assert_matches


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_stream_continent_peaks_matches_sql(spark, odd, scratch):
    df = queries.stream_continent_peaks(spark, odd, root=str(scratch / "s-peaks"))
    assert_matches(df, odd, jobs.CONTINENT_PEAKS_SQL)


def test_stream_hourly_arrivals_matches_sql(spark, odd, scratch):
    df = queries.stream_hourly_arrivals(spark, odd, root=str(scratch / "s-hourly"))
    assert_matches(df, odd, jobs.HOURLY_ARRIVALS_SQL)


def test_hourly_arrivals_count_rows_found_after_a_restart(spark, odd, scratch):
    schema = pq.read_schema(f"{odd}/daily_reports.parquet")
    landing = scratch / "landing-hourly"
    landing.mkdir()
    # Made-up rows: the second file holds rows of days long before the first one's.
    _write(landing, "part-0.parquet", [("A", "5/9/2021", 1.0, _ts(9, 12)), ("B", "5/9/2021", 1.0, _ts(9, 12))], schema)
    root = str(scratch / "s-hourly-resume")
    jobs.hourly_arrivals(stream_table(spark, str(landing)), root)
    _write(landing, "part-1.parquet", [("A", "5/1/2021", 1.0, _ts(1, 12)), ("A", "5/9/2021", 2.0, _ts(9, 12))], schema)
    got = jobs.hourly_arrivals(stream_table(spark, str(landing)), root)
    assert sorted((r["rows"], r["locations"]) for r in got.collect()) == [(1, 1), (3, 2)]


def test_stream_panel_upsert_matches_batch_and_sql(spark, odd, scratch):
    df = queries.stream_panel_upsert(spark, odd, root=str(scratch / "s-upsert"))
    _same(df, ingest.curate_panel(landed_reports(spark, odd)))
    assert_matches(df, odd, ingest.CURATE_PANEL_SQL)


def test_stream_feed_ingest_matches_incremental_load(spark, data_root, scratch):
    tables = str(data_root / "sf0.01")
    streamed = queries.stream_feed_ingest(spark, tables, root=str(scratch / "s-feed"))
    loaded = queries.append_new_files(spark, tables, root=str(scratch / "s-feed-batch"))
    _same(streamed, loaded)


def test_stream_daily_top_cases_matches_sql(spark, odd, scratch):
    df = queries.stream_daily_top_cases(spark, odd, lateness_days=7, root=str(scratch / "s-top"))
    assert_matches(df, odd, jobs.DAILY_TOP_CASES_7_DAYS_LATE_SQL)


def test_stream_report_requests_matches_batch_dispatch(spark, odd, scratch):
    df = queries.stream_report_requests(spark, odd, root=str(scratch / "s-req"))
    want = batch.request_status(read_table(spark, odd, "report_requests"))
    _same(df, want)


# Rows made up for the test: one location's revisions landing over three deliveries.
COLUMNS = ["location", "date", "total_cases", "received_at"]


def _write(folder, name, rows, schema):
    given = {c: [r[i] for r in rows] for i, c in enumerate(COLUMNS)}
    arrays = [pa.array(given.get(f.name, [None] * len(rows)), f.type) for f in schema]
    pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{folder}/{name}")


def _ts(day, hour=0):
    return dt.datetime(2021, 5, day, hour, tzinfo=dt.timezone.utc)


DELIVERIES = [
    [("Aland", "5/1/2021", 10.0, _ts(2)), ("Bland", "5/1/2021", 5.0, _ts(2)), (None, "5/1/2021", 1.0, _ts(2))],
    [("Aland", "5/1/2021", 12.0, _ts(3)), ("Aland", "5/2/2021", 15.0, _ts(3)), ("Bland", "5/40/2021", 9.0, _ts(3))],
    [("Bland", "5/1/2021", 4.0, _ts(4)), ("Bland", "5/1/2021", 4.0, _ts(4)), ("Aland", "5/2/2021", None, _ts(4))],
]


def _curated(df):
    return Counter((r["location"], r["date"], r["total_cases"], r["received_at"]) for r in df.collect())


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_upsert_stream_resumes_and_ignores_batch_cuts(spark, scratch, odd, per_trigger):
    schema = pq.read_schema(f"{odd}/daily_reports.parquet")
    landing = scratch / f"landing-{per_trigger}"
    landing.mkdir()
    root = str(scratch / f"s-resume-{per_trigger}")
    _write(landing, "part-0.parquet", DELIVERIES[0], schema)
    _write(landing, "part-1.parquet", DELIVERIES[1], schema)
    first = jobs.panel_upsert(stream_table(spark, str(landing), max_files_per_trigger=per_trigger), root)
    assert ("Aland", dt.date(2021, 5, 1), 12.0) in {(a, b, c) for a, b, c, _ in _curated(first)}
    # A restart with the same checkpoint picks up only the new delivery.
    _write(landing, "part-2.parquet", DELIVERIES[2], schema)
    final = jobs.panel_upsert(stream_table(spark, str(landing), max_files_per_trigger=per_trigger), root)
    all_rows = spark.read.parquet(str(landing))
    assert _curated(final) == _curated(ingest.curate_panel(with_day(all_rows)))
    got = {(a, b): (c, d) for a, b, c, d in _curated(final)}
    assert got[("Bland", dt.date(2021, 5, 1))][0] == 4.0
    assert got[("Aland", dt.date(2021, 5, 2))][0] is None
    assert len(got) == 3


def test_daily_top_stream_emits_closed_days_across_batches(spark, scratch, odd):
    from pyspark.sql import functions as F

    from epipanel.plans import rankings

    schema = pq.read_schema(f"{odd}/daily_reports.parquet")
    landing = scratch / "landing-top"
    landing.mkdir()
    # Made-up deliveries: each day's rows land that day or later; some too late for a 1-day window.
    deliveries = []
    for n in range(6):
        day = dt.date(2021, 5, 1 + n)
        rows = [(f"P{i}", f"{day.month}/{day.day}/{day.year}", float(100 * i + n), _ts(1 + n, 12)) for i in range(12)]
        if n >= 2:
            # One row for the day before (inside a 1-day window) and one for two days before (too late).
            for back, name in ((1, "P98"), (2, "P99")):
                late_day = day - dt.timedelta(days=back)
                rows.append((name, f"{late_day.month}/{late_day.day}/{late_day.year}", 1e6, _ts(1 + n, 13)))
        deliveries.append(rows)
    for n, rows in enumerate(deliveries):
        _write(landing, f"part-{n}.parquet", rows, schema)
    root = str(scratch / "s-top-batches")
    got = jobs.daily_top_cases(stream_table(spark, str(landing), max_files_per_trigger=1), root, lateness_days=1, k=5)
    landed = with_day(spark.read.parquet(str(landing)))
    counted = landed.where(F.col("received_at") < jobs.window_end(F.col("day"), 1))
    want = rankings.daily_top_locations(counted, k=5)
    _same(got, want)
    assert got.where(F.col("location") == "P98").count() == 4
    assert got.where(F.col("location") == "P99").count() == 0


def test_feed_ingest_stream_resumes_without_loss_or_duplicates(spark, data_root, scratch):
    tables = str(data_root / "sf0.01")
    manifest = pq.read_table(f"{tables}/feed_files.parquet").sort_by([("delivered_at", "ascending"), ("file_id", "ascending")])
    landing = scratch / "landing-manifest"
    landing.mkdir()
    half = manifest.num_rows // 2
    pq.write_table(manifest.slice(0, half), f"{landing}/part-0.parquet")
    root = str(scratch / "s-feed-resume")
    lines = read_table(spark, tables, "feed_lines")
    jobs.feed_ingest(stream_table(spark, str(landing), max_files_per_trigger=1), lines, root)
    pq.write_table(manifest.slice(half), f"{landing}/part-1.parquet")
    resumed = jobs.feed_ingest(stream_table(spark, str(landing), max_files_per_trigger=1), lines, root)
    loaded = queries.append_new_files(spark, tables, root=str(scratch / "s-feed-resume-batch"))
    _same(resumed, loaded)


def test_request_stream_rerun_changes_nothing(spark, odd, scratch):
    root = str(scratch / "s-req-rerun")
    first = queries.stream_report_requests(spark, odd, root=root)
    again = queries.stream_report_requests(spark, odd, root=root)
    _same(first, again)
    _same(again, batch.request_status(read_table(spark, odd, "report_requests")))


def test_daily_top_stream_counts_rows_that_a_later_run_finds(spark, scratch, odd):
    from pyspark.sql import functions as F

    from epipanel.plans import rankings

    schema = pq.read_schema(f"{odd}/daily_reports.parquet")
    landing, root = scratch / "landing-top-resumed", str(scratch / "s-top-resumed")
    landing.mkdir()
    # Made-up deliveries: the leader of 1 May lands two days later, within the window of three days.
    runs = [[("A", "5/1/2021", 10.0, _ts(1, 9)), ("B", "5/1/2021", 5.0, _ts(1, 9))], [("C", "5/1/2021", 90.0, _ts(3)), ("A", "5/3/2021", 12.0, _ts(3))]]
    runs.append([("A", "5/9/2021", 15.0, _ts(9)), ("D", "5/1/2021", 999.0, _ts(9))])
    for n, rows in enumerate(runs):
        _write(landing, f"part-{n}.parquet", rows, schema)
        got = jobs.daily_top_cases(stream_table(spark, str(landing)), root, lateness_days=3, k=2)
        landed = with_day(spark.read.parquet(str(landing)))
        _same(got, rankings.daily_top_locations(landed.where(F.col("received_at") < jobs.window_end(F.col("day"), 3)), k=2))
    assert got.where("rank = 1 AND date = '2021-05-01'").first().location == "C"


def test_curating_the_same_rows_again_changes_nothing(spark, odd, scratch):
    from epipanel.sources import store

    root = str(scratch / "curated-again")
    first = sorted(map(str, queries.curate_panel_upsert(spark, odd, root).collect()))
    rejected = store.read_appended(spark, f"{root}/quarantine", read_table(spark, odd, "daily_reports").schema).count()
    assert rejected == with_day(read_table(spark, odd, "daily_reports")).where("location IS NULL OR day IS NULL").count() > 0
    assert sorted(map(str, queries.curate_panel_upsert(spark, odd, root).collect())) == first
    assert store.read_appended(spark, f"{root}/quarantine", read_table(spark, odd, "daily_reports").schema).count() == rejected


def test_request_stream_exports_a_report_for_many_folders_once(spark, sf001, scratch, monkeypatch):
    from epipanel.plans import batch as plans
    from epipanel.sources.extracts import export_csv
    from epipanel.sources.landing import landed_reports

    # Made-up requests: 30 folders ask for one report; the first has an export of an earlier attempt.
    landing, out_root = scratch / "landing-many", scratch / "s-many-exports"
    schema = read_table(spark, sf001, "report_requests").schema
    spark.createDataFrame([(n, n, _ts(1), "4", f"out/{n}") for n in range(30)], schema).write.parquet(str(landing))
    kept = out_root / "out" / "0" / "continent_peak_deaths"
    kept.mkdir(parents=True)
    (kept / "part-0.csv").write_text("earlier", encoding="utf-8")
    exported = []
    monkeypatch.setattr(plans, "export_csv", lambda df, folder: (exported.append(folder), export_csv(df, folder)))
    jobs.report_requests(
        stream_table(spark, str(landing)), landed_reports(spark, sf001), str(scratch / "s-many"), str(out_root)
    )
    assert len(exported) == 1
    assert [f.name for f in kept.iterdir()] == ["part-0.csv"]
    texts = {next((out_root / f"out/{n}/continent_peak_deaths").glob("*.csv")).read_text("utf-8") for n in range(1, 30)}
    assert len(texts) == 1 and texts.pop().startswith("continent,Total_Deaths\n")
