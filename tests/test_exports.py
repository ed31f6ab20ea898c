import datetime as dt
import os

import pytest

from epipanel import queries
from epipanel.plans import batch, ingest
from epipanel.plans.reports import REPORTS
from epipanel.sources import extracts
from epipanel.sources.extracts import (
    export_csv,
    export_headerless,
    headerless_schema,
    read_export_lines,
    read_extract,
)
from epipanel.sources.landing import landed_reports
from tests.oracle import duck

SCHEMA = "location string, date date, Deaths double"
# Invented names that need quoting or escaping in CSV.
ROWS = [
    ("Côte d'Ivoire", dt.date(2021, 5, 2), 10.0),
    ("Bonaire, Sint Eustatius and Saba", dt.date(2020, 12, 14), 1.5e7),
    ('The "Quoted" Isles', None, None),
    (None, dt.date(2021, 10, 15), 0.0),
    ("Saint Kitts (and Nevis)", dt.date(2021, 1, 5), -3.0),
]


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_export_csv_round_trip_in_order(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = str(scratch / "export-order")
    export_csv(df, out)
    assert len(_data_files(out)) == 1
    with open(os.path.join(out, _data_files(out)[0]), encoding="utf-8") as fh:
        text = fh.read().splitlines()
    assert text[0] == "location,date,Deaths"
    assert text[1] == "Côte d'Ivoire,5/2/2021,10.0"
    back = read_export_lines(spark, out, SCHEMA, header=True).orderBy("line_no").collect()
    assert [r["line_no"] for r in back] == [2, 3, 4, 5, 6]
    assert [tuple(r)[1:] for r in back] == ROWS
    export_csv(df, out)
    with open(os.path.join(out, _data_files(out)[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == text


def test_export_refuses_a_folder_written_elsewhere(spark, scratch):
    folder = scratch / "not-ours"
    folder.mkdir()
    (folder / "keep.txt").write_text("made by someone else", encoding="utf-8")
    with pytest.raises(Exception):
        export_csv(spark.createDataFrame(ROWS, SCHEMA), str(folder))
    assert (folder / "keep.txt").read_text(encoding="utf-8") == "made by someone else"


def test_export_empty_report_writes_header_only(spark, scratch):
    out = str(scratch / "export-empty")
    export_csv(spark.createDataFrame([], SCHEMA), out)
    files = _data_files(out)
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["location,date,Deaths"]


def test_headerless_round_trip_as_multiset(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    out = str(scratch / "export-headerless")
    export_headerless(df, out)
    from pyspark.sql import types as T

    back = read_extract(spark, out, headerless_schema([T.StringType(), T.DateType(), T.DoubleType()]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_read_extract_turns_non_numbers_into_null(spark, scratch):
    out = scratch / "extract-text"
    out.mkdir()
    (out / "part-0.csv").write_text("Asia,12.5\nEurope,n/a\n\nAfrica,\n", encoding="utf-8")
    from pyspark.sql import types as T

    back = read_extract(spark, str(out), headerless_schema([T.StringType(), T.DoubleType()]))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("Asia", 12.5), ("Europe", None), ("Africa", None)], key=str
    )


def test_registered_export_queries(spark, sf001, scratch):
    loc_rows = queries.export_report_csv(spark, sf001, out_dir=str(scratch / "q-export"))
    assert loc_rows.columns == ["line_no", "location", "date", "Deaths"]
    hl = queries.export_report_headerless(spark, sf001, out_dir=str(scratch / "q-headerless"))
    assert hl.columns == ["F1", "F2", "F3"]
    ex = queries.read_report_extract(spark, sf001, out_dir=str(scratch / "q-extract"))
    want = queries.continent_peak_vaccinations(spark, sf001)
    assert sorted(map(tuple, ex.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _expected_status(rows):
    names = {str(n): name for n, (name, _) in REPORTS.items()}
    out = {}
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r[1], []).append(r)
    for b, reqs in by_batch.items():
        stopped = False
        for rid, _, choice in sorted(reqs):
            c = None if choice is None else choice.strip()
            if stopped:
                out[rid] = (None, "skipped")
            elif c == "0":
                out[rid] = (None, "exit")
                stopped = True
            elif c in names:
                out[rid] = (names[c], "run")
            else:
                out[rid] = (None, "invalid")
    return out


def test_run_reports_dispatch_and_exports(spark, data_root, scratch):
    tables = str(data_root / "odd")
    _, req = duck(tables, "SELECT request_id, batch_id, choice FROM report_requests")
    _, dirs = duck(tables, "SELECT request_id, out_dir FROM report_requests")
    out_dirs = dict(dirs)
    computed = []
    out_root = str(scratch / "runs")
    statuses = batch.run_reports(
        spark.read.parquet(f"{tables}/report_requests.parquet"),
        landed_reports(spark, tables),
        out_root,
        show=False,
        on_result=lambda name, df: computed.append(name),
    )
    got = {r["request_id"]: (r["report"], r["status"]) for r in statuses.collect()}
    assert got == _expected_status(req)
    ran = {name for name, status in got.values() if status == "run"}
    assert sorted(computed) == sorted(ran)
    wanted = {(report, out_dirs[rid]) for rid, (report, status) in got.items() if status == "run" and out_dirs[rid]}
    assert wanted
    for report, out in wanted:
        folder = os.path.join(out_root, out, report)
        files = _data_files(folder)
        assert len(files) == 1
        with open(os.path.join(folder, files[0]), encoding="utf-8") as fh:
            header = fh.readline().strip()
        assert header.split(",")[0] in ("location", "continent", "iso_code")


def test_report_and_chart_run_reads_back_every_extract(spark, sf001, scratch):
    summary = queries.report_and_chart_run(spark, sf001, root=str(scratch / "e2e")).collect()
    extracts = [r for r in summary if r["kind"] == "extract"]
    assert len(extracts) == 11 and all(r["read_back_equal"] for r in extracts)
    assert len([r for r in summary if r["kind"] == "chart"]) == 4


def test_curated_upsert_in_batches_equals_latest_arrival(spark, data_root, scratch):
    tables = str(data_root / "odd")
    got = queries.curate_panel_upsert(spark, tables, root=str(scratch / "curated"))
    one_shot = ingest.curate_panel(landed_reports(spark, tables))
    assert got.exceptAll(one_shot).isEmpty() and one_shot.exceptAll(got).isEmpty()
    # Brute force: the latest arrival per location-day, ties by largest non-NULL value.
    from epipanel.functions.dates import parse_day
    from pyspark.sql import functions as F

    rows = (
        landed_reports(spark, tables)
        .where(F.col("location").isNotNull() & parse_day("date").isNotNull())
        .collect()
    )
    best = {}
    for r in rows:
        key = (r["location"], r["day"])
        best.setdefault(key, []).append(r)
    want = {}
    for key, rs in best.items():
        t = max(r["received_at"] for r in rs)
        latest = [r for r in rs if r["received_at"] == t]
        vals = [max((r[c] for r in latest if r[c] is not None), default=None) for c in ("iso_code", "total_cases")]
        want[key] = (vals[0], vals[1], t)
    got_rows = {(r["location"], r["date"]): (r["iso_code"], r["total_cases"], r["received_at"]) for r in got.collect()}
    assert got_rows == want


def test_a_report_for_many_folders_is_exported_once(spark, sf001, scratch, monkeypatch):
    # Made-up requests: 60 folders ask for the same two reports.
    rows = [(2 * n + i, n, choice, f"many/{n}") for n in range(60) for i, choice in enumerate(("4", "6"))]
    requests = spark.createDataFrame(rows, "request_id bigint, batch_id bigint, choice string, out_dir string")
    out_root = str(scratch / "many-folders")
    exported = []
    monkeypatch.setattr(batch, "export_csv", lambda df, folder: (exported.append(folder), export_csv(df, folder)))
    batch.run_reports(requests, landed_reports(spark, sf001), out_root, show=False)
    assert len(exported) == 2
    for name, report in (("continent_peak_deaths", 4), ("continent_peak_vaccinations", 6)):
        single = str(scratch / f"single-{report}")
        export_csv(REPORTS[report][1](landed_reports(spark, sf001)), single)
        want = (scratch / f"single-{report}" / _data_files(single)[0]).read_bytes()
        for n in range(60):
            folder = scratch / "many-folders" / "many" / str(n) / name
            assert [(folder / f).read_bytes() for f in _data_files(str(folder))] == [want]
    assert os.listdir(out_root) == ["many"]


def test_copies_are_moved_into_place_on_other_file_systems(spark, scratch):
    staged = str(scratch / "staged")
    export_csv(spark.createDataFrame(ROWS, SCHEMA), f"{staged}/name=a")
    export_csv(spark.createDataFrame([], SCHEMA), f"{staged}/name=b")
    texts = {r["name"]: r["value"] for r in spark.read.text(staged, wholetext=True).collect()}
    folders = [str(scratch / "moved" / str(n)) for n in range(4)]
    rows = spark.createDataFrame([(n, texts["ab"[n % 2]]) for n in range(4)], "copy int, value string")
    extracts._write_and_move(rows, f"{staged}/_copies", folders)
    for n, folder in enumerate(folders):
        assert _data_files(folder) == ["part-00000.csv"]
        with open(f"{folder}/part-00000.csv", encoding="utf-8", newline="") as file:
            assert file.read() == texts["ab"[n % 2]]


def test_upsert_rewrites_only_months_with_new_rows(spark, sf001, scratch):
    from pyspark.sql import functions as F

    from epipanel.sources import store

    root = str(scratch / "curated-months")
    landed = landed_reports(spark, sf001)
    old = F.year("received_at") == 2020
    ingest.upsert_curated(landed.where(old), root)
    first = {r["part"]: r["path"] for r in spark.read.parquet(f"{root}/_parts").collect()}
    # Only rows of May 2021 and late rows of December 2020 are new.
    new = ~old & F.date_format("day", "yyyy-MM").isin("2020-12", "2021-05")
    got = ingest.upsert_curated(landed.where(new), root)
    want = ingest.curate_panel(landed.where(old | new))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    again = [r["part"] for r in spark.read.parquet(f"{root}/_parts").collect() if r["path"] not in first.values()]
    assert sorted(again) == ["2020-12", "2021-05"]

    # A table that was stored whole is taken over.
    whole = str(scratch / "curated-whole")
    store.publish(ingest.curate_panel(landed.where(old)), whole)
    got = ingest.upsert_curated(landed.where(new), whole)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
