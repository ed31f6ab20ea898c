"""Published reports against the reports themselves, across runs and processes."""

import subprocess
import sys
from pathlib import Path

import pytest

from epipanel import queries
from epipanel.plans import batch, reports
from epipanel.plans.reports import REPORT_COLUMNS, REPORTS
from epipanel.sources import extracts, store
from epipanel.sources.landing import landed_reports


def expected(landed):
    rows = set()
    for name, fn in REPORTS.values():
        result = fn(landed)
        assert result.columns == REPORT_COLUMNS[name]
        for line, row in enumerate(result.collect(), 2):
            values = row.asDict()
            date = values.pop("date", None)
            entity = values.pop(result.columns[0])
            rows |= {(name, line, entity, date, measure, value) for measure, value in values.items()}
    return rows


def test_publication_holds_the_reports_of_the_latest_run_only(spark, sf0001, data_root, scratch):
    root = str(scratch / "publication")
    assert batch.read_publication(spark, root).collect() == []
    odd = queries.republish_reports(spark, str(data_root / "odd"), root)
    assert {tuple(r) for r in odd.collect()} == expected(landed_reports(spark, str(data_root / "odd")))
    want = expected(landed_reports(spark, sf0001))
    for _ in range(2):
        found = queries.republish_reports(spark, sf0001, root).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert {r.report for r in found} == set(REPORT_COLUMNS)


def test_a_stopped_run_changes_nothing(spark, sf0001, scratch, monkeypatch):
    root = str(scratch / "publication-stopped")
    landed = landed_reports(spark, sf0001)
    folder = batch.publish_reports(landed, root)

    def stop(result, out_dir, *_):
        if out_dir.endswith("sampled_trend"):
            raise OSError("stopped")
        extracts.export_csv(result, out_dir)

    monkeypatch.setattr(batch, "export_csv", stop)
    with pytest.raises(OSError):
        batch.publish_reports(landed.limit(5), root)
    assert store.published_path(spark, root) == folder
    assert {tuple(r) for r in batch.read_publication(spark, root).collect()} == expected(landed)


def test_another_process_replaces_the_publication(spark, sf0001, scratch):
    root = str(scratch / "publication-processes")
    batch.publish_reports(landed_reports(spark, sf0001).limit(0), root)
    code = (
        "from epipanel import queries; from epipanel.session import build_session; "
        "spark = build_session('publish', 'local[2]', **{'spark.ui.enabled': 'false'}); "
        f"queries.republish_reports(spark, {sf0001!r}, {root!r})"
    )
    subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert {tuple(r) for r in batch.read_publication(spark, root).collect()} == expected(landed_reports(spark, sf0001))


def test_headered_extract_equals_the_report(spark, sf001):
    found = queries.extract_read_headered(spark, sf001)
    want = reports.sampled_trend(landed_reports(spark, sf001))
    assert found.dtypes == want.dtypes
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect())) != []


def test_headered_files_by_any_name(spark, scratch):
    folder = scratch / "headered-extract"
    folder.mkdir()
    # Made-up exports: an exponent, values that can't be read, blank lines, a file with only a header.
    (folder / "b.csv").write_text('iso_code,date,NewCases,Vaccinated,Deaths\n" Q,A ",5/2/2021,1.5E7,,n/a\n\nQB,2/30/2021,-3,4,5\n')
    (folder / "part-1.txt").write_text("iso_code,date,NewCases,Vaccinated,Deaths\n")
    rows = extracts.read_extract(spark, str(folder), "iso_code string, date date, NewCases double, Vaccinated double, Deaths double", header=True).collect()
    assert sorted((r.iso_code, str(r.date), r.NewCases, r.Vaccinated, r.Deaths) for r in rows) == [
        (" Q,A ", "2021-05-02", 1.5e7, None, None),
        ("QB", "None", -3.0, 4.0, 5.0),
    ]
