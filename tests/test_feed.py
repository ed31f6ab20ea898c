import math
from collections import Counter

import pytest

from epipanel import queries
from epipanel.sources import feed
from tests import feed_bruteforce as ref
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def _lines(tables):
    _, rows = duck(tables, "SELECT file_id, line_no, line FROM feed_lines")
    return rows


def _canon(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(None if math.isnan(v) else float(f"{v:.6g}"))
        else:
            out.append(v)
    return tuple(out)


def _multiset(rows):
    return Counter(_canon(r) for r in rows)


def test_refresh_panel_matches_brute_force(spark, tables, scratch):
    got = queries.refresh_panel(spark, tables, root=str(scratch / "refresh" / tables.split("/")[-1]))
    assert got.columns == [n for n, _ in feed.PANEL_FIELDS]
    assert _multiset(got.collect()) == _multiset(ref.panel_rows(_lines(tables)))


def test_refresh_panel_rerun_leaves_same_table(spark, sf001, scratch):
    root = str(scratch / "rerun")
    first = _multiset(queries.refresh_panel(spark, sf001, root=root).collect())
    second = _multiset(queries.refresh_panel(spark, sf001, root=root).collect())
    assert first == second


def test_refresh_panel_by_name_matches_brute_force(spark, tables, scratch):
    got = queries.refresh_panel_by_name(spark, tables, root=str(scratch / "byname" / tables.split("/")[-1]))
    assert _multiset(got.collect()) == _multiset(ref.panel_rows(_lines(tables), by_name=True))


def test_quarantine_matches_brute_force(spark, tables, scratch):
    got = queries.quarantine_bad_lines(spark, tables, root=str(scratch / "quarantine" / tables.split("/")[-1]))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set((a, b) for a, b, _ in rows))
    assert sorted(rows) == sorted(ref.bad_lines(_lines(tables)))


def test_csv_scan_inferred_matches_brute_force(spark, tables):
    got = [tuple(r) for r in queries.csv_scan_inferred(spark, tables).collect()]
    assert sorted(got) == sorted(ref.inferred_types(_lines(tables)))


def test_redelivered_files(spark, tables):
    got = sorted(tuple(r) for r in queries.redelivered_files(spark, tables).collect())
    _, want = duck(
        tables,
        "SELECT file_name, count(*), min(delivered_at), max(delivered_at) FROM feed_files "
        "GROUP BY 1 HAVING count(*) > 1 ORDER BY 1",
    )
    assert [(a, b) for a, b, *_ in got] == [(a, b) for a, b, *_ in want]


def test_feed_file_summary(spark, tables):
    got = {r["file_id"]: r for r in queries.feed_file_summary(spark, tables).collect()}
    _, files = duck(tables, "SELECT file_id, file_name, delivered_at FROM feed_files")
    lines = ref.files(_lines(tables))
    by_name = {}
    for fid, name, _ in files:
        by_name.setdefault(name, []).append(fid)
    order = {fid: (ts, fid) for fid, _, ts in files}
    for fid, name, _ in files:
        row = got[fid]
        earlier = [o for o in by_name[name] if order[o] < order[fid]]
        assert row["is_repeat"] == bool(earlier)
        name_lines = {}
        for o in by_name[name]:
            name_lines.update(lines.get(o, {}))
        if 1 in name_lines:
            header = ref.split(name_lines[1]) if name_lines[1] else [""]
            assert row["header_fields"] == len(header)
        else:
            assert row["header_fields"] is None
        assert row["data_lines"] == sum(1 for n, t in name_lines.items() if n > 1 and t != "")


def test_append_new_files_equals_one_load_per_name_and_resumes(spark, sf001, scratch):
    root = str(scratch / "append")
    first = _multiset(queries.append_new_files(spark, sf001, root=root).collect())
    # A second run finds nothing new.
    again = _multiset(queries.append_new_files(spark, sf001, root=root).collect())
    assert first == again
    _, files = duck(sf001, "SELECT file_id, file_name FROM feed_files")
    lines = _lines(sf001)
    first_id = {}
    for fid, name in sorted(files):
        first_id.setdefault(name, fid)
    one_copy = [r for r in lines if r[0] in set(first_id.values())]
    assert first == _multiset(ref.panel_rows(one_copy))


def test_append_after_a_stopped_load(spark, sf001, scratch):
    from epipanel.plans import ingest
    from epipanel.sources.landing import read_table

    root = str(scratch / "append-stopped")
    files = read_table(spark, sf001, "feed_files")
    lines = read_table(spark, sf001, "feed_lines")
    # A load that wrote its rows but stopped before recording them in the ledger.
    names = ingest.pending_names(spark, files, lines, root)
    ids = files.join(names, "file_name", "left_semi").select("file_id")
    feed.panel_rows_by_position(lines.join(ids, "file_id", "left_semi")).write.parquet(f"{root}/loads/stopped")
    resumed = _multiset(ingest.append_new_files(files, lines, root).collect())
    fresh = _multiset(queries.append_new_files(spark, sf001, root=str(scratch / "append-fresh")).collect())
    assert resumed == fresh
