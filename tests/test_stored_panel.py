"""One stored panel for full reloads, appended loads, checked loads and SQL."""

from collections import Counter

import pytest

from epipanel import queries
from epipanel.plans import ingest
from epipanel.schema import PANEL_COLUMNS, PANEL_SCHEMA
from epipanel.sources import catalog, feed, store
from epipanel.sources.landing import read_table

HEADER = ",".join(PANEL_COLUMNS)


def _line(location, deaths="", date="5/1/2021", extra=""):
    return f"C,Europe,{location},{date},1,,{deaths}" + "," * 14 + extra


# Made-up deliveries: file 1 has a line that fails a check and a short one, file 3 comes later.
LINES = [
    (1, 1, HEADER), (1, 2, _line("A", "5")), (1, 3, _line("B", "n/a")), (1, 4, "C,Europe"),
    (2, 1, HEADER), (2, 2, _line("C", "7")), (2, 3, _line("C", "7")),
    (3, 1, HEADER), (3, 2, _line("D", "9")),
    (4, 1, "one,two"), (4, 2, _line("E")),
]


def lines_of(spark, *ids):
    return spark.createDataFrame([row for row in LINES if row[0] in ids], "file_id long, line_no int, line string")


def files(spark, *ids):
    rows = [(i, f"file-{i}.csv", f"2021-05-0{i} 00:00:00") for i in ids]
    return spark.createDataFrame(rows, "file_id long, file_name string, delivered_at string")


def places(df):
    return Counter(row.location for row in df.collect())


def test_appended_files_join_a_reload_and_are_not_loaded_twice(spark, scratch):
    root = str(scratch / "stored-reload-append")
    ingest.refresh_panel(lines_of(spark, 1, 2), root, show_preview=False)
    before = places(store.read_table(spark, root, PANEL_SCHEMA))
    same = ingest.append_new_files(files(spark, 1, 2), lines_of(spark, 1, 2), root)
    assert places(same) == before
    for _ in range(2):
        more = ingest.append_new_files(files(spark, 1, 2, 3), lines_of(spark, 1, 2, 3), root)
        assert places(more) == before + Counter("D")
    again = ingest.refresh_panel(lines_of(spark, 1, 2, 3), root, show_preview=False)
    assert places(again) == places(store.read_table(spark, root, PANEL_SCHEMA)) == before + Counter("D")
    assert places(ingest.append_new_files(files(spark, 1, 2, 3), lines_of(spark, 1, 2, 3), root)) == before + Counter("D")


def test_rows_published_by_others_stay(spark, scratch):
    root = str(scratch / "stored-foreign")
    store.publish(feed.panel_rows_by_position(lines_of(spark, 3)), root)
    assert places(ingest.append_new_files(files(spark, 2), lines_of(spark, 2), root)) == {"D": 1, "C": 2}


def test_rejected_lines_are_not_in_the_panel(spark, scratch):
    root = str(scratch / "stored-checked")
    rejected = ingest.load_with_quarantine(lines_of(spark, 1, 2, 4), f"{root}/panel", f"{root}/rejected")
    assert {(r.file_id, r.line_no, r.reason) for r in rejected.collect()} == {(1, 3, "number"), (1, 4, "width"), (4, 1, "header"), (4, 2, "header")}
    assert places(store.read_table(spark, f"{root}/panel", PANEL_SCHEMA)) == {"A": 1, "C": 2}


def test_broken_ledger_is_not_taken_for_an_empty_one(spark, scratch):
    root = scratch / "stored-broken"
    (root / "_ledger").mkdir(parents=True)
    (root / "_ledger" / "part-0.parquet").write_text("not a parquet file")
    with pytest.raises(Exception):
        ingest.append_new_files(files(spark, 2), lines_of(spark, 2), str(root)).collect()


def test_sql_sees_the_newest_load(spark, scratch):
    root, name = str(scratch / "stored-sql"), "stored_panel_sql"
    ingest.refresh_panel(lines_of(spark, 1, 2), root, show_preview=False)
    ask = lambda: spark.sql(f"SELECT max(total_deaths) AS most FROM {name}").first().most
    for _ in range(2):
        catalog.name_stored_panel(spark, name, root)
        assert ask() == 7 and spark.table(name).schema == PANEL_SCHEMA
    ingest.append_new_files(files(spark, 3), lines_of(spark, 3), root)
    catalog.name_stored_panel(spark, name, root)
    assert ask() == 9
    assert places(ingest.append_new_files(files(spark, 3), lines_of(spark, 3), root))["D"] == 1
    ingest.refresh_panel(lines_of(spark, 1), root, show_preview=False)
    catalog.name_stored_panel(spark, name, root)
    assert ask() == 5


def test_a_managed_table_of_the_name_keeps_its_data(spark, scratch):
    root, name = str(scratch / "stored-managed"), "stored_panel_managed"
    spark.range(3).write.saveAsTable(name)
    spark.range(4).createOrReplaceTempView(name)
    ingest.refresh_panel(lines_of(spark, 2), root, show_preview=False)
    catalog.name_stored_panel(spark, name, root)
    assert spark.table(name).count() == 2
    (kept,) = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_until_")]
    assert spark.table(kept).count() == 3
    catalog.drop_table(spark, kept)


def test_table_sql_counts_the_loaded_panel(spark, sf001):
    panel = feed.panel_rows_by_position(read_table(spark, sf001, "feed_lines")).collect()
    rows, deaths = Counter(r.continent for r in panel), {}
    for r in panel:
        known = [x for x in (deaths.get(r.continent), r.total_deaths) if x is not None]
        deaths[r.continent] = max(known, default=None)
    for _ in range(2):
        found = queries.table_sql(spark, sf001, table="table_sql_test")
        assert {tuple(r) for r in found.collect()} == {(c, n, deaths[c]) for c, n in rows.items()}
    days = queries.table_sql(spark, sf001, "table_sql_test", "SELECT count(DISTINCT date) AS days FROM table_sql_test")
    assert days.first().days == len({r.date for r in panel if r.date})
