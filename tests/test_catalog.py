import datetime as dt

import pytest

from epipanel.operators.ranking import bottom_k
from epipanel.plans import reports
from epipanel.schema import PANEL_COLUMNS, PANEL_SCHEMA
from epipanel.sources import catalog
from epipanel.sources.extracts import read_csv
from epipanel.sources.landing import with_day


def _raw_row(**values):
    row = {c: None for c in PANEL_COLUMNS}
    row.update(values)
    return tuple(row[c] for c in PANEL_COLUMNS)


RAW_SCHEMA = ", ".join(f"c{i} string" for i in range(21))


def test_conform_by_position_types_and_nulls(spark):
    # Made-up raw text rows, one with values that do not convert.
    rows = [
        _raw_row(location="Côte d'Ivoire", date="05/02/2021", total_cases="12.0", population="9000000000.0"),
        _raw_row(location="Bad", date="2/30/2021", total_cases="n/a", population="12.5"),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    got = catalog.conform(df).collect()
    assert got[0]["date"] == dt.date(2021, 5, 2) and got[0]["total_cases"] == 12.0
    assert got[0]["population"] == 9_000_000_000
    assert got[1]["date"] is None and got[1]["total_cases"] is None and got[1]["population"] is None


def test_conform_rejects_a_wrong_width(spark):
    df = spark.createDataFrame([("a",) * 20], ", ".join(f"c{i} string" for i in range(20)))
    with pytest.raises(ValueError):
        catalog.conform(df)


def test_table_lifecycle_and_parameterised_query(spark, scratch):
    name = "panel_lifecycle_test"
    catalog.drop_table(spark, name)
    catalog.create_panel_table(spark, name, path=str(scratch / "catalog-panel"))
    catalog.create_panel_table(spark, name, path=str(scratch / "catalog-panel"))
    df = spark.createDataFrame([_raw_row(location="O'Neill Isles", date="1/15/2021", total_deaths="3")], RAW_SCHEMA)
    catalog.insert_positional(df, name)
    catalog.insert_positional(df, name)
    got = catalog.query(spark, f"SELECT count(*) AS n FROM {name} WHERE location = :loc", loc="O'Neill Isles")
    assert got.first()["n"] == 2
    assert spark.table(name).schema == PANEL_SCHEMA
    catalog.register_view(spark.table(name), "panel_view_test")
    assert spark.sql("SELECT max(total_deaths) AS m FROM panel_view_test").first()["m"] == 3.0
    catalog.drop_table(spark, name)
    catalog.drop_table(spark, name)


def test_read_csv_infers_types(spark, scratch):
    folder = scratch / "csv-infer"
    folder.mkdir()
    (folder / "a.csv").write_text("location,total_cases,population\nAland,1.5,100\nBland,,200\n", encoding="utf-8")
    df = read_csv(spark, str(folder))
    assert dict(df.dtypes) == {"location": "string", "total_cases": "double", "population": "int"}


def test_bottom_k_puts_nulls_first(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None), ("c", 1.0), ("d", 1.0)], "k string, v double")
    assert [r["k"] for r in bottom_k(df, "v", 3, ties=["k"]).collect()] == ["b", "c", "d"]


def test_sampled_trend_text_order(spark):
    # Made-up rows on dates whose text order differs from time order.
    rows = [("QAAD", d, 1.0, 2.0, 3.0) for d in ("12/14/2020", "1/15/2021", "10/15/2021", "2/15/2021")]
    landed = with_day(
        spark.createDataFrame(rows, "iso_code string, date string, new_cases double, people_vaccinated double, new_deaths double")
    )
    time_order = [r["date"].month for r in reports.sampled_trend(landed).collect()]
    text_order = [r["date"].month for r in reports.sampled_trend(landed, order="text").collect()]
    assert time_order == [12, 1, 2, 10]
    assert text_order == [1, 10, 12, 2]
