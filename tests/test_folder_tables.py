"""Tables stored as folders of part files, and values that need care on the way through CSV."""

from pyspark.sql import functions as F

from epipanel import queries as q
from epipanel.functions.csvtext import FIELD_PATTERN
from epipanel.plans.series import world_vs_countries
from epipanel.sources.extracts import export_csv


def test_streams_read_tables_of_several_part_files(spark, sf0001, tmp_path):
    reports = spark.read.parquet(f"{sf0001}/daily_reports.parquet")
    reports.repartition(3).write.parquet(str(tmp_path / "daily_reports.parquet"))
    streamed = q.stream_continent_peaks(spark, str(tmp_path)).collect()
    assert streamed
    assert sorted(streamed) == sorted(q.stream_continent_peaks(spark, sf0001).collect())


def test_long_quoted_field_is_one_field(spark):
    line = 'a,"' + "x" * 200_000 + '",b'
    fields = spark.createDataFrame([(line,)], "line string").select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), F.lit(1)).alias("f"))
    assert [len(f) for f in fields.first().f] == [1, 200_002, 1]


def test_exported_names_keep_outer_spaces(spark, tmp_path):
    export_csv(spark.createDataFrame([(" Aland ", 1)], "location string, n int"), str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert " Aland ,1" in text


def test_rows_without_continent_count_for_a_placed_location(spark):
    rows = [("World", None, 9.0), ("Here", "Asia", 3.0), ("Here", None, 5.0), ("Nowhere", None, 7.0)]
    landed = spark.createDataFrame(rows, "location string, continent string, total_cases double").withColumn("day", F.lit("2021-01-01").cast("date"))
    row = world_vs_countries(landed).first()
    assert (row.world_total, row.countries_total, row.difference) == (9.0, 5.0, 4.0)
