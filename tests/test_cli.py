import pytest

from epipanel.__main__ import main


def test_list_names_every_analysis(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "continent_peak_deaths" in names and "stream_feed_ingest" in names and len(names) >= 60


def test_query_writes_parquet_and_refuses_an_existing_folder(spark, sf0001, scratch):
    out = str(scratch / "cli-out")
    assert main(["query", "continent_peak_deaths", "--tables", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["continent", "Total_Deaths"] and written.count() > 0
    with pytest.raises(Exception):
        main(["query", "continent_peak_deaths", "--tables", sf0001, "--out", out])
