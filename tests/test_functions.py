import datetime as dt

from pyspark.sql import functions as F

from epipanel.functions.csvtext import split_fields
from epipanel.functions.dates import day_text_variants, parse_day


def test_split_fields_keeps_empty_and_quoted_fields(spark):
    lines = [
        ",Asia,V",
        "a,",
        "a",
        '"x, y",z',
        '"say ""hi""",2',
        '"",b',
        ",,",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [
        ["", "Asia", "V"],
        ["a", ""],
        ["a"],
        ["x, y", "z"],
        ['say "hi"', "2"],
        ["", "b"],
        ["", "", ""],
    ]


def test_parse_day_accepts_only_real_month_day_year(spark):
    texts = ["5/2/2021", "05/02/2021", "2/30/2021", "5/2/21", "2021-05-02", "7/4/2021 ", "", None, "n/a"]
    df = spark.createDataFrame([(x,) for x in texts], "d string")
    got = [r[0] for r in df.select(parse_day("d")).collect()]
    may2 = dt.date(2021, 5, 2)
    assert got == [may2, may2, None, None, None, None, None, None, None]


def test_day_text_variants_cover_padding():
    assert day_text_variants("2021-05-02") == ["05/02/2021", "05/2/2021", "5/02/2021", "5/2/2021"]
    assert day_text_variants("2021-12-15") == ["12/15/2021"]
