"""The landing zone: raw tables as they are received.

A landing folder holds one Parquet dataset per table, named ``<table>.parquet``:
``daily_reports`` (published panel rows with a landing stamp), ``feed_files``
(the delivery manifest), ``feed_lines`` (raw CSV text, one row per line) and
``report_requests`` (queued report runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.functions.dates import parse_day

LANDED_TABLES = ("daily_reports", "feed_files", "feed_lines", "report_requests")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def with_day(reports: DataFrame, text_col: str = "date", day_col: str = "day") -> DataFrame:
    """Add the parsed report day next to its text."""
    return reports.withColumn(day_col, parse_day(text_col))


def landed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """``daily_reports`` with its report day parsed into ``day``.

    The raw ``date`` text stays, so filters on a day can also be written on
    the text and pushed into the scan.
    """
    return with_day(read_table(spark, folder, "daily_reports"))


def as_landed(panel: DataFrame) -> DataFrame:
    """A typed panel (``date`` as a date) in the shape the reports read.

    The reports take landed rows: ``day`` as a date and ``date`` as
    month/day/year text.  Filters on ``day`` still reach the panel's scan.
    """
    return panel.withColumn("day", F.col("date")).withColumn("date", F.date_format("date", "M/d/yyyy"))
