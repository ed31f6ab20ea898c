"""Chart datasets: the tables behind the pie, bar and area charts.

Charts summarise small report outputs, so every step here works on at most a
handful of rows per continent or month.  The generic operators also apply to
any table: ``summarize`` sums a measure and counts rows per dimension,
``measures_long`` turns measure columns into name and value pairs, and
``share_of_total`` divides each row's value by the total over all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import month_start
from epipanel.plans import reports


def summarize(df: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Per dimension values: ``total`` (sum, NULL if all NULL) and ``row_count``."""
    return df.groupBy(*dims).agg(F.sum(measure).alias("total"), F.count(F.lit(1)).alias("row_count"))


def share_of_total(df: DataFrame, basis: str, alias: str = "share") -> DataFrame:
    """Add each row's ``basis`` divided by the sum of ``basis`` over all rows.

    NULL where the row's value is NULL or the total is 0 or NULL.  The total
    is one aggregation (partial sums per task, one number to the driver), so
    the division runs in every task whatever the input's size.
    """
    total = df.agg(F.sum(F.col(basis).cast("double")).alias("t")).first()["t"]
    return df.withColumn(alias, F.try_divide(F.col(basis).cast("double"), F.lit(total).cast("double")))


def measures_long(
    df: DataFrame,
    dims: Sequence[str],
    measures: Sequence[str],
    hide: Sequence[str] = (),
    name_col: str = "measure",
    value_col: str = "value",
) -> DataFrame:
    """Measure columns as (dims..., measure, value) rows, minus ``hide``."""
    cast = df.select(*dims, *[F.col(m).cast("double").alias(m) for m in measures])
    long = cast.unpivot(list(dims), list(measures), name_col, value_col)
    if hide:
        long = long.where(~F.col(name_col).isin(list(hide)))
    return long


def by_period(df: DataFrame, day_col: str, grain: str, dims: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum measures per dimension and period (``month``, ``year`` or ``week``)."""
    period: Column = {
        "month": month_start(F.col(day_col)),
        "year": F.year(day_col),
        "week": F.date_trunc("week", F.col(day_col)).cast("date"),
    }[grain]
    return df.groupBy(*dims, period.alias(grain)).agg(*[F.sum(m).alias(m) for m in measures])


def chart_cases_by_continent(landed: DataFrame, basis: str = "row_count") -> DataFrame:
    """Pie data over the continent peak-cases report: total, row count, share."""
    if basis not in ("row_count", "total"):
        raise ValueError("basis is 'row_count' or 'total'")
    pie = summarize(reports.continent_peak_cases(landed), ["continent"], "Max_cases")
    return share_of_total(pie, basis).select("continent", "total", "row_count", "share")


def _bars(report: DataFrame, measure: str, hide: Sequence[str]) -> DataFrame:
    sums = summarize(report, ["continent"], measure)
    return measures_long(sums, ["continent"], ["total", "row_count"], hide).orderBy("continent", "measure")


def chart_deaths_by_continent(landed: DataFrame, hide: Sequence[str] = ()) -> DataFrame:
    """Bar data over the continent peak-deaths report, alphabetical."""
    return _bars(reports.continent_peak_deaths(landed), "Total_Deaths", hide)


def chart_vaccinations_by_continent(landed: DataFrame, hide: Sequence[str] = ()) -> DataFrame:
    """Bar data over the continent peak-vaccinations report, alphabetical."""
    return _bars(reports.continent_peak_vaccinations(landed), "Max_Total_vaccination", hide)


def chart_monthly_deaths(
    landed: DataFrame,
    iso_code: str = reports.DEFAULT_ISO_CODE,
    dates: Sequence[dt.date | str] = reports.DEFAULT_TREND_DATES,
) -> DataFrame:
    """Area data over the sampled trend: sampled daily deaths summed per month.

    Only the sampled days count, as in the chart; ``monthly_totals`` gives
    true monthly sums over the whole panel.
    """
    trend = reports.sampled_trend_rows(landed, iso_code=iso_code, dates=dates)
    monthly = trend.groupBy("iso_code", month_start(F.col("date")).alias("month")).agg(
        F.sum("Deaths").alias("Deaths")
    )
    return monthly.orderBy("iso_code", "month")


# DuckDB SQL stating the result for the chart datasets at default parameters.
CHART_CASES_BY_CONTINENT_SQL = f"""WITH r AS ({reports.CONTINENT_PEAK_CASES_SQL}),
g AS (SELECT continent, sum(Max_cases) AS total, count(*) AS row_count FROM r GROUP BY continent)
SELECT continent, total, row_count,
       CASE WHEN sum(row_count) OVER () = 0 THEN NULL
            ELSE row_count::DOUBLE / (sum(row_count) OVER ())::DOUBLE END AS share
FROM g"""

CHART_DEATHS_BY_CONTINENT_SQL = f"""WITH r AS ({reports.CONTINENT_PEAK_DEATHS_SQL}),
g AS (SELECT continent, sum(Total_Deaths) AS total, count(*)::DOUBLE AS row_count FROM r GROUP BY continent)
SELECT continent, measure, value FROM (
  SELECT continent, 'row_count' AS measure, row_count AS value FROM g
  UNION ALL SELECT continent, 'total', total FROM g)
ORDER BY continent, measure"""

CHART_VACCINATIONS_BY_CONTINENT_SQL = f"""WITH r AS ({reports.CONTINENT_PEAK_VACCINATIONS_SQL}),
g AS (SELECT continent, sum(Max_Total_vaccination) AS total, count(*)::DOUBLE AS row_count
      FROM r GROUP BY continent)
SELECT continent, measure, value FROM (
  SELECT continent, 'row_count' AS measure, row_count AS value FROM g
  UNION ALL SELECT continent, 'total', total FROM g)
ORDER BY continent, measure"""

CHART_MONTHLY_DEATHS_SQL = f"""WITH r AS ({reports.SAMPLED_TREND_SQL})
SELECT iso_code, date_trunc('month', date)::DATE AS month, sum(Deaths) AS Deaths FROM r
GROUP BY 1, 2 ORDER BY iso_code, month"""
