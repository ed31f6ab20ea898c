"""The eleven panel reports.

Each report takes the landed rows with their parsed ``day`` (see
``sources.landing.landed_reports``) and returns a small ordered DataFrame.
The reports keep the values their names promise even where a title could
mislead: a continent's "peak" is its largest single reported value, not a
sum, and aggregate rows such as World compete with countries unless a
report excludes them.  Every ranking breaks ties on the remaining output
columns, so the same rows come back under any partitioning.

Filters on a location, code or continent reach the Parquet scan; a filter on
a day is also written on the raw day text so the scan can skip data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import as_date, day_filter, monthly_sample_days
from epipanel.operators.ranking import bound_for_top_groups, top_k
from epipanel.plans.sql import LANDED_CTE
from epipanel.schema import DEFAULT_EXCLUDED_GROUPS

DEFAULT_LOCATION = "Renkalo Islands"
DEFAULT_ISO_CODE = "QAAD"
DEFAULT_DAY = dt.date(2021, 5, 2)
DEFAULT_K = 10
# Sample days of the trend report: 14 December 2020 and the 15th of each month of 2021.
DEFAULT_TREND_DATES = monthly_sample_days("2020-12-14", 2021)

desc = F.desc_nulls_last
asc = F.asc_nulls_first


def location_top_deaths(landed: DataFrame, location: str = DEFAULT_LOCATION, k: int = DEFAULT_K) -> DataFrame:
    """One location's k rows with the highest cumulative deaths, repeats kept."""
    rows = landed.where(F.col("location") == F.lit(location)).select(
        "location", F.col("day").alias("date"), F.col("total_deaths").alias("Deaths")
    )
    return top_k(rows, [desc("Deaths"), asc("date")], k)


def location_top_cases(landed: DataFrame, location: str = DEFAULT_LOCATION, k: int = DEFAULT_K) -> DataFrame:
    """One location's k days with the highest cumulative cases, one row per day."""
    days = (
        landed.where(F.col("location") == F.lit(location))
        .groupBy("location", F.col("day").alias("date"))
        .agg(F.max("total_cases").alias("Max_Total_Cases"))
    )
    return top_k(days, [desc("Max_Total_Cases"), asc("date")], k)


def location_bottom_cases(landed: DataFrame, location: str = DEFAULT_LOCATION, k: int = DEFAULT_K) -> DataFrame:
    """One location's k days with the lowest cumulative cases; days without a value first."""
    days = (
        landed.where(F.col("location") == F.lit(location))
        .groupBy("location", F.col("day").alias("date"))
        .agg(F.min("total_cases").alias("Min_Total_Cases"))
    )
    return top_k(days, [asc("Min_Total_Cases"), asc("date")], k)


def _continent_peak(landed: DataFrame, measure: str, alias: str, k: int) -> DataFrame:
    peaks = (
        landed.where(F.col("continent").isNotNull())
        .groupBy("continent")
        .agg(F.max(measure).alias(alias))
    )
    return top_k(peaks, [desc(alias), F.asc("continent")], k)


def continent_peak_deaths(landed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Continents ranked by their largest single cumulative-deaths value."""
    return _continent_peak(landed, "total_deaths", "Total_Deaths", k)


def continent_peak_cases(landed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Continents ranked by their largest single cumulative-cases value."""
    return _continent_peak(landed, "total_cases", "Max_cases", k)


def continent_peak_vaccinations(landed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Continents ranked by their largest single cumulative-doses value."""
    return _continent_peak(landed, "total_vaccinations", "Max_Total_vaccination", k)


def snapshot_top_cases(
    landed: DataFrame,
    day: dt.date | str = DEFAULT_DAY,
    k: int = DEFAULT_K,
    exclude: Sequence[str] = DEFAULT_EXCLUDED_GROUPS,
) -> DataFrame:
    """On one day, the k locations with the most cumulative cases, minus ``exclude``."""
    d = as_date(day)
    rows = landed.where(
        day_filter("date", F.col("day"), [d])
        & F.col("location").isNotNull()
        & ~F.col("location").isin(list(exclude))
    )
    per_location = rows.groupBy("location").agg(F.max("total_cases").alias("Max_Total_Cases"))
    shaped = per_location.select("location", F.lit(d).alias("date"), "Max_Total_Cases")
    return top_k(shaped, [desc("Max_Total_Cases"), F.asc("location")], k)


def snapshot_bottom_cases(landed: DataFrame, day: dt.date | str = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    """On one day, the k locations with the fewest non-negative cumulative cases."""
    d = as_date(day)
    rows = landed.where(day_filter("date", F.col("day"), [d]) & (F.col("total_cases") >= 0))
    per_location = rows.groupBy("location").agg(F.min("total_cases").alias("Min_Total_Cases"))
    shaped = per_location.select("location", F.lit(d).alias("date"), "Min_Total_Cases")
    return top_k(shaped, [F.asc("Min_Total_Cases"), asc("location")], k)


def global_bottom_cases(landed: DataFrame, k: int = DEFAULT_K, bounded: bool = True) -> DataFrame:
    """The k smallest distinct non-negative (location, day, cumulative cases) triples.

    With ``bounded`` the rows are first cut to those at or below a value
    proven to cover the k smallest triples (``bound_for_top_groups``), so
    the distinct step shuffles only candidates.
    """
    rows = landed.where(F.col("total_cases") >= 0).select(
        "location", F.col("day").alias("date"), F.col("total_cases").alias("MinimumTotalCases")
    )
    if bounded:
        keep = bound_for_top_groups(
            rows, ["location", "date", "MinimumTotalCases"], "MinimumTotalCases", k, descending=False
        )
        if keep is not None:
            rows = rows.where(keep)
    return top_k(rows.distinct(), [F.asc("MinimumTotalCases"), asc("location"), asc("date")], k)


def global_top_cases(landed: DataFrame, k: int = DEFAULT_K, bounded: bool = True) -> DataFrame:
    """The k location-days with the most cumulative cases; a location may repeat.

    With ``bounded`` the rows are first cut to those at or above a value
    proven to be reached by the top k location-days
    (``bound_for_top_groups``), so the grouping shuffles only candidates.
    """
    rows = landed.select("location", F.col("day").alias("date"), "total_cases")
    if bounded:
        keep = bound_for_top_groups(rows, ["location", "date"], "total_cases", k, descending=True)
        if keep is not None:
            rows = rows.where(keep)
    days = rows.groupBy("location", "date").agg(F.max("total_cases").alias("MaximumTotalCases"))
    return top_k(days, [desc("MaximumTotalCases"), asc("location"), asc("date")], k)


def sampled_trend_rows(
    landed: DataFrame,
    iso_code: str = DEFAULT_ISO_CODE,
    dates: Sequence[dt.date | str] = DEFAULT_TREND_DATES,
) -> DataFrame:
    """The distinct trend tuples of ``sampled_trend``, in no particular order."""
    rows = landed.where((F.col("iso_code") == F.lit(iso_code)) & day_filter("date", F.col("day"), dates))
    return rows.select(
        "iso_code",
        F.col("day").alias("date"),
        F.col("new_cases").alias("NewCases"),
        F.col("people_vaccinated").alias("Vaccinated"),
        F.col("new_deaths").alias("Deaths"),
    ).distinct()


def sampled_trend(
    landed: DataFrame,
    iso_code: str = DEFAULT_ISO_CODE,
    dates: Sequence[dt.date | str] = DEFAULT_TREND_DATES,
    order: str = "time",
) -> DataFrame:
    """One code's daily cases, people vaccinated and daily deaths on sample days.

    Identical tuples appear once; a listed day without a row gives no row.
    Rows come in time order, or with ``order="text"`` in the text order of
    the unpadded month/day/year day (October before February).
    """
    tuples = sampled_trend_rows(landed, iso_code, dates)
    if order not in ("time", "text"):
        raise ValueError("order is 'time' or 'text'")
    first = F.asc("date") if order == "time" else F.date_format("date", "M/d/yyyy")
    return tuples.orderBy(first, F.asc("date"), asc("NewCases"), asc("Vaccinated"), asc("Deaths"))


# Report numbers as a user types them, with the report each one runs.
REPORTS: dict[int, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    1: ("location_top_deaths", location_top_deaths),
    2: ("location_top_cases", location_top_cases),
    3: ("location_bottom_cases", location_bottom_cases),
    4: ("continent_peak_deaths", continent_peak_deaths),
    5: ("continent_peak_cases", continent_peak_cases),
    6: ("continent_peak_vaccinations", continent_peak_vaccinations),
    7: ("snapshot_top_cases", snapshot_top_cases),
    8: ("snapshot_bottom_cases", snapshot_bottom_cases),
    9: ("global_bottom_cases", global_bottom_cases),
    10: ("global_top_cases", global_top_cases),
    11: ("sampled_trend", sampled_trend),
}

# The columns each report exports.
REPORT_COLUMNS: dict[str, list[str]] = {
    "location_top_deaths": ["location", "date", "Deaths"],
    "location_top_cases": ["location", "date", "Max_Total_Cases"],
    "location_bottom_cases": ["location", "date", "Min_Total_Cases"],
    "continent_peak_deaths": ["continent", "Total_Deaths"],
    "continent_peak_cases": ["continent", "Max_cases"],
    "continent_peak_vaccinations": ["continent", "Max_Total_vaccination"],
    "snapshot_top_cases": ["location", "date", "Max_Total_Cases"],
    "snapshot_bottom_cases": ["location", "date", "Min_Total_Cases"],
    "global_bottom_cases": ["location", "date", "MinimumTotalCases"],
    "global_top_cases": ["location", "date", "MaximumTotalCases"],
    "sampled_trend": ["iso_code", "date", "NewCases", "Vaccinated", "Deaths"],
}

REPORTS_BY_NAME: dict[str, Callable[[DataFrame], DataFrame]] = {name: fn for name, fn in REPORTS.values()}


def _sql_in(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_dates(values: Sequence[dt.date]) -> str:
    return ", ".join(f"DATE '{d.isoformat()}'" for d in values)


# DuckDB SQL stating the result for each report at its default parameters.
LOCATION_TOP_DEATHS_SQL = f"""{LANDED_CTE}
SELECT location, day AS date, total_deaths AS Deaths FROM p
WHERE location = '{DEFAULT_LOCATION}'
ORDER BY Deaths DESC NULLS LAST, date ASC NULLS FIRST LIMIT {DEFAULT_K}"""

LOCATION_TOP_CASES_SQL = f"""{LANDED_CTE}
SELECT location, day AS date, max(total_cases) AS Max_Total_Cases FROM p
WHERE location = '{DEFAULT_LOCATION}' GROUP BY location, day
ORDER BY Max_Total_Cases DESC NULLS LAST, date ASC NULLS FIRST LIMIT {DEFAULT_K}"""

LOCATION_BOTTOM_CASES_SQL = f"""{LANDED_CTE}
SELECT location, day AS date, min(total_cases) AS Min_Total_Cases FROM p
WHERE location = '{DEFAULT_LOCATION}' GROUP BY location, day
ORDER BY Min_Total_Cases ASC NULLS FIRST, date ASC NULLS FIRST LIMIT {DEFAULT_K}"""

CONTINENT_PEAK_DEATHS_SQL = f"""SELECT continent, max(total_deaths) AS Total_Deaths FROM daily_reports
WHERE continent IS NOT NULL GROUP BY continent
ORDER BY Total_Deaths DESC NULLS LAST, continent ASC LIMIT {DEFAULT_K}"""

CONTINENT_PEAK_CASES_SQL = f"""SELECT continent, max(total_cases) AS Max_cases FROM daily_reports
WHERE continent IS NOT NULL GROUP BY continent
ORDER BY Max_cases DESC NULLS LAST, continent ASC LIMIT {DEFAULT_K}"""

CONTINENT_PEAK_VACCINATIONS_SQL = f"""SELECT continent, max(total_vaccinations) AS Max_Total_vaccination
FROM daily_reports WHERE continent IS NOT NULL GROUP BY continent
ORDER BY Max_Total_vaccination DESC NULLS LAST, continent ASC LIMIT {DEFAULT_K}"""

SNAPSHOT_TOP_CASES_SQL = f"""{LANDED_CTE}
SELECT location, DATE '{DEFAULT_DAY.isoformat()}' AS date, max(total_cases) AS Max_Total_Cases FROM p
WHERE day = DATE '{DEFAULT_DAY.isoformat()}' AND location IS NOT NULL
  AND location NOT IN ({_sql_in(DEFAULT_EXCLUDED_GROUPS)})
GROUP BY location ORDER BY Max_Total_Cases DESC NULLS LAST, location ASC LIMIT {DEFAULT_K}"""

SNAPSHOT_BOTTOM_CASES_SQL = f"""{LANDED_CTE}
SELECT location, DATE '{DEFAULT_DAY.isoformat()}' AS date, min(total_cases) AS Min_Total_Cases FROM p
WHERE day = DATE '{DEFAULT_DAY.isoformat()}' AND total_cases >= 0
GROUP BY location ORDER BY Min_Total_Cases ASC, location ASC NULLS FIRST LIMIT {DEFAULT_K}"""

GLOBAL_BOTTOM_CASES_SQL = f"""{LANDED_CTE}
SELECT DISTINCT location, day AS date, total_cases AS MinimumTotalCases FROM p
WHERE total_cases >= 0
ORDER BY MinimumTotalCases ASC, location ASC NULLS FIRST, date ASC NULLS FIRST LIMIT {DEFAULT_K}"""

GLOBAL_TOP_CASES_SQL = f"""{LANDED_CTE}
SELECT location, day AS date, max(total_cases) AS MaximumTotalCases FROM p
GROUP BY location, day
ORDER BY MaximumTotalCases DESC NULLS LAST, location ASC NULLS FIRST, date ASC NULLS FIRST
LIMIT {DEFAULT_K}"""

SAMPLED_TREND_SQL = f"""{LANDED_CTE}
SELECT DISTINCT iso_code, day AS date, new_cases AS NewCases, people_vaccinated AS Vaccinated,
       new_deaths AS Deaths FROM p
WHERE iso_code = '{DEFAULT_ISO_CODE}' AND day IN ({_sql_dates(DEFAULT_TREND_DATES)})
ORDER BY date, NewCases NULLS FIRST, Vaccinated NULLS FIRST, Deaths NULLS FIRST"""
