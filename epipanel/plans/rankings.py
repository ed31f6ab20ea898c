"""Reports computed for every location, code or day at once.

Per-group top-k uses a ``row_number`` window; Spark runs a partial
window-group limit in every map task, so at most k rows per group and task
cross the shuffle even when one group holds a large share of all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import day_filter
from epipanel.operators.ranking import top_k_per_group
from epipanel.plans.reports import DEFAULT_K, DEFAULT_TREND_DATES, _sql_dates, _sql_in
from epipanel.plans.sql import LANDED_CTE
from epipanel.schema import DEFAULT_EXCLUDED_GROUPS

desc = F.desc_nulls_last
asc = F.asc_nulls_first


def top_deaths_every_location(landed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each location's k rows with the highest cumulative deaths, ranked 1..k."""
    rows = landed.where(F.col("location").isNotNull()).select(
        "location", F.col("day").alias("date"), F.col("total_deaths").alias("Deaths")
    )
    ranked = top_k_per_group(rows, ["location"], [desc("Deaths"), asc("date")], k)
    return ranked.select("location", "rank", "date", "Deaths")


def sampled_trend_all_codes(landed: DataFrame, dates: Sequence[dt.date | str] = DEFAULT_TREND_DATES) -> DataFrame:
    """The sampled trend for every location code at once."""
    rows = landed.where(F.col("iso_code").isNotNull() & day_filter("date", F.col("day"), dates))
    tuples = rows.select(
        "iso_code",
        F.col("day").alias("date"),
        F.col("new_cases").alias("NewCases"),
        F.col("people_vaccinated").alias("Vaccinated"),
        F.col("new_deaths").alias("Deaths"),
    ).distinct()
    return tuples.orderBy("iso_code", "date", asc("NewCases"), asc("Vaccinated"), asc("Deaths"))


def daily_top_locations(
    landed: DataFrame, k: int = DEFAULT_K, exclude: Sequence[str] = DEFAULT_EXCLUDED_GROUPS
) -> DataFrame:
    """On every day, the k locations with the most cumulative cases."""
    rows = landed.where(
        F.col("day").isNotNull() & F.col("location").isNotNull() & ~F.col("location").isin(list(exclude))
    )
    per_day = rows.groupBy(F.col("day").alias("date"), "location").agg(
        F.max("total_cases").alias("Max_Total_Cases")
    )
    ranked = top_k_per_group(per_day, ["date"], [desc("Max_Total_Cases"), F.asc("location")], k)
    return ranked.select("date", "rank", "location", "Max_Total_Cases")


def daily_bottom_locations(landed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """On every day, the k locations with the fewest non-negative cumulative cases."""
    rows = landed.where(F.col("day").isNotNull() & (F.col("total_cases") >= 0))
    per_day = rows.groupBy(F.col("day").alias("date"), "location").agg(
        F.min("total_cases").alias("Min_Total_Cases")
    )
    ranked = top_k_per_group(per_day, ["date"], [F.asc("Min_Total_Cases"), asc("location")], k)
    return ranked.select("date", "rank", "location", "Min_Total_Cases")


# DuckDB SQL stating the result at default parameters.
TOP_DEATHS_EVERY_LOCATION_SQL = f"""{LANDED_CTE},
r AS (SELECT location, row_number() OVER (PARTITION BY location
        ORDER BY total_deaths DESC NULLS LAST, day ASC NULLS FIRST)::INTEGER AS rank,
        day AS date, total_deaths AS Deaths FROM p WHERE location IS NOT NULL)
SELECT * FROM r WHERE rank <= {DEFAULT_K}"""

SAMPLED_TREND_ALL_CODES_SQL = f"""{LANDED_CTE}
SELECT DISTINCT iso_code, day AS date, new_cases AS NewCases, people_vaccinated AS Vaccinated,
       new_deaths AS Deaths FROM p
WHERE iso_code IS NOT NULL AND day IN ({_sql_dates(DEFAULT_TREND_DATES)})
ORDER BY iso_code, date, NewCases NULLS FIRST, Vaccinated NULLS FIRST, Deaths NULLS FIRST"""

DAILY_TOP_LOCATIONS_SQL = f"""{LANDED_CTE},
g AS (SELECT day AS date, location, max(total_cases) AS Max_Total_Cases FROM p
      WHERE day IS NOT NULL AND location IS NOT NULL AND location NOT IN ({_sql_in(DEFAULT_EXCLUDED_GROUPS)})
      GROUP BY 1, 2),
r AS (SELECT date, row_number() OVER (PARTITION BY date ORDER BY Max_Total_Cases DESC NULLS LAST,
        location ASC)::INTEGER AS rank, location, Max_Total_Cases FROM g)
SELECT * FROM r WHERE rank <= {DEFAULT_K}"""

DAILY_BOTTOM_LOCATIONS_SQL = f"""{LANDED_CTE},
g AS (SELECT day AS date, location, min(total_cases) AS Min_Total_Cases FROM p
      WHERE day IS NOT NULL AND total_cases >= 0 GROUP BY 1, 2),
r AS (SELECT date, row_number() OVER (PARTITION BY date ORDER BY Min_Total_Cases ASC,
        location ASC NULLS FIRST)::INTEGER AS rank, location, Min_Total_Cases FROM g)
SELECT * FROM r WHERE rank <= {DEFAULT_K}"""
