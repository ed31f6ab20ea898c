"""Latest-value and single-day snapshots per location or continent.

"Latest" picks first collapse each location-day (largest non-NULL value of
each measure), so a location has one row per day; ``max_by(value, day)`` is
then exact.  Both steps are hash aggregations with fixed-width buffers,
combined map-side before their shuffles, with no window or self-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import as_date, day_filter
from epipanel.operators.collapse import collapse_days
from epipanel.operators.ranking import top_k
from epipanel.plans.reports import DEFAULT_DAY, DEFAULT_K
from epipanel.plans.sql import LANDED_CTE
from epipanel.schema import CUMULATIVE_MEASURES


def as_of_snapshot(landed: DataFrame, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Each location's latest known cumulative cases on or before ``day``."""
    d = as_date(day)
    days = collapse_days(landed.where(F.col("day") <= F.lit(d)), ["total_cases"]).where(
        F.col("total_cases").isNotNull()
    )
    return days.groupBy("location").agg(
        F.max("day").alias("as_of_date"), F.max_by("total_cases", "day").alias("total_cases")
    )


def cases_per_million_snapshot(landed: DataFrame, day: dt.date | str = DEFAULT_DAY, k: int = DEFAULT_K) -> DataFrame:
    """On one day, the k locations with the most cumulative cases per million inhabitants."""
    d = as_date(day)
    rows = landed.where(day_filter("date", F.col("day"), [d]) & F.col("location").isNotNull())
    per_location = rows.groupBy("location").agg(
        F.max("total_cases").alias("total_cases"), F.max("population").alias("population")
    )
    usable = per_location.where(
        F.col("total_cases").isNotNull() & F.col("population").isNotNull() & (F.col("population") != 0)
    )
    shaped = usable.select(
        "location",
        F.lit(d).alias("date"),
        "total_cases",
        "population",
        (F.col("total_cases") * 1_000_000 / F.col("population")).alias("cases_per_million"),
    )
    return top_k(shaped, [F.desc("cases_per_million"), F.asc("location")], k)


def vaccination_coverage_latest(landed: DataFrame) -> DataFrame:
    """Each location's latest people fully vaccinated relative to its population."""
    days = collapse_days(landed, ["people_fully_vaccinated", "population"])
    pfv = F.col("people_fully_vaccinated")
    dated = F.when(pfv.isNotNull(), F.col("day"))
    agg = days.groupBy("location").agg(
        F.max(dated).alias("date"),
        F.max_by(pfv, dated).alias("people_fully_vaccinated"),
        F.max("population").alias("population"),
    )
    coverage = F.when(F.col("population") != 0, F.col("people_fully_vaccinated") / F.col("population"))
    return agg.where(F.col("date").isNotNull()).select(
        "location", "date", "people_fully_vaccinated", "population", coverage.alias("coverage")
    )


def case_fatality_latest(landed: DataFrame) -> DataFrame:
    """Each location's latest ratio of cumulative deaths to cumulative cases."""
    days = collapse_days(landed, ["total_cases", "total_deaths"]).where(
        F.col("total_cases").isNotNull() & F.col("total_deaths").isNotNull() & (F.col("total_cases") > 0)
    )
    pick = days.groupBy("location").agg(
        F.max("day").alias("date"),
        F.max_by("total_cases", "day").alias("total_cases"),
        F.max_by("total_deaths", "day").alias("total_deaths"),
    )
    return pick.withColumn("fatality_ratio", F.col("total_deaths") / F.col("total_cases"))


def continent_peaks_all_measures(landed: DataFrame) -> DataFrame:
    """Each continent's largest single value of every cumulative measure, in one pass."""
    names = {
        "total_cases": "peak_cases",
        "total_deaths": "peak_deaths",
        "total_tests": "peak_tests",
        "total_vaccinations": "peak_vaccinations",
        "people_vaccinated": "peak_people_vaccinated",
        "people_fully_vaccinated": "peak_people_fully_vaccinated",
    }
    return (
        landed.where(F.col("continent").isNotNull())
        .groupBy("continent")
        .agg(*[F.max(m).alias(names[m]) for m in CUMULATIVE_MEASURES])
    )


# DuckDB SQL stating the result at default parameters.
AS_OF_SNAPSHOT_SQL = f"""{LANDED_CTE}
SELECT location, max(day) AS as_of_date, max_by(total_cases, (day, total_cases)) AS total_cases FROM p
WHERE location IS NOT NULL AND day <= DATE '{DEFAULT_DAY.isoformat()}' AND total_cases IS NOT NULL
GROUP BY location"""

CASES_PER_MILLION_SNAPSHOT_SQL = f"""{LANDED_CTE},
g AS (SELECT location, max(total_cases) AS total_cases, max(population) AS population FROM p
      WHERE day = DATE '{DEFAULT_DAY.isoformat()}' AND location IS NOT NULL GROUP BY location)
SELECT location, DATE '{DEFAULT_DAY.isoformat()}' AS date, total_cases, population,
       total_cases * 1000000 / population AS cases_per_million FROM g
WHERE total_cases IS NOT NULL AND population IS NOT NULL AND population <> 0
ORDER BY cases_per_million DESC, location ASC LIMIT {DEFAULT_K}"""

VACCINATION_COVERAGE_LATEST_SQL = f"""{LANDED_CTE},
g AS (SELECT location, max(day) FILTER (WHERE people_fully_vaccinated IS NOT NULL) AS date,
             max(population) AS population FROM p
      WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY location),
v AS (SELECT location, day, max(people_fully_vaccinated) AS pfv FROM p
      WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY location, day)
SELECT g.location, g.date, v.pfv AS people_fully_vaccinated, g.population,
       CASE WHEN g.population <> 0 THEN v.pfv / g.population END AS coverage
FROM g JOIN v ON g.location = v.location AND g.date = v.day"""

CASE_FATALITY_LATEST_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(total_cases) tc, max(total_deaths) td FROM p
      WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2),
e AS (SELECT * FROM d WHERE tc IS NOT NULL AND td IS NOT NULL AND tc > 0),
l AS (SELECT location, max(day) AS day FROM e GROUP BY location)
SELECT e.location, e.day AS date, e.tc AS total_cases, e.td AS total_deaths, e.td / e.tc AS fatality_ratio
FROM e JOIN l USING (location, day)"""

CONTINENT_PEAKS_ALL_MEASURES_SQL = """SELECT continent, max(total_cases) AS peak_cases,
  max(total_deaths) AS peak_deaths, max(total_tests) AS peak_tests,
  max(total_vaccinations) AS peak_vaccinations, max(people_vaccinated) AS peak_people_vaccinated,
  max(people_fully_vaccinated) AS peak_people_fully_vaccinated
FROM daily_reports WHERE continent IS NOT NULL GROUP BY continent"""
