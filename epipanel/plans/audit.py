"""Quality views of the landed rows: revisions, lateness, coverage, skew.

These look at the landing table as it arrives rather than at clean report
values: which location-days were published in several versions, how late
rows land, which locations carry the most rows (the skew a cluster job must
plan for) and a dimension of locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import lateness_deadline
from epipanel.operators.collapse import collapse_days, earliest, latest
from epipanel.operators.ranking import top_k
from epipanel.plans.reports import DEFAULT_K
from epipanel.plans.sql import LANDED_CTE
from epipanel.schema import MEASURE_COLUMNS


def revision_audit(landed: DataFrame) -> DataFrame:
    """Location-days published in more than one version, and how cases changed.

    A version is a distinct tuple of the nine measures, NULL equal to NULL.
    The first and last cumulative cases are the largest non-NULL values among
    the rows that landed earliest and latest.
    """
    rows = landed.where(F.col("location").isNotNull() & F.col("day").isNotNull())
    # Copies of a row collapse here, map-side, into one row with a count.
    distinct_rows = rows.groupBy("location", "day", "received_at", *MEASURE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n")
    )
    tc = F.col("total_cases")
    agg = distinct_rows.groupBy("location", "day").agg(
        F.count_distinct(F.struct(*MEASURE_COLUMNS)).alias("versions"),
        F.sum("_n").alias("rows"),
        # Earliest arrival; among its rows non-NULL first, then the largest value.
        earliest(F.col("received_at"), tc.isNull().alias("n"), (-tc).alias("v")).alias("_first"),
        latest(F.col("received_at"), tc.isNotNull().alias("n"), tc.alias("v")).alias("_last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "location",
        F.col("day").alias("date"),
        "versions",
        "rows",
        F.col("_first.key").alias("first_received"),
        F.col("_last.key").alias("last_received"),
        (-F.col("_first.v")).alias("first_total_cases"),
        F.col("_last.v").alias("last_total_cases"),
    )


def location_profile(landed: DataFrame) -> DataFrame:
    """A dimension of locations: code, continent, population, rows and span.

    The rows are first reduced per (location, code, continent) with a hash
    aggregation combined map-side; the text minimums and the distinct code
    count then run over a few rows per location.
    """
    rows = landed.where(F.col("location").isNotNull())
    per_code = rows.groupBy("location", "iso_code", "continent").agg(
        F.max("population").alias("population"),
        F.count(F.lit(1)).alias("rows"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("received_at").alias("last_received"),
    )
    return per_code.groupBy("location").agg(
        F.min("iso_code").alias("iso_code"),
        F.min("continent").alias("continent"),
        F.count_distinct("iso_code").alias("codes"),
        F.max("population").alias("population"),
        F.sum("rows").alias("rows"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max("last_received").alias("last_received"),
    )


def utc_date(ts_col: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def arrival_lag_distribution(landed: DataFrame) -> DataFrame:
    """Rows by how many days after their report day they landed."""
    rows = landed.where(F.col("day").isNotNull())
    lag = F.datediff(utc_date("received_at"), F.col("day")).alias("lag_days")
    return rows.groupBy(lag).agg(F.count(F.lit(1)).alias("rows"))


def preview_panel(panel: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows of continent, location and cumulative cases, as a quick look."""
    return panel.select("continent", "location", "total_cases").limit(n)


def approx_distinct_locations_per_day(landed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per day, an estimate of the distinct locations that reported.

    A mergeable HyperLogLog sketch per day: each task builds partial sketches
    (a few kilobytes at most per day), so the shuffle does not grow with the
    number of locations.  Small counts are held exactly in the sketch's list
    mode; large ones have about 1% relative standard error at the default
    size.
    """
    rows = landed.where(F.col("day").isNotNull() & F.col("location").isNotNull())
    return rows.groupBy(F.col("day").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("location", lg_config_k)).alias("locations_estimate")
    )


def approx_median_new_cases_by_continent(landed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per continent, approximate median and 90th percentile of daily new cases.

    Location-days are collapsed first; the quantiles come from a mergeable
    quantile sketch with rank error about 1/``accuracy`` of the count.
    """
    days = collapse_days(landed, ["new_cases"], keys=("continent", "location", "day")).where(
        F.col("new_cases").isNotNull()
    )
    q = days.groupBy("continent").agg(F.percentile_approx("new_cases", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("continent", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_locations_by_rows(landed: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The locations carrying the most landed rows, with their row counts.

    Counting per location is one aggregation with map-side combine, so the
    shuffle carries one partial count per location and task; the counts it
    gives are exact, well inside any error allowance of an estimate.
    """
    counts = (
        landed.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
    )
    return top_k(counts, [F.desc("rows_estimate"), F.asc("location")], k)


def late_revision_impact(landed: DataFrame, lateness_days: int = 7) -> DataFrame:
    """How much rows landing late change each continent's daily cumulative-cases peak.

    Per continent and report day: the largest cumulative cases among rows
    that landed before midnight UTC at the start of day + lateness + 1, the
    largest among all rows, and the change the late rows make (NULL when
    either side has no value).  One aggregation with map-side combine.
    """
    rows = landed.where(F.col("continent").isNotNull() & F.col("day").isNotNull())
    on_time = F.col("received_at") < lateness_deadline(F.col("day"), lateness_days)
    agg = rows.groupBy("continent", F.col("day").alias("date")).agg(
        F.max(F.when(on_time, F.col("total_cases"))).alias("on_time_peak"),
        F.max("total_cases").alias("final_peak"),
        F.sum(F.when(~on_time, 1).otherwise(0)).alias("late_rows"),
    )
    return agg.withColumn("change", F.col("final_peak") - F.col("on_time_peak"))


# DuckDB SQL stating the result.
REVISION_AUDIT_SQL = f"""{LANDED_CTE},
g AS (SELECT location, day, count(DISTINCT ({", ".join(MEASURE_COLUMNS)})) AS versions, count(*) AS rows,
             min(received_at) AS first_received, max(received_at) AS last_received
      FROM p WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT g.location, g.day AS date, versions, rows, first_received, last_received,
  (SELECT max(total_cases) FROM p WHERE p.location = g.location AND p.day = g.day
     AND p.received_at = g.first_received) AS first_total_cases,
  (SELECT max(total_cases) FROM p WHERE p.location = g.location AND p.day = g.day
     AND p.received_at = g.last_received) AS last_total_cases
FROM g WHERE versions >= 2"""

LOCATION_PROFILE_SQL = f"""{LANDED_CTE}
SELECT location, min(iso_code) AS iso_code, min(continent) AS continent, count(DISTINCT iso_code) AS codes,
       max(population) AS population, count(*) AS rows, min(day) AS first_day, max(day) AS last_day,
       max(received_at) AS last_received
FROM p WHERE location IS NOT NULL GROUP BY location"""

ARRIVAL_LAG_DISTRIBUTION_SQL = f"""{LANDED_CTE}
SELECT (CAST(timezone('UTC', received_at) AS DATE) - day)::INTEGER AS lag_days, count(*) AS rows
FROM p WHERE day IS NOT NULL GROUP BY 1"""

APPROX_TOP_LOCATIONS_BY_ROWS_SQL = f"""SELECT location, count(*) AS rows_estimate FROM daily_reports
WHERE location IS NOT NULL GROUP BY location ORDER BY rows_estimate DESC, location ASC LIMIT {DEFAULT_K}"""

LATE_REVISION_IMPACT_SQL = f"""{LANDED_CTE},
c AS (SELECT *, received_at < timezone('UTC', (day + INTERVAL 8 DAY)::TIMESTAMP) AS on_time FROM p
      WHERE continent IS NOT NULL AND day IS NOT NULL)
SELECT continent, day AS date, max(total_cases) FILTER (WHERE on_time) AS on_time_peak,
       max(total_cases) AS final_peak, count(*) FILTER (WHERE NOT on_time) AS late_rows,
       max(total_cases) - max(total_cases) FILTER (WHERE on_time) AS change
FROM c GROUP BY 1, 2"""
