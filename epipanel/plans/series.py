"""Per-location time series over the landed panel.

Every analysis here first collapses repeated rows of a location-day to one
row (``operators.collapse``), with map-side combine before the shuffle.
After that a location holds at most one row per calendar day, so windows
partitioned by location stay bounded by the calendar span however skewed the
landed rows are.  Where several per-location steps follow each other the
collapsed rows are hash-partitioned by location once and every later
aggregate and window reuses that partitioning without another shuffle.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number, month_start, week_start
from epipanel.operators.collapse import collapse_days, spread_by
from epipanel.operators.joins import join_small
from epipanel.plans.sql import LANDED_CTE
from epipanel.session import ensure_workers_import_package


def monthly_totals(landed: DataFrame) -> DataFrame:
    """True monthly sums of daily cases and deaths per location."""
    days = collapse_days(landed, ["new_cases", "new_deaths"])
    return days.groupBy("location", month_start(F.col("day")).alias("month")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )


def yearly_totals(landed: DataFrame) -> DataFrame:
    """Daily cases and deaths summed per continent and calendar year."""
    days = collapse_days(landed, ["new_cases", "new_deaths"], keys=("continent", "location", "day"))
    return days.groupBy("continent", F.year("day").alias("year")).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )


def seven_day_average(landed: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of daily cases and deaths per location-day.

    Days without a row or value are skipped, not counted as zero.
    """
    days = collapse_days(landed, ["new_cases", "new_deaths"])
    w = Window.partitionBy("location").orderBy(day_number(F.col("day"))).rangeBetween(-6, 0)
    return days.select(
        "location",
        F.col("day").alias("date"),
        F.avg("new_cases").over(w).alias("new_cases_7d"),
        F.avg("new_deaths").over(w).alias("new_deaths_7d"),
    )


def weekly_growth_ratio(landed: DataFrame) -> DataFrame:
    """Weekly new cases per location and the ratio to the week before."""
    days = collapse_days(landed, ["new_cases"]).repartition("location")
    weeks = days.groupBy("location", week_start(F.col("day")).alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases")
    )
    prev = F.lag(F.struct("week_start", "new_cases")).over(Window.partitionBy("location").orderBy("week_start"))
    weeks = weeks.withColumn("_prev", prev)
    follows = F.col("_prev.week_start") == F.date_sub(F.col("week_start"), 7)
    growth = F.when(follows & (F.col("_prev.new_cases") > 0), F.col("new_cases") / F.col("_prev.new_cases"))
    return weeks.select("location", "week_start", "new_cases", growth.alias("growth"))


def test_positivity_weekly(landed: DataFrame) -> DataFrame:
    """Weekly share of tests that found cases, per location."""
    days = collapse_days(landed, ["new_cases", "new_tests"]).where(
        F.col("new_cases").isNotNull() & F.col("new_tests").isNotNull()
    )
    weeks = days.groupBy("location", week_start(F.col("day")).alias("week_start")).agg(
        F.sum("new_cases").alias("cases"), F.sum("new_tests").alias("tests")
    )
    return weeks.withColumn("positivity", F.when(F.col("tests") > 0, F.col("cases") / F.col("tests")))


def cumulative_breaks(
    landed: DataFrame, measures: tuple[str, ...] = ("total_cases", "total_deaths", "total_vaccinations")
) -> DataFrame:
    """Days where a cumulative measure falls below the location's previous value.

    The previous value is that of the latest earlier day with a value; days
    without a value neither break nor reset the comparison.
    """
    days = collapse_days(landed, list(measures))
    long = days.unpivot(["location", "day"], list(measures), "measure", "value").where(F.col("value").isNotNull())
    w = Window.partitionBy("location", "measure").orderBy("day")
    prev = long.select(
        "location",
        F.col("day").alias("date"),
        "measure",
        "value",
        F.lag("day").over(w).alias("previous_date"),
        F.lag("value").over(w).alias("previous_value"),
    )
    return prev.where(F.col("value") < F.col("previous_value"))


def missing_days(landed: DataFrame) -> DataFrame:
    """Per location, its reporting span and the days inside it without a row."""
    rows = landed.where(F.col("location").isNotNull() & F.col("day").isNotNull())
    span = rows.groupBy("location").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_present"),
    )
    width = F.datediff("last_day", "first_day") + 1
    return span.withColumn("days_missing", (width - F.col("days_present")).cast("bigint"))


def per_location_peak_day(landed: DataFrame) -> DataFrame:
    """Each location's largest daily cases, the first day reaching it, and its cumulative peak.

    Location-days are collapsed first (a missing day is one more group, kept
    for the cumulative peak); a window per location, at most one row per
    calendar day, finds the peak; the final aggregation reuses the window's
    partitioning.  All aggregations are hash aggregations.
    """
    days = landed.where(F.col("location").isNotNull()).groupBy("location", "day").agg(
        F.max("new_cases").alias("new_cases"), F.max("total_cases").alias("total_cases")
    )
    dated = F.when(F.col("day").isNotNull(), F.col("new_cases"))
    peak = F.max(dated).over(Window.partitionBy("location"))
    marked = days.withColumn("_peak", peak)
    reached = F.when(F.col("day").isNotNull() & (F.col("new_cases") == F.col("_peak")), F.col("day"))
    return marked.groupBy("location").agg(
        F.max("_peak").alias("peak_new_cases"),
        F.min(reached).alias("peak_day"),
        F.max("total_cases").alias("peak_total_cases"),
    )


def continent_daily_totals(landed: DataFrame) -> DataFrame:
    """Daily cases and deaths summed over each continent's locations, with how many reported."""
    days = collapse_days(landed, ["new_cases", "new_deaths"], keys=("continent", "location", "day"))
    return days.groupBy("continent", F.col("day").alias("date")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("locations"),
    )


def world_vs_countries(landed: DataFrame, world: str = "World") -> DataFrame:
    """Per day, the world aggregate's cumulative cases against the sum over continents' locations."""
    # Rows without a continent still count towards a location that has one that day.
    collapsed = landed.where(F.col("day").isNotNull()).groupBy("day", "location").agg(
        F.max("total_cases").alias("total"), F.max(F.col("continent").isNotNull()).alias("placed")
    )
    is_world = F.col("location") == F.lit(world)
    per_location = collapsed.where(is_world | F.col("placed")).select(
        "day", F.when(is_world, F.col("total")).alias("w"), F.when(F.col("placed"), F.col("total")).alias("c")
    )
    per_day = per_location.groupBy("day").agg(
        F.max("w").alias("world_total"), F.sum("c").alias("countries_total")
    )
    return per_day.select(
        F.col("day").alias("date"),
        "world_total",
        "countries_total",
        (F.col("world_total") - F.col("countries_total")).alias("difference"),
    )


DOUBLING_SCHEMA = "location string, date date, total_cases double, doubling_days int"


def _doubling_for_location(pdf: pd.DataFrame) -> pd.DataFrame:
    """Days since the latest earlier day at most half of each day's value.

    A stack keeps the earlier days that can still answer a query: values rise
    from bottom to top, and a day is dropped once a later day has a value no
    larger.  The latest earlier day with value <= x is then the highest stack
    entry with value <= x, found by binary search.
    """
    pdf = pdf.sort_values("day")
    stack_values: list[float] = []
    stack_days: list = []
    out_days, out_values, out_gaps = [], [], []
    for day, value in zip(pdf["day"].tolist(), pdf["total_cases"].tolist()):
        if value > 0:
            pos = bisect.bisect_right(stack_values, value / 2.0) - 1
            gap = (day - stack_days[pos]).days if pos >= 0 else None
            out_days.append(day)
            out_values.append(value)
            out_gaps.append(gap)
        while stack_values and stack_values[-1] >= value:
            stack_values.pop()
            stack_days.pop()
        stack_values.append(value)
        stack_days.append(day)
    return pd.DataFrame(
        {
            "location": pdf["location"].iloc[0] if len(pdf) else None,
            "date": out_days,
            "total_cases": out_values,
            "doubling_days": pd.array(out_gaps, dtype="Int32"),
        }
    )


def doubling_days(landed: DataFrame) -> DataFrame:
    """For each location-day with cases above 0, days taken for cases to double.

    The answer is the gap to the latest earlier day whose value is at most half
    of this day's; cumulative series can fall after corrections, so this is a
    search over earlier days rather than a running comparison.  Each location's
    collapsed series (one row per calendar day) is handled in one pandas batch.
    """
    ensure_workers_import_package(landed.sparkSession)
    days = collapse_days(landed, ["total_cases"]).where(F.col("total_cases").isNotNull())
    return spread_by(days, "location").groupBy("location").applyInPandas(_doubling_for_location, DOUBLING_SCHEMA)


# DuckDB SQL stating the result.
_COLLAPSE = "WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY location, day"

MONTHLY_TOTALS_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_cases) nc, max(new_deaths) nd FROM p {_COLLAPSE})
SELECT location, date_trunc('month', day)::DATE AS month, sum(nc) AS new_cases, sum(nd) AS new_deaths
FROM d GROUP BY 1, 2"""

YEARLY_TOTALS_SQL = f"""{LANDED_CTE},
d AS (SELECT continent, location, day, max(new_cases) nc, max(new_deaths) nd FROM p
      WHERE continent IS NOT NULL AND location IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3)
SELECT continent, year(day)::INTEGER AS year, sum(nc) AS new_cases, sum(nd) AS new_deaths
FROM d GROUP BY 1, 2"""

SEVEN_DAY_AVERAGE_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_cases) nc, max(new_deaths) nd FROM p {_COLLAPSE})
SELECT location, day AS date,
  avg(nc) OVER (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    AS new_cases_7d,
  avg(nd) OVER (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    AS new_deaths_7d
FROM d"""

WEEKLY_GROWTH_RATIO_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_cases) nc FROM p {_COLLAPSE}),
w AS (SELECT location, date_trunc('week', day)::DATE AS week_start, sum(nc) AS new_cases FROM d GROUP BY 1, 2)
SELECT a.location, a.week_start, a.new_cases,
       CASE WHEN b.new_cases > 0 THEN a.new_cases / b.new_cases END AS growth
FROM w a LEFT JOIN w b ON a.location = b.location AND b.week_start = a.week_start - INTERVAL 7 DAY"""

TEST_POSITIVITY_WEEKLY_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_cases) nc, max(new_tests) nt FROM p {_COLLAPSE})
SELECT location, date_trunc('week', day)::DATE AS week_start, sum(nc) AS cases, sum(nt) AS tests,
       CASE WHEN sum(nt) > 0 THEN sum(nc) / sum(nt) END AS positivity
FROM d WHERE nc IS NOT NULL AND nt IS NOT NULL GROUP BY 1, 2"""

CUMULATIVE_BREAKS_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(total_cases) tc, max(total_deaths) td, max(total_vaccinations) tv
      FROM p {_COLLAPSE}),
l AS (SELECT location, day, 'total_cases' AS measure, tc AS value FROM d WHERE tc IS NOT NULL
      UNION ALL SELECT location, day, 'total_deaths', td FROM d WHERE td IS NOT NULL
      UNION ALL SELECT location, day, 'total_vaccinations', tv FROM d WHERE tv IS NOT NULL),
q AS (SELECT location, day AS date, measure, value,
        lag(day) OVER (PARTITION BY location, measure ORDER BY day) AS previous_date,
        lag(value) OVER (PARTITION BY location, measure ORDER BY day) AS previous_value FROM l)
SELECT * FROM q WHERE value < previous_value"""

MISSING_DAYS_SQL = f"""{LANDED_CTE}
SELECT location, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_present,
       (max(day) - min(day) + 1 - count(DISTINCT day)) AS days_missing
FROM p WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY location"""

PER_LOCATION_PEAK_DAY_SQL = f"""{LANDED_CTE},
m AS (SELECT location, max(new_cases) FILTER (WHERE day IS NOT NULL) AS peak_new_cases,
             max(total_cases) AS peak_total_cases FROM p WHERE location IS NOT NULL GROUP BY location)
SELECT m.location, m.peak_new_cases,
       (SELECT min(day) FROM p WHERE p.location = m.location AND p.new_cases = m.peak_new_cases
        AND p.day IS NOT NULL) AS peak_day,
       m.peak_total_cases
FROM m"""

CONTINENT_DAILY_TOTALS_SQL = f"""{LANDED_CTE},
d AS (SELECT continent, location, day, max(new_cases) nc, max(new_deaths) nd FROM p
      WHERE continent IS NOT NULL AND location IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3)
SELECT continent, day AS date, sum(nc) AS new_cases, sum(nd) AS new_deaths, count(*) AS locations
FROM d GROUP BY 1, 2"""

WORLD_VS_COUNTRIES_SQL = f"""{LANDED_CTE},
d AS (SELECT day, CASE WHEN location = 'World' THEN max(total_cases) END AS w,
             CASE WHEN bool_or(continent IS NOT NULL) THEN max(total_cases) END AS c
      FROM p WHERE day IS NOT NULL GROUP BY day, location
      HAVING location = 'World' OR bool_or(continent IS NOT NULL))
SELECT day AS date, max(w) AS world_total, sum(c) AS countries_total, max(w) - sum(c) AS difference
FROM d GROUP BY day"""

DOUBLING_DAYS_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(total_cases) AS v FROM p {_COLLAPSE} HAVING max(total_cases) IS NOT NULL)
SELECT a.location, a.day AS date, a.v AS total_cases,
       (a.day - (SELECT max(b.day) FROM d b WHERE b.location = a.location AND b.day < a.day
                 AND b.v <= a.v / 2))::INTEGER AS doubling_days
FROM d a WHERE a.v > 0"""


def weekly_deaths_per_million(landed: DataFrame) -> DataFrame:
    """Weekly new deaths per million inhabitants, per location.

    Deaths are the collapsed daily values summed over the Monday-based week;
    the population is the location's largest reported value that week.
    """
    days = collapse_days(landed, ["new_deaths", "population"]).repartition("location")
    weeks = days.groupBy("location", week_start(F.col("day")).alias("week_start")).agg(
        F.sum("new_deaths").alias("new_deaths"), F.max("population").alias("population")
    )
    per_million = F.when(F.col("population") > 0, F.col("new_deaths") * 1_000_000 / F.col("population"))
    return weeks.withColumn("deaths_per_million", per_million)


def continent_share_of_world(landed: DataFrame, world: str = "World") -> DataFrame:
    """Per day, each continent aggregate's cumulative cases as a share of the world's.

    Continent aggregates are the rows without a continent whose location is
    the name of a continent used by other rows.  The continent names (a
    handful of values) and the world's days are broadcast after their row
    counts are checked.  Values are the largest non-NULL per
    location-day; share is NULL without a positive world value.
    """
    names = landed.where(F.col("continent").isNotNull()).select(F.col("continent").alias("location")).distinct()
    aggregates = join_small(landed.where(F.col("continent").isNull()), names, "location", "left_semi", max_rows=10_000)
    per_day = collapse_days(aggregates, ["total_cases"])
    world_days = collapse_days(landed.where(F.col("location") == F.lit(world)), ["total_cases"]).select(
        "day", F.col("total_cases").alias("world_total")
    )
    joined = join_small(per_day, world_days, "day", "left", max_rows=100_000)
    share = F.when(F.col("world_total") > 0, F.col("total_cases") / F.col("world_total"))
    return joined.select(
        F.col("day").alias("date"),
        F.col("location").alias("continent"),
        F.col("total_cases").alias("continent_total"),
        "world_total",
        share.alias("share"),
    )


def vaccination_pace(landed: DataFrame) -> DataFrame:
    """Weekly vaccination progress per location and the days left at that pace.

    For each location and Monday-based week with a value: the latest
    cumulative doses and people fully vaccinated in the week, the doses given
    and people newly fully vaccinated since the location's previous week with
    a value, its population, and the days until everyone is fully vaccinated
    if the pace held (NULL without progress or once covered).  The pace is the
    newly fully vaccinated over the days between the two values, so weeks
    without reports do not raise it.
    """
    days = collapse_days(landed, ["total_vaccinations", "people_fully_vaccinated", "population"]).repartition(
        "location"
    )
    tv, pfv = F.col("total_vaccinations"), F.col("people_fully_vaccinated")
    weeks = days.groupBy("location", week_start(F.col("day")).alias("week_start")).agg(
        F.max_by(tv, F.when(tv.isNotNull(), F.col("day"))).alias("total_vaccinations"),
        F.max_by(pfv, F.when(pfv.isNotNull(), F.col("day"))).alias("people_fully_vaccinated"),
        F.max("population").alias("population"),
        F.max(F.when(pfv.isNotNull(), F.col("day"))).alias("pfv_day"),
    )
    weeks = weeks.where(tv.isNotNull() | pfv.isNotNull())
    w = Window.partitionBy("location").orderBy("week_start")
    prev_tv = F.last(tv, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_pfv = F.last(pfv, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    prev_day = F.last("pfv_day", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    out = weeks.select(
        "location",
        "week_start",
        "total_vaccinations",
        "people_fully_vaccinated",
        "population",
        (tv - prev_tv).alias("doses"),
        (pfv - prev_pfv).alias("newly_fully_vaccinated"),
        F.date_diff("pfv_day", prev_day).alias("days_between"),
    )
    days_left = F.when(
        (F.col("newly_fully_vaccinated") > 0) & (F.col("population") > pfv),
        (F.col("population") - pfv) / (F.col("newly_fully_vaccinated") / F.col("days_between")),
    )
    return out.withColumn("days_to_full_coverage", days_left).drop("days_between")


VACCINATION_PACE_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(total_vaccinations) tv, max(people_fully_vaccinated) pfv, max(population) pop
      FROM p {_COLLAPSE}),
w AS (SELECT location, date_trunc('week', day)::DATE AS week_start,
             arg_max(tv, day) FILTER (WHERE tv IS NOT NULL) AS total_vaccinations,
             arg_max(pfv, day) FILTER (WHERE pfv IS NOT NULL) AS people_fully_vaccinated,
             max(pop) AS population, max(day) FILTER (WHERE pfv IS NOT NULL) AS pfv_day
      FROM d GROUP BY 1, 2),
v AS (SELECT * FROM w WHERE total_vaccinations IS NOT NULL OR people_fully_vaccinated IS NOT NULL),
l AS (SELECT *,
        total_vaccinations - last(total_vaccinations IGNORE NULLS) OVER (PARTITION BY location ORDER BY week_start
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS doses,
        people_fully_vaccinated - last(people_fully_vaccinated IGNORE NULLS) OVER (PARTITION BY location
          ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newly_fully_vaccinated,
        pfv_day - last(pfv_day IGNORE NULLS) OVER (PARTITION BY location
          ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS days_between
      FROM v)
SELECT location, week_start, total_vaccinations, people_fully_vaccinated, population, doses, newly_fully_vaccinated,
       CASE WHEN newly_fully_vaccinated > 0 AND population > people_fully_vaccinated
            THEN (population - people_fully_vaccinated) / (newly_fully_vaccinated / days_between) END AS days_to_full_coverage
FROM l"""


def tests_per_thousand_weekly(landed: DataFrame) -> DataFrame:
    """Weekly tests per thousand inhabitants, per location.

    Tests are the collapsed daily values summed over the Monday-based week;
    the population is the location's largest reported value that week.
    """
    days = collapse_days(landed, ["new_tests", "population"])
    weeks = days.groupBy("location", week_start(F.col("day")).alias("week_start")).agg(
        F.sum("new_tests").alias("new_tests"), F.max("population").alias("population")
    )
    per_thousand = F.when(F.col("population") > 0, F.col("new_tests") * 1000 / F.col("population"))
    return weeks.withColumn("tests_per_thousand", per_thousand)


def wave_periods(landed: DataFrame, share_of_peak: float = 0.25) -> DataFrame:
    """Per location, the waves: runs of reported days with a high seven-day average.

    The seven-day average of daily cases is computed per location-day (as in
    ``seven_day_average``); a day is "in a wave" when its average is at least
    ``share_of_peak`` of the location's highest average and above 0.  A wave
    is a run of consecutive reported days in a wave (gaps-and-islands with
    two windows over the location's days, at most one row per calendar day).
    Output per wave: its number, first and last day, reported days, and its
    highest average with the first day reaching it.
    """
    avg = seven_day_average(landed)
    by_day = Window.partitionBy("location").orderBy("date")
    peak = F.max("new_cases_7d").over(Window.partitionBy("location"))
    flagged = avg.withColumn(
        "_in", F.coalesce((F.col("new_cases_7d") >= peak * share_of_peak) & (F.col("new_cases_7d") > 0), F.lit(False))
    )
    starts = flagged.withColumn(
        "_start", F.col("_in") & ~F.coalesce(F.lag("_in").over(by_day), F.lit(False))
    ).withColumn("wave", F.sum(F.col("_start").cast("int")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    in_wave = starts.where(F.col("_in"))
    top = F.max(F.struct(F.col("new_cases_7d"), (-day_number(F.col("date"))).alias("d")))
    waves = in_wave.groupBy("location", "wave").agg(
        F.min("date").alias("start_day"),
        F.max("date").alias("end_day"),
        F.count(F.lit(1)).alias("days"),
        top.alias("_top"),
    )
    return waves.select(
        "location",
        F.col("wave").cast("int").alias("wave"),
        "start_day",
        "end_day",
        "days",
        F.col("_top.new_cases_7d").alias("peak_average"),
        F.date_from_unix_date(-F.col("_top.d")).alias("peak_day"),
    )


def growth_streak_alerts(landed: DataFrame, alert_days: int = 7) -> DataFrame:
    """Per location-day, how long the seven-day average has been rising, and an alert.

    ``streak_days`` counts the consecutive reported days, ending on this one,
    on which the seven-day average of daily cases was above the previous
    reported day's; ``alert`` is true from ``alert_days`` such days on.  The
    windows reuse the seven-day average's location partitioning.
    """
    avg = seven_day_average(landed)
    by_day = Window.partitionBy("location").orderBy("date")
    grew = F.coalesce(F.col("new_cases_7d") > F.lag("new_cases_7d").over(by_day), F.lit(False))
    marked = avg.withColumn("_grew", grew).withColumn(
        "_run", F.sum(F.when(F.col("_grew"), 0).otherwise(1)).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    )
    streak = F.row_number().over(Window.partitionBy("location", "_run").orderBy("date")) - 1
    out = marked.withColumn("streak_days", streak.cast("int"))
    return out.select(
        "location",
        "date",
        "new_cases_7d",
        "streak_days",
        (F.col("streak_days") >= alert_days).alias("alert"),
    )


GROWTH_STREAK_ALERTS_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_cases) nc FROM p {_COLLAPSE}),
a AS (SELECT location, day,
        avg(nc) OVER (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
          AS v FROM d),
g AS (SELECT *, coalesce(v > lag(v) OVER (PARTITION BY location ORDER BY day), false) AS grew FROM a),
r AS (SELECT *, sum(CASE WHEN grew THEN 0 ELSE 1 END) OVER (PARTITION BY location ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g)
SELECT location, day AS date, v AS new_cases_7d,
       (row_number() OVER (PARTITION BY location, run ORDER BY day) - 1)::INTEGER AS streak_days,
       (row_number() OVER (PARTITION BY location, run ORDER BY day) - 1) >= 7 AS alert
FROM r"""


TESTS_PER_THOUSAND_WEEKLY_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_tests) nt, max(population) pop FROM p {_COLLAPSE})
SELECT location, date_trunc('week', day)::DATE AS week_start, sum(nt) AS new_tests, max(pop) AS population,
       CASE WHEN max(pop) > 0 THEN sum(nt) * 1000 / max(pop) END AS tests_per_thousand
FROM d GROUP BY 1, 2"""

WAVE_PERIODS_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_cases) nc FROM p {_COLLAPSE}),
a AS (SELECT location, day,
        avg(nc) OVER (PARTITION BY location ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
          AS v FROM d),
f AS (SELECT *, coalesce(v >= 0.25 * max(v) OVER (PARTITION BY location) AND v > 0, false) AS w FROM a),
s AS (SELECT *, w AND NOT coalesce(lag(w) OVER (PARTITION BY location ORDER BY day), false) AS st FROM f),
n AS (SELECT *, sum(st::INTEGER) OVER (PARTITION BY location ORDER BY day
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wave FROM s),
g AS (SELECT location, wave, min(day) AS start_day, max(day) AS end_day, count(*) AS days, max(v) AS peak_average
      FROM n WHERE w GROUP BY 1, 2)
SELECT g.location, g.wave::INTEGER AS wave, start_day, end_day, days, peak_average,
       (SELECT min(n.day) FROM n WHERE n.location = g.location AND n.wave = g.wave AND n.w
          AND n.v = g.peak_average) AS peak_day
FROM g"""


WEEKLY_DEATHS_PER_MILLION_SQL = f"""{LANDED_CTE},
d AS (SELECT location, day, max(new_deaths) nd, max(population) pop FROM p {_COLLAPSE})
SELECT location, date_trunc('week', day)::DATE AS week_start, sum(nd) AS new_deaths, max(pop) AS population,
       CASE WHEN max(pop) > 0 THEN sum(nd) * 1000000 / max(pop) END AS deaths_per_million
FROM d GROUP BY 1, 2"""

CONTINENT_SHARE_OF_WORLD_SQL = f"""{LANDED_CTE},
n AS (SELECT DISTINCT continent AS location FROM p WHERE continent IS NOT NULL),
a AS (SELECT location, day, max(total_cases) AS v FROM p
      WHERE continent IS NULL AND location IN (SELECT location FROM n) AND day IS NOT NULL GROUP BY 1, 2),
w AS (SELECT day, max(total_cases) AS v FROM p WHERE location = 'World' AND day IS NOT NULL GROUP BY 1)
SELECT a.day AS date, a.location AS continent, a.v AS continent_total, w.v AS world_total,
       CASE WHEN w.v > 0 THEN a.v / w.v END AS share
FROM a LEFT JOIN w ON a.day = w.day"""
