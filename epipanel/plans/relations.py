"""How curves and attributes of places go together.

``regional_lead_lag`` finds by how many days one continent's case curve runs ahead of a
neighbour's.  ``attribute_outcome_correlation`` relates what is known of a location (age,
wealth, density, hospital beds) to its cases, deaths and vaccination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number
from epipanel.functions.statistics import correlation
from epipanel.operators.collapse import latest
from epipanel.operators.ranking import mean_ranks, top_k_per_group
from epipanel.plans.places import MENDED_CTE, mend_location_names
from epipanel.plans.series import CONTINENT_DAILY_TOTALS_SQL, continent_daily_totals
from epipanel.plans.sql import DAY_SQL
from epipanel.schema import ATTRIBUTE_COLUMNS
from epipanel.sources.landing import with_day

NEIGHBOURS = [
    ("Africa", "Asia"),
    ("Africa", "Europe"),
    ("Asia", "Europe"),
    ("Asia", "Oceania"),
    ("North America", "South America"),
]
MAX_LAG = 60
# Fewer common days than eight weeks say little about a lag.
LEAST_COMMON_DAYS = 56

ATTRIBUTES = [c for c in ATTRIBUTE_COLUMNS if c != "population"]
OUTCOMES = ["total_cases", "total_deaths", "people_fully_vaccinated"]


def weekly_curves(landed: DataFrame) -> DataFrame:
    """Per continent and day, the new cases of the seven days that end there.

    A day has no value unless all seven days have one.
    """
    week = Window.partitionBy("continent").orderBy(day_number(F.col("date"))).rangeBetween(-6, 0)
    cases = continent_daily_totals(landed).withColumn("_days", F.count("new_cases").over(week))
    return cases.select("continent", "date", F.when(F.col("_days") == 7, F.sum("new_cases").over(week)).alias("cases")).where(
        "cases IS NOT NULL"
    )


def regional_lead_lag(
    landed: DataFrame, pairs: Sequence[tuple[str, str]] = NEIGHBOURS, max_lag: int = MAX_LAG, least_days: int = LEAST_COMMON_DAYS
) -> DataFrame:
    """Per pair of continents, the lag at which their weekly case curves correlate best.

    A positive ``lag_days`` means that ``continent_b`` follows ``continent_a`` by as many days, and
    ``continent_a`` is the ``leader``.  Lags with fewer than ``least_days`` common days or with a
    constant curve don't count; a pair without any has NULLs.  Ties go to the smallest
    lag, then to the positive one.

    The curves hold one row per continent and calendar day, so comparing all lags is
    bounded by the calendar, however many rows landed.
    """
    spark = landed.sparkSession
    asked = spark.createDataFrame(list(dict.fromkeys(pairs)), "continent_a string, continent_b string")
    curves = weekly_curves(landed)
    first = curves.select(F.col("continent").alias("continent_a"), F.col("date").alias("day"), F.col("cases").alias("a"))
    second = curves.select(F.col("continent").alias("continent_b"), F.col("date").alias("_then"), F.col("cases").alias("b"))
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag_days")
    shifted = first.join(F.broadcast(asked), "continent_a").select("*", lags).withColumn("_then", F.date_add("day", F.col("lag_days")))
    compared = shifted.join(second, ["continent_b", "_then"]).groupBy("continent_a", "continent_b", "lag_days").agg(
        F.count("*").alias("common_days"),
        correlation("a", "b").alias("correlation"),
    )
    # Equal correlations can differ in their last digits.
    order = [F.desc(F.round("correlation", 12)), F.abs("lag_days"), F.desc("lag_days")]
    counted = compared.where(F.col("correlation").isNotNull() & (F.col("common_days") >= least_days))
    best = top_k_per_group(counted, ["continent_a", "continent_b"], order, 1)
    leader = F.when(F.col("lag_days") > 0, F.col("continent_a")).when(F.col("lag_days") < 0, F.col("continent_b"))
    return asked.join(best, ["continent_a", "continent_b"], "left").select(
        "continent_a", "continent_b", "lag_days", "correlation", "common_days", leader.alias("leader")
    )


def attribute_outcome_correlation(landed: DataFrame) -> DataFrame:
    """Rank correlation of every location attribute with every outcome per inhabitant.

    One row per attribute and outcome with the number of ``locations`` that have both.
    Locations take their largest attribute values and their latest counts; groups of
    locations (those without a continent) are left out.  Equal values share their mean
    rank; without two different values on each side the correlation is NULL.
    """
    rows = with_day(mend_location_names(landed)).where("location IS NOT NULL")
    newest = [latest(F.col("day"), F.col(o).alias("value"), when=F.col(o).isNotNull() & F.col("day").isNotNull()).alias(o) for o in OUTCOMES]
    attributes = [F.max(c).cast("double").alias(c) for c in ATTRIBUTES]
    # Reduced per location and day first, where copies and revisions combine in every task.
    by_day = rows.groupBy("location", "day").agg(
        F.max("continent").alias("continent"), *[F.max(c).alias(c) for c in ATTRIBUTE_COLUMNS + OUTCOMES]
    )
    places = by_day.groupBy("location").agg(F.max("continent").alias("continent"), F.max("population").alias("population"), *attributes, *newest)
    places = places.where("continent IS NOT NULL")
    sides = lambda names, value: F.explode(F.array(*[F.struct(F.lit(c).alias("name"), value(c).alias("value")) for c in names]))
    per_head = lambda o: F.when(F.col("population") > 0, F.col(o)["value"] / F.col("population"))
    both = places.select("*", sides(ATTRIBUTES, F.col).alias("x")).select("x", sides(OUTCOMES, per_head).alias("y"))
    both = both.where("x.value IS NOT NULL AND y.value IS NOT NULL").select(
        F.col("x.name").alias("attribute"), F.col("y.name").alias("outcome"), F.col("x.value").alias("x"), F.col("y.value").alias("y")
    )
    keys = ["attribute", "outcome"]
    ranked = both.join(mean_ranks(both, keys, "x", "rank_x"), [*keys, "x"]).join(mean_ranks(both, keys, "y", "rank_y"), [*keys, "y"])
    found = ranked.groupBy(*keys).agg(F.count("*").alias("locations"), correlation("rank_x", "rank_y").alias("rank_correlation"))
    pairs = landed.sparkSession.createDataFrame([(a, o) for a in ATTRIBUTES for o in OUTCOMES], "attribute string, outcome string")
    return pairs.join(found, keys, "left").select(*keys, F.coalesce("locations", F.lit(0)).alias("locations"), "rank_correlation")


# DuckDB SQL stating the results.
REGIONAL_LEAD_LAG_SQL = f"""WITH t AS ({CONTINENT_DAILY_TOTALS_SQL}),
w AS (SELECT continent, date, sum(new_cases) OVER s AS cases, count(new_cases) OVER s AS days FROM t
      WINDOW s AS (PARTITION BY continent ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)),
q(continent_a, continent_b) AS (VALUES {", ".join(map(str, NEIGHBOURS))}),
l AS (SELECT q.*, lag_days::INTEGER AS lag_days, corr(a.cases, b.cases) AS correlation, count(*) AS common_days
      FROM q JOIN w a ON a.continent = continent_a CROSS JOIN range(-{MAX_LAG}, {MAX_LAG} + 1) r(lag_days)
      JOIN w b ON b.continent = continent_b AND b.date = a.date + lag_days::INTEGER
      WHERE a.days = 7 AND b.days = 7 GROUP BY ALL
      HAVING count(*) >= {LEAST_COMMON_DAYS} AND min(a.cases) < max(a.cases) AND min(b.cases) < max(b.cases)),
m AS (FROM l QUALIFY row_number() OVER (PARTITION BY continent_a, continent_b
      ORDER BY round(correlation, 12) DESC, abs(lag_days), lag_days DESC) = 1)
SELECT continent_a, continent_b, lag_days, correlation, common_days,
       CASE WHEN lag_days > 0 THEN continent_a WHEN lag_days < 0 THEN continent_b END AS leader
FROM q LEFT JOIN m USING (continent_a, continent_b)"""

ATTRIBUTE_OUTCOME_CORRELATION_SQL = f"""{MENDED_CTE},
d AS (SELECT *, {DAY_SQL} AS day FROM m WHERE location IS NOT NULL),
g AS (SELECT location, max(population) AS people, {", ".join(f"max({a})::DOUBLE AS {a}" for a in ATTRIBUTES)},
      {", ".join(f"max(struct_pack(day := day, v := {o})) FILTER ({o} IS NOT NULL AND day IS NOT NULL).v AS {o}" for o in OUTCOMES)}
      FROM d GROUP BY location HAVING max(continent) IS NOT NULL),
x AS (SELECT location, attribute, x FROM g UNPIVOT (x FOR attribute IN ({", ".join(ATTRIBUTES)}))),
y AS (SELECT location, outcome, y / people AS y FROM g UNPIVOT (y FOR outcome IN ({", ".join(OUTCOMES)})) WHERE people > 0),
b AS (SELECT attribute, outcome, x, y,
             rank() OVER (PARTITION BY attribute, outcome ORDER BY x) + (count(*) OVER (PARTITION BY attribute, outcome, x) - 1) / 2 AS rx,
             rank() OVER (PARTITION BY attribute, outcome ORDER BY y) + (count(*) OVER (PARTITION BY attribute, outcome, y) - 1) / 2 AS ry
      FROM x JOIN y USING (location)),
a AS (SELECT * FROM (VALUES {", ".join(f"('{a}')" for a in ATTRIBUTES)}) n(attribute), (VALUES {", ".join(f"('{o}')" for o in OUTCOMES)}) o(outcome))
SELECT attribute, outcome, count(x) AS locations,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS rank_correlation
FROM a LEFT JOIN b USING (attribute, outcome) GROUP BY ALL"""
