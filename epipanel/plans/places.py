"""One name per place, and gap-free daily series for it.

Landed rows spell some locations in several ways or leave the name out.
``mend_location_names`` brings each name under its most common spelling and fills
missing names from the location code.  ``complete_daily_series`` builds on it: every
calendar day of each location's span, with cumulative counts carried over days
without a report.

Both votes first count rows per landed text, combined in every task, so a location
with a third of all rows costs one row per task; the vote itself sees a few rows per
name or code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.operators.collapse import collapse_days
from epipanel.operators.joins import join_small
from epipanel.plans.sql import DAY_SQL
from epipanel.schema import CUMULATIVE_MEASURES, DAILY_MEASURES, PANEL_COLUMNS
from epipanel.sources.landing import with_day

# White space as \\s reads it in Unicode text.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# Rows of a vote (a landed text or a code, and a name) that are broadcast at most.
NAMES_BROADCAST = 500_000


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, _OUTER_SPACE, "")


def _most_common(counted: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key`` the ``value`` on most ``rows``, ties to the smallest text."""
    order = Window.partitionBy(key).orderBy(F.desc("rows"), F.asc(value))
    return counted.withColumn("_place", F.row_number().over(order)).where("_place = 1").select(key, value)


def mend_location_names(landed: DataFrame) -> DataFrame:
    """The landed rows with every location under one name; ``landed_location`` keeps the text.

    Texts that differ only in outer white space or letter case are one name.  It is
    spelt as on most rows, outer white space aside.  A row without a name gets the
    name that most named rows with its ``iso_code`` have; without such rows it stays
    NULL.  No row is lost or added, and mending the result again changes nothing.
    """
    text = _trimmed(F.col("location"))
    # A row per landed text and code; kept, as both votes and their size checks read it.
    counted = landed.groupBy("iso_code", "location").agg(F.count("*").alias("rows")).persist()
    counted = counted.withColumn("_clean", text).where("_clean <> ''").withColumn("_name", F.lower("_clean"))

    written_clean = counted.where(F.col("location") == F.col("_clean"))
    spellings = written_clean.groupBy("_name", F.col("location").alias("_spelling")).agg(F.sum("rows").alias("rows"))
    # A name that never comes without outer white space is spelt without it all the same.
    padded = counted.groupBy("_name", F.col("_clean").alias("_spelling")).agg(F.lit(0).cast("long").alias("rows"))
    spelling = _most_common(spellings.unionByName(padded), "_name", "_spelling")

    by_code = counted.where("iso_code IS NOT NULL").join(spelling, "_name").groupBy("iso_code", "_spelling")
    of_code = _most_common(by_code.agg(F.sum("rows").alias("rows")), "iso_code", "_spelling")

    named = landed.withColumn("_name", F.lower(text))
    named = join_small(named, spelling, "_name", "left", max_rows=NAMES_BROADCAST)
    named = join_small(named, of_code.withColumnRenamed("_spelling", "_of_code"), "iso_code", "left", max_rows=NAMES_BROADCAST)
    blank = F.coalesce(F.col("_name"), F.lit("")) == ""
    mended = F.when(blank, F.col("_of_code")).otherwise(F.col("_spelling"))
    columns = [mended.alias("location") if c == "location" else F.col(c) for c in landed.columns]
    return named.select(*columns, F.col("location").alias("landed_location"))


def complete_daily_series(landed: DataFrame) -> DataFrame:
    """Every day from each location's first to its last one, with its counts.

    ``reported`` tells whether the location has a row that day.  Daily counts are the
    day's own; cumulative counts are those of the latest day that has one.  Revised
    and repeated rows count by their largest value.  ``landed`` are landed rows;
    their names are mended first.
    """
    days = collapse_days(with_day(mend_location_names(landed)), DAILY_MEASURES + CUMULATIVE_MEASURES)
    # Each reported day also covers the days up to the next one, so no calendar is joined.
    by_day = Window.partitionBy("location").orderBy("day")
    carried = [F.last(m, ignorenulls=True).over(by_day).alias(m) for m in CUMULATIVE_MEASURES]
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day")).alias("_until")
    held = days.select("location", "day", *DAILY_MEASURES, *carried, until)
    every = held.select("*", F.explode(F.sequence("day", "_until")).alias("date"))
    reported = F.col("date") == F.col("day")
    return every.select(
        "location",
        "date",
        reported.alias("reported"),
        *[F.when(reported, F.col(m)).alias(m) for m in DAILY_MEASURES],
        *CUMULATIVE_MEASURES,
    )


# DuckDB SQL stating the results.
MENDED_CTE = r"""WITH t AS (SELECT *, regexp_replace(location, '^\s+|\s+$', '', 'g') AS clean FROM daily_reports),
s AS (SELECT lower(clean) AS name, clean AS spelling, count(*) FILTER (location = clean) AS n
      FROM t WHERE clean <> '' GROUP BY 1, 2),
v AS (SELECT name, spelling FROM s QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, spelling) = 1),
c AS (SELECT iso_code, spelling AS of_code FROM t JOIN v ON lower(clean) = name WHERE iso_code IS NOT NULL
      GROUP BY iso_code, spelling
      QUALIFY row_number() OVER (PARTITION BY iso_code ORDER BY count(*) DESC, spelling) = 1),
m AS (SELECT t.* REPLACE (CASE WHEN coalesce(clean, '') = '' THEN of_code ELSE spelling END AS location),
             t.location AS landed_location
      FROM t LEFT JOIN v ON lower(clean) = name LEFT JOIN c USING (iso_code))"""

MEND_LOCATION_NAMES_SQL = f"""{MENDED_CTE}
SELECT {", ".join(PANEL_COLUMNS)}, received_at, landed_location FROM m"""

COMPLETE_DAILY_SERIES_SQL = f"""{MENDED_CTE},
d AS (SELECT location, {DAY_SQL} AS day, {", ".join(f"max({m}) AS {m}" for m in DAILY_MEASURES + CUMULATIVE_MEASURES)}
      FROM m WHERE location IS NOT NULL AND {DAY_SQL} IS NOT NULL GROUP BY ALL),
a AS (SELECT location, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM d GROUP BY location)
SELECT a.location, a.date, d.day IS NOT NULL AS reported, {", ".join(DAILY_MEASURES)},
       {", ".join(f"last_value({m} IGNORE NULLS) OVER w AS {m}" for m in CUMULATIVE_MEASURES)}
FROM a LEFT JOIN d ON a.location = d.location AND a.date = d.day
WINDOW w AS (PARTITION BY a.location ORDER BY a.date)"""


CONSISTENT_MEASURES = ["total_cases", "total_deaths", "total_vaccinations"]


def consistent_daily_counts(landed: DataFrame) -> DataFrame:
    """Daily counts that are never negative, leave no day out and add up to the newest total.

    One row per location, measure and day from its first to its last value.  A later,
    lower total corrects the earlier ones; over days without a value the total rises
    by equal steps.  ``landed`` are landed rows; their names are mended first.
    """
    days = collapse_days(with_day(mend_location_names(landed)), CONSISTENT_MEASURES)
    measures = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in CONSISTENT_MEASURES]))
    values = days.select("location", "day", measures).where("value IS NOT NULL")
    by_day = Window.partitionBy("location", "measure").orderBy("day")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    totals = values.select("location", "measure", "day", F.min("value").over(onwards).alias("total"))
    # A value also covers the days since the one before it.
    before, day_before = F.lag("total").over(by_day), F.lag("day").over(by_day)
    steps = totals.select("*", F.coalesce(before, F.lit(0.0)).alias("_before"), F.coalesce(day_before, F.date_sub("day", 1)).alias("_since"))
    step = (F.col("total") - F.col("_before")) / F.date_diff("day", "_since")
    every = steps.select("*", step.alias("daily"), F.explode(F.sequence(F.date_add("_since", 1), F.col("day"))).alias("date"))
    cumulative = F.when(F.col("date") == F.col("day"), F.col("total")).otherwise(F.col("_before") + F.col("daily") * F.date_diff("date", "_since"))
    return every.select("location", "measure", "date", cumulative.alias("cumulative"), "daily")


CONSISTENT_DAILY_COUNTS_SQL = f"""{MENDED_CTE},
vals AS (SELECT location, day, measure, max(value) AS value FROM (SELECT *, {DAY_SQL} AS day FROM m)
      UNPIVOT (value FOR measure IN ({", ".join(CONSISTENT_MEASURES)}))
      WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
totals AS (SELECT location, measure, day, min(value) OVER (PARTITION BY location, measure ORDER BY day DESC) AS total FROM vals),
alldays AS (SELECT location, measure, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM totals GROUP BY location, measure),
between_values AS (SELECT a.*, coalesce(l.total, 0) AS low, coalesce(l.day, a.date - 1) AS since, h.total AS high, h.day AS until
      FROM alldays a ASOF LEFT JOIN totals l ON a.location = l.location AND a.measure = l.measure AND a.date > l.day
      ASOF JOIN totals h ON a.location = h.location AND a.measure = h.measure AND a.date <= h.day)
SELECT location, measure, date, CASE WHEN date = until THEN high ELSE low + (high - low) / (until - since) * (date - since) END AS cumulative,
       (high - low) / (until - since) AS daily FROM between_values"""
