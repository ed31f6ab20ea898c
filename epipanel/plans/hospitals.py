"""Hospital occupancy per location and day.

Hospitals report on irregular days.  A report stands for its day and the six that follow,
until the next one, so every day sums over the hospitals heard from within a week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import day_number

CRITICAL_ICU = 0.85
# Days that a report stands for, its own included.
REPORT_DAYS = 7

_COUNTS = ("beds", "patients", "icu_beds", "icu_patients")


def latest_hospital_reports(reports: DataFrame) -> DataFrame:
    """The newest report per hospital, location and report day, NULL counts included."""
    keys = ["hospital_id", "location", "report_day"]
    known = reports.where("location IS NOT NULL AND report_day IS NOT NULL")
    newest = known.groupBy(*keys).agg(F.max(F.struct("received_at", "report_id", *_COUNTS)).alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}") for c in _COUNTS])


def _occupancy(patients: str, beds: str) -> Column:
    """Patients over beds of the hospitals that give both, NULL without beds."""
    both = F.col(patients).isNotNull() & F.col(beds).isNotNull()
    total = F.sum(F.when(both, F.col(beds)))
    return F.when(total > 0, F.sum(F.when(both, F.col(patients))) / total)


def hospital_capacity_pressure(reports: DataFrame, critical: float = CRITICAL_ICU) -> DataFrame:
    """Bed and intensive-care occupancy per location and day, and for how long it has been critical.

    ``pressure_days`` counts the days in a row, up to this one, with an intensive-care occupancy of
    ``critical`` or more.  A location has a row for each day on which a report of the last
    ``REPORT_DAYS`` days stands for one of its hospitals.
    """
    by_report = Window.partitionBy("hospital_id", "location").orderBy("report_day")
    following = F.date_sub(F.lead("report_day").over(by_report), 1)
    last = F.least(F.date_add("report_day", REPORT_DAYS - 1), following)
    stands = latest_hospital_reports(reports).withColumn("_last", last).withColumn("date", F.explode(F.sequence("report_day", "_last")))
    days = stands.groupBy("location", "date").agg(
        F.count("*").alias("hospitals"),
        _occupancy("patients", "beds").alias("occupancy"),
        _occupancy("icu_patients", "icu_beds").alias("icu_occupancy"),
    )
    # Days in a row keep the same distance to their number among the critical days.
    is_critical = F.coalesce(F.col("icu_occupancy") >= critical, F.lit(False)).alias("_critical")
    numbered = days.select("*", is_critical).withColumn(
        "_run", day_number(F.col("date")) - F.row_number().over(Window.partitionBy("location", "_critical").orderBy("date"))
    )
    in_run = F.row_number().over(Window.partitionBy("location", "_critical", "_run").orderBy("date"))
    pressure = F.when(F.col("_critical"), in_run).otherwise(0)
    return numbered.select("location", "date", "hospitals", "occupancy", "icu_occupancy", pressure.alias("pressure_days"))


# DuckDB SQL stating the result, day by day instead of report by report.
HOSPITAL_CAPACITY_PRESSURE_SQL = f"""WITH r AS (SELECT * FROM hospital_reports WHERE location IS NOT NULL AND report_day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hospital_id, location, report_day ORDER BY received_at DESC, report_id DESC) = 1),
a AS (SELECT r.*, report_day + i::INTEGER AS date FROM r, range({REPORT_DAYS}) t(i)
      QUALIFY row_number() OVER (PARTITION BY hospital_id, location, report_day + i::INTEGER ORDER BY report_day DESC) = 1),
d AS (SELECT location, date, count(*) AS hospitals,
             sum(patients) FILTER (beds IS NOT NULL) / nullif(greatest(sum(beds) FILTER (patients IS NOT NULL), 0), 0) AS occupancy,
             sum(icu_patients) FILTER (icu_beds IS NOT NULL)
               / nullif(greatest(sum(icu_beds) FILTER (icu_patients IS NOT NULL), 0), 0) AS icu_occupancy
      FROM a GROUP BY location, date),
c AS (SELECT *, max(CASE WHEN coalesce(icu_occupancy, 0) < {CRITICAL_ICU} THEN date END) OVER s AS calm,
             max(date) FILTER (before IS NULL OR before < date - 1) OVER s AS start
      FROM (SELECT *, lag(date) OVER (PARTITION BY location ORDER BY date) AS before FROM d)
      WINDOW s AS (PARTITION BY location ORDER BY date))
SELECT location, date, hospitals, occupancy, icu_occupancy,
       (date - greatest(coalesce(calm, DATE '1900-01-01'), start - 1))::INTEGER AS pressure_days
FROM c"""
