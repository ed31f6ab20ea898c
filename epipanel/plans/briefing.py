"""The daily briefing: where each location stands on one day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import as_date
from epipanel.operators.collapse import collapse_days
from epipanel.plans.hospitals import hospital_capacity_pressure
from epipanel.plans.places import mend_location_names
from epipanel.plans.reports import DEFAULT_DAY
from epipanel.plans.snapshots import case_fatality_latest, vaccination_coverage_latest
from epipanel.sources.landing import with_day


def situation_report(landed: DataFrame, hospital_reports: DataFrame, day: dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Cases, deaths, fatality, vaccination and hospital pressure per location as of ``day``.

    Locations that reported in the seven days up to ``day`` have a row.  Daily counts are
    means over the reported days of a week; fatality and coverage are the latest known by
    then.  Later days don't count.  Names are mended first, so no location appears twice.
    """
    today = F.lit(as_date(day))
    known = with_day(mend_location_names(landed)).where(F.col("location").isNotNull() & (F.col("day") <= today))
    # Three figures read these rows; by now a location has few columns per day.
    days = collapse_days(known, ["new_cases", "new_deaths"]).where(F.col("day") > F.date_sub(today, 14))
    this_week = F.col("day") > F.date_sub(today, 7)
    weeks = days.groupBy("location").agg(
        F.avg(F.when(this_week, F.col("new_cases"))).alias("new_cases_7d"),
        F.avg(F.when(~this_week, F.col("new_cases"))).alias("previous_cases_7d"),
        F.avg(F.when(this_week, F.col("new_deaths"))).alias("new_deaths_7d"),
        F.max(this_week).alias("_reported"),
    )
    # A run of critical days may have begun long ago, so only later reports are left out.
    pressure = hospital_capacity_pressure(hospital_reports.where(F.col("report_day") <= today)).where(F.col("date") == today)
    return (
        weeks.where("_reported")
        .drop("_reported")
        .join(case_fatality_latest(known).select("location", "fatality_ratio"), "location", "left")
        .join(vaccination_coverage_latest(known).select("location", "coverage"), "location", "left")
        .join(pressure.select("location", "icu_occupancy", "pressure_days"), "location", "left")
    )
