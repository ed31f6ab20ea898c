"""The typed 21-column panel and the names the analyses share."""

from __future__ import annotations

from pyspark.sql import types as T

# The panel's columns in their fixed positional order, with their types.
PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("iso_code", T.StringType()),
    ("continent", T.StringType()),
    ("location", T.StringType()),
    ("date", T.DateType()),
    ("total_cases", T.DoubleType()),
    ("new_cases", T.DoubleType()),
    ("total_deaths", T.DoubleType()),
    ("new_deaths", T.DoubleType()),
    ("new_tests", T.DoubleType()),
    ("total_tests", T.DoubleType()),
    ("total_vaccinations", T.DoubleType()),
    ("people_vaccinated", T.DoubleType()),
    ("people_fully_vaccinated", T.DoubleType()),
    ("population", T.LongType()),
    ("population_density", T.FloatType()),
    ("median_age", T.FloatType()),
    ("aged_65_older", T.FloatType()),
    ("aged_70_older", T.FloatType()),
    ("gdp_per_capita", T.FloatType()),
    ("hospital_beds_per_thousand", T.FloatType()),
    ("life_expectancy", T.FloatType()),
]

PANEL_COLUMNS: list[str] = [name for name, _ in PANEL_FIELDS]

PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])

TEXT_COLUMNS = ["iso_code", "continent", "location"]

# The nine measure columns, cumulative and daily, in panel order.
MEASURE_COLUMNS = PANEL_COLUMNS[4:13]

# Location attributes that follow the measures.
ATTRIBUTE_COLUMNS = PANEL_COLUMNS[13:]

CUMULATIVE_MEASURES = [
    "total_cases",
    "total_deaths",
    "total_tests",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
]

DAILY_MEASURES = ["new_cases", "new_deaths", "new_tests"]

# The income-group aggregates the snapshot reports leave out by default.
DEFAULT_EXCLUDED_GROUPS = ("High income", "Upper middle income", "Lower middle income")
