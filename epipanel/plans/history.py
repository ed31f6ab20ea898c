"""Every published version of each location-day, with the time it was valid.

Arrivals are stored as they come and put in order when the history is read.  A row
that is processed late therefore takes its place among earlier versions, and it doesn't matter
in which order or how often rows are recorded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.plans.sql import DAY_SQL
from epipanel.schema import PANEL_COLUMNS, PANEL_SCHEMA
from epipanel.sources import store

ARRIVAL_SCHEMA = T.StructType([*PANEL_SCHEMA.fields, T.StructField("received_at", T.TimestampType())])
_KEYS = ["location", "date", "received_at"]


def _arrivals(rows: DataFrame) -> DataFrame:
    """One row per location, day and arrival time: each column's largest non-NULL value."""
    values = [c for c in PANEL_COLUMNS if c not in _KEYS]
    return rows.groupBy(*_KEYS).agg(*[F.max(c).alias(c) for c in values]).select(*PANEL_COLUMNS, "received_at")


def record_arrivals(landed: DataFrame, root: str) -> bool:
    """Add landed rows (with their parsed ``day``) to the arrivals at ``root``.

    Rows without a location or a valid day are left out.  The same set of rows is
    stored once; recording it again returns False.
    """
    known = landed.where("location IS NOT NULL AND day IS NOT NULL")
    rows = known.select(*[F.col("day").alias("date") if c == "date" else F.col(c) for c in PANEL_COLUMNS], "received_at")
    return store.append_once(_arrivals(rows), root, store.content_name(rows))


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every location-day recorded at ``root``.

    An arrival opens a version if any panel column differs from the arrival before it.
    The version is valid from ``valid_from`` until the next one's at ``valid_to``, which is NULL
    for the newest.  A location-day has at most one arrival per delivery, which
    bounds the windows.
    """
    arrivals = _arrivals(store.read_appended(spark, root, ARRIVAL_SCHEMA))
    in_order = Window.partitionBy("location", "date").orderBy("received_at")
    columns = F.struct(*PANEL_COLUMNS)
    opens = ~F.lag(columns).over(in_order).eqNullSafe(columns)
    versions = arrivals.withColumn("_opens", opens).where("_opens")
    return versions.select(*PANEL_COLUMNS, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"))


def panel_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The panel as it stood at ``moment``, with ``day`` and ``date`` as the reports read them."""
    at = F.lit(moment).cast("timestamp")
    valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid.withColumn("day", F.col("date")).withColumn("date", F.date_format("date", "M/d/yyyy")).drop("valid_from", "valid_to")


# DuckDB SQL stating the result.
_VALUES = [c for c in PANEL_COLUMNS if c not in ("location", "date")]
PANEL_HISTORY_SQL = f"""WITH a AS (SELECT location, {DAY_SQL} AS day, received_at, {", ".join(f"max({c}) AS {c}" for c in _VALUES)}
      FROM daily_reports WHERE location IS NOT NULL AND {DAY_SQL} IS NOT NULL GROUP BY 1, 2, 3),
v AS (SELECT * FROM a WINDOW w AS (PARTITION BY location, day ORDER BY received_at)
      QUALIFY row_number() OVER w = 1 OR lag(({", ".join(_VALUES)})) OVER w IS DISTINCT FROM ({", ".join(_VALUES)}))
SELECT {", ".join("day AS date" if c == "date" else c for c in PANEL_COLUMNS)}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY location, day ORDER BY received_at) AS valid_to FROM v"""
