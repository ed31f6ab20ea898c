"""Collapsing repeated location-days and picking latest values.

Landed rows repeat: exact copies, revised re-sends and aggregates republished
for past days.  Most analyses first reduce a location-day to one row, each
measure taking its largest non-NULL value.  The reduction is a hash
aggregation with map-side combine, so a location that holds a large share of
all rows is pre-aggregated in every task before the shuffle; afterwards every
location holds at most one row per calendar day, which bounds all later
per-location windows by the length of the calendar span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collapse_days(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = ("location", "day"),
    how: str = "max",
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key, each measure its largest (or smallest) non-NULL value."""
    agg = {"max": F.max, "min": F.min}[how]
    if drop_null_keys:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    return df.groupBy(*keys).agg(*[agg(m).alias(m) for m in measures])


def latest(order_key: Column, *values: Column, when: Column | None = None) -> Column:
    """Aggregate: the struct of the largest ``order_key`` with its values.

    ``max(struct(key, v1, ...))`` orders by the key first and then by the
    values, so among rows sharing the latest key the largest values win.
    With ``when`` only rows meeting the condition take part.
    """
    s = F.struct(order_key.alias("key"), *values)
    return F.max(F.when(when, s) if when is not None else s)


def earliest(order_key: Column, *values: Column, when: Column | None = None) -> Column:
    """Aggregate: the struct of the smallest ``order_key`` with its values."""
    s = F.struct(order_key.alias("key"), *values)
    return F.min(F.when(when, s) if when is not None else s)


def spread_by(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into a fixed number of partitions.

    Used before per-key pandas steps: their cost is CPU per key, not bytes,
    so partitions should match the cluster's task slots instead of being
    coalesced by size.  The count is the larger of the default parallelism and
    ``spark.sql.shuffle.partitions``; the grouped step that follows reuses
    this partitioning without another shuffle.
    """
    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, key)
