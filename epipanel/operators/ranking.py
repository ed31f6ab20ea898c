"""Top-k rankings, overall and per group.

``top_k`` keeps ``orderBy`` next to ``limit`` so Spark plans a
``TakeOrderedAndProject``: each task keeps its own best k rows and only those
reach the final merge, with no full sort.  ``top_k_per_group`` filters a
``row_number`` window; Spark inserts a partial window-group limit before the
shuffle, so even a group holding a third of all rows sends at most k rows per
map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` under ``order`` (a full, tie-free order)."""
    if k < 0:
        raise ValueError("k must not be negative")
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the smallest ``measure``, NULLs first, ties broken by ``ties``."""
    return top_k(df, [F.asc_nulls_first(measure), *[F.asc_nulls_first(t) for t in ties]], k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows of every group, numbered 1..k in ``rank_col``."""
    if k < 0:
        raise ValueError("k must not be negative")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def bound_for_top_groups(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    k: int,
    descending: bool = True,
    probe_rows: int | None = None,
) -> Column | None:
    """A filter that keeps every row that can matter for the top k groups.

    The groups are ranked by the largest (or, with ``descending=False``, the
    smallest) non-NULL ``value`` of their rows.  The best ``probe_rows`` rows
    are read with a top-k scan (no shuffle; only those rows reach the
    driver).  If they hold at least k distinct groups, the k-th of those
    groups' values is a bound: the top k groups all reach it, so rows on the
    wrong side of it cannot change the answer and are dropped before the
    grouping shuffle.  Returns None when the probe cannot prove a bound (for
    example when copies of a few groups fill it), and the caller keeps all
    rows.
    """
    if k <= 0:
        return None
    probe = probe_rows or max(100, 50 * k)
    order = F.desc(value) if descending else F.asc(value)
    best = rows.where(F.col(value).isNotNull()).select(*keys, value).orderBy(order).limit(probe).collect()
    first_seen: dict[tuple, float] = {}
    for r in best:
        first_seen.setdefault(tuple(r[c] for c in keys), r[value])
    if len(first_seen) < k:
        return None
    bound = sorted(first_seen.values(), reverse=descending)[k - 1]
    return F.col(value) >= F.lit(bound) if descending else F.col(value) <= F.lit(bound)


def mean_ranks(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean_rank") -> DataFrame:
    """The rank of every distinct ``value`` within its group, equal values sharing their mean.

    Returns ``keys``, ``value`` and ``name``, one row per distinct value; NULLs and NaNs have no
    rank.  Rows are counted per value first.  The running count then goes over
    narrow ranges of values, so a large group is ranked by many tasks.
    """
    v = F.col(value)
    known = df.where(v.isNotNull() & ~F.isnan(v.cast("double")))
    # Ranges in ascending order, about a hundredth of a value wide.
    near = F.floor(F.log2(F.abs(v)) * 64).cast("long") + 100_000
    band = F.when(v > 0, near).when(v < 0, -near).otherwise(0)
    counts = known.groupBy(*keys, value).agg(F.count("*").alias("_rows")).withColumn("_band", band)
    before_band = Window.partitionBy(*keys).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy(*keys, "_band").agg(F.sum("_rows").alias("_rows"))
    bands = bands.select(*keys, "_band", F.coalesce(F.sum("_rows").over(before_band), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_band").orderBy(value)
    running = counts.withColumn("_upto", F.sum("_rows").over(inside)).join(bands, [*keys, "_band"])
    mean = F.col("_before") + F.col("_upto") - (F.col("_rows") - 1) / 2
    return running.select(*keys, value, mean.alias(name))
