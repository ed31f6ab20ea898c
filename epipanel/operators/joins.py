"""Joins with a side that is usually small.

A dimension-like side (one row per delivered file, per batch, per continent)
is broadcast only after its row count is measured and found under a bound
chosen for its row width; above the bound the join shuffles both sides and
adaptive execution splits skewed partitions.  Measuring first avoids
shuffling the large side only to learn afterwards that a broadcast would
have done.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = 1_000_000,
) -> DataFrame:
    """``big.join(small, on, how)``, broadcasting ``small`` when it has at most ``max_rows`` rows."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
