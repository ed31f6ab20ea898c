"""Aggregates that Spark's own functions don't give in the form needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: str, y: str) -> Column:
    """The Pearson correlation of two columns, NULL if either never changes.

    ``corr`` raises a division by zero there.
    """
    vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))
