"""Column names of tables that a step passes on unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame


def number_others(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` in the same column order, with numbered names for all columns but the ``used`` ones.

    A user's column can then have any name without clashing with those that a step
    adds; ``toDF(*docs.columns)`` gives the names back.
    """
    return docs.toDF(*(name if name in used else f"column_{i}" for i, name in enumerate(docs.columns)))
