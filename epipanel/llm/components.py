"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_IN_PART = 10_000


def parts_for(stored: DataFrame, rows: int = ROWS_IN_PART) -> int:
    """Partitions for a ``stored`` table at so many ``rows`` each.

    A shuffle writes files for each partition it reads, so small tables that are
    shuffled again and again would fill the disks with nearly empty files.
    """
    return stored.count() // rows + 1


def in_few_parts(stored: DataFrame, rows: int = ROWS_IN_PART) -> DataFrame:
    """``stored`` in at most ``parts_for`` it partitions."""
    return stored.coalesce(parts_for(stored, rows))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (columns ``a`` and ``b``): ``id``, ``component``.

    Labels spread over the links and then jump to their own label's label, so the
    rounds grow with the logarithm of a component's width.  Each round is stored
    in the checkpoint folder; the driver sees only whether a label changed.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct().checkpoint()
    parts = parts_for(both)
    both = both.coalesce(parts)
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).coalesce(parts).checkpoint()
    while True:
        heard = both.join(labels, both["b"] == labels["id"]).coalesce(parts).groupBy("a").agg(F.min("component").alias("heard"))
        spread = labels.join(heard, labels["id"] == heard["a"]).select("id", F.col("component").alias("before"), F.least("component", "heard").alias("component")).coalesce(parts)
        above = spread.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
        jumped = spread.join(above, F.col("component") == F.col("_id")).select("id", "before", F.least("component", "_component").alias("component")).coalesce(parts).checkpoint()
        labels = jumped.select("id", "component")
        if jumped.where("component <> before").isEmpty():
            return labels
