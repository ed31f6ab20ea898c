"""Exact duplicates: documents whose texts are the same bytes.

Texts meet by a 128-bit hash of their bytes.  The aggregation groups on the bytes
as well, so two texts that share a hash stay apart, and copies combine in every
task before they move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group with at least this share of all rows is joined by broadcast; there can
# be no more than its inverse of them.
LARGE_SHARE = 1 / 1000

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def mark_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text", content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest id.

    Returns ``id_column``, ``keep_id`` (the one that stays), ``group_size`` (rows with
    this text), ``kept`` and ``text_sha256``; other columns of ``docs`` are ignored.
    Texts are compared as they are, byte by byte; null counts as empty.  Rows that
    repeat both id and text are one document, returned once and counted each time in
    ``group_size``.  A null id is less than any other and stays only in a group
    without ids.  An empty table gives no rows.
    """
    content = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_column).alias("id"), content.alias("content")).withColumn("hash", content_hash(F.col("content")))
    digest = F.sha2("content", 256).alias("digest")
    # Read several times, and small: one row per text without the text.
    groups = rows.groupBy("hash", "content").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.select("hash", digest, "keep_id", "group_size").checkpoint()
    members = rows.select("id", "hash", digest).distinct().checkpoint()

    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") >= max(2.0, total * LARGE_SHARE)
    same_text = ["hash", "digest"]
    in_large = members.join(F.broadcast(groups.where(large)), same_text)
    others = members.join(F.broadcast(groups.where(large).select(same_text)), same_text, "left_anti")
    found = in_large.unionByName(others.join(groups.where(~large), same_text))
    return found.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
