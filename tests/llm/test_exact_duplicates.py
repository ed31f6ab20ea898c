"""Exact duplicates against grouping in plain Python and against SQL."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from epipanel.llm import exact_duplicates, queries
from tests.oracle import assert_matches

# Made up for the test: copies, near misses, null and empty texts, a long text, repeated rows, rows without an id.
ROWS = [(i, f"text {i % 7}") for i in range(40)]
ROWS += [(50, "Text 1"), (51, "text 1 "), (52, None), (53, ""), (54, " "), (55, "é"), (56, "é")]
ROWS += [(57, "long " * 200_000), (58, "long " * 200_000), (59, "long " * 200_000 + "x")]
ROWS += [(60, "again"), (60, "again"), (60, "other"), (None, "text 1"), (None, "alone"), (None, "alone")]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    found = set()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        found |= {(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    return found


@pytest.mark.parametrize("content_hash", [F.md5, lambda content: F.substring(F.md5(content), 1, 1)], ids=["md5", "colliding"])
@pytest.mark.parametrize("large_share", [1 / 1000, 0.2, 2])
def test_groups_match_plain_grouping(spark, monkeypatch, content_hash, large_share):
    monkeypatch.setattr(exact_duplicates, "LARGE_SHARE", large_share)
    docs = spark.createDataFrame([(*row, "x", "y") for row in ROWS], "doc_id long, text string, hash string, keep_id string")
    found = exact_duplicates.mark_exact_duplicates(docs, content_hash=content_hash).collect()
    assert len(found) == len(set(ROWS))
    assert set(map(tuple, found)) == expected(ROWS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates.mark_exact_duplicates(docs).collect() == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_whole_table_matches_sql(spark, data_root, tables):
    folder = str(data_root / tables)
    assert_matches(queries.equal_texts(spark, folder), folder, exact_duplicates.EXACT_DUPLICATES_SQL)
