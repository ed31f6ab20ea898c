import pytest
from pyspark.sql import functions as F

from epipanel.plans import ingest
from epipanel.sources import store
from epipanel.sources.landing import read_table


def test_failed_publish_leaves_the_previous_version(spark, scratch):
    root = str(scratch / "store-failed")
    good = spark.range(5).withColumnRenamed("id", "n")
    first = store.publish(good, root)
    failing = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception):
        store.publish(failing, root)
    assert store.published_path(spark, root) == first
    assert sorted(r["n"] for r in store.read_published(spark, root).collect()) == [0, 1, 2, 3, 4]


def test_append_once_skips_a_recorded_batch(spark, scratch):
    root = str(scratch / "store-once")
    rows = spark.range(3)
    assert store.append_once(rows, root, "batch-1")
    assert not store.append_once(rows, root, "batch-1")
    assert store.read_appended(spark, root, "id bigint").count() == 3


def test_quarantine_load_stores_panel_and_rejected_lines(spark, data_root, scratch):
    tables = str(data_root / "odd")
    lines = read_table(spark, tables, "feed_lines")
    panel_root, rejected_root = str(scratch / "q-panel"), str(scratch / "q-rejected")
    rejected = ingest.load_with_quarantine(lines, panel_root, rejected_root)
    assert rejected.columns == ["file_id", "line_no", "text", "reason"]
    assert rejected.count() > 0
    panel = store.read_published(spark, panel_root)
    assert panel is not None and panel.count() > 0
    kinds = {r["reason"] for r in rejected.select("reason").distinct().collect()}
    assert kinds <= {"header", "width", "date", "number"}
