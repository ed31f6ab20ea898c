"""Loading the panel table from delivered files and curating landed rows.

* ``refresh_panel`` / ``refresh_panel_by_name``: full reloads of the typed
  panel from every delivered file, published as a new complete version so a
  failed reload never leaves a half-written table.
* ``load_with_quarantine``: the positional load that also stores every
  rejected line with its reason.
* ``append_new_files``: the incremental load; a ledger of loaded file names
  makes it resumable after a stop and skips redelivered names.
* ``curate_panel`` / ``upsert_curated``: one row per location-day, the latest
  arrival winning, merged into a stored curated table.  The merge rule is a
  maximum over (arrival time, non-NULL, value), which is associative and
  idempotent: applying batches in any grouping, or a batch twice, gives the
  same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.operators.joins import join_small
from epipanel.plans.sql import LANDED_CTE
from epipanel.schema import PANEL_COLUMNS, PANEL_SCHEMA
from epipanel.sources import feed, store

CURATED_COLUMNS = PANEL_COLUMNS + ["received_at"]


def refresh_panel(feed_lines: DataFrame, root: str, show_preview: bool = True) -> DataFrame:
    """Reload the panel at ``root`` from all files, fields mapped by position."""
    rows = feed.panel_rows_by_position(feed_lines)
    path = store.publish(rows, root, feed.delivered_ids(feed_lines))
    panel = rows.sparkSession.read.schema(PANEL_SCHEMA).parquet(path)
    if show_preview:
        panel.select("continent", "location", "total_cases").show(10)
    return panel


def refresh_panel_by_name(feed_lines: DataFrame, root: str) -> DataFrame:
    """Reload the panel at ``root`` mapping fields by header name."""
    rows = feed.panel_rows_by_name(feed_lines)
    path = store.publish(rows, root, feed.delivered_ids(feed_lines))
    return rows.sparkSession.read.schema(PANEL_SCHEMA).parquet(path)


def load_with_quarantine(feed_lines: DataFrame, panel_root: str, quarantine_root: str) -> DataFrame:
    """Publish the lines that pass every check as the panel, and the others with reasons."""
    store.publish(feed.sound_panel_rows(feed_lines), panel_root, feed.delivered_ids(feed_lines))
    store.publish(feed.bad_lines(feed_lines), quarantine_root)
    return store.read_published(feed_lines.sparkSession, quarantine_root)


def pending_names(spark: SparkSession, feed_files: DataFrame, feed_lines: DataFrame, root: str) -> DataFrame:
    """Delivered file names that have lines to load and aren't in the stored panel yet."""
    ids = feed.delivered_ids(feed_lines)
    held = store.held_file_ids(spark, root)
    if held is not None:
        ids = ids.join(held, "file_id", "left_anti")
    names = join_small(feed_files, ids, "file_id", "left_semi", max_rows=2_000_000).select("file_name").distinct()
    ledger = store.later_loads(spark, root)
    if ledger is not None:
        names = names.join(ledger.select("file_name"), "file_name", "left_anti")
    return names


def append_new_files(feed_files: DataFrame, feed_lines: DataFrame, root: str) -> DataFrame:
    """Append the rows of every newly delivered file name once; return the table.

    The pending names are written first, so the rows loaded and the names
    recorded come from the same set even if deliveries keep arriving.  A
    stop at any point leaves either a complete load with its ledger entry or
    an unrecorded load that the next run replaces.  Rows that a full reload or
    anyone else published at ``root`` before stay, and files held by that
    version aren't loaded again.
    """
    spark = feed_files.sparkSession
    staged = f"{root}/pending/{store.new_id()}"
    pending_names(spark, feed_files, feed_lines, root).write.parquet(staged)
    names = spark.read.parquet(staged)
    if not names.isEmpty():
        ids = join_small(feed_files, names, "file_name", "left_semi", max_rows=500_000).select("file_id")
        rows = feed.panel_rows_by_position(join_small(feed_lines, ids, "file_id", "left_semi", max_rows=2_000_000))
        store.append_load(rows, names, root)
    return store.read_table(spark, root, PANEL_SCHEMA)


def _arrivals(rows: DataFrame, day: str) -> DataFrame:
    """One row per location, ``day`` and arrival time, each column its largest non-NULL value."""
    values = [c for c in PANEL_COLUMNS if c not in ("location", "date")]
    return rows.groupBy("location", day, "received_at").agg(*[F.max(c).alias(c) for c in values])


def curate_panel(rows: DataFrame) -> DataFrame:
    """One row per (location, day): the latest arrival's values.

    ``rows`` are landed rows with a parsed ``day`` (or curated rows, whose
    ``date`` is already a day).  Rows without location or day are left out.
    Among rows sharing the latest arrival, each column takes its largest
    non-NULL value.

    Plan: rows are first reduced per (location, day, arrival time), each
    column to its largest non-NULL value; this aggregation combines map-side,
    so any number of copies of one row costs one row per task.  A window per
    location-day then keeps the latest arrival; its groups hold one row per
    distinct arrival of that day, bounded by the number of deliveries, not by
    how many copies landed.
    """
    day = F.col("day") if "day" in rows.columns else F.col("date")
    keyed = rows.where(F.col("location").isNotNull() & day.isNotNull()).withColumn("_day", day)
    arrivals = _arrivals(keyed, "_day")
    newest = F.max("received_at").over(Window.partitionBy("location", "_day"))
    latest = arrivals.withColumn("_latest", newest).where(F.col("received_at") == F.col("_latest"))
    out = [F.col("_day").alias("date") if c == "date" else F.col(c) for c in PANEL_COLUMNS]
    return latest.select(*out, "received_at")


def rows_without_key(rows: DataFrame) -> DataFrame:
    """Landed rows that cannot be curated: no location or no valid day."""
    return rows.where(F.col("location").isNull() | F.col("day").isNull())


def upsert_curated(
    rows: DataFrame, root: str, quarantine_root: str | None = None, batch_name: str | None = None
) -> DataFrame:
    """Merge landed ``rows`` into the curated table at ``root``; return it.

    The table is stored by month of the report day.  Only months that ``rows`` have days
    of are read, merged and written again.

    Rows without a location or valid day go to ``quarantine_root`` under
    ``batch_name``, by default one made of their content.  A name is recorded once,
    so a repeated batch adds nothing.
    """
    spark = rows.sparkSession
    if quarantine_root is not None:
        rejected = rows_without_key(rows).drop("day")
        store.append_once(rejected, quarantine_root, batch_name or store.content_name(rejected))
    # Landed rows in the curated shape, merged with the stored rows in one
    # curation: the stored row of a key is just one more arrival of it.
    incoming = rows.select(
        *[F.col("day").alias("date") if c == "date" else F.col(c) for c in PANEL_COLUMNS], "received_at"
    ).where(F.col("location").isNotNull() & F.col("date").isNotNull())
    month = F.date_format("date", "yyyy-MM")
    months = sorted(row[0] for row in incoming.select(month).distinct().collect())
    if not months:
        stored = read_curated(spark, root)
        return curate_panel(incoming) if stored is None else stored
    folders = store.part_folders(spark, root)
    if folders:
        touched = [folders[m] for m in months if m in folders]
        stored = spark.read.parquet(*touched) if touched else None
    else:
        stored = store.read_published(spark, root)
        if stored is not None:
            # A table stored whole is taken over with all its months.
            months = sorted({*months, *(row[0] for row in stored.select(month).distinct().collect())})
    arrivals = _arrivals(incoming, "date")
    if stored is not None:
        arrivals = stored.select(*CURATED_COLUMNS).unionByName(arrivals.select(*CURATED_COLUMNS))
    # Neighbouring days share a task, so a month is written as few files, and the
    # curation needs no further shuffle.
    merged = curate_panel(arrivals.repartitionByRange("date", "location"))
    folders |= store.publish_parts(merged.withColumn("month", month), root, "month", months)
    return spark.read.parquet(*folders.values())


def read_curated(spark: SparkSession, root: str) -> DataFrame | None:
    """The curated table at ``root``, None if there is none."""
    folders = store.part_folders(spark, root)
    return spark.read.parquet(*folders.values()) if folders else store.read_published(spark, root)


# DuckDB SQL stating the result: the latest arrival per location-day, ties resolved
# column by column to the largest non-NULL value.
CURATE_PANEL_SQL = f"""{LANDED_CTE},
l AS (SELECT location, day, max(received_at) AS r FROM p
      WHERE location IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2)
SELECT {", ".join(
    "p.location" if c == "location" else "p.day AS date" if c == "date" else f"max(p.{c}) AS {c}"
    for c in PANEL_COLUMNS
)}, l.r AS received_at
FROM p JOIN l ON p.location = l.location AND p.day = l.day AND p.received_at = l.r
GROUP BY p.location, p.day, l.r"""
