"""Stored tables that survive failed or repeated runs.

A table is plain Parquet under a root folder on shared storage and grows in these
ways, of which the first two may be mixed:

* **Published versions** (full reloads, upserts).  Each write goes to a new
  version folder; only after it completes is a row appended to the table's
  small ``_log`` dataset.  Readers take the newest logged version, so a
  reload that fails part-way leaves the previous table in place and a rerun
  simply publishes another complete version.
* **Appended loads** (incremental loads).  Each load writes its rows to its
  own folder and then appends the names of the files it loaded, with that
  folder, to the ``_ledger`` dataset.  Readers read exactly the folders the
  ledger lists.  A load that stops before its ledger entry is invisible and
  its files are loaded again by the next run, so no file is lost or counted
  twice.

* **Published parts** (upserts into large tables).  A write replaces whole parts of
  the table, such as months; the ``_parts`` dataset lists each part's folders, and
  readers take the newest one of every part.

A published version replaces the earlier versions and all loads appended before it;
``read_table`` reads the newest version with the loads that came after it.

Nothing here deletes: older versions and abandoned load folders stay until
an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version string, path string, published_at timestamp"
PARTS_SCHEMA = "part string, version string, path string"
LEDGER_SCHEMA = "file_name string, load_id string, path string, loaded_at timestamp"


def new_id() -> str:
    # Millisecond clock first so ids sort by creation time.
    return f"{int(time.time() * 1000):014d}-{uuid.uuid4().hex[:8]}"


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The dataset at ``path``, None if there is none; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_version(root: str) -> tuple[str, str]:
    """Name and folder of a version that is yet to be written."""
    version = new_id()
    return version, f"{root}/versions/{version}"


def make_current(spark: SparkSession, root: str, version: str, path: str) -> None:
    """Log a completely written version, which makes it the newest one."""
    entry = spark.createDataFrame([(version, path, dt.datetime.now(dt.timezone.utc))], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_log")


def publish(df: DataFrame, root: str, file_ids: DataFrame | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``root``.

    ``file_ids`` are the delivered files whose rows the version holds, so that a later
    incremental load doesn't add them again.
    """
    version, path = new_version(root)
    df.write.mode("errorifexists").parquet(path)
    if file_ids is not None:
        file_ids.select(F.col("file_id").cast("long")).write.parquet(f"{root}/held/{version}")
    make_current(df.sparkSession, root, version, path)
    return path


def _newest_version(spark: SparkSession, root: str) -> tuple[str | None, str | None]:
    log = _read_or_none(spark, f"{root}/_log", LOG_SCHEMA)
    newest = None if log is None else log.orderBy(F.desc("version")).select("version", "path").first()
    return (newest["version"], newest["path"]) if newest else (None, None)


def published_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None if none exists."""
    return _newest_version(spark, root)[1]


def held_file_ids(spark: SparkSession, root: str) -> DataFrame | None:
    """Delivered files that the newest version says it holds."""
    version, _ = _newest_version(spark, root)
    return None if version is None else _read_or_none(spark, f"{root}/held/{version}", "file_id bigint")


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest published version of the table at ``root``."""
    path = published_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def publish_parts(df: DataFrame, root: str, column: str, parts: Sequence[str]) -> dict[str, str]:
    """Replace the ``parts`` (values of ``column``) of the table at ``root`` by the rows of ``df``.

    ``df`` has rows of each of these parts and of no other.  Returns their new folders.
    """
    version, path = new_version(root)
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
    folders = {part: f"{path}/{column}={part}" for part in parts}
    entries = [(part, version, folder) for part, folder in folders.items()]
    df.sparkSession.createDataFrame(entries, PARTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_parts")
    return folders


def part_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest folder of each part of the table at ``root``."""
    log = _read_or_none(spark, f"{root}/_parts", PARTS_SCHEMA)
    if log is None:
        return {}
    return {r["part"]: r["path"] for r in log.groupBy("part").agg(F.max_by("path", "version").alias("path")).collect()}


def loaded_names(spark: SparkSession, root: str) -> DataFrame | None:
    """File names recorded in the ledger of the appended table at ``root``."""
    return _read_or_none(spark, f"{root}/_ledger", LEDGER_SCHEMA)


def append_load(rows: DataFrame, names: DataFrame, root: str) -> str:
    """Append one load: its rows first, then its file names to the ledger."""
    spark = rows.sparkSession
    load_id = new_id()
    path = f"{root}/loads/{load_id}"
    rows.write.mode("errorifexists").parquet(path)
    entries = names.select(
        "file_name",
        F.lit(load_id).alias("load_id"),
        F.lit(path).alias("path"),
        F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("loaded_at"),
    )
    entries.coalesce(1).write.mode("append").parquet(f"{root}/_ledger")
    return path


def later_loads(spark: SparkSession, root: str) -> DataFrame | None:
    """Ledger entries of the loads appended since the newest version; ids sort by time."""
    ledger, (version, _) = loaded_names(spark, root), _newest_version(spark, root)
    return ledger if ledger is None or version is None else ledger.where(F.col("load_id") > version)


def read_table(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest version of the table at ``root`` with every load appended since."""
    loads, path = later_loads(spark, root), published_path(spark, root)
    paths = [] if path is None else [path]
    if loads is not None:
        paths += sorted(row["path"] for row in loads.select("path").distinct().collect())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_appended(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed loads of the appended table at ``root``."""
    ledger = loaded_names(spark, root)
    paths = [] if ledger is None else [r["path"] for r in ledger.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(paths))


def content_name(rows: DataFrame) -> str:
    """A batch name that the same rows always get, in whatever order they come."""
    hashed = F.xxhash64(*rows.columns).cast("decimal(20, 0)")
    found = rows.agg(F.count("*").alias("n"), F.sum(hashed).alias("sum")).first()
    return f"rows-{found.n}-{found['sum'] or 0}"


def append_once(rows: DataFrame, root: str, batch_name: str) -> bool:
    """Append ``rows`` as the load named ``batch_name`` unless it is already recorded.

    Used for batches that may be retried, such as streaming micro-batches:
    the batch name goes into the ledger, so a retry finds it and adds nothing.
    """
    spark = rows.sparkSession
    ledger = loaded_names(spark, root)
    if ledger is not None and not ledger.where(F.col("file_name") == batch_name).isEmpty():
        return False
    append_load(rows, spark.createDataFrame([(batch_name,)], "file_name string"), root)
    return True
