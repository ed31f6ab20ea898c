"""CSV extracts of reports, and reading them back.

Reports are small ordered results that charting tools read as CSV.
``export_csv`` writes one headered file in report order, ``export_headerless``
writes headerless part files in parallel for results of any size.  A folder
is replaced only when this process wrote it before; an existing folder from
elsewhere is refused rather than deleted.  Dates are written month/day/year without padding, NULL
is an empty field, and text holding a comma or quote is quoted with doubled
quotes inside.

``copy_exports`` gives many folders a copy of exports that are already written:
one job writes the copies, however many there are.

``read_extract`` reads a folder back into typed columns (``F1..Fn`` for
headerless extracts, the report's names for headered ones) and
``read_export_lines`` also returns each data line's number in its file.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "dateFormat": "M/d/yyyy",
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    # Names keep their outer spaces in both directions.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Export folders this process has written; only these may be replaced.
_WRITTEN_HERE: set[str] = set()
_WRITTEN_LOCK = threading.Lock()


def _write_csv(df: DataFrame, out_dir: str, header: bool) -> None:
    """Write ``df`` as CSV into ``out_dir``.

    A folder this process wrote before is replaced; any other existing
    folder is refused (Spark raises that the path exists), so an export
    never deletes data it did not make.
    """
    key = out_dir.rstrip("/")
    with _WRITTEN_LOCK:
        ours = key in _WRITTEN_HERE
    writer = df.write.options(**CSV_OPTIONS).option("header", str(header).lower())
    writer.mode("overwrite" if ours else "errorifexists").csv(out_dir)
    with _WRITTEN_LOCK:
        _WRITTEN_HERE.add(key)


def export_csv(df: DataFrame, out_dir: str, header: bool = True) -> None:
    """Write ``df`` to ``out_dir`` as one CSV file in its order.

    Meant for report-sized results: the rows pass through one task so the
    file keeps the report's order (a sorted DataFrame's partitions are read
    back in order).  Writing the same folder again in this process replaces
    it; a folder written elsewhere is refused.
    """
    _write_csv(df.coalesce(1), out_dir, header)


def export_headerless(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` to ``out_dir`` as headerless CSV part files, one per partition.

    Replacement follows ``export_csv``.
    """
    _write_csv(df, out_dir, False)


def copy_exports(
    spark: SparkSession, staged: str, copies: Sequence[tuple[str, str]], keep_existing: bool = False
) -> None:
    """Give each folder of ``copies`` (name, folder) a copy of the export ``staged/name=<name>``.

    Meant for report-sized exports that many folders ask for; ``staged`` must be
    on the file system of the folders.  Tasks write the copies, in one job for all
    of them.  A folder appears with its complete file and has no ``_SUCCESS`` marker.
    Replacement follows ``export_csv``; with ``keep_existing`` a folder that exists
    is left as it is.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    texts = spark.read.text(staged, wholetext=True)

    def vacant(copy: tuple[str, str]) -> bool:
        folder = copy[1]
        if not files.exists(path(folder)):
            return True
        if keep_existing:
            log.info("keeping existing export %s", folder)
            return False
        if folder not in _WRITTEN_HERE:
            # Spark refuses the folder with its usual error.
            texts.write.mode("errorifexists").text(folder)
        return files.delete(path(folder), True)

    with ThreadPoolExecutor(max_workers=16) as pool:
        todo = [copy for copy, take in zip(copies, pool.map(vacant, copies)) if take]
    if not todo:
        return
    rows = spark.createDataFrame([(n, *copy) for n, copy in enumerate(todo)], "copy int, name string, folder string")
    rows = rows.join(F.broadcast(texts), "name")
    if files.getUri().getScheme() == "file":
        _write_to_shared_folders(rows)
    else:
        _write_and_move(rows, f"{staged}/_copies", [folder for _, folder in todo])
    with _WRITTEN_LOCK:
        _WRITTEN_HERE.update(folder for _, folder in todo)


def _write_to_shared_folders(rows: DataFrame) -> None:
    """Write each ``value`` as the CSV file of its ``folder``, on a disk that all tasks share."""

    def write(part) -> None:
        import os
        import uuid

        for row in part:
            folder = row.folder.removeprefix("file://").removeprefix("file:")
            # A hidden folder becomes the export when its file is complete.
            unfinished = f"{os.path.dirname(folder)}/.{uuid.uuid4().hex}"
            os.makedirs(unfinished)
            with open(f"{unfinished}/part-00000.csv", "w", encoding="utf-8", newline="") as file:
                file.write(row.value)
            try:
                os.rename(unfinished, folder)
            except OSError:
                # The folder is there: from another attempt of this task, or as parent of another export.
                os.replace(f"{unfinished}/part-00000.csv", f"{folder}/part-00000.csv")
                os.rmdir(unfinished)

    rows.select("folder", "value").foreachPartition(write)


def _write_and_move(rows: DataFrame, written: str, folders: Sequence[str]) -> None:
    """Write each ``value`` below ``written`` by its number ``copy``, then move it to that one of ``folders``."""
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(written).getFileSystem(spark._jsc.hadoopConfiguration())
    # The writer ends each value with a newline, which the file has already.
    text = F.regexp_replace("value", r"\n\z", "").alias("value")
    rows.select("copy", text).write.partitionBy("copy").text(written)

    def move(number: int, folder: str) -> None:
        copy = path(f"{written}/copy={number}")
        for file in files.listStatus(copy):
            files.rename(file.getPath(), path(copy, "part-00000.csv"))
        files.mkdirs(path(folder).getParent())
        if not files.rename(copy, path(folder)):
            raise OSError(f"cannot move an export to {folder}")

    with ThreadPoolExecutor(max_workers=16) as pool:
        for _ in pool.map(move, range(len(folders)), folders):
            pass


def remove_staged(spark: SparkSession, staged: str) -> None:
    """Remove a staging folder whose exports this process wrote."""
    path = spark._jvm.org.apache.hadoop.fs.Path(staged)
    if any(folder.startswith(f"{staged}/") for folder in _WRITTEN_HERE):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _schema(schema: T.StructType | str) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def headerless_schema(types: list[T.DataType]) -> T.StructType:
    """``F1..Fn`` columns of the given types."""
    return T.StructType([T.StructField(f"F{i + 1}", t, True) for i, t in enumerate(types)])


def read_extract(spark: SparkSession, folder: str, schema: T.StructType | str, header: bool = False) -> DataFrame:
    """Every data file in ``folder`` as typed rows; blank lines give no row.

    Headerless extracts usually take ``headerless_schema``; headered ones the
    report's own schema, with line 1 of each file skipped.  A field that does
    not parse as its type reads as NULL.
    """
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .schema(_schema(schema))
        .csv(folder)
    )


def read_export_lines(spark: SparkSession, folder: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """The data lines of a single-file export with their 1-based line numbers.

    The file is read as text and each line parsed with the report's schema;
    ``line_no`` counts the header, so the first data line is number 2 in a
    headered file.
    """
    st = _schema(schema)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in st.fields)
    lines = spark.read.text(folder).withColumn("_pos", F.monotonically_increasing_id())
    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_pos")).cast("bigint"))
    if header:
        numbered = numbered.where(F.col("line_no") > 1)
    parsed = numbered.where(F.col("value") != "").select(
        "line_no", F.from_csv(F.col("value"), ddl, CSV_OPTIONS).alias("r")
    )
    return parsed.select("line_no", *[F.col("r")[f.name].alias(f.name) for f in st.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, header: bool = True) -> DataFrame:
    """Read headered CSV files; without ``schema`` the column types are inferred.

    Inference makes an extra pass over the data; production loads should
    pass a schema (or parse lines with ``sources.feed``).
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(_schema(schema))
    return reader.csv(path)
