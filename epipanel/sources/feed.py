"""Parsing delivered CSV files stored one line per row.

``feed_lines`` holds every delivered file as rows of (file_id, line_no,
line); line 1 is the header.  Files are parsed with column expressions only:
each line is cleaned, split into an array of fields and, for data lines,
typed into the 21 panel columns.  Nothing is collected, so a file of any
size parses across all executors; the per-file header (one row per file) is
joined back to its lines, and adaptive execution broadcasts it when its
measured size is small or splits a hot file across tasks when it is not.

Rules shared by every loader:

* a leading byte-order mark and trailing carriage returns are ignored, and
  lines that are empty after that give no row;
* fields split on commas with double-quote quoting, empty fields are NULL;
* a text column keeps its text; a date is month/day/four-digit-year text
  naming a real day; a number is a plain decimal; population is a whole
  number, with or without a zero fraction; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.csvtext import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    PLAIN_DECIMAL_PATTERN,
    WHOLE_NUMBER_PATTERN,
    clean_line,
    empty_to_null,
    plain_double,
    plain_float,
    split_fields,
    whole_number,
)
from epipanel.functions.dates import parse_day
from epipanel.operators.joins import join_small
from epipanel.schema import PANEL_COLUMNS, PANEL_FIELDS

PANEL_WIDTH = len(PANEL_COLUMNS)

# Per-file rows (a file id and a width or a few indexes) broadcast up to this
# many files; beyond it the per-file side is shuffle-joined.
FILE_ROWS_BROADCAST = 2_000_000


def split_lines(feed_lines: DataFrame) -> DataFrame:
    """Cleaned lines with their fields: file_id, line_no, text, fields, width, blank."""
    text = clean_line(F.col("line"), F.col("line_no") == 1)
    return (
        feed_lines.select("file_id", "line_no", text.alias("text"))
        .withColumn("fields", split_fields(F.col("text")))
        .withColumn("width", F.size("fields"))
        .withColumn("blank", F.col("text") == "")
    )


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its header fields and width."""
    return lines.where(F.col("line_no") == 1).select(
        "file_id", F.col("fields").alias("header"), F.col("width").alias("header_width")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header."""
    return lines.where((F.col("line_no") > 1) & ~F.col("blank"))


def _typed(value: Column, name: str, dtype) -> Column:
    kind = dtype.simpleString()
    if name == "date":
        return parse_day(value)
    if name == "population":
        return whole_number(value)
    if kind == "string":
        return value
    if kind == "double":
        return plain_double(value)
    if kind == "float":
        return plain_float(value)
    raise ValueError(f"no conversion for {name} {kind}")


def _panel_columns(value_of) -> list[Column]:
    return [
        _typed(empty_to_null(value_of(i, name)), name, dtype).alias(name)
        for i, (name, dtype) in enumerate(PANEL_FIELDS)
    ]


def panel_rows_by_position(feed_lines: DataFrame) -> DataFrame:
    """Panel rows of every file whose header has exactly 21 fields.

    Fields map to the panel columns by position whatever the header says;
    missing trailing fields are NULL and extra ones are dropped.  Repeated
    lines give repeated rows.
    """
    lines = split_lines(feed_lines)
    accepted = file_headers(lines).where(F.col("header_width") == PANEL_WIDTH).select("file_id")
    rows = join_small(data_lines(lines), accepted, "file_id", "left_semi", max_rows=FILE_ROWS_BROADCAST)
    return rows.select(*_panel_columns(lambda i, _: F.try_element_at("fields", F.lit(i + 1))))


def _trimmed(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))


def panel_rows_by_name(feed_lines: DataFrame) -> DataFrame:
    """Panel rows of every file whose header names all 21 panel columns.

    Header names are trimmed and matched exactly; each value goes to the
    column its header field names, extra names are ignored, a short line
    gives NULL for its missing fields.
    """
    lines = split_lines(feed_lines)
    headers = file_headers(lines).select("file_id", _trimmed(F.col("header")).alias("names"))
    has_all = None
    for name in PANEL_COLUMNS:
        c = F.array_contains("names", name)
        has_all = c if has_all is None else has_all & c
    index = headers.where(has_all).select(
        "file_id", *[F.array_position("names", name).cast("int").alias(f"_i_{name}") for name in PANEL_COLUMNS]
    )
    rows = join_small(data_lines(lines), index, "file_id", max_rows=FILE_ROWS_BROADCAST // 10)
    return rows.select(*_panel_columns(lambda _, name: F.try_element_at("fields", F.col(f"_i_{name}"))))


def checked_lines(feed_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its fields and its first failing check as ``reason``.

    ``header``: the file's header does not have 21 fields (every non-blank
    line of that file, header included); ``width``: a data line without 21
    fields; ``date``: a non-empty date that is not a real month/day/year day;
    ``number``: a non-empty numeric field that is not a plain decimal number
    (population must also be whole).  A line that passes has no reason.
    """
    lines = split_lines(feed_lines).where(~F.col("blank"))
    widths = file_headers(lines).select("file_id", "header_width")
    joined = join_small(lines, widths, "file_id", "left", max_rows=FILE_ROWS_BROADCAST)

    def field(i: int) -> Column:
        return F.try_element_at("fields", F.lit(i))

    date_text = field(4)
    bad_date = (date_text != "") & parse_day(date_text).isNull()
    bad_number = F.lit(False)
    for i in range(5, PANEL_WIDTH + 1):
        pattern = WHOLE_NUMBER_PATTERN if PANEL_COLUMNS[i - 1] == "population" else PLAIN_DECIMAL_PATTERN
        bad_number = bad_number | ((field(i) != "") & ~field(i).rlike(pattern))
    is_header = F.col("line_no") == 1
    reason = (
        F.when(F.coalesce(F.col("header_width"), F.lit(-1)) != PANEL_WIDTH, F.lit("header"))
        .when(is_header, F.lit(None))
        .when(F.col("width") != PANEL_WIDTH, F.lit("width"))
        .when(bad_date, F.lit("date"))
        .when(bad_number, F.lit("number"))
    )
    return joined.select("file_id", F.col("line_no").cast("int").alias("line_no"), "text", "fields", reason.alias("reason"))


def bad_lines(feed_lines: DataFrame) -> DataFrame:
    """Every rejected line with its text and reason."""
    return checked_lines(feed_lines).where(F.col("reason").isNotNull()).drop("fields")


def sound_panel_rows(feed_lines: DataFrame) -> DataFrame:
    """Panel rows of the data lines that pass every check, fields mapped by position."""
    passed = checked_lines(feed_lines).where(F.col("reason").isNull() & (F.col("line_no") > 1))
    return passed.select(*_panel_columns(lambda i, _: F.try_element_at("fields", F.lit(i + 1))))


def delivered_ids(feed_lines: DataFrame) -> DataFrame:
    """The ids of all files that have a header line."""
    return feed_lines.where(F.col("line_no") == 1).select("file_id").distinct()


def infer_column_types(feed_lines: DataFrame) -> DataFrame:
    """One row per file and header position with the type its values support.

    ``int`` when every non-empty value is an integer within 32 bits, else
    ``bigint`` within 64 bits, else ``double`` when every value is a decimal
    number (exponent allowed), else ``string``; a column without values is
    ``string``.  Values are counted with map-side combine per (file,
    position), so a large file is typed by all tasks together.
    """
    lines = split_lines(feed_lines)
    headers = file_headers(lines)
    values = (
        join_small(data_lines(lines), headers.select("file_id", "header_width"), "file_id", max_rows=FILE_ROWS_BROADCAST)
        .select("file_id", "header_width", F.posexplode("fields").alias("pos0", "value"))
        .where((F.col("pos0") < F.col("header_width")) & (F.col("value") != ""))
    )
    v = F.col("value")
    is_int = v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull()
    is_long = v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()
    is_decimal = v.rlike(DECIMAL_PATTERN) & v.try_cast("double").isNotNull()
    stats = values.groupBy("file_id", (F.col("pos0") + 1).cast("int").alias("position")).agg(
        F.bool_and(is_int).alias("all_int"),
        F.bool_and(is_long).alias("all_long"),
        F.bool_and(is_decimal).alias("all_decimal"),
    )
    names = headers.select("file_id", F.posexplode("header").alias("pos0", "name")).select(
        "file_id", (F.col("pos0") + 1).cast("int").alias("position"), "name"
    )
    typed = names.join(stats, ["file_id", "position"], "left")
    inferred = (
        F.when(F.col("all_int"), "int")
        .when(F.col("all_long"), "bigint")
        .when(F.col("all_decimal"), "double")
        .otherwise("string")
    )
    return typed.select("file_id", "position", "name", inferred.alias("inferred_type"))


def first_deliveries(feed_files: DataFrame) -> DataFrame:
    """Deliveries with ``is_repeat``: whether the name came earlier.

    Earlier means by delivery time, then file id.  The window partitions by
    file name, and a name holds only its own few deliveries.
    """
    w = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    return feed_files.withColumn("is_repeat", F.row_number().over(w) > 1)


def feed_file_summary(feed_files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Per delivery: repeat flag, header width and number of data lines of its name."""
    lines = split_lines(feed_lines)
    per_file = lines.groupBy("file_id").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("width"))).alias("header_fields"),
        F.count(F.when((F.col("line_no") > 1) & ~F.col("blank"), 1)).alias("data_lines"),
        F.max(F.when(F.col("line_no") == 1, 1)).alias("_has_header"),
    )
    names = feed_files.select("file_id", "file_name")
    per_name = (
        per_file.join(names, "file_id")
        .groupBy("file_name")
        .agg(F.max("header_fields").alias("header_fields"), F.sum("data_lines").alias("data_lines"))
    )
    deliveries = first_deliveries(feed_files)
    out = deliveries.join(per_name, "file_name", "left")
    return out.select(
        "file_id",
        "file_name",
        "delivered_at",
        "is_repeat",
        F.col("header_fields").cast("int").alias("header_fields"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )


def redelivered_files(feed_files: DataFrame) -> DataFrame:
    """File names delivered more than once, with how often and when."""
    g = feed_files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    return g.where(F.col("deliveries") > 1)


# DuckDB SQL stating the result for the manifest view.
REDELIVERED_FILES_SQL = """SELECT file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at
FROM feed_files GROUP BY file_name HAVING count(*) > 1"""
