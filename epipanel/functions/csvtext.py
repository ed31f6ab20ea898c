"""Splitting and validating raw CSV lines inside Spark.

Delivered files are stored one line per row.  These expressions clean a line
(byte-order mark, trailing carriage return), split it on commas with
double-quote quoting (a doubled quote inside a quoted field is one quote) and
check field values, all as JVM-side column expressions so that parsing runs in
whole-stage code generation on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run (doubled quotes allowed inside) or any text without
# a comma.  A field starts at the start of the line or right after a comma;
# the lookbehind leaves that comma unconsumed so empty fields are kept.
FIELD_PATTERN = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'

# Plain decimal numbers: optional sign, digits with an optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Whole numbers, optionally written with a zero fraction such as 123.0.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

# Integers for type inference: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Decimal numbers for type inference, exponent allowed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BOM = "\ufeff"


def clean_line(line: Column, first_line: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r$", "")
    return F.when(first_line, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line as an array, quotes removed."""
    raw = F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def empty_to_null(value: Column) -> Column:
    return F.when(value != "", value)


def plain_double(value: Column) -> Column:
    """A plain decimal number as a double, NULL for anything else."""
    return F.when(value.rlike(PLAIN_DECIMAL_PATTERN), value.try_cast("double"))


def plain_float(value: Column) -> Column:
    return F.when(value.rlike(PLAIN_DECIMAL_PATTERN), value.try_cast("float"))


def whole_number(value: Column) -> Column:
    """A whole number, with or without a zero fraction, as a bigint."""
    digits = F.regexp_extract(value, r"^([+-]?[0-9]+)", 1)
    return F.when(value.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("bigint"))
