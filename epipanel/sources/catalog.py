"""Named tables and views in Spark's catalog, and conforming rows to the panel.

For users who work in SQL: register a DataFrame as a view, create the typed
panel table, append rows to it by position, drop it, and run parameterised
SQL against it.  Values reach SQL as named parameters, never by string
formatting, so names with quotes or commas are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.functions.csvtext import whole_number
from epipanel.functions.dates import parse_day
from epipanel.schema import PANEL_SCHEMA
from epipanel.sources import store


def register_view(df: DataFrame, name: str) -> None:
    """Name ``df`` for SQL in this session, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_panel_table(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create the empty typed panel table ``name`` unless it exists (Parquet)."""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(PANEL_SCHEMA)}) USING parquet{location}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table ``name`` and, for a managed table, its data; no error if absent."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def conform(df: DataFrame, schema: T.StructType = PANEL_SCHEMA, by: str = "position") -> DataFrame:
    """Rows of ``df`` in ``schema``'s columns and types.

    ``by="position"`` maps columns by order (the width must match);
    ``by="name"`` by column name.  Text that does not convert becomes NULL:
    dates are read as month/day/year text, whole numbers may carry a zero
    fraction, other values use ``try_cast``.
    """
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
        source = df.toDF(*[f.name for f in schema.fields])
    elif by == "name":
        source = df.select(*[f.name for f in schema.fields])
    else:
        raise ValueError("by is 'position' or 'name'")
    cols = []
    for f, (_, kind) in zip(schema.fields, source.dtypes):
        c = F.col(f.name)
        if kind == f.dataType.simpleString():
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, T.DateType) and kind == "string":
            cols.append(parse_day(c).alias(f.name))
        elif isinstance(f.dataType, T.LongType) and kind == "string":
            cols.append(whole_number(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return source.select(*cols)


def insert_positional(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by position.

    The rows are conformed to the table's schema first, so a wrong width
    fails before the table is touched.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    conform(df, target, by="position").write.insertInto(name)


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run ``sql`` with named parameters (``:name`` markers)."""
    return spark.sql(sql, args=params or None)


def _replace_entry(spark: SparkSession, name: str) -> None:
    """Free ``name`` in the catalog without deleting data.

    An earlier view or table over files elsewhere loses its entry only.  A managed
    table, whose files would go with it, is renamed to ``<name>_until_<id>``.
    """
    spark.catalog.dropTempView(name)
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_until_{store.new_id().replace('-', '_')}")
    else:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {name}")


def name_stored_panel(spark: SparkSession, name: str, root: str) -> None:
    """Let SQL read the panel stored at ``root`` as the table ``name``.

    The table has the 21 typed columns and replaces an earlier table or view of that
    name.  It reads the files of the newest version in place; if loads were appended
    since, a copy with their rows, as a table has one folder.  Call this after a load
    to make its rows visible.
    """
    path, loads = store.published_path(spark, root), store.later_loads(spark, root)
    if path is None or (loads is not None and not loads.isEmpty()):
        path = store.publish(store.read_table(spark, root, PANEL_SCHEMA), f"{root}/for-sql")
    _replace_entry(spark, name)
    create_panel_table(spark, name, path)
