"""Running reports by number, and the end-to-end report and chart run.

``request_status`` applies the dispatch rules to a whole table of queued
requests at once: within a batch, requests run in id order; the choice,
trimmed of white space, is compared as text; ``0`` ends the batch and every
later request of it is skipped; ``1`` to ``11`` run a report; anything else
is rejected and the batch goes on.  The first exit of each batch comes from
one aggregation, joined back to the requests, so a batch of any size is
handled by many tasks.

``run_reports`` then computes each requested report once, keeps it cached
while it is shown and exported to every folder that asked for it, and
releases it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.operators.joins import join_small
from epipanel.plans import charts
from epipanel.plans.reports import REPORT_COLUMNS, REPORTS
from epipanel.sources import store
from epipanel.sources.extracts import (
    copy_exports,
    export_csv,
    export_headerless,
    headerless_schema,
    read_export_lines,
    read_extract,
    remove_staged,
)

log = logging.getLogger(__name__)

STATUS_COLUMNS = ["request_id", "batch_id", "choice", "report", "status"]


def _trimmed_choice() -> Column:
    return F.regexp_replace(F.col("choice"), r"^\s+|\s+$", "")


def request_status(requests: DataFrame) -> DataFrame:
    """Each request with the report it names and its status."""
    choice = _trimmed_choice()
    exits = (
        requests.where(choice == "0")
        .groupBy("batch_id")
        .agg(F.min("request_id").alias("_exit_id"))
    )
    names = F.create_map(*[x for n, (name, _) in REPORTS.items() for x in (F.lit(str(n)), F.lit(name))])
    joined = join_small(requests, exits, "batch_id", "left", max_rows=1_000_000)
    status = (
        F.when(F.col("request_id") > F.col("_exit_id"), "skipped")
        .when(choice == "0", "exit")
        .when(choice.isin([str(n) for n in REPORTS]), "run")
        .otherwise("invalid")
    )
    out = joined.withColumn("status", status)
    report = F.when(F.col("status") == "run", F.try_element_at(names, choice))
    return out.select("request_id", "batch_id", "choice", report.alias("report"), "status")


def export_folder(out_root: str, out_dir: str, report: str) -> str:
    """Where a request's report goes: a folder named after the report inside
    the requested folder, so several reports of one batch keep their files."""
    return f"{out_root.rstrip('/')}/{out_dir.strip('/')}/{report}"


def run_reports(
    requests: DataFrame,
    landed: DataFrame,
    out_root: str | None = None,
    show: bool = True,
    on_result: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Run every accepted request over ``landed``; return the request statuses.

    Requests with an ``out_dir`` export their report as one headered CSV file
    into ``out_root/out_dir/<report name>``.  Each distinct report is computed once and cached for
    all the requests that name it.  The work list (distinct report and folder
    pairs, at most eleven reports) is the only thing brought to the driver.
    """
    statuses = request_status(requests).persist()
    runs = statuses.where(F.col("status") == "run").join(
        requests.select("request_id", "out_dir"), "request_id"
    )
    run_and_export(runs, landed, out_root, show, on_result)
    return statuses.select(*STATUS_COLUMNS)


def run_and_export(
    runs: DataFrame,
    landed: DataFrame,
    out_root: str | None,
    show: bool,
    on_result: Callable[[str, DataFrame], None] | None = None,
    keep_existing: bool = False,
) -> None:
    """Compute each ``report`` of ``runs`` once; show it and export it to every ``out_dir``.

    A report is written once, and one job then writes the copies for all folders,
    so the number of jobs doesn't grow with the requests.  With ``keep_existing`` a
    folder that an earlier attempt exported is kept as it is.
    """
    spark = landed.sparkSession
    work: dict[str, set[str | None]] = {}
    for row in runs.select("report", "out_dir").distinct().collect():
        work.setdefault(row["report"], set()).add(row["out_dir"])
    by_name = {name: fn for name, fn in REPORTS.values()}
    copies = sorted({(name, export_folder(out_root or "", d, name)) for name in work for d in work[name] if d is not None})
    if out_root is None and copies:
        raise ValueError("requests ask for exports; give out_root")
    exported = {name for name, _ in copies}
    staged = f"{(out_root or '').rstrip('/')}/_staged-{store.new_id()}"

    def run_one(name: str) -> DataFrame:
        result = by_name[name](landed).persist()
        try:
            if name in exported:
                export_csv(result, f"{staged}/name={name}")
            if show or on_result is not None:
                # Shown and handed over from the cache, in report order below.
                return result
        except BaseException:
            result.unpersist()
            raise
        result.unpersist()
        return None

    try:
        # Reports are independent jobs; a few threads let Spark run them side by side.
        with ThreadPoolExecutor(max_workers=4) as pool:
            done = dict(zip(sorted(work), pool.map(run_one, sorted(work))))
        if copies:
            copy_exports(spark, staged, copies, keep_existing)
    finally:
        if copies:
            remove_staged(spark, staged)
    for name in sorted(done):
        result = done[name]
        if result is None:
            continue
        try:
            if show:
                log.info("report %s", name)
                result.show(truncate=False)
            if on_result is not None:
                on_result(name, result)
        finally:
            result.unpersist()


def publish_reports(landed: DataFrame, root: str) -> str:
    """Export all eleven reports as the current publication at ``root``; return its folder.

    The folder holds one folder per report, named after it, with one headered CSV
    file.  It becomes current only when every report is written, so readers never
    see a mixture, and what a stopped run left is never read.  Any process may
    publish to the same ``root``: earlier publications stop being current, and their
    files stay until a retention job removes them.
    """
    spark = landed.sparkSession
    version, folder = store.new_version(root)
    # Independent small jobs; a few threads let Spark run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        for done in [pool.submit(export_csv, fn(landed), f"{folder}/{name}") for name, fn in REPORTS.values()]:
            done.result()
    store.make_current(spark, root, version, folder)
    return folder


PUBLISHED_SCHEMA = "report string, line_no bigint, entity string, date date, measure string, value double"


def read_publication(spark: SparkSession, root: str) -> DataFrame:
    """The current publication at ``root``: a row per report, data line and exported number.

    ``entity`` is the first exported column (location, continent or code); ``date`` is
    NULL for reports without one.  Without a publication there are no rows.
    """
    folder = store.published_path(spark, root)
    if folder is None:
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    parts = []
    for name, columns in REPORT_COLUMNS.items():
        entity, *others = columns
        measures = [c for c in others if c != "date"]
        schema = ", ".join(f"`{c}` {'string' if c == entity else 'date' if c == 'date' else 'double'}" for c in columns)
        lines = read_export_lines(spark, f"{folder}/{name}", schema)
        parts.append(
            lines.select(
                F.lit(name).alias("report"),
                "line_no",
                F.col(entity).alias("entity"),
                (F.col("date") if "date" in columns else F.lit(None).cast("date")).alias("date"),
                F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])),
            )
        )
    return reduce(DataFrame.union, parts)


# Report extracts that charting tools read headerless, with their column types.
HEADERLESS_EXTRACTS = {
    "location_top_cases": ["string", "date", "double"],
    "location_bottom_cases": ["string", "date", "double"],
    "snapshot_top_cases": ["string", "date", "double"],
    "snapshot_bottom_cases": ["string", "date", "double"],
}


def report_and_chart_run(panel_landed: DataFrame, out_root: str) -> DataFrame:
    """All eleven reports exported and read back, then the four chart datasets.

    Returns one row per artefact: its kind, name, folder and row count, and
    for extracts whether reading back gave the report's rows.
    """
    spark = panel_landed.sparkSession

    def extract(name_fn):
        name, fn = name_fn
        result = fn(panel_landed).persist()
        try:
            folder = f"{out_root}/extracts/{name}"
            if name in HEADERLESS_EXTRACTS:
                export_headerless(result, folder)
                types = [T._parse_datatype_string(t) for t in HEADERLESS_EXTRACTS[name]]
                back = read_extract(spark, folder, headerless_schema(types))
                back = back.toDF(*result.columns)
            else:
                export_csv(result, folder)
                back = read_extract(spark, folder, result.schema, header=True)
            same = back.exceptAll(result).isEmpty() and result.exceptAll(back).isEmpty()
            return ("extract", name, folder, result.count(), same)
        finally:
            result.unpersist()

    # The eleven exports are independent jobs; run a few side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        summary = list(pool.map(extract, [REPORTS[n] for n in sorted(REPORTS)]))
    datasets = {
        "chart_cases_by_continent": charts.chart_cases_by_continent(panel_landed),
        "chart_deaths_by_continent": charts.chart_deaths_by_continent(panel_landed),
        "chart_vaccinations_by_continent": charts.chart_vaccinations_by_continent(panel_landed),
        "chart_monthly_deaths": charts.chart_monthly_deaths(panel_landed),
    }
    for name, df in datasets.items():
        folder = f"{out_root}/charts/{name}"
        export_csv(df, folder)
        summary.append(("chart", name, folder, spark.read.option("header", "true").csv(folder).count(), None))
    return spark.createDataFrame(
        summary, "kind string, name string, folder string, rows bigint, read_back_equal boolean"
    )
