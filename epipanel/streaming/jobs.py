"""The continuous jobs.

* ``feed_ingest``: deliveries from the manifest stream are loaded as in the
  incremental load; the ledger of loaded names skips redelivered names and
  makes a replayed batch a no-op.  Files with a wrong header width are
  quarantined with their lines.
* ``panel_upsert``: landed rows are merged into the curated table; the merge
  is an idempotent maximum, so replays and batch cuts do not matter.
* ``continent_peaks``: a streaming aggregation keeps each continent's
  running peaks in Spark's state store; each batch publishes the complete
  (one row per continent) result.
* ``hourly_arrivals``: rows and distinct locations per arrival hour; each
  batch appends its counts per hour and location, which are added up on read.
* ``daily_top_cases``: rows count when they land within the allowed
  lateness after their day; per-(day, location) maxima are merged into a
  stored state table, and a day's ranking is emitted once the arrival clock
  passes the end of its window.
* ``report_requests``: queued requests are dispatched as in the batch entry
  point; each batch runs its accepted requests once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.functions.dates import lateness_deadline
from epipanel.operators.joins import join_small
from epipanel.operators.ranking import top_k_per_group
from epipanel.plans import batch as batch_plans
from epipanel.plans import ingest
from epipanel.plans.reports import DEFAULT_K, _sql_in
from epipanel.plans.sql import LANDED_CTE
from epipanel.schema import DEFAULT_EXCLUDED_GROUPS, PANEL_SCHEMA
from epipanel.sources import feed, store
from epipanel.sources.landing import with_day
from epipanel.streaming.common import run_until_caught_up


def feed_ingest(deliveries: DataFrame, feed_lines: DataFrame, root: str) -> DataFrame:
    """Load each streamed delivery's file once into the appended panel at ``root``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            lines = join_small(feed_lines, batch.select("file_id"), "file_id", "left_semi", max_rows=2_000_000)
            wide = feed.bad_lines(lines).where(F.col("reason") == "header")
            store.append_once(wide, f"{root}/quarantine", f"epoch-{epoch}")
            ingest.append_new_files(batch, feed_lines, f"{root}/panel")
        finally:
            batch.unpersist()

    run_until_caught_up(deliveries, handle, f"{root}/_checkpoint")
    return store.read_table(deliveries.sparkSession, f"{root}/panel", PANEL_SCHEMA)


def panel_upsert(landed_rows: DataFrame, root: str) -> DataFrame:
    """Keep the curated table at ``root`` updated from a stream of landed rows."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                ingest.upsert_curated(
                    with_day(batch), f"{root}/curated", f"{root}/quarantine", batch_name=f"epoch-{epoch}"
                )
        finally:
            batch.unpersist()

    run_until_caught_up(landed_rows, handle, f"{root}/_checkpoint")
    current = ingest.read_curated(landed_rows.sparkSession, f"{root}/curated")
    if current is None:
        return ingest.curate_panel(with_day(landed_rows.sparkSession.createDataFrame([], landed_rows.schema)))
    return current


def continent_peaks(landed_rows: DataFrame, root: str) -> DataFrame:
    """Running peaks of cumulative deaths, cases and doses per continent."""
    peaks = (
        landed_rows.where(F.col("continent").isNotNull())
        .groupBy("continent")
        .agg(
            F.max("total_deaths").alias("peak_deaths"),
            F.max("total_cases").alias("peak_cases"),
            F.max("total_vaccinations").alias("peak_vaccinations"),
        )
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        store.publish(batch, f"{root}/peaks")

    run_until_caught_up(peaks, handle, f"{root}/_checkpoint", output_mode="complete")
    current = store.read_published(landed_rows.sparkSession, f"{root}/peaks")
    if current is None:
        return landed_rows.sparkSession.createDataFrame(
            [], "continent string, peak_deaths double, peak_cases double, peak_vaccinations double"
        )
    return current


HOURLY_COUNTS_SCHEMA = "hour_start timestamp, location string, rows bigint"


def hourly_arrivals(landed_rows: DataFrame, root: str) -> DataFrame:
    """Rows and distinct locations landing per UTC hour.

    Each batch appends its row counts per hour and location once, and reading
    adds them up.  Rows count however late the stream picks them up.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        hour = F.window("received_at", "1 hour")
        counts = batch.groupBy(hour.alias("w"), "location").agg(F.count(F.lit(1)).alias("rows"))
        store.append_once(
            counts.select(F.col("w.start").alias("hour_start"), "location", "rows"), f"{root}/hourly", f"epoch-{epoch}"
        )

    run_until_caught_up(landed_rows, handle, f"{root}/_checkpoint")
    counts = store.read_appended(landed_rows.sparkSession, f"{root}/hourly", HOURLY_COUNTS_SCHEMA)
    return counts.groupBy("hour_start").agg(
        F.sum("rows").alias("rows"), F.count_distinct("location").alias("locations")
    )


RANKING_SCHEMA = "date date, rank int, location string, Max_Total_Cases double"


def window_end(day_col, lateness_days: int):
    """The first instant at which a row of ``day_col`` lands too late."""
    return lateness_deadline(day_col, lateness_days)


def daily_top_cases(
    landed_rows: DataFrame,
    root: str,
    lateness_days: int,
    k: int = DEFAULT_K,
    exclude: Sequence[str] = DEFAULT_EXCLUDED_GROUPS,
    with_open_days: bool = True,
) -> DataFrame:
    """Per day, the k locations with most cumulative cases among rows landed in time.

    A row counts when its day and location are set, the location is not
    excluded, and it landed before the end of its day's window.  Each batch
    merges per-(day, location) maxima into the state table, advances the
    arrival clock, and emits (once, by day ledger) the rankings of days
    whose window has closed.  With ``with_open_days`` the result also ranks the
    days that are still open, by the rows so far.  Those rankings aren't stored:
    rows that a later run finds still count.
    """
    spark = landed_rows.sparkSession
    state_root = f"{root}/state"
    emitted_root = f"{root}/rankings"
    clock_root = f"{root}/clock"

    def counted(rows: DataFrame) -> DataFrame:
        days = with_day(rows)
        return days.where(
            F.col("day").isNotNull()
            & F.col("location").isNotNull()
            & ~F.col("location").isin(list(exclude))
            & (F.col("received_at") < window_end(F.col("day"), lateness_days))
        )

    def not_emitted(days: DataFrame) -> DataFrame:
        emitted = store.loaded_names(spark, emitted_root)
        if emitted is None:
            return days
        done = emitted.select(F.col("file_name").alias("_name"))
        return days.join(done, F.date_format("date", "yyyy-MM-dd") == F.col("_name"), "left_anti")

    def ranking(state: DataFrame) -> DataFrame:
        order = [F.desc_nulls_last("Max_Total_Cases"), F.asc("location")]
        return top_k_per_group(state, ["date"], order, k).select("date", "rank", "location", "Max_Total_Cases")

    def emit(state: DataFrame, days_to_rank: DataFrame) -> None:
        todo = not_emitted(days_to_rank)
        ranked = ranking(state.join(todo, "date", "left_semi")).persist()
        try:
            names = todo.select(F.date_format("date", "yyyy-MM-dd").alias("file_name")).distinct()
            if not names.isEmpty():
                store.append_load(ranked, names, emitted_root)
        finally:
            ranked.unpersist()

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            fresh = counted(batch).groupBy(F.col("day").alias("date"), "location").agg(
                F.max("total_cases").alias("Max_Total_Cases")
            )
            state = store.read_published(spark, state_root)
            merged = fresh if state is None else state.unionByName(fresh).groupBy("date", "location").agg(
                F.max("Max_Total_Cases").alias("Max_Total_Cases")
            )
            store.publish(merged, state_root)
            clock = batch.agg(F.max("received_at").alias("t"))
            old = store.read_published(spark, clock_root)
            if old is not None:
                clock = clock.unionByName(old).agg(F.max("t").alias("t"))
            store.publish(clock, clock_root)
            now = store.read_published(spark, clock_root).first()["t"]
            is_closed = window_end(F.col("date"), lateness_days) <= F.lit(now)
            current = store.read_published(spark, state_root)
            emit(current, current.select("date").distinct().where(is_closed))
            # Closed days are ranked and can take no more rows: keep only open days.
            if not current.where(is_closed).isEmpty():
                store.publish(current.where(~is_closed), state_root)
        finally:
            batch.unpersist()

    run_until_caught_up(landed_rows, handle, f"{root}/_checkpoint")
    closed = store.read_appended(spark, emitted_root, RANKING_SCHEMA)
    state = store.read_published(spark, state_root) if with_open_days else None
    return closed if state is None else closed.unionByName(ranking(not_emitted(state)))


def report_requests(requests: DataFrame, landed: DataFrame, root: str, out_root: str, show: bool = False) -> DataFrame:
    """Serve streamed report requests with the batch dispatch rules.

    Statuses are decided over every request seen so far (an exit reaches all
    later request ids of its batch, whenever they arrive).  Each micro-batch
    runs and exports its own accepted requests once; the epoch ledger keeps
    a replayed batch from running them again.
    """
    spark = requests.sparkSession
    seen_root = f"{root}/requests"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            ledger = store.loaded_names(spark, seen_root)
            if ledger is not None and not ledger.where(F.col("file_name") == f"epoch-{epoch}").isEmpty():
                return
            seen = store.read_appended(spark, seen_root, requests.schema)
            everything = seen.unionByName(batch)
            statuses = batch_plans.request_status(everything).join(batch.select("request_id"), "request_id", "left_semi")
            runs = statuses.where(F.col("status") == "run").join(batch.select("request_id", "out_dir"), "request_id")
            batch_plans.run_and_export(runs, landed, out_root, show, keep_existing=True)
            store.append_once(batch, seen_root, f"epoch-{epoch}")
        finally:
            batch.unpersist()

    run_until_caught_up(requests, handle, f"{root}/_checkpoint")
    everything = store.read_appended(spark, seen_root, requests.schema)
    return batch_plans.request_status(everything)


# DuckDB SQL stating the result for the streams whose final tables SQL can state.
CONTINENT_PEAKS_SQL = """SELECT continent, max(total_deaths) AS peak_deaths, max(total_cases) AS peak_cases,
       max(total_vaccinations) AS peak_vaccinations
FROM daily_reports WHERE continent IS NOT NULL GROUP BY continent"""

HOURLY_ARRIVALS_SQL = """SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) AS rows, count(DISTINCT location) AS locations
FROM daily_reports GROUP BY 1"""

DAILY_TOP_CASES_7_DAYS_LATE_SQL = f"""{LANDED_CTE},
c AS (SELECT * FROM p WHERE day IS NOT NULL AND location IS NOT NULL
        AND location NOT IN ({_sql_in(DEFAULT_EXCLUDED_GROUPS)})
        AND received_at < timezone('UTC', (day + INTERVAL 8 DAY)::TIMESTAMP)),
g AS (SELECT day AS date, location, max(total_cases) AS Max_Total_Cases FROM c GROUP BY 1, 2),
r AS (SELECT date, row_number() OVER (PARTITION BY date ORDER BY Max_Total_Cases DESC NULLS LAST,
        location ASC)::INTEGER AS rank, location, Max_Total_Cases FROM g)
SELECT * FROM r WHERE rank <= {DEFAULT_K}"""
