"""Named analyses, each a function of a session and a landing folder.

Every function reads the landed tables under ``tables`` (one
``<name>.parquet`` dataset per table), runs one analysis and returns its
DataFrame without collecting it.  Parameters default to the values the
analyses were defined with.  Where an analysis also writes (exports, stored
tables, streaming progress), the folder comes from an argument or, when none
is given, from a fresh run folder under the session's shared state folder
(``epipanel.session.state_root``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipanel.plans import (
    audit,
    batch,
    briefing,
    charts,
    history,
    hospitals,
    ingest,
    models,
    places,
    rankings,
    relations,
    reports,
    series,
    snapshots,
)
from epipanel.session import new_run_folder, state_root
from epipanel.sources import catalog, feed
from epipanel.sources.extracts import (
    export_csv,
    export_headerless,
    headerless_schema,
    read_export_lines,
    read_extract,
)
from epipanel.sources.landing import as_landed, landed_reports, read_table
from epipanel.streaming import jobs
from epipanel.streaming.common import stream_table


def _report(spark: SparkSession, tables: str, name: str, out_dir: str | None, **params) -> DataFrame:
    result = reports.REPORTS_BY_NAME[name](landed_reports(spark, tables), **params)
    if out_dir is not None:
        export_csv(result, out_dir)
    return result


def location_top_deaths(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 1: one location's rows with the highest cumulative deaths."""
    return _report(spark, tables, "location_top_deaths", out_dir, **params)


def location_top_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 2: one location's days with the highest cumulative cases."""
    return _report(spark, tables, "location_top_cases", out_dir, **params)


def location_bottom_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 3: one location's days with the lowest cumulative cases."""
    return _report(spark, tables, "location_bottom_cases", out_dir, **params)


def continent_peak_deaths(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 4: continents by their largest single cumulative-deaths value."""
    return _report(spark, tables, "continent_peak_deaths", out_dir, **params)


def continent_peak_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 5: continents by their largest single cumulative-cases value."""
    return _report(spark, tables, "continent_peak_cases", out_dir, **params)


def continent_peak_vaccinations(
    spark: SparkSession, tables: str, out_dir: str | None = None, **params
) -> DataFrame:
    """Report 6: continents by their largest single cumulative-doses value."""
    return _report(spark, tables, "continent_peak_vaccinations", out_dir, **params)


def snapshot_top_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 7: on one day, the locations with the most cumulative cases."""
    return _report(spark, tables, "snapshot_top_cases", out_dir, **params)


def snapshot_bottom_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 8: on one day, the locations with the fewest cumulative cases."""
    return _report(spark, tables, "snapshot_bottom_cases", out_dir, **params)


def global_bottom_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 9: the smallest distinct (location, day, cases) triples."""
    return _report(spark, tables, "global_bottom_cases", out_dir, **params)


def global_top_cases(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 10: the location-days with the most cumulative cases."""
    return _report(spark, tables, "global_top_cases", out_dir, **params)


def sampled_trend(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Report 11: one code's daily cases, vaccinated and deaths on sample days."""
    return _report(spark, tables, "sampled_trend", out_dir, **params)


def _landed_analysis(fn, spark: SparkSession, tables: str, **params) -> DataFrame:
    return fn(landed_reports(spark, tables), **params)


# Chart datasets.


def chart_cases_by_continent(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Pie data over the continent peak-cases report."""
    return _landed_analysis(charts.chart_cases_by_continent, spark, tables, **params)


def chart_deaths_by_continent(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Bar data over the continent peak-deaths report."""
    return _landed_analysis(charts.chart_deaths_by_continent, spark, tables, **params)


def chart_vaccinations_by_continent(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Bar data over the continent peak-vaccinations report."""
    return _landed_analysis(charts.chart_vaccinations_by_continent, spark, tables, **params)


def chart_monthly_deaths(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Area data over the sampled trend report."""
    return _landed_analysis(charts.chart_monthly_deaths, spark, tables, **params)


# Per-location series and rollups.


def monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly sums of daily cases and deaths per location."""
    return _landed_analysis(series.monthly_totals, spark, tables)


def yearly_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly sums of daily cases and deaths per continent."""
    return _landed_analysis(series.yearly_totals, spark, tables)


def seven_day_average(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-day means of daily cases and deaths."""
    return _landed_analysis(series.seven_day_average, spark, tables)


def weekly_growth_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly cases per location and the ratio to the week before."""
    return _landed_analysis(series.weekly_growth_ratio, spark, tables)


def doubling_days(spark: SparkSession, tables: str) -> DataFrame:
    """Days taken for cumulative cases to double, per location-day."""
    return _landed_analysis(series.doubling_days, spark, tables)


def cumulative_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Downward revisions of cumulative measures."""
    return _landed_analysis(series.cumulative_breaks, spark, tables)


def missing_days(spark: SparkSession, tables: str) -> DataFrame:
    """Reporting span and missing days per location."""
    return _landed_analysis(series.missing_days, spark, tables)


def per_location_peak_day(spark: SparkSession, tables: str) -> DataFrame:
    """Peak daily cases, its first day and the cumulative peak per location."""
    return _landed_analysis(series.per_location_peak_day, spark, tables)


def continent_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Daily continent sums over their locations."""
    return _landed_analysis(series.continent_daily_totals, spark, tables)


def world_vs_countries(spark: SparkSession, tables: str, **params) -> DataFrame:
    """The world aggregate against the sum over continents' locations, per day."""
    return _landed_analysis(series.world_vs_countries, spark, tables, **params)


def test_positivity_weekly(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly share of tests that found cases."""
    return _landed_analysis(series.test_positivity_weekly, spark, tables)


# Snapshots and latest values.


def as_of_snapshot(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Latest cumulative cases on or before a day, per location."""
    return _landed_analysis(snapshots.as_of_snapshot, spark, tables, **params)


def cases_per_million_snapshot(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Locations with most cases per million on one day."""
    return _landed_analysis(snapshots.cases_per_million_snapshot, spark, tables, **params)


def vaccination_coverage_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest full-vaccination coverage per location."""
    return _landed_analysis(snapshots.vaccination_coverage_latest, spark, tables)


def case_fatality_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest deaths-to-cases ratio per location."""
    return _landed_analysis(snapshots.case_fatality_latest, spark, tables)


def continent_peaks_all_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Every cumulative measure's continent peak in one pass."""
    return _landed_analysis(snapshots.continent_peaks_all_measures, spark, tables)


# Reports for every group at once.


def top_deaths_every_location(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Report 1 for every location."""
    return _landed_analysis(rankings.top_deaths_every_location, spark, tables, **params)


def sampled_trend_all_codes(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Report 11 for every location code."""
    return _landed_analysis(rankings.sampled_trend_all_codes, spark, tables, **params)


def daily_top_locations(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Report 7 for every day."""
    return _landed_analysis(rankings.daily_top_locations, spark, tables, **params)


def daily_bottom_locations(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Report 8 for every day."""
    return _landed_analysis(rankings.daily_bottom_locations, spark, tables, **params)


# Audits of the landing table.


def revision_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Location-days published in several versions."""
    return _landed_analysis(audit.revision_audit, spark, tables)


def location_profile(spark: SparkSession, tables: str) -> DataFrame:
    """A dimension of locations derived from the landed rows."""
    return _landed_analysis(audit.location_profile, spark, tables)


def arrival_lag_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Landed rows by days between report day and landing."""
    return _landed_analysis(audit.arrival_lag_distribution, spark, tables)


def preview_panel(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """Any n rows of continent, location and cumulative cases."""
    return audit.preview_panel(read_table(spark, tables, "daily_reports"), n)


def approx_distinct_locations_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct reporting locations per day."""
    return _landed_analysis(audit.approx_distinct_locations_per_day, spark, tables)


def approx_median_new_cases_by_continent(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of daily cases per continent."""
    return _landed_analysis(audit.approx_median_new_cases_by_continent, spark, tables)


def approx_top_locations_by_rows(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Locations with the most landed rows."""
    return _landed_analysis(audit.approx_top_locations_by_rows, spark, tables, **params)


# Loading the panel from delivered files.


PANEL_BY_CONTINENT = """SELECT continent, count(*) AS panel_rows, max(total_deaths) AS Total_Deaths
FROM {table} GROUP BY continent"""


def _feed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def refresh_panel(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Full positional reload of the panel table from every delivered file."""
    root = root or new_run_folder(spark, "panel")
    return ingest.refresh_panel(_feed(spark, tables, "feed_lines"), root)


def refresh_panel_by_name(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Full reload mapping fields to panel columns by header name."""
    root = root or new_run_folder(spark, "panel")
    return ingest.refresh_panel_by_name(_feed(spark, tables, "feed_lines"), root)


def quarantine_bad_lines(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load accepted lines and set rejected ones aside with a reason."""
    root = root or new_run_folder(spark, "quarantine")
    stored = ingest.load_with_quarantine(_feed(spark, tables, "feed_lines"), f"{root}/panel", f"{root}/rejected")
    return stored.select("file_id", "line_no", "reason")


def table_sql(
    spark: SparkSession, tables: str, table: str = "panel", statement: str | None = None, root: str | None = None
) -> DataFrame:
    """Load the panel, store it as the SQL table ``table`` and answer ``statement`` over it.

    By default: rows and largest cumulative deaths per continent.
    """
    root = root or new_run_folder(spark, "sql-panel")
    ingest.refresh_panel(_feed(spark, tables, "feed_lines"), root, show_preview=False)
    catalog.name_stored_panel(spark, table, root)
    return catalog.query(spark, statement or PANEL_BY_CONTINENT.format(table=table))


def csv_scan_inferred(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file and header position, the type its values support."""
    return feed.infer_column_types(_feed(spark, tables, "feed_lines"))


def feed_file_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivery: repeat flag, header width and data lines."""
    return feed.feed_file_summary(_feed(spark, tables, "feed_files"), _feed(spark, tables, "feed_lines"))


def redelivered_files(spark: SparkSession, tables: str) -> DataFrame:
    """File names delivered more than once."""
    return feed.redelivered_files(_feed(spark, tables, "feed_files"))


def append_new_files(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Incremental load of newly delivered files into the stored panel."""
    root = root or new_run_folder(spark, "appended-panel")
    return ingest.append_new_files(_feed(spark, tables, "feed_files"), _feed(spark, tables, "feed_lines"), root)


def curate_panel_upsert(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Upsert landed rows into the curated panel, one arrival year per run.

    Each run merges the rows that landed in one calendar year, in arrival
    order, into the stored curated table; the result equals curating all
    rows at once.
    """
    root = root or new_run_folder(spark, "curated-panel")
    landed = landed_reports(spark, tables)
    arrival_year = F.year(audit.utc_date("received_at"))
    years = sorted(r[0] for r in landed.select(arrival_year).distinct().collect())
    curated = None
    for year in years:
        batch = landed.where(arrival_year == year)
        curated = ingest.upsert_curated(batch, f"{root}/curated", f"{root}/quarantine")
    if curated is None:
        return ingest.curate_panel(landed)
    return curated


# Exports, the batch entry point and the end-to-end run.


def run_reports(spark: SparkSession, tables: str, out_root: str | None = None, show: bool = True) -> DataFrame:
    """Run queued report requests by number; export where a folder is named."""
    out_root = out_root or new_run_folder(spark, "report-exports")
    return batch.run_reports(
        read_table(spark, tables, "report_requests"), landed_reports(spark, tables), out_root, show=show
    )


def export_report_csv(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Export report 1 as one headered CSV file and read its data lines back."""
    out_dir = out_dir or new_run_folder(spark, "export-csv")
    report = reports.location_top_deaths(landed_reports(spark, tables))
    export_csv(report, out_dir)
    return read_export_lines(spark, out_dir, report.schema, header=True)


def export_report_headerless(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Export report 2 as headerless part files and read every line back."""
    out_dir = out_dir or new_run_folder(spark, "export-headerless")
    export_headerless(reports.location_top_cases(landed_reports(spark, tables)), out_dir)
    return read_extract(spark, out_dir, headerless_schema([T.StringType(), T.DateType(), T.DoubleType()]))


def read_report_extract(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Read back the headerless extract of report 6 as F1 string, F2 double."""
    out_dir = out_dir or new_run_folder(spark, "extract")
    export_headerless(reports.continent_peak_vaccinations(landed_reports(spark, tables)), out_dir)
    return read_extract(spark, out_dir, headerless_schema([T.StringType(), T.DoubleType()]))


def extract_read_headered(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Export report 11 with its header and read the folder back as named, typed columns."""
    out_dir = out_dir or new_run_folder(spark, "extract-headered")
    report = reports.sampled_trend(landed_reports(spark, tables))
    export_csv(report, out_dir)
    return read_extract(spark, out_dir, report.schema, header=True)


def republish_reports(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Publish all reports in place of the previous publication and read them back.

    Without ``root`` every process uses the same folder under the shared state folder.
    """
    root = root or f"{state_root(spark)}/published-reports"
    batch.publish_reports(landed_reports(spark, tables), root)
    return batch.read_publication(spark, root)


def report_and_chart_run(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Delivered CSV to panel table, all reports exported and read back, then charts."""
    root = root or new_run_folder(spark, "report-and-chart-run")
    panel = ingest.refresh_panel(read_table(spark, tables, "feed_lines"), f"{root}/panel", show_preview=False)
    return batch.report_and_chart_run(as_landed(panel), f"{root}/out")


# Mended names, completed series and how they relate.


def mend_location_names(spark: SparkSession, tables: str) -> DataFrame:
    """The landed rows with every location under one name."""
    return places.mend_location_names(read_table(spark, tables, "daily_reports"))


def complete_daily_series(spark: SparkSession, tables: str) -> DataFrame:
    """Every day of each location's span, cumulative counts carried over unreported days."""
    return places.complete_daily_series(read_table(spark, tables, "daily_reports"))


def regional_lead_lag(spark: SparkSession, tables: str, **params) -> DataFrame:
    """The lag that best aligns the case curves of neighbouring continents."""
    return _landed_analysis(relations.regional_lead_lag, spark, tables, **params)


def attribute_outcome_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Rank correlation of location attributes with cases, deaths and vaccination per inhabitant."""
    return relations.attribute_outcome_correlation(read_table(spark, tables, "daily_reports"))


def consistent_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Daily counts that are never negative and add up to the newest cumulative count."""
    return places.consistent_daily_counts(read_table(spark, tables, "daily_reports"))


def hospital_capacity_pressure(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Bed and intensive-care occupancy per location and day."""
    return hospitals.hospital_capacity_pressure(read_table(spark, tables, "hospital_reports"), **params)


def situation_report(spark: SparkSession, tables: str, out_dir: str | None = None, **params) -> DataFrame:
    """Each location's cases, deaths, fatality, vaccination and hospital pressure as of one day."""
    landed, beds = read_table(spark, tables, "daily_reports"), read_table(spark, tables, "hospital_reports")
    result = briefing.situation_report(landed, beds, **params)
    if out_dir is not None:
        export_csv(result.orderBy("location"), out_dir)
    return result


def panel_history(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Every published version of each location-day with the time it was valid.

    With a ``root`` of its own, each run adds the rows that landed since the last one.
    """
    root = root or new_run_folder(spark, "panel-history")
    history.record_arrivals(landed_reports(spark, tables), root)
    return history.panel_history(spark, root)


# Epidemic models.


def reproduction_number(spark: SparkSession, tables: str) -> DataFrame:
    """Time-varying reproduction number per location."""
    return _landed_analysis(models.reproduction_number, spark, tables)


def anomaly_days(spark: SparkSession, tables: str) -> DataFrame:
    """Location-days whose daily counts stand out from their recent pattern."""
    return _landed_analysis(models.anomaly_days, spark, tables)


def logistic_wave_fit(spark: SparkSession, tables: str) -> DataFrame:
    """A logistic curve fitted to each location's cumulative cases."""
    return _landed_analysis(models.logistic_wave_fit, spark, tables)


def location_curve_clusters(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Clusters of locations with alike weekly case curves."""
    return _landed_analysis(models.location_curve_clusters, spark, tables, **params)


def forecast_new_cases(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Seven-day forecasts of daily new cases after a cut-off day."""
    return _landed_analysis(models.forecast_new_cases, spark, tables, **params)


# Continuous jobs, run until they have caught up with the landed tables.


def stream_feed_ingest(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load deliveries as they stream in, each file name exactly once."""
    root = root or new_run_folder(spark, "stream-feed-ingest")
    deliveries = stream_table(spark, tables, "feed_files")
    return jobs.feed_ingest(deliveries, read_table(spark, tables, "feed_lines"), root)


def stream_panel_upsert(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Upsert streamed landed rows into the curated panel."""
    root = root or new_run_folder(spark, "stream-panel-upsert")
    return jobs.panel_upsert(stream_table(spark, tables, "daily_reports"), root)


def stream_continent_peaks(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Running continent peaks of deaths, cases and doses."""
    root = root or new_run_folder(spark, "stream-continent-peaks")
    return jobs.continent_peaks(stream_table(spark, tables, "daily_reports"), root)


def stream_daily_top_cases(
    spark: SparkSession, tables: str, lateness_days: int = 7, root: str | None = None, **params
) -> DataFrame:
    """Per day, the top locations among rows landed within ``lateness_days``."""
    root = root or new_run_folder(spark, "stream-daily-top-cases")
    return jobs.daily_top_cases(stream_table(spark, tables, "daily_reports"), root, lateness_days, **params)


def stream_hourly_arrivals(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Rows and distinct locations landing per hour."""
    root = root or new_run_folder(spark, "stream-hourly-arrivals")
    return jobs.hourly_arrivals(stream_table(spark, tables, "daily_reports"), root)


def stream_report_requests(
    spark: SparkSession, tables: str, root: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Serve report requests as they are queued."""
    root = root or new_run_folder(spark, "stream-report-requests")
    out_root = out_root or f"{root}/exports"
    return jobs.report_requests(
        stream_table(spark, tables, "report_requests"), landed_reports(spark, tables), root, out_root
    )


def weekly_deaths_per_million(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly new deaths per million inhabitants per location."""
    return _landed_analysis(series.weekly_deaths_per_million, spark, tables)


def continent_share_of_world(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Each continent aggregate's cumulative cases as a share of the world's, per day."""
    return _landed_analysis(series.continent_share_of_world, spark, tables, **params)


def vaccination_pace(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly vaccination progress and days left to full coverage per location."""
    return _landed_analysis(series.vaccination_pace, spark, tables)


def late_revision_impact(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Change that late-landing rows make to each continent's daily peak."""
    return _landed_analysis(audit.late_revision_impact, spark, tables, **params)


def tests_per_thousand_weekly(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly tests per thousand inhabitants per location."""
    return _landed_analysis(series.tests_per_thousand_weekly, spark, tables)


def wave_periods(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Per location, the waves of high seven-day average cases."""
    return _landed_analysis(series.wave_periods, spark, tables, **params)


def growth_streak_alerts(spark: SparkSession, tables: str, **params) -> DataFrame:
    """Per location-day, the run of days with a rising seven-day average, and an alert."""
    return _landed_analysis(series.growth_streak_alerts, spark, tables, **params)
