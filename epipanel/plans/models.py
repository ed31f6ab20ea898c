"""Epidemic models over each location's daily series.

All models start from the collapsed location-day series, so each location
holds at most one row per calendar day and per-location work is bounded by
the calendar span however the landed rows are skewed.

* ``reproduction_number``: time-varying reproduction number by the
  sliding-window method of Cori et al. (2013), with a discretised gamma
  serial interval.  Pure column expressions: a bounded window collects the
  previous days' incidence and a higher-order function weights it.
* ``anomaly_days``: daily counts far from the location's trailing four-week
  pattern, and negative corrections; window aggregates only.
* ``logistic_wave_fit``: a logistic curve fitted to each location's
  cumulative cases (``applyInPandas``, numpy least squares per location).
* ``location_curve_clusters``: k-means (Spark ML) over normalised weekly
  case curves.
* ``forecast_new_cases``: seven-day forecasts; each location's forecaster is
  chosen by backtesting candidates on its own recent history.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epipanel.functions.dates import as_date, day_number, week_start
from epipanel.operators.collapse import collapse_days, spread_by
from epipanel.session import ensure_workers_import_package, new_run_folder

# Serial interval of the infection model: gamma with mean 4.7 and standard
# deviation 2.9 days (Nishiura, Linton and Akhmetzhanov, 2020), discretised
# to whole days 1..20.
SERIAL_INTERVAL_MEAN = 4.7
SERIAL_INTERVAL_SD = 2.9
SERIAL_INTERVAL_DAYS = 20
# Prior of the reproduction number: gamma with shape 1 and scale 5, and a
# seven-day smoothing window (Cori et al., 2013).
R_PRIOR_SHAPE = 1.0
R_PRIOR_SCALE = 5.0
R_WINDOW_DAYS = 7


def serial_interval_weights(
    mean: float = SERIAL_INTERVAL_MEAN, sd: float = SERIAL_INTERVAL_SD, days: int = SERIAL_INTERVAL_DAYS
) -> list[float]:
    """Probability that the serial interval is s days, for s = 1..days."""
    shape = (mean / sd) ** 2
    scale = sd**2 / mean
    grid = np.linspace(0.0, float(days), days * 200 + 1)[1:]
    log_pdf = (shape - 1) * np.log(grid) - grid / scale - math.lgamma(shape) - shape * math.log(scale)
    pdf = np.exp(log_pdf)
    step = grid[1] - grid[0]
    mass = [float(pdf[(grid > s - 1) & (grid <= s)].sum() * step) for s in range(1, days + 1)]
    total = sum(mass)
    return [m / total for m in mass]


def _daily_series(landed: DataFrame, measures: list[str]) -> DataFrame:
    return collapse_days(landed, measures).withColumn("_d", day_number(F.col("day")))


def reproduction_number(landed: DataFrame, min_cases: float = 12.0) -> DataFrame:
    """Each location's reproduction number per day, with its posterior spread.

    Incidence is the day's new cases (negative corrections count as 0).
    Infectiousness is the incidence of the previous 20 days weighted by the
    serial interval.  Over a seven-day window the posterior mean is
    (shape + cases) / (1/scale + infectiousness); it is NULL where the window
    holds fewer than ``min_cases`` cases.
    """
    weights = serial_interval_weights()
    series = _daily_series(landed, ["new_cases"]).withColumn(
        "incidence", F.greatest(F.coalesce(F.col("new_cases"), F.lit(0.0)), F.lit(0.0))
    )
    by_location = Window.partitionBy("location").orderBy("_d")
    past = F.collect_list(F.struct(F.col("_d").alias("d"), F.col("incidence").alias("i"))).over(
        by_location.rangeBetween(-len(weights), -1)
    )
    w = F.array(*[F.lit(x) for x in weights])
    lam = F.aggregate(
        past,
        F.lit(0.0),
        lambda acc, x: acc + x["i"] * F.element_at(w, (F.col("_d") - x["d"]).cast("int")),
    )
    series = series.withColumn("infectiousness", lam)
    window = by_location.rangeBetween(-(R_WINDOW_DAYS - 1), 0)
    cases = F.sum("incidence").over(window)
    pressure = F.sum("infectiousness").over(window)
    denom = F.lit(1.0 / R_PRIOR_SCALE) + pressure
    usable = (cases >= min_cases) & (pressure > 0)
    return series.select(
        "location",
        F.col("day").alias("date"),
        "incidence",
        "infectiousness",
        cases.alias("window_cases"),
        F.when(usable, (F.lit(R_PRIOR_SHAPE) + cases) / denom).alias("r_mean"),
        F.when(usable, F.sqrt(F.lit(R_PRIOR_SHAPE) + cases) / denom).alias("r_sd"),
    )


def anomaly_days(landed: DataFrame, window_days: int = 28, threshold: float = 4.0, min_days: int = 7) -> DataFrame:
    """Location-days whose daily cases or deaths stand out from the trailing weeks.

    The baseline is the mean and standard deviation of the previous
    ``window_days`` calendar days with a value (at least ``min_days`` of
    them); the spread is floored at the square root of the mean plus one, as
    for counts.  Reasons: ``negative`` (a correction), ``spike`` (z at least
    ``threshold``) and ``drop`` (z at most minus ``threshold``).
    """
    series = _daily_series(landed, ["new_cases", "new_deaths"])
    long = series.unpivot(["location", "day", "_d"], ["new_cases", "new_deaths"], "measure", "value").where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy("location", "measure").orderBy("_d").rangeBetween(-window_days, -1)
    scored = long.select(
        "location",
        F.col("day").alias("date"),
        "measure",
        "value",
        F.avg("value").over(w).alias("expected"),
        F.stddev_samp("value").over(w).alias("_sd"),
        F.count("value").over(w).alias("_n"),
    )
    spread = F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.sqrt(F.greatest(F.col("expected"), F.lit(0.0)) + 1))
    z = F.when(F.col("_n") >= min_days, (F.col("value") - F.col("expected")) / spread)
    scored = scored.withColumn("z_score", z)
    reason = (
        F.when(F.col("value") < 0, "negative")
        .when(F.col("z_score") >= threshold, "spike")
        .when(F.col("z_score") <= -threshold, "drop")
    )
    flagged = scored.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select("location", "date", "measure", "value", "expected", "z_score", "reason")


LOGISTIC_SCHEMA = (
    "location string, points int, final_size double, growth_rate double, midpoint date, rmse double, r2 double"
)


def _fit_logistic(pdf: pd.DataFrame) -> pd.DataFrame:
    """Least-squares logistic curve K / (1 + exp(-r (t - t0))) for one location.

    For each (r, t0) on a grid the best K has a closed form; the grid point
    with the smallest squared error is then refined on finer local grids.
    Values are scaled by their maximum so the search is the same at any size.
    Without five values or a positive one there is no curve, only their number.
    """
    location = pdf["location"].iloc[0]
    pdf = pdf.dropna(subset=["total_cases"]).sort_values("_d")
    t = pdf["_d"].to_numpy(dtype=float)
    y = pdf["total_cases"].to_numpy(dtype=float)
    if len(t) < 5 or not np.isfinite(y).all() or y.max() <= 0:
        return pd.DataFrame([{"location": location, "points": len(t)}], columns=LOGISTIC_SCHEMA_COLUMNS, dtype=object)
    scale = y.max()
    ys = y / scale
    t_lo, t_hi = t.min(), t.max()

    def search(rates, mids):
        best = (np.inf, 0.0, 0.0, 0.0)
        for r in rates:
            g = 1.0 / (1.0 + np.exp(-np.clip(r * (t[None, :] - mids[:, None]), -60, 60)))
            gg = (g * g).sum(axis=1)
            gy = g @ ys
            k = np.where(gg > 0, gy / np.where(gg > 0, gg, 1.0), 0.0)
            sse = (ys * ys).sum() - 2 * k * gy + k * k * gg
            j = int(np.argmin(sse))
            if sse[j] < best[0]:
                best = (float(sse[j]), float(r), float(mids[j]), float(k[j]))
        return best

    _, r, t0, _ = search(np.geomspace(2e-3, 0.5, 16), np.arange(t_lo - 60, t_hi + 120, 10.0))
    _, r, t0, _ = search(np.geomspace(r / 1.5, r * 1.5, 13), np.arange(t0 - 10, t0 + 10.5, 1.0))
    sse, r, t0, k = search(np.geomspace(r / 1.05, r * 1.05, 11), np.arange(t0 - 1, t0 + 1.05, 0.1))
    sse *= scale * scale
    sst = ((y - y.mean()) ** 2).sum()
    return pd.DataFrame(
        {
            "location": [location],
            "points": [len(t)],
            "final_size": [float(k * scale)],
            "growth_rate": [float(r)],
            "midpoint": [dt.date(1970, 1, 1) + dt.timedelta(days=int(round(t0)))],
            "rmse": [float(math.sqrt(max(sse, 0.0) / len(t)))],
            "r2": [float(1 - sse / sst) if sst > 0 else None],
        }
    )


LOGISTIC_SCHEMA_COLUMNS = [c.split()[0] for c in LOGISTIC_SCHEMA.split(", ")]


def logistic_wave_fit(landed: DataFrame) -> DataFrame:
    """Per location, the logistic curve that best fits its cumulative cases.

    Locations with fewer than five values, or without a positive one, have their
    number of ``points`` and no parameters.
    """
    ensure_workers_import_package(landed.sparkSession)
    series = _daily_series(landed, ["total_cases"])
    return spread_by(series.select("location", "_d", "total_cases"), "location").groupBy("location").applyInPandas(
        _fit_logistic, LOGISTIC_SCHEMA
    )


def weekly_curves(landed: DataFrame) -> DataFrame:
    """Per location, weekly new cases divided by its largest week, as an array.

    Weeks are numbered from the first week of the data, so every array has
    the same length; weeks without a row are 0.  Locations whose weekly sums
    are never above 0 are left out.
    """
    days = collapse_days(landed, ["new_cases"])
    weeks = days.groupBy("location", week_start(F.col("day")).alias("week")).agg(
        F.sum(F.greatest(F.coalesce(F.col("new_cases"), F.lit(0.0)), F.lit(0.0))).alias("cases")
    )
    span = weeks.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).first()
    if span is None or span["lo"] is None:
        return weeks.sparkSession.createDataFrame([], "location string, peak double, curve array<double>")
    n_weeks = (span["hi"] - span["lo"]).days // 7 + 1
    indexed = weeks.withColumn("i", (F.datediff("week", F.lit(span["lo"])) / 7).cast("int"))
    per_location = indexed.groupBy("location").agg(
        F.max("cases").alias("peak"), F.map_from_entries(F.collect_list(F.struct("i", "cases"))).alias("m")
    )
    curve = F.transform(
        F.sequence(F.lit(0), F.lit(n_weeks - 1)),
        lambda i: F.coalesce(F.element_at(F.col("m"), i), F.lit(0.0)) / F.col("peak"),
    )
    return per_location.where(F.col("peak") > 0).select("location", "peak", curve.alias("curve"))


def location_curve_clusters(landed: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Groups of locations whose normalised weekly case curves look alike.

    Each location's curve (weekly cases over its largest week) is a vector;
    Spark ML k-means groups the vectors.  Output: the location's cluster, the
    week index of its peak and its distance to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    # The curves feed several passes (emptiness, k-means iterations, scoring):
    # write them once to the shared state folder instead of recomputing them.
    spark = landed.sparkSession
    folder = new_run_folder(spark, "curves")
    weekly_curves(landed).write.parquet(folder)
    curves = spark.read.parquet(folder).withColumn("features", array_to_vector("curve"))
    if curves.isEmpty():
        return spark.createDataFrame(
            [], "location string, cluster int, peak_week int, peak_cases double, distance double"
        )
    n = curves.count()
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(curves)
    centres = model.clusterCenters()
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    scored = model.transform(curves).withColumn("centre", F.element_at(centre_col, F.col("cluster") + 1))
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    peak_week = F.array_position(F.col("curve"), F.lit(1.0)) - 1
    return scored.select(
        "location",
        F.col("cluster").cast("int").alias("cluster"),
        peak_week.cast("int").alias("peak_week"),
        F.col("peak").alias("peak_cases"),
        dist.alias("distance"),
    )


FORECAST_SCHEMA = "location string, date date, forecast double"
# Days of history a forecast needs: eight weeks of weekday profile before the
# earliest backtest origin four weeks back.
FORECAST_HISTORY_DAYS = 7 * 13


def _candidates(values: pd.Series, origin: pd.Timestamp, days: list[pd.Timestamp]) -> dict[str, np.ndarray] | None:
    last7 = values[values.index > origin - pd.Timedelta(days=7)]
    if len(last7) == 0:
        return None
    mean7 = float(last7.mean())
    median7 = float(last7.median())
    recent = values[values.index > origin - pd.Timedelta(days=56)]
    rolling = recent.rolling("7D").mean()
    ratio = (recent / rolling.replace(0, np.nan)).groupby(recent.index.dayofweek).median()
    out: dict[str, list[float]] = {"seasonal": [], "mean": [], "mean_weekday": [], "median_weekday": [], "blend": []}
    for d in days:
        seasonal = values.get(d - pd.Timedelta(days=7), np.nan)
        if pd.isna(seasonal):
            seasonal = mean7
        wf = ratio.get(d.dayofweek, 1.0)
        wf = 1.0 if pd.isna(wf) else float(wf)
        out["seasonal"].append(seasonal)
        out["mean"].append(mean7)
        out["mean_weekday"].append(mean7 * wf)
        out["median_weekday"].append(median7 * wf)
        out["blend"].append(0.5 * seasonal + 0.5 * mean7 * wf)
    return {k: np.maximum(np.asarray(v, dtype=float), 0.0) for k, v in out.items()}


def _forecast_location(cutoff: dt.date, horizon: int):
    origin = pd.Timestamp(cutoff)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pd.Series(pdf["new_cases"].to_numpy(dtype=float), index=pd.to_datetime(pdf["day"])).sort_index()
        location = pdf["location"].iloc[0]
        score: dict[str, float] = {}
        for back in (7, 14, 21, 28):
            o = origin - pd.Timedelta(days=back)
            seen = values[values.index <= o]
            actual = values[(values.index > o) & (values.index <= o + pd.Timedelta(days=7))]
            if len(actual) == 0:
                continue
            cands = _candidates(seen, o, list(actual.index))
            if cands is None:
                continue
            for name, pred in cands.items():
                score[name] = score.get(name, 0.0) + float(np.abs(pred - actual.to_numpy()).sum())
        best = min(score, key=score.get) if score else "mean_weekday"
        days = [origin + pd.Timedelta(days=h) for h in range(1, horizon + 1)]
        cands = _candidates(values, origin, days)
        if cands is None:
            return pd.DataFrame({c: pd.Series([], dtype=object) for c in ("location", "date", "forecast")})
        return pd.DataFrame(
            {"location": location, "date": [d.date() for d in days], "forecast": cands[best]}
        )

    return run


def forecast_new_cases(landed: DataFrame, cutoff: dt.date | str = "2021-12-31", horizon: int = 7) -> DataFrame:
    """Forecasts of daily new cases for the ``horizon`` days after ``cutoff``.

    Only values up to the cutoff are used.  Candidates are the value a week
    earlier, the last week's mean and median (also scaled by the location's
    weekday profile) and a blend; the one with the smallest error over four
    weekly backtests on the location's own history forecasts.  Locations
    without a value in the week ending at the cutoff get no forecast.
    """
    ensure_workers_import_package(landed.sparkSession)
    c = as_date(cutoff)
    days = collapse_days(landed, ["new_cases"]).where(
        F.col("new_cases").isNotNull()
        & (F.col("day") <= F.lit(c))
        & (F.col("day") > F.lit(c - dt.timedelta(days=FORECAST_HISTORY_DAYS)))
    )
    return spread_by(days.select("location", "day", "new_cases"), "location").groupBy("location").applyInPandas(
        _forecast_location(c, horizon), FORECAST_SCHEMA
    )
