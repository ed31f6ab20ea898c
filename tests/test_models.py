import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from epipanel import queries
from epipanel.plans import models
from epipanel.sources.landing import landed_reports, with_day

COLUMNS = "location string, date string, new_cases double, new_deaths double, total_cases double"
START = dt.date(2021, 1, 1)


def _text(d):
    return f"{d.month}/{d.day}/{d.year}"


def _landed(spark, rows):
    return with_day(spark.createDataFrame(rows, COLUMNS))


def test_serial_interval_weights_sum_to_one_with_the_right_mean():
    w = models.serial_interval_weights()
    assert abs(sum(w) - 1) < 1e-9
    mean = sum((s + 1) * x for s, x in enumerate(w))
    assert abs(mean - (models.SERIAL_INTERVAL_MEAN + 0.5)) < 0.3


def test_reproduction_number_recovers_growth_rate(spark):
    growth = 0.05
    rows = [("Growland", _text(START + dt.timedelta(days=i)), 1000.0 * math.exp(growth * i), 0.0, None) for i in range(80)]
    out = models.reproduction_number(_landed(spark, rows)).orderBy("date").collect()
    w = models.serial_interval_weights()
    expected = 1 / sum(x * math.exp(-growth * (s + 1)) for s, x in enumerate(w))
    late = [r["r_mean"] for r in out[40:]]
    assert all(abs(r - expected) / expected < 0.01 for r in late)


def test_reproduction_number_infectiousness_matches_brute_force(spark, sf001):
    landed = landed_reports(spark, sf001)
    got = models.reproduction_number(landed).where(F.col("location") == "World").orderBy("date").collect()
    w = models.serial_interval_weights()
    inc = {r["date"]: r["incidence"] for r in got}
    for r in got[::25]:
        want = sum(inc.get(r["date"] - dt.timedelta(days=s + 1), 0.0) * x for s, x in enumerate(w))
        assert abs(r["infectiousness"] - want) <= 1e-6 * max(1.0, want)


def test_anomaly_days_flags_spikes_and_corrections(spark):
    rows = [("Steady", _text(START + dt.timedelta(days=i)), 100.0 + (i % 3), 1.0, None) for i in range(60)]
    rows[40] = ("Steady", _text(START + dt.timedelta(days=40)), 900.0, 1.0, None)
    rows[50] = ("Steady", _text(START + dt.timedelta(days=50)), -20.0, 1.0, None)
    got = {(r["date"], r["measure"]): r["reason"] for r in models.anomaly_days(_landed(spark, rows)).collect()}
    assert got[(START + dt.timedelta(days=40), "new_cases")] == "spike"
    assert got[(START + dt.timedelta(days=50), "new_cases")] == "negative"
    assert all(m == "new_cases" for _, m in got)


def test_logistic_fit_recovers_a_clean_curve(spark):
    k, r, mid = 50000.0, 0.08, 60
    rows = [
        ("Curveland", _text(START + dt.timedelta(days=i)), None, None, k / (1 + math.exp(-r * (i - mid))))
        for i in range(150)
    ]
    (fit,) = models.logistic_wave_fit(_landed(spark, rows)).collect()
    assert abs(fit["final_size"] - k) / k < 0.02
    assert abs(fit["growth_rate"] - r) / r < 0.05
    assert abs((fit["midpoint"] - START).days - mid) <= 1
    assert fit["r2"] > 0.999


def test_logistic_fit_lists_locations_without_a_curve(spark):
    values = {"Short": [5.0, 6.0, 7.0], "Zero": [0.0] * 8, "Empty": [None] * 6}
    rows = [(name, _text(START + dt.timedelta(days=i)), 1.0, None, v) for name, series in values.items() for i, v in enumerate(series)]
    found = {row.location: tuple(row)[1:] for row in models.logistic_wave_fit(_landed(spark, rows)).collect()}
    assert found == {name: (n, None, None, None, None, None) for name, n in (("Short", 3), ("Zero", 8), ("Empty", 0))}


def test_curve_clusters_separate_early_and_late_waves(spark):
    rows = []
    for n in range(6):
        for i in range(140):
            early = 1000.0 * math.exp(-((i - 20) ** 2) / 200.0) + n
            late = 1000.0 * math.exp(-((i - 110) ** 2) / 200.0) + n
            rows.append((f"Early{n}", _text(START + dt.timedelta(days=i)), early, 0.0, None))
            rows.append((f"Late{n}", _text(START + dt.timedelta(days=i)), late, 0.0, None))
    got = {r["location"]: r["cluster"] for r in models.location_curve_clusters(_landed(spark, rows), k=2).collect()}
    assert len({got[f"Early{n}"] for n in range(6)}) == 1
    assert len({got[f"Late{n}"] for n in range(6)}) == 1
    assert got["Early0"] != got["Late0"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_week(spark, data_root, scale):
    tables = str(data_root / scale)
    cutoff = dt.date(2021, 12, 31)
    landed = landed_reports(spark, tables)
    fc = {(r["location"], r["date"]): r["forecast"] for r in models.forecast_new_cases(landed, cutoff).collect()}
    assert all(v >= 0 for v in fc.values())
    from epipanel.operators.collapse import collapse_days

    days = collapse_days(landed, ["new_cases"]).where(F.col("new_cases").isNotNull())
    series = {}
    for r in days.collect():
        series.setdefault(r["location"], {})[r["day"]] = r["new_cases"]
    ours, base = [], []
    for loc, s in series.items():
        last7 = [v for d, v in s.items() if cutoff - dt.timedelta(days=7) < d <= cutoff]
        if not last7:
            continue
        for h in range(1, 8):
            d = cutoff + dt.timedelta(days=h)
            assert (loc, d) in fc
            if d in s:
                naive = s.get(d - dt.timedelta(days=7), sum(last7) / len(last7))
                ours.append(abs(fc[(loc, d)] - s[d]))
                base.append(abs(naive - s[d]))
    assert ours and sum(ours) / len(ours) <= sum(base) / len(base)


def test_registered_model_queries_run(spark, sf0001):
    for name in ("reproduction_number", "anomaly_days", "logistic_wave_fit", "location_curve_clusters"):
        df = getattr(queries, name)(spark, sf0001)
        assert df.count() >= 0


def test_anomaly_days_matches_brute_force(spark, sf001):
    import statistics

    from epipanel.operators.collapse import collapse_days

    landed = landed_reports(spark, sf001)
    got = {
        (r["location"], r["date"], r["measure"]): (r["reason"], r["z_score"])
        for r in models.anomaly_days(landed).collect()
    }
    days = collapse_days(landed, ["new_cases", "new_deaths"]).collect()
    series = {}
    for r in days:
        for m in ("new_cases", "new_deaths"):
            if r[m] is not None:
                series.setdefault((r["location"], m), {})[r["day"]] = r[m]
    want = {}
    for (loc, m), s in series.items():
        for day, v in s.items():
            past = [x for d, x in s.items() if 1 <= (day - d).days <= 28]
            z = None
            if len(past) >= 7:
                mean = sum(past) / len(past)
                sd = statistics.stdev(past) if len(past) > 1 else 0.0
                z = (v - mean) / max(sd, math.sqrt(max(mean, 0.0) + 1))
            reason = "negative" if v < 0 else "spike" if z is not None and z >= 4 else "drop" if z is not None and z <= -4 else None
            if reason:
                want[(loc, day, m)] = (reason, z)
    assert set(got) == set(want)
    for key, (reason, z) in want.items():
        assert got[key][0] == reason
        if z is not None:
            assert abs(got[key][1] - z) <= 1e-6 * max(1.0, abs(z))


def test_waves_and_growth_streaks_on_a_known_series(spark):
    from epipanel.plans import series

    # Made-up daily cases: quiet, a wave rising for 10 days, quiet, a smaller wave.
    values = [1.0] * 10 + [10.0 * (i + 1) for i in range(10)] + [1.0] * 20 + [30.0] * 5 + [1.0] * 15
    rows = [("Waveland", _text(START + dt.timedelta(days=i)), v, 0.0, None) for i, v in enumerate(values)]
    landed = _landed(spark, rows)
    waves = series.wave_periods(landed).orderBy("wave").collect()
    assert [w["wave"] for w in waves] == [1, 2]
    first, second = waves
    assert first["start_day"] < first["peak_day"] <= first["end_day"] < second["start_day"]
    assert first["peak_average"] > second["peak_average"] > 0
    streaks = {r["date"]: r for r in series.growth_streak_alerts(landed).collect()}
    # The seven-day average rises every day of the first wave's ramp.
    ramp_end = START + dt.timedelta(days=19)
    assert streaks[ramp_end]["streak_days"] == 10 and streaks[ramp_end]["alert"]
    assert streaks[START]["streak_days"] == 0 and not streaks[START]["alert"]
