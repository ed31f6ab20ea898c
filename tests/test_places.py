"""Mended names, completed series and relations against SQL and small made-up rows."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epipanel import queries
from epipanel.operators.ranking import mean_ranks
from epipanel.plans import places, relations
from epipanel.schema import PANEL_COLUMNS
from tests.oracle import assert_matches

SQL = {
    "mend_location_names": places.MEND_LOCATION_NAMES_SQL,
    "complete_daily_series": places.COMPLETE_DAILY_SERIES_SQL,
    "regional_lead_lag": relations.REGIONAL_LEAD_LAG_SQL,
    "attribute_outcome_correlation": relations.ATTRIBUTE_OUTCOME_CORRELATION_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_whole_tables_match_sql(spark, data_root, name, tables):
    folder = str(data_root / tables)
    assert_matches(getattr(queries, name)(spark, folder), folder, SQL[name])


def landed(spark, rows):
    """Landed rows from dicts; other columns are NULL."""
    types = dict.fromkeys(PANEL_COLUMNS, "double") | dict.fromkeys(["iso_code", "continent", "location", "date"], "string") | {"population": "long"}
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items()) + ", received_at timestamp"
    return spark.createDataFrame([(*(row.get(c) for c in PANEL_COLUMNS), dt.datetime(2021, 6, 1)) for row in rows], schema)


# Made-up names: case and white space variants, a tie, names only with white space around, codes shared by two names.
NAMES = [("A", "Côte d'Or")] * 3 + [("A", "CÔTE D'OR"), ("A", "Côte d'Or ")] + [("A", None), ("A", "  "), ("A", "")]
NAMES += [("B", "ab"), ("B", "Ab"), ("B", " aB"), (None, None), (None, "ab"), ("E", "xy"), ("E", "XY"), ("E", None), ("C", None), ("D", "\tSolo "), ("D", None), ("A", "ab"), ("A", "Côte  d'Or")]


def test_names_are_mended_once_and_for_all(spark):
    rows = landed(spark, [{"iso_code": code, "location": name} for code, name in NAMES]).repartition(4)
    mended = places.mend_location_names(rows)
    found = Counter((r.iso_code, r.landed_location, r.location) for r in mended.collect())
    spelling = {"côte d'or": "Côte d'Or", "ab": "ab", "xy": "XY", "solo": "Solo", "côte  d'or": "Côte  d'Or"}
    of_code = {"A": "Côte d'Or", "B": "ab", "D": "Solo", "E": "XY"}
    want = Counter((code, name, spelling[name.strip().lower()] if name and name.strip() else of_code.get(code)) for code, name in NAMES)
    assert found == want
    again = places.mend_location_names(mended.drop("landed_location"))
    assert again.where("NOT location <=> landed_location").isEmpty() and again.count() == len(NAMES)


def test_series_has_every_day_once(spark):
    at = lambda day, name="Aland", **counts: {"location": name, "date": day, **counts}
    rows = [at("1/30/2021", total_cases=5.0, new_cases=1.0), at("2/2/2021", total_cases=None, new_cases=None), at("2/3/2021", "ALAND", total_cases=4.0)]
    rows += [at("2/3/2021", total_cases=3.0), at("2/3/2021", total_cases=3.0), at("2/30/2021", total_cases=99.0), at("1/1/2021", None)]
    found = places.complete_daily_series(landed(spark, rows)).orderBy("date").collect()
    assert [(r.date.isoformat(), r.reported, r.new_cases, r.total_cases, r.total_deaths) for r in found] == [
        ("2021-01-30", True, 1.0, 5.0, None),
        ("2021-01-31", False, None, 5.0, None),
        ("2021-02-01", False, None, 5.0, None),
        ("2021-02-02", True, None, 5.0, None),
        ("2021-02-03", True, None, 4.0, None),
    ]


def _correlation(pairs):
    n, (xs, ys) = len(pairs), zip(*pairs)
    mx, my = sum(xs) / n, sum(ys) / n
    spread = math.sqrt(sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))
    return sum((x - mx) * (y - my) for x, y in pairs) / spread if spread else None


def test_lead_lag_matches_all_lags(spark):
    draw = random.Random(6)
    start = dt.date(2021, 1, 1)
    wave = [draw.randint(0, 900) for _ in range(160)]
    # Made-up curves: E follows A by 9 days with gaps, P has a period of 14 days, F is flat, S is too short.
    curves = {
        "A": dict(enumerate(wave)),
        "E": {i + 9: n * 2 for i, n in enumerate(wave) if i not in (40, 95)},
        "P": {i: (i % 14) * 10 for i in range(160)},
        "F": dict.fromkeys(range(160), 7),
        "S": dict(enumerate(wave[:50])),
    }
    rows = [
        {"continent": c, "location": f"{c}-land", "date": f"{d.month}/{d.day}/{d.year}", "new_cases": float(n)}
        for c, days in curves.items()
        for i, n in days.items()
        for d in [start + dt.timedelta(i)]
    ]
    weeks = {c: {i: sum(days[i - j] for j in range(7)) for i in days if all(i - j in days for j in range(7))} for c, days in curves.items()}
    pairs = [("A", "E"), ("E", "A"), ("P", "P"), ("A", "F"), ("A", "S"), ("A", "P"), ("A", "none")]
    want = {}
    for a, b in pairs:
        best = (None, None, None)
        for lag in sorted(range(-20, 21), key=lambda lag: (abs(lag), -lag)):
            common = [(n, weeks[b][i + lag]) for i, n in weeks[a].items() if i + lag in weeks.get(b, {})]
            r = _correlation(common) if len(common) >= 56 else None
            if r is not None and (best[1] is None or r > best[1] + 1e-12):
                best = (lag, r, len(common))
        want[a, b] = best
    from epipanel.sources.landing import with_day

    found = relations.regional_lead_lag(with_day(landed(spark, rows)), pairs, 20).collect()
    assert len(found) == len(pairs)
    for row in found:
        lag, r, days = want[row.continent_a, row.continent_b]
        assert (row.lag_days, row.common_days) == (lag, days)
        assert row.correlation == (None if r is None else pytest.approx(r, abs=1e-9))
        assert row.leader == (None if not lag else row.continent_a if lag > 0 else row.continent_b)
    assert want["A", "E"][0] == 9 and want["P", "P"][0] == 0 and want["A", "F"][0] is None


def test_mean_ranks_match_counting(spark):
    draw = random.Random(8)
    rows = [(draw.choice("ab"), draw.choice([-2.5, -0.001, 0.0, 1e-9, 3.0, 3.0001, 1e12, draw.gauss(0, 50)])) for _ in range(500)] + [("a", None), ("b", math.nan)]
    found = mean_ranks(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v").collect()
    for g in "ab":
        values = sorted(v for k, v in rows if k == g and v is not None and not math.isnan(v))
        want = {v: values.index(v) + (values.count(v) + 1) / 2 for v in values}
        assert {r.v: r.mean_rank for r in found if r.g == g} == want


def test_correlation_rows_are_always_21(spark):
    # Made-up places: richer ones have more cases per head; the aggregate has no continent.
    rows = [
        {"continent": "X", "location": f"L{i}", "date": "1/5/2021", "population": 100, "gdp_per_capita": float(i // 2), "total_cases": float(i // 2)}
        for i in range(8)
    ]
    rows += [{"location": "Group", "date": "1/5/2021", "population": 100, "gdp_per_capita": 1.0, "total_cases": 99.0}]
    rows += [{"continent": "X", "location": "Empty", "date": "1/5/2021", "population": 0, "gdp_per_capita": 1.0, "total_cases": 99.0}]
    found = relations.attribute_outcome_correlation(landed(spark, rows)).collect()
    assert len(found) == 21
    values = {(r.attribute, r.outcome): (r.locations, r.rank_correlation) for r in found}
    assert values.pop(("gdp_per_capita", "total_cases")) == (8, pytest.approx(1.0))
    assert set(values.values()) == {(0, None)}
    assert relations.attribute_outcome_correlation(landed(spark, rows).where(F.lit(False))).count() == 21
