"""Reports without a SQL statement, checked against plain Python computations on the small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from voltcast import queries as q
from voltcast import schemas


def table(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _rank_ok(values: list[float], got: float, quantile: float) -> bool:
    values = sorted(values)
    n = len(values)
    lo = next(i for i, v in enumerate(values) if v == got) + 1
    hi = n - next(i for i, v in enumerate(reversed(values)) if v == got)
    target = quantile * n
    slack = 0.01 * n + 1
    return any(abs(r - target) <= slack for r in (lo, hi)) or lo <= target <= hi


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_wind_speed_quantiles_within_rank_error(spark, folder, request):
    path = request.getfixturevalue(folder)
    by_pull = defaultdict(list)
    for r in table(path, "weather_landed"):
        if r["wind_speed_120m"] is not None:
            by_pull[(r["zone"], r["ingest_ts"])].append(r["wind_speed_120m"])
    got = q.approx_wind_speed_quantiles(spark, path).collect()
    assert len(got) == len({(r["zone"], r["ingest_ts"]) for r in table(path, "weather_landed")})
    for row in got:
        key = (row["zone"], row["ingest_ts"].replace(tzinfo=dt.timezone.utc))
        values = by_pull.get(key, [])
        assert row["n"] == len(values)
        for col, qq in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            if not values:
                assert row[col] is None
            else:
                assert _rank_ok(values, row[col], qq)


def test_actual_quantiles_within_rank_error(spark, small):
    latest = q.latest(spark, small).selectExpr(
        "zone", "wind_onshore_mw + coalesce(wind_offshore_mw, 0.0) AS w"
    ).collect()
    by_zone = defaultdict(list)
    zones = set()
    for r in latest:
        zones.add(r["zone"])
        if r["w"] is not None:
            by_zone[r["zone"]].append(r["w"])
    got = {r["zone"]: r for r in q.approx_actual_quantiles(spark, small).collect()}
    assert set(got) == zones
    for z, row in got.items():
        assert row["n"] == len(by_zone[z])
        for col, qq in (("p50", 0.5), ("p95", 0.95)):
            if by_zone[z]:
                assert _rank_ok(by_zone[z], row[col], qq)
            else:
                assert row[col] is None


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_distinct_unit_estimate_within_five_percent(spark, folder, request):
    path = request.getfixturevalue(folder)
    parsed = q.parsed_registry(spark, path).select("source_file", "unit_id").collect()
    exact_ids = defaultdict(set)
    counts = defaultdict(int)
    for r in parsed:
        counts[r["source_file"]] += 1
        if r["unit_id"] is not None:
            exact_ids[r["source_file"]].add(r["unit_id"])
    for row in q.approx_distinct_unit_ids(spark, path).collect():
        exact = len(exact_ids[row["source_file"]])
        assert row["elements"] == counts[row["source_file"]]
        assert abs(row["approx_distinct_units"] - exact) <= math.ceil(0.05 * exact)


def test_wind_regression_matches_numpy(spark, medium):
    fva = q.fva(spark, medium).selectExpr(
        "zone", "wind_speed_120m_weighted AS x", "actual_wind_mw AS y",
        "unix_micros(valid_time) - unix_micros(ingest_ts) AS lead"
    ).collect()
    rows = defaultdict(list)
    for r in fva:
        if r["x"] is not None and r["y"] is not None and 0 <= r["lead"] < 24 * 3600 * 10**6:
            rows[r["zone"]].append((r["x"], r["y"]))
    got = {r["zone"]: r for r in q.wind_output_regression(spark, medium).collect()}
    assert set(got) == set(rows)
    for z, pts in rows.items():
        x = np.array([p[0] for p in pts])
        y = np.array([p[1] for p in pts])
        assert got[z]["n"] == len(pts)
        if len(set(x)) < 3 or np.ptp(y) == 0:
            assert got[z]["a"] is None
            continue
        c, b, a = np.polyfit(x, y, 2)
        pred = a + b * x + c * x * x
        r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        scale = max(1.0, abs(a))
        assert got[z]["a"] == pytest.approx(a, rel=1e-5, abs=1e-6 * scale)
        assert got[z]["b"] == pytest.approx(b, rel=1e-5, abs=1e-6 * scale)
        assert got[z]["c"] == pytest.approx(c, rel=1e-5, abs=1e-8 * scale)
        assert got[z]["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_skill_scores_match_python(spark, medium):
    coef = {r["zone"]: r for r in q.wind_output_regression(spark, medium).collect() if r["a"] is not None}
    fva = q.fva(spark, medium).selectExpr(
        "zone", "wind_speed_120m_weighted AS v", "actual_wind_mw AS y",
        "unix_micros(valid_time) - unix_micros(ingest_ts) AS lead"
    ).collect()
    errs = defaultdict(list)
    for r in fva:
        if r["zone"] in coef and r["v"] is not None and r["y"] is not None:
            c = coef[r["zone"]]
            pred = c["a"] + c["b"] * r["v"] + c["c"] * r["v"] ** 2
            errs[(r["zone"], r["lead"] // (24 * 3600 * 10**6))].append(pred - r["y"])
    got = {(r["zone"], r["lead_day"]): r for r in q.forecast_skill_scores(spark, medium).collect()}
    assert set(got) == set(errs)
    for k, e in errs.items():
        e = np.array(e)
        assert got[k]["n"] == len(e)
        assert got[k]["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-9, abs=1e-6)
        assert got[k]["rmse"] == pytest.approx(math.sqrt((e * e).mean()), rel=1e-9, abs=1e-6)
        assert got[k]["bias"] == pytest.approx(e.mean(), rel=1e-6, abs=1e-6)


def _responses(folder):
    cells = defaultdict(dict)
    for c in table(folder, "capacity_cells"):
        cells[c["zone"]][c["pos"]] = c
    out = []
    for r in table(folder, "forecast_responses"):
        locs = json.loads(r["body"])
        if isinstance(locs, dict):
            locs = [locs]
        uneven = any(
            len({len(loc["hourly"][a]) for a in ["time"] + schemas.WEATHER_VARIABLES}) > 1 for loc in locs
        )
        out.append((r, locs, uneven, len(locs) != len(cells[r["zone"]])))
    return out, cells


def test_generation_widen_matches_python_pivot(spark, small):
    labels = {(pt, m): c for (pt, m), c in zip(schemas.SERIES_LABELS, schemas.SERIES_COLUMNS)}
    want = defaultdict(dict)
    for r in table(small, "generation_responses"):
        key = (r["zone"], r["ingest_ts"], r["local_time"])
        col = labels.get((r["production_type"], r["measure"]))
        want[key]
        if col is not None:
            want[key][col] = r["mw"]
    got = q.generation_widen(spark, small).collect()
    assert len(got) == len(want)
    for row in got:
        key = (row["zone"], row["ingest_ts"].replace(tzinfo=dt.timezone.utc), row["local_time"])
        for c in schemas.SERIES_COLUMNS:
            assert row[c] == want[key].get(c)


def test_units_union_keeps_every_element(spark, odd):
    assert q.units_union(spark, odd).count() == len(table(odd, "registry_elements"))


def test_low_output_classifier_flags_held_out_hours(spark, small):
    scored = q.low_output_classifier(spark, small).collect()
    assert scored, "no held-out hours"
    assert all(0.0 <= r["p_low"] <= 1.0 and r["predicted_low"] == (r["p_low"] > 0.5) for r in scored)


def test_low_output_classifier_beats_a_fixed_rule(spark, small):
    """The rule flags dark hours with less than 20 km/h of wind: nearly always right, but it misses most low hours.

    So the two are compared by F1, the harmonic mean of precision and recall.
    """
    scores = q.low_output_classifier_scores(spark, small).collect()
    n, low, flagged, hits = (sum(r[c] for r in scores) for c in ("n", "low_rows", "flagged_rows", "hits"))
    held = [
        r for r in table(small, "comparison_history")
        if r["valid_time"].timestamp() // 86_400 % 5 == 0 and None not in (r["actual_wind_mw"], r["actual_solar_mw"])
    ]
    is_low = [r["actual_wind_mw"] + r["actual_solar_mw"] < 0.1 * (r["total_wind_mw"] + r["total_solar_mw"]) for r in held]
    rule = [(r["wind_speed_120m_weighted"] or 0) < 20 and (r["shortwave_radiation_weighted"] or 0) < 50 for r in held]
    assert (n, low) == (len(held), sum(is_low))
    both = sum(a and b for a, b in zip(is_low, rule))
    assert hits / flagged >= 0.7 and hits / low >= 0.7
    assert 2 * hits / (flagged + low) > 2 * both / (sum(rule) + low)


def test_low_output_outlook_equals_numpy(spark, small):
    history, cells = table(small, "comparison_history"), table(small, "capacity_cells")
    want = set()
    forecasts = defaultdict(dict)
    for r in q.latest_national_forecast(spark, small).collect():
        forecasts[r["zone"]][r["valid_time"]] = (r["wind_speed_120m_weighted"], r["shortwave_radiation_weighted"])
    for zone, hours in forecasts.items():
        past = [r for r in history if r["zone"] == zone and 0 <= (r["valid_time"] - r["ingest_ts"]).total_seconds() < 86_400]
        wind = np.array([(r["wind_speed_120m_weighted"], r["actual_wind_mw"]) for r in past], float).reshape(-1, 2)
        sun = np.array([(r["shortwave_radiation_weighted"], r["actual_solar_mw"]) for r in past], float).reshape(-1, 2)
        wind, sun = wind[~np.isnan(wind).any(axis=1)], sun[~np.isnan(sun).any(axis=1)]
        wind_mw, solar_mw = (sum(c[k] for c in cells if c["zone"] == zone) for k in ("wind_mw", "solar_mw"))
        if (wind_mw and len(set(wind[:, 0])) < 3) or (solar_mw and not sun[:, 0].any()):
            continue
        curve = np.polyfit(*wind.T, 2) if wind_mw else [0.0]
        k = sun.prod(axis=1).sum() / (sun[:, 0] ** 2).sum() if solar_mw else 0.0
        low = []
        for t, (v, x) in sorted(hours.items()):
            if (wind_mw and v is None) or (solar_mw and x is None):
                continue
            mw = max(0.0, np.polyval(curve, v or 0.0)) + k * (x or 0.0)
            if mw < 0.1 * (wind_mw + solar_mw):
                low.append((t, mw))
        runs = []
        for t, mw in low:
            if not runs or t - runs[-1][-1][0] != dt.timedelta(hours=1):
                runs.append([])
            runs[-1].append((t, mw))
        want |= {(zone, r[0][0], r[-1][0] + dt.timedelta(hours=1), len(r), round(min(m for _, m in r), 3)) for r in runs}
    got = {(r[0], r[1], r[2], r[3], round(r[4], 3)) for r in q.low_output_outlook_job(spark, small).collect()}
    assert want and got == want


def _expected_landing_rows(folder):
    responses, cells = _responses(folder)
    rows = []
    for r, locs, uneven, wrong_count in responses:
        if uneven or wrong_count:
            continue
        for pos, loc in enumerate(locs):
            c = cells[r["zone"]][pos]
            h = loc["hourly"]
            for j, t in enumerate(h["time"]):
                rows.append((
                    r["zone"],
                    dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc),
                    r["ingest_ts"],
                    r["ingest_ts"].astimezone(dt.timezone.utc).date(),
                    c["lat"], c["lon"], c["wind_mw"], c["solar_mw"],
                    *[h[v][j] for v in schemas.WEATHER_VARIABLES],
                ))
    return rows


def _key(row):
    return tuple(repr(v) for v in row)
