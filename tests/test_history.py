"""Reports over history against plain loops over the rows. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.test_incremental import generation_rows, held, instant, weather_rows
from voltcast import schemas
from voltcast.operators import generation, history
from voltcast.plans import history as plans
from voltcast.sources import versions


def close(got, want):
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=repr), sorted(want, key=repr)):
        assert [x if not isinstance(x, float) else pytest.approx(x, rel=1e-6, abs=1e-6) for x in b] == list(a)


@pytest.fixture(scope="module")
def past():
    """Five zones: changing, without wind, always equal, too short, and with gaps and missing values."""
    draw, rows = random.Random(3), []
    for zone, days in (("A", 12), ("SI", 8), ("C", 4), ("D", 1), ("G", 9)):
        for day in range(days):
            pulled = instant(day, 6)
            for hour in range(0, 72, 3):
                at = instant(day, hour)
                truth = random.Random(f"{zone}{at}")
                wind, sun = truth.uniform(5, 60), truth.uniform(0, 800)
                power = (0.0 if zone == "SI" else 0.1 * wind**2, 0.4 * sun) if zone != "C" else (100.0, 50.0)
                v = None if zone == "SI" else wind + draw.gauss(0, 2)
                if zone == "G" and truth.random() < 0.3:
                    power = (None, power[1])
                if zone == "G" and truth.random() < 0.1:
                    continue
                totals = (0.0 if zone == "SI" else 900.0, 700.0)
                rows.append((zone, at, pulled, v, v, v, v, sun + draw.gauss(0, 9), sun, sun, *totals, *power))
    return rows


def test_storage_need_equals_trying_every_run(spark, past):
    want = []
    for zone in {r[0] for r in past}:
        newest = {}
        for r in sorted((r for r in past if r[0] == zone), key=lambda r: r[2]):
            newest[r[1]] = None if r[12] is None else r[12] + r[13]
        hours = [(t, o) for t, o in sorted(newest.items()) if o is not None]
        supply = sum(o for _, o in hours) / len(hours)
        best = (0.0, None, None)
        for i in range(len(hours)):
            total = 0.0
            for j in range(i, len(hours)):
                total += supply - hours[j][1]
                best = max(best, (total, hours[i][0], hours[j][0]), key=lambda b: b[0])
        want.append((zone, len(hours), supply, *best))
    close([tuple(r) for r in history.storage_need(spark.createDataFrame(past, schemas.COMPARISON_HISTORY)).collect()], want)


def test_backtest_equals_fitting_anew_for_every_pull(spark, past):
    scores = {}
    for zone, pulled in {(r[0], r[2]) for r in past}:
        midnight = dt.datetime.combine(pulled.date(), dt.time())
        seen = [r for r in past if r[0] == zone and r[1] < midnight and dt.timedelta(0) <= r[1] - r[2] < dt.timedelta(days=1)]
        wind = [(r[5], r[12]) for r in seen if r[5] is not None and r[12] is not None]
        sun = [(r[7], r[13]) for r in seen if r[13] is not None]
        curve = np.polyfit(*zip(*wind), 2) if len({v for v, _ in wind}) >= 3 else None
        slope = sum(x * y for x, y in sun) / sum(x * x for x, _ in sun) if sun else None
        for r in past:
            if r[0] != zone or r[2] != pulled or r[1] < pulled or r[12] is None or slope is None or (r[10] and (curve is None or r[5] is None)):
                continue
            predicted = (max(0.0, np.polyval(curve, r[5])) if r[10] else 0.0) + slope * r[7]
            actual, least = r[12] + r[13], 0.1 * (r[10] + r[11])
            scores.setdefault((zone, (r[1] - pulled).days), []).append((actual < least, predicted < least, abs(predicted - actual)))
    want = [(*k, len(s), sum(a for a, _, _ in s), sum(b for _, b, _ in s), sum(a and b for a, b, _ in s), float(np.mean([e for *_, e in s]))) for k, s in scores.items()]
    assert len(want) > 8
    close([tuple(r) for r in history.outlook_backtest(spark.createDataFrame(past, schemas.COMPARISON_HISTORY)).collect()], want)


def test_versions_give_back_every_past_state(spark):
    pulls = [(1, range(6), 1.0), (2, range(6), 1.0), (3, range(3), 2.0), (4, range(6), 1.0), (4, range(2), 5.0), (9, range(1), 1.0)]
    rows = [generation_rows(spark, instant(day), hours, mw=mw) for day, hours, mw in pulls]
    staged = generation.stage_generation(rows[0].union(rows[1]).union(rows[2]).union(rows[3]).union(rows[4]).union(rows[5]))
    kept = history.actuals_versions(staged)
    for day in (0, 1, 2, 3, 4, 5, 9):
        then = kept.where(f"known_from <= timestamp'{instant(day)}' AND (known_until IS NULL OR known_until > timestamp'{instant(day)}')")
        want = generation.latest_actuals(staged.where(f"ingest_ts <= timestamp'{instant(day)}'"))
        columns = ["zone", "valid_time", *schemas.STAGED_COLUMNS]
        assert held(then.select(columns)) == held(want.select(columns))
    assert kept.where(f"valid_time = timestamp'{instant(0, 4)}'").count() == 1


def test_history_is_brought_up_to_date_once(spark, tmp_path):
    table, stored = str(tmp_path / "history"), [("DE", instant(0, h), instant(-1), *[1.0] * 9, 7.0, 8.0) for h in (0, 1, 90)]
    stored.append(("DE", instant(0, 1), instant(0), *[1.0] * 9, 7.0, 8.0))
    versions.materialize(spark, spark.createDataFrame(stored, schemas.COMPARISON_HISTORY), table)
    forecast, actual = weather_rows(spark, instant(0), range(3)), generation_rows(spark, instant(4), range(3))
    runs = [held(plans.comparison_history_job(spark, table, forecast.union(forecast), actual.union(actual))) for _ in range(2)]
    assert runs[0] == runs[1]
    got = {(r.valid_time, r.ingest_ts): (r.actual_wind_mw, r.actual_solar_mw, r.total_wind_mw) for r in versions.read(spark, table, schemas.COMPARISON_HISTORY).collect()}
    assert got == {
        **{(instant(0, h), instant(0)): (1.0 + h, 1.0, 200.0) for h in range(3)},
        **{(instant(0, h), instant(-1)): (1.0 + h, 1.0, 1.0) for h in (0, 1)},
        (instant(0, 90), instant(-1)): (7.0, 8.0, 1.0),
    }
