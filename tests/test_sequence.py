"""Two-level ordered scans equal a plain in-order scan."""

from __future__ import annotations

import datetime as dt
import random

from voltcast.operators.sequence import running_sum, with_previous


def test_previous_and_running_sum_match_a_plain_scan(spark):
    # Random instants made up for the test: three zones, up to 40 days, sparse and dense days.
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for zone in ("A", "B", "C"):
        minutes = sorted(rng.sample(range(0, 40 * 24 * 60, 15), rng.randint(1, 400)))
        rows += [(zone, base + dt.timedelta(minutes=m), rng.randint(0, 1)) for m in minutes]
    df = spark.createDataFrame(rows, "zone string, t timestamp, v int")
    got = with_previous(df, "zone", "t")
    got = running_sum(got, "zone", "t", "v", "total").collect()
    want = {}
    for zone in ("A", "B", "C"):
        zrows = sorted((t, v) for z, t, v in rows if z == zone)
        total = 0
        prev = None
        for t, v in zrows:
            total += v
            want[(zone, t)] = (prev, total)
            prev = t
    assert len(got) == len(want)
    for r in got:
        t = r["t"].replace(tzinfo=dt.timezone.utc)
        prev, total = want[(r["zone"], t)]
        got_prev = r["prev"].replace(tzinfo=dt.timezone.utc) if r["prev"] is not None else None
        assert got_prev == prev and r["total"] == total
