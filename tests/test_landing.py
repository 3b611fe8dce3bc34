"""Landing stores compared with a plain list of everything that was landed in them."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.sources import landing

SCHEMA = "valid_time timestamp, shortwave_radiation double, ingest_ts timestamp"
EAST = dt.timezone(dt.timedelta(hours=9))

# Batches made up for the test: (zone, pull instant, radiation values).
BATCHES = [
    ("AT", dt.datetime(2026, 3, 2, 3, 15, tzinfo=EAST), [110.0, None, 110.0]),
    ("AT", dt.datetime(2026, 3, 1, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), [7.5]),
    ("FR", dt.datetime(2026, 3, 2, 9, 0, tzinfo=EAST), [0.0, 640.25]),
    ("AT", dt.datetime(2026, 3, 2, 3, 15, tzinfo=EAST), [110.0]),
]


def batch(spark, values):
    """Rows that already carry some other pull's instant."""
    return spark.createDataFrame([(dt.datetime(2026, 3, 3, h), v, dt.datetime(1999, 9, 9)) for h, v in enumerate(values)], SCHEMA)


def test_a_store_holds_every_batch_under_its_zone_and_utc_day(spark, tmp_path):
    store, want = tmp_path / "radiation", Counter()
    for zone, pulled, values in BATCHES:
        assert landing.landing_write(batch(spark, values), str(store), zone, pulled) == len(values)
        instant = pulled.astimezone(dt.timezone.utc)
        want.update((zone, str(instant.date()), round(instant.timestamp() * 1e6), v) for v in values)

    held = spark.read.parquet(str(store)).select("zone", F.col("ingest_date").cast("string"), F.unix_micros("ingest_ts"), "shortwave_radiation")
    assert Counter(map(tuple, held.collect())) == want
    folders = {str(p.parent.relative_to(store)) for p in store.rglob("*.parquet")}
    assert folders == {f"zone={zone}/ingest_date={day}" for zone, day, *_ in want}


@pytest.mark.parametrize(("values", "pulled", "why"), [([], BATCHES[0][1], "empty"), ([1.0], dt.datetime(2026, 3, 2), "timezone-aware")])
def test_refused_batches_leave_no_trace(spark, tmp_path, values, pulled, why):
    rows = batch(spark, values or [1.0]).limit(len(values))
    with pytest.raises(ValueError, match=why):
        landing.landing_write(rows, f"{tmp_path}/store", "FR", pulled)
    assert not Path(tmp_path, "store").exists()


def test_pulls_of_several_zones_land_at_the_same_time(spark, tmp_path):
    batch = spark.range(40).select(F.timestamp_seconds(F.col("id") * 3600).alias("valid_time"), F.lit(50.0).alias("lat"))
    pulled = dt.datetime(2026, 7, 1, 23, 30, tzinfo=dt.timezone.utc)
    zones = ["DE", "FR", "IT/NORD", "a=b%"]

    def land(zone):
        return [landing.landing_write(batch, str(tmp_path), zone, pulled + dt.timedelta(hours=h)) for h in (0, 1)]

    with ThreadPoolExecutor(4) as workers:
        landed = list(workers.map(land, zones))
    assert landed == [[40, 40]] * 4
    stored = landing.landing_scan(spark, str(tmp_path), schemas.WEATHER_LANDED).groupBy("zone", "ingest_date").count().collect()
    assert {tuple(r) for r in stored} == {(z, dt.date(2026, 7, day), 40) for z in zones for day in (1, 2)}


def test_a_repaired_store_has_one_file_for_each_zone_and_day(spark, tmp_path):
    store, repaired = f"{tmp_path}/store", f"{tmp_path}/repaired"
    for hour in (*range(12), 0):
        landing.landing_write(batch(spark, [1.0, 2.0]), store, "FR", dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc))
    rows = landing.landing_repair_job(spark, store, repaired, schemas.WEATHER_LANDED)
    assert rows.count() == 24
    assert len(list(Path(repaired).rglob("*.parquet"))) == 1
