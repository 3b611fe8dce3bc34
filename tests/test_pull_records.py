"""Restarts, key tests and freshness that rely on notes and folder names instead of stored rows. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_incremental import held, instant, weather_rows
from voltcast import schemas
from voltcast.operators import quality, weather
from voltcast.plans.checked_pulls import check_new_pulls
from voltcast.sources import landing


def land(spark, store, rows):
    counts = rows.groupBy("zone", "ingest_ts").agg(F.count("*").alias("rows"))
    landing.land_pulls(rows, store, counts)


def test_each_pull_is_tested_once(spark, tmp_path, monkeypatch):
    store, ledger = str(tmp_path / "weather"), str(tmp_path / "ledger")
    once, twice = weather_rows(spark, instant(0), range(4)), weather_rows(spark, instant(1), range(3))
    no_hour = weather_rows(spark, instant(2), range(3)).withColumn("valid_time", F.expr("nullif(valid_time, timestamp'2026-06-29 01:00')"))
    everything = None
    for batch in (once, twice.union(twice), no_hour, once.where("lat > 50")):
        land(spark, store, batch)
        everything = batch if everything is None else everything.union(batch)
        found = check_new_pulls(spark, store, schemas.WEATHER_LANDED, schemas.WEATHER_KEY, ledger)
        models = {"stg_weather": weather.stage_weather(everything)}
        repeated = quality.check_unique_key(models).select(*schemas.WEATHER_KEY, F.col("n_records").alias("failures"))
        assert held(found.where("test = 'unique'").select(*repeated.columns)) == held(repeated)
        nulls = {(f"not_null_{r.column_name}", r.null_rows) for r in quality.check_not_null(models).collect() if r.null_rows}
        assert {(r.test, r.failures) for r in found.where("test != 'unique'").collect()} == nulls
    before = held(found)
    monkeypatch.setattr("voltcast.plans.checked_pulls.landing_scan", None)
    assert held(check_new_pulls(spark, store, schemas.WEATHER_LANDED, schemas.WEATHER_KEY, ledger)) == before


def test_freshness_opens_the_newest_days_alone(spark, tmp_path):
    store = str(tmp_path / "weather")
    for day in range(5):
        land(spark, store, weather_rows(spark, instant(day, 12), range(2)))
    late = weather_rows(spark, instant(4, 23), range(2)).withColumn("ingest_date", F.lit(dt.date(2026, 7, 4)))
    late.write.mode("append").partitionBy("zone", "ingest_date").parquet(store)
    rows = landing.in_newest_days(landing.landing_scan(spark, store, schemas.WEATHER_LANDED))
    assert {str(r.ingest_date) for r in rows.select("ingest_date").distinct().collect()} == {"2026-07-03", "2026-07-04"}
    age = quality.source_freshness({"weather": rows}, dt.datetime(2026, 7, 4, 1, tzinfo=dt.timezone.utc)).first()
    assert age.newest_ingest_ts == instant(4, 23) and age.status == "pass"
