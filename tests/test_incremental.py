"""Merges, streams and the backfill on small batches, with late revisions, replays and restarts. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.test_plans import plan
from voltcast import schemas
from voltcast.operators import compare, generation, weather
from voltcast.sources import versions
from voltcast.streaming import models as streams

DAY = dt.datetime(2026, 6, 29)


def instant(day, hour=0):
    return DAY + dt.timedelta(days=day, hours=hour)


def weather_rows(spark, pull, hours, zone="DE", speed=10.0):
    """One pull over two cells; the hours are counted from the end of June, so they cross into July."""
    rows = [
        (zone, instant(0, h), pull, pull.date(), 50.0 + cell, 8.0, 100.0, 50.0, *[speed + h + cell] * 7)
        for h in hours for cell in (0, 1)
    ]
    return spark.createDataFrame(rows, schemas.WEATHER_LANDED)


def generation_rows(spark, pull, hours, zone="DE", mw=1.0):
    rows = [
        {"zone": zone, "valid_time": instant(0, h), "ingest_ts": pull, "ingest_date": pull.date(), "wind_onshore_actual_aggregated": mw + h, "solar_actual_aggregated": mw}
        for h in hours
    ]
    names = schemas.GENERATION_LANDED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.GENERATION_LANDED)


def held(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_only_folders_with_the_hours_are_opened(spark, tmp_path):
    national, actuals = str(tmp_path / "national"), str(tmp_path / "actuals")
    for day in range(3):
        forecast = weather.national_weather(weather_rows(spark, instant(day), range(24 * day, 24 * day + 30)))
        versions.upsert(spark, national, forecast, schemas.NATIONAL_KEY, "valid_time")
        rows = generation.stage_generation(generation_rows(spark, instant(9), range(24 * day, 24 * day + 24)))
        versions.upsert(spark, actuals, rows, streams.HOUR_KEY, "valid_time")
    keys = spark.createDataFrame([("DE", instant(2, 12))], "zone string, valid_time timestamp")
    compared = streams.compared_hours(spark, national, actuals, keys)
    newest = {versions.commits(spark, t)[-1].folder for t in (national, actuals)}
    assert {path.split("/")[-2] for path in compared.inputFiles()} == newest
    assert "GreaterThanOrEqual(valid_time" in plan(compared)
    assert [r.ingest_ts for r in compared.collect()] == [instant(2)]


@pytest.fixture
def paths(tmp_path):
    return [
        streams.StreamPaths(f"{tmp_path}/{k}/arriving", f"{tmp_path}/{k}/checkpoint", f"{tmp_path}/{k}/table")
        for k in ("weather", "generation")
    ]


def test_streams_equal_the_models_after_late_revisions_and_restarts(spark, tmp_path, paths):
    forecasts = [weather_rows(spark, instant(0), range(0, 30)), weather_rows(spark, instant(0, 6), range(20, 60))]
    actuals = [generation_rows(spark, instant(4), range(10, 60)), generation_rows(spark, instant(3), range(0, 40), mw=9.0)]
    table = f"{tmp_path}/comparison"
    for forecast, actual in zip(forecasts, actuals):
        forecast.repartition(2).write.mode("append").parquet(paths[0].source)
        actual.write.mode("append").parquet(paths[1].source)
        streams.run_forecast_vs_actual_stream(spark, *paths, table)
    national = weather.national_weather(weather.stage_weather(forecasts[0].unionByName(forecasts[1])))
    latest = generation.latest_actuals(generation.stage_generation(actuals[0].unionByName(actuals[1])))
    assert held(streams.read_national_table(spark, paths[0].table)) == held(national)
    kept = streams.read_actuals_table(spark, paths[1].table)
    assert held(kept) == held(latest.select(*kept.columns))
    assert held(streams.read_comparison(spark, table)) == held(compare.forecast_vs_actual(national, latest))
