"""Invariants: weighted means within their inputs' range; the data-test report sees planted defects."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.operators import quality, weather

UTC = dt.timezone.utc

# Groups of (weight, value) pairs made up by the property test: positive weights, no NULLs.
groups = st.lists(
    st.lists(
        st.tuples(st.floats(0.5, 1000, allow_nan=False), st.floats(-50, 500, allow_nan=False)),
        min_size=1,
        max_size=12,
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups)
def test_weighted_mean_lies_between_min_and_max(spark, data):
    rows = []
    for g, members in enumerate(data):
        valid = dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(hours=g)
        for i, (w, x) in enumerate(members):
            row = {f.name: None for f in schemas.WEATHER_LANDED.fields}
            row.update(zone="DE", valid_time=valid, ingest_ts=dt.datetime(2025, 12, 31, tzinfo=UTC),
                       ingest_date=dt.date(2025, 12, 31), lat=float(i), lon=0.0, wind_mw=w, solar_mw=w,
                       wind_speed_10m=x, shortwave_radiation=x)
            rows.append(tuple(row[f.name] for f in schemas.WEATHER_LANDED.fields))
    df = spark.createDataFrame(rows, schemas.WEATHER_LANDED)
    bounds = df.groupBy("valid_time").agg(F.min("wind_speed_10m").alias("lo"), F.max("wind_speed_10m").alias("hi"))
    out = weather.national_weather(df).join(bounds, "valid_time").collect()
    assert len(out) == len(data)
    for r in out:
        for c in ("wind_speed_10m_weighted", "shortwave_radiation_weighted"):
            assert r["lo"] - 1e-9 * abs(r["lo"]) - 1e-9 <= r[c] <= r["hi"] + 1e-9 * abs(r["hi"]) + 1e-9


def test_data_test_report_fails_on_planted_defects(spark, small):
    staged = weather.stage_weather(spark.read.parquet(f"{small}/weather_landed.parquet"))
    # Planted defects made up for the test: a NULL zone and a repeated key.
    bad = staged.unionByName(staged.limit(1)).unionByName(
        staged.limit(1).withColumn("zone", F.lit(None).cast("string"))
    )
    national = weather.national_weather(bad)
    empty_fva = spark.createDataFrame([], "zone string, valid_time timestamp, ingest_ts timestamp")
    models = {"stg_weather": bad, "stg_generation": empty_fva, "int_weather_national": national,
              "int_forecast_vs_actual": empty_fva}
    as_of = dt.datetime(2027, 1, 1, tzinfo=UTC)
    report = {r["test_name"]: r for r in quality.data_test_report(
        spark, models, {"openmeteo_weather": bad, "entsoe_generation": empty_fva}, as_of).collect()}
    assert report["not_null_stg_weather_zone"]["status"] == "fail"
    assert report["unique_stg_weather"]["status"] == "fail"
    assert report["accepted_values_stg_weather_zone"]["failures"] > 0
    assert report["freshness_entsoe_generation"]["status"] == "error"
    assert report["not_null_stg_weather_valid_time"]["status"] == "pass"
