"""Physical plans: no Python UDFs, broadcasts of the small dimensions, pruning and partial aggregation."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from voltcast import queries as q
from voltcast import schemas
from voltcast.operators import weather
from voltcast.sources import landing
from voltcast.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()
SHARED_INPUTS = {
    "staged_weather", "staged_generation", "national", "latest", "fva", "parsed_registry",
    "centroid_lookup", "units", "four_models", "landed_sources", "area_codes",
}


def test_postcode_fallback_broadcasts_the_lookup(spark, small):
    assert "BroadcastHashJoin" in plan(q.postcode_fallback(spark, small))


def test_national_weather_aggregates_before_the_shuffle(spark, small):
    text = plan(q.weighted_weather(spark, small))
    assert "partial_sum" in text
    assert "ReadSchema: struct<zone:string,valid_time:timestamp,ingest_ts:timestamp,wind_mw:double" in text
    assert "lat:" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_latest_actuals_limits_groups_before_the_shuffle(spark, small):
    text = plan(q.latest_actuals(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_landing_scan_prunes_partitions(spark, small, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.read.parquet(f"{small}/weather_landed.parquet").limit(50)
    rows.write.partitionBy("zone", "ingest_date").parquet(store)
    scan = landing.landing_scan(spark, store, schemas.WEATHER_LANDED).where(
        (F.col("zone") == "DE") & (F.col("ingest_date") >= F.lit(dt.date(2026, 1, 1)))
    )
    text = plan(scan)
    assert "PartitionFilters: [isnotnull(zone" in text and "(zone#" in text


@pytest.mark.parametrize("name", ["usable_unit_filter", "postcode_fallback", "capacity_grid_build"])
def test_each_registry_element_is_parsed_once(spark, small, name):
    assert plan(getattr(q, name)(spark, small)).count("from_xml(") == 1


def test_units_are_scanned_once(spark, small):
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan(q.units_union(spark, small)), re.M)) == 1


@pytest.mark.parametrize(("name", "keys"), [("check_unique_key", {"zone", "valid_time", "ingest_ts", "lat", "lon"}), ("check_not_null", {"zone", "valid_time", "ingest_ts"})])
def test_key_checks_read_weather_keys_alone(spark, small, name, keys):
    read = re.findall(r"weather_landed\.parquet\]\n(?:.*\n)*?ReadSchema: struct<(.*)>", plan(getattr(q, name)(spark, small)))
    assert len(read) == 3 and {c.split(":")[0] for columns in read for c in columns.split(",")} == keys


def test_skill_scores_broadcast_the_fit(spark, small):
    assert "BroadcastHashJoin" in plan(q.forecast_skill_scores(spark, small))


@pytest.mark.parametrize("name", ["postcode_fallback", "extraction_audit"])
def test_located_units_do_not_share_a_join_key(spark, small, name):
    want = sorted(map(tuple, getattr(q, name)(spark, small).collect()), key=repr)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = getattr(q, name)(spark, small)
        assert "SortMergeJoin" in plan(shuffled)
        assert sorted(map(tuple, shuffled.collect()), key=repr) == want
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_completeness_deals_rows_out_before_it_counts_them(spark, small):
    steps = plan(q.check_forecast_completeness(spark, small)).split("\n(1) Scan")[1]
    assert steps.index("Exchange") < steps.index("HashAggregate")


def test_repaired_weather_is_shuffled_once(spark, small):
    repaired = landing.repaired_rows(read_table(spark, small, "weather_landed"))
    steps = plan(weather.national_weather(weather.stage_weather(repaired)))
    assert len(re.findall(r"\n\(\d+\) Exchange", steps)) == 1
