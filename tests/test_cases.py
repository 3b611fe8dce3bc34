"""Hand-worked cases: small rows built here, including odd ones, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import elapsed_micros, local_midnight, parse_offset_minutes, snap
from voltcast.operators import compare, generation, quality, registry, weather
from voltcast.operators.generation import requested_day_bounds

UTC = dt.timezone.utc


def ts(*a) -> dt.datetime:
    return dt.datetime(*a, tzinfo=UTC)


def weather_rows(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in schemas.WEATHER_LANDED.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in schemas.WEATHER_LANDED.fields))
    return spark.createDataFrame(full, schemas.WEATHER_LANDED)


def generation_rows(spark, rows):
    cols = schemas.GENERATION_ID + schemas.STAGED_COLUMNS
    full = []
    for r in rows:
        base = {c: None for c in cols}
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    schema = ", ".join(
        ["zone string", "valid_time timestamp", "ingest_ts timestamp", "ingest_date date"]
        + [f"{c} double" for c in schemas.STAGED_COLUMNS]
    )
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def weather_case(spark):
    # Three grid cells of one pull, made up for the test.
    pull = dict(zone="DE", valid_time=ts(2026, 7, 21, 12), ingest_ts=ts(2026, 7, 20, 6),
                ingest_date=dt.date(2026, 7, 20))
    return weather_rows(spark, [
        {**pull, "lat": 54.0, "lon": 9.0, "wind_mw": 300.0, "solar_mw": 0.0, "wind_speed_10m": 8.0,
         "wind_speed_80m": 10.0, "shortwave_radiation": 100.0},
        {**pull, "lat": 50.0, "lon": 10.0, "wind_mw": 100.0, "solar_mw": 100.0, "wind_speed_10m": 4.0,
         "wind_speed_80m": None, "shortwave_radiation": 400.0},
        {**pull, "lat": 48.0, "lon": 11.5, "wind_mw": 0.0, "solar_mw": 300.0, "wind_speed_10m": 2.0,
         "wind_speed_80m": 3.0, "shortwave_radiation": 800.0},
    ])


@pytest.fixture()
def generation_case(spark):
    # Generation pulls made up for the test: a revision, a quarter hour and a missing onshore value.
    day = dt.date(2026, 7, 22)
    return generation_rows(spark, [
        dict(zone="DE", valid_time=ts(2026, 7, 21, 12), ingest_ts=ts(2026, 7, 22, 6), ingest_date=day,
             wind_onshore_mw=1000.0, wind_offshore_mw=200.0, solar_mw=5000.0),
        dict(zone="DE", valid_time=ts(2026, 7, 21, 12), ingest_ts=ts(2026, 7, 22, 12), ingest_date=day,
             wind_onshore_mw=1100.0, wind_offshore_mw=None, solar_mw=5100.0),
        dict(zone="DE", valid_time=ts(2026, 7, 21, 12, 15), ingest_ts=ts(2026, 7, 22, 6), ingest_date=day,
             wind_onshore_mw=900.0, wind_offshore_mw=100.0, solar_mw=4900.0),
        dict(zone="DE", valid_time=ts(2026, 7, 21, 13), ingest_ts=ts(2026, 7, 22, 6), ingest_date=day,
             wind_onshore_mw=None, wind_offshore_mw=300.0, solar_mw=4000.0),
    ])


def test_weighted_mean_keeps_weight_of_missing_value(weather_case):
    row = weather.national_weather(weather_case).collect()[0]
    assert row["total_wind_mw"] == 400.0 and row["total_solar_mw"] == 400.0
    assert row["wind_speed_10m_weighted"] == pytest.approx(7.0)
    assert row["wind_speed_80m_weighted"] == pytest.approx(7.5)
    assert row["shortwave_radiation_weighted"] == pytest.approx(700.0)
    assert row["wind_speed_180m_weighted"] is None


def test_zero_weights_give_null(spark):
    pull = dict(zone="SI", valid_time=ts(2026, 1, 1), ingest_ts=ts(2026, 1, 1, 5), ingest_date=dt.date(2026, 1, 1))
    df = weather_rows(spark, [{**pull, "lat": 46.0, "lon": 14.0, "wind_mw": 0.0, "solar_mw": 0.0,
                               "wind_speed_10m": 5.0, "shortwave_radiation": 10.0}])
    row = weather.national_weather(df).collect()[0]
    assert row["wind_speed_10m_weighted"] is None and row["shortwave_radiation_weighted"] is None


def test_forecast_vs_actual_case(weather_case, generation_case):
    out = compare.forecast_vs_actual(
        weather.national_weather(weather_case), generation.latest_actuals(generation_case)
    ).collect()
    assert len(out) == 1
    r = out[0]
    assert r["lead_time"] == dt.timedelta(hours=30)
    assert r["actual_wind_mw"] == 1100.0 and r["actual_solar_mw"] == 5100.0


def test_latest_actuals_newer_null_wins_and_is_idempotent(generation_case):
    latest = generation.latest_actuals(generation_case)
    rows = {r["valid_time"]: r for r in latest.collect()}
    assert len(rows) == 3
    noon = [r for t, r in rows.items() if t.hour == 12 and t.minute == 0][0]
    assert noon["wind_offshore_mw"] is None and noon["wind_onshore_mw"] == 1100.0
    again = generation.latest_actuals(latest)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, latest.collect()))


def test_latest_actuals_tie_prefers_greater_values_null_lowest(spark):
    t = dict(zone="DE", valid_time=ts(2026, 7, 21), ingest_ts=ts(2026, 7, 22, 6), ingest_date=dt.date(2026, 7, 22))
    df = generation_rows(spark, [
        {**t, "wind_onshore_mw": None, "solar_mw": 9.0},
        {**t, "wind_onshore_mw": 5.0, "solar_mw": 1.0},
        {**t, "wind_onshore_mw": 5.0, "solar_mw": 2.0},
    ])
    r = generation.latest_actuals(df).collect()[0]
    assert r["wind_onshore_mw"] == 5.0 and r["solar_mw"] == 2.0


def test_actual_output_nulls(generation_case):
    rows = {(r["valid_time"], r["ingest_ts"]): r for r in generation.actual_output(generation_case).collect()}
    assert rows[(dt.datetime(2026, 7, 21, 13), dt.datetime(2026, 7, 22, 6))]["actual_wind_mw"] is None \
        or any(r["actual_wind_mw"] is None for r in rows.values())
    assert any(r["actual_wind_mw"] == 1100.0 for r in rows.values())


def test_lead_time_is_exact_across_clock_change(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.createDataFrame([(ts(2026, 10, 25, 12), ts(2026, 10, 24, 12))], "v timestamp, i timestamp")
        from voltcast.functions import elapsed
        assert df.select(elapsed("v", "i").alias("d")).first()["d"] == dt.timedelta(hours=24)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("pull,start,end,hours", [
    (ts(2026, 3, 30, 5), ts(2026, 3, 28, 23), ts(2026, 3, 29, 22), 23),
    (ts(2026, 10, 26, 5), ts(2026, 10, 24, 22), ts(2026, 10, 25, 23), 25),
    (ts(2026, 7, 21, 23, 30), ts(2026, 7, 20, 22), ts(2026, 7, 21, 22), 24),
])
def test_requested_brussels_day(spark, pull, start, end, hours):
    df = spark.createDataFrame([(pull,)], "ingest_ts timestamp")
    s, e = requested_day_bounds(F.col("ingest_ts"))
    row = df.select(F.unix_micros(s).alias("s"), F.unix_micros(e).alias("e")).first()
    assert row["s"] == int(start.timestamp() * 1e6) and row["e"] == int(end.timestamp() * 1e6)
    assert (row["e"] - row["s"]) == hours * 3_600_000_000


def test_repeated_autumn_hour_stays_distinct(spark):
    df = spark.createDataFrame([("2026-10-25T02:00+02:00",), ("2026-10-25T02:00+01:00",)], "t string")
    got = sorted(r[0] for r in df.select(F.unix_micros(parse_offset_minutes("t"))).collect())
    assert got == [int(ts(2026, 10, 25, 0).timestamp() * 1e6), int(ts(2026, 10, 25, 1).timestamp() * 1e6)]


def test_local_midnight_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 29),)], "d date")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        v = df.select(F.unix_micros(local_midnight("d", "Europe/Brussels"))).first()[0]
        assert v == int(ts(2026, 3, 28, 23).timestamp() * 1e6)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_grid_snapping_rounds_halves_to_even(spark):
    df = spark.createDataFrame([(52.25,), (52.75,), (52.3,)], "x double")
    assert [r[0] for r in df.select(snap("x")).collect()] == [52.0, 53.0, 52.5]


def registry_case(spark):
    # Registry elements and centroid lines made up for the test.
    def unit(status, kw, lat, lon, plz):
        parts = ["<EinheitSolar>"]
        for tag, v in (("EinheitBetriebsstatus", status), ("Nettonennleistung", kw), ("Breitengrad", lat),
                       ("Laengengrad", lon), ("Postleitzahl", plz)):
            if v is not None:
                parts.append(f"<{tag}>{v}</{tag}>")
        parts.append("</EinheitSolar>")
        return "".join(parts)

    elements = spark.createDataFrame([
        ("EinheitenWind.xml", "<EinheitWind><EinheitBetriebsstatus>35</EinheitBetriebsstatus>"
         "<Nettonennleistung>3000</Nettonennleistung><Breitengrad>54.1</Breitengrad>"
         "<Laengengrad>9.2</Laengengrad></EinheitWind>"),
        ("EinheitenSolar_1.xml", unit("31", "", None, None, None)),
        ("EinheitenSolar_1.xml", unit("35", "", "50.0", "8.0", None)),
        ("EinheitenSolar_1.xml", unit("35", "10", None, None, " 1067 ")),
        ("EinheitenSolar_2.xml", unit("35", "20", "48.0", None, "01067")),
        ("EinheitenSolar_2.xml", unit("35", "5", None, None, "010679")),
        ("EinheitenSolar_10.xml", unit("35", "0", "50.0", "8.0", None)),
        ("EinheitenSolar_10.xml", unit("35 ", "7", "50.0", "8.0", None)),
    ], "source_file string, unit_xml string")
    centroids = spark.createDataFrame([(1, "1067", 51.0, 13.0), (2, "01067", 51.06, 13.72), (3, "99999", None, None)],
                                      schemas.POSTCODE_CENTROIDS)
    return elements, centroids


def test_registry_units_and_audit(spark):
    elements, centroids = registry_case(spark)
    parsed = registry.parse_registry_elements(elements)
    lookup = registry.postcode_lookup(centroids)
    units = sorted(tuple(r) for r in registry.located_units(parsed, lookup).collect())
    assert units == sorted([
        ("wind", 54.1, 9.2, 3.0, "exact"),
        ("solar", 51.06, 13.72, 0.01, "plz_centroid"),
        ("solar", 51.06, 13.72, 0.02, "plz_centroid"),
        ("solar", 50.0, 8.0, 0.0, "exact"),
    ])
    audit = {r["source_file"]: r.asDict() for r in registry.extraction_audit(parsed, lookup).collect()}
    total = {k: sum(a[k] for a in audit.values()) for k in
             ("total", "wrong_status", "missing_capacity", "missing_coords", "recovered", "kept")}
    assert total == dict(total=8, wrong_status=2, missing_capacity=1, missing_coords=3, recovered=2, kept=4)
    for a in audit.values():
        rejected = a["wrong_status"] + a["missing_capacity"] + a["missing_coords"] - a["recovered"]
        assert a["total"] == rejected + a["kept"]


def test_registry_scan_keeps_spaces_and_empty_text(spark):
    elements, _ = registry_case(spark)
    rows = registry.parse_registry_elements(elements).collect()
    assert any(r["status"] == "35 " for r in rows)
    assert any(r["capacity_kw_text"] == "" for r in rows)
    assert any(r["plz_text"] == " 1067 " for r in rows)
    assert all(r["technology"] in ("wind", "solar") for r in rows)


def test_malformed_capacity_fails(spark):
    # A made-up element with a capacity that is not a number.
    elements = spark.createDataFrame([("EinheitenSolar_1.xml", "<EinheitSolar><EinheitBetriebsstatus>35"
                                       "</EinheitBetriebsstatus><Nettonennleistung>12,5</Nettonennleistung>"
                                       "</EinheitSolar>")], "source_file string, unit_xml string")
    with pytest.raises(Exception):
        registry.unit_normalize(registry.usable_unit_filter(registry.parse_registry_elements(elements))).collect()


def test_shard_order_numeric(spark):
    df = spark.createDataFrame([("EinheitenSolar_10.xml",), ("EinheitenWind.xml",), ("EinheitenSolar_2.xml",),
                                ("notes.txt",)], "source_file string")
    got = {r["source_file"]: r["shard_no"] for r in registry.shard_order(df).collect()}
    assert got == {"EinheitenWind.xml": 0, "EinheitenSolar_2.xml": 2, "EinheitenSolar_10.xml": 10, "notes.txt": None}


def test_capacity_grid_conserves_mw(spark):
    elements, centroids = registry_case(spark)
    units = registry.located_units(registry.parse_registry_elements(elements), registry.postcode_lookup(centroids))
    grid = registry.capacity_grid_build(units)
    g = grid.agg(F.sum("wind_mw"), F.sum("solar_mw")).first()
    u = units.groupBy("technology").agg(F.sum("capacity_mw")).collect()
    by = {r[0]: r[1] for r in u}
    assert g[0] == pytest.approx(by["wind"]) and g[1] == pytest.approx(by["solar"])


@pytest.mark.parametrize("lead_h,fails", [(-6, False), (-24, False), (-24 - 1 / 3600, True)])
def test_lead_time_check_boundary(spark, lead_h, fails):
    valid = ts(2026, 7, 21)
    ingest = valid - dt.timedelta(hours=lead_h)
    df = spark.createDataFrame([("DE", valid, ingest)], "zone string, valid_time timestamp, ingest_ts timestamp")
    assert (quality.check_lead_time(df).count() == 1) is fails


@pytest.mark.parametrize("age_h,status", [(26, "pass"), (26 + 1 / 3600, "warn"), (50, "warn"),
                                          (50 + 1 / 3600, "error")])
def test_freshness_grades(spark, age_h, status):
    as_of = ts(2026, 8, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(hours=age_h),)], "ingest_ts timestamp")
    empty = spark.createDataFrame([], "ingest_ts timestamp")
    rows = {r["source"]: r for r in quality.source_freshness({"w": df, "g": empty}, as_of).collect()}
    assert rows["w"]["status"] == status
    assert rows["g"]["status"] == "error" and rows["g"]["newest_ingest_ts"] is None


def test_data_tests_find_planted_defects(spark, weather_case):
    # Planted defects, made up for the test: a NULL zone, a zone outside the accepted set, a repeated row.
    bad = weather_case.unionByName(weather_case.limit(1)).unionByName(
        weather_case.limit(1).withColumn("zone", F.lit("FR"))
    ).unionByName(weather_case.limit(1).withColumn("zone", F.lit(None).cast("string")))
    models = {"stg_weather": bad}
    nn = {r["column_name"]: r["null_rows"] for r in quality.check_not_null(models).collect()}
    assert nn == {"zone": 1, "valid_time": 0, "ingest_ts": 0}
    av = [tuple(r) for r in quality.check_accepted_values(models).collect()]
    assert av == [("stg_weather", "FR", 1)]
    dup = quality.check_unique_key(models).collect()
    assert len(dup) == 1 and dup[0]["n_records"] == 2


def test_elapsed_micros_negative(spark):
    df = spark.createDataFrame([(ts(2026, 1, 1), ts(2026, 1, 2))], "a timestamp, b timestamp")
    assert df.select(elapsed_micros("a", "b")).first()[0] == -86_400_000_000


def test_generation_widen_labels(spark):
    # Provider rows made up for the test, with one misspelt production type.
    raw = spark.createDataFrame([
        ("DE", ts(2026, 7, 22, 6), "2026-07-21T00:00+02:00", "Fossil Brown coal/Lignite", "Actual Aggregated", 1.0),
        ("DE", ts(2026, 7, 22, 6), "2026-07-21T00:00+02:00", "Hydro Pumped Storage", "Actual Consumption", 2.0),
        ("DE", ts(2026, 7, 22, 6), "2026-07-21T00:00+02:00", "Solar", "", 3.0),
        ("DE", ts(2026, 7, 22, 6), "2026-07-21T00:00+02:00", "solar", "Actual Aggregated", 4.0),
    ], schemas.GENERATION_RESPONSES)
    row = generation.generation_widen(raw).first()
    assert row["fossil_brown_coal_lignite_actual_aggregated"] == 1.0
    assert row["hydro_pumped_storage_actual_consumption"] == 2.0
    assert row["solar"] == 3.0
    assert row["solar_actual_aggregated"] is None
    with pytest.raises(Exception):
        generation.require_known_labels(raw).collect()


def test_zone_area_lookup_fails_on_unknown_zone(spark):
    raw = spark.createDataFrame([("DE",), ("FR",)], "zone string")
    assert {tuple(r) for r in generation.zone_area_lookup(raw, {"DE": "DE_LU", "FR": "FR"}).collect()} == {
        ("DE", "DE_LU"), ("FR", "FR")}
    with pytest.raises(Exception):
        generation.zone_area_lookup(raw, {"DE": "DE_LU"}).collect()


def test_rows_survive_repartitioning(spark, weather_case):
    a = sorted(map(tuple, weather.national_weather(weather_case).collect()))
    b = sorted(map(tuple, weather.national_weather(weather_case.repartition(7)).collect()))
    assert a == b


def test_low_output_events(spark):
    # A one-cell grid and hourly outputs made up for the test.
    cells = spark.createDataFrame([("DE", 0, 50.0, 8.0, 100.0, 100.0)], schemas.CAPACITY_CELLS)
    base = ts(2026, 1, 1)
    outs = [5, 5, 50, 5, 5, 5, 5, 300]
    rows = [dict(zone="DE", valid_time=base + dt.timedelta(hours=i), ingest_ts=base + dt.timedelta(days=2),
                 ingest_date=dt.date(2026, 1, 3), wind_onshore_mw=float(v), solar_mw=0.0) for i, v in enumerate(outs)]
    latest = generation_rows(spark, rows)
    events = compare.low_output_events(latest, cells, share=0.1, min_hours=3).collect()
    assert len(events) == 1
    e = events[0]
    assert e["intervals"] == 4 and e["event_start"] == dt.datetime(2026, 1, 1, 3)
    assert e["event_end"] == dt.datetime(2026, 1, 1, 7) and e["min_output_mw"] == 5.0
