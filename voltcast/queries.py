"""Named reports over a folder of tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``weather_landed``,
``generation_landed``, ``capacity_cells``, ``forecast_responses``,
``generation_responses``, ``registry_elements``, ``postcode_centroids``).
Every function reads only the tables it needs, with declared schemas. Table
reports return a lazy DataFrame; job reports run their job, writing under a
new folder of the session's shared folder (``spark.checkpoint.dir``), and
return what the job wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from voltcast import schemas
from voltcast.operators import classify, compare, generation, history, quality, registry, weather
from voltcast.plans import history as history_plans
from voltcast.plans import registry as registry_plans
from voltcast.sources import landing, versions
from voltcast.sources.tables import fresh_dir, read_table, table_path

# Reports graded against a fixed instant use this one unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


# --- shared inputs ---------------------------------------------------------------------------


def staged_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged weather model over the landed weather table."""
    return weather.stage_weather(read_table(spark, tables_dir, "weather_landed"))


def staged_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged generation model over the landed generation table."""
    return generation.stage_generation(read_table(spark, tables_dir, "generation_landed"))


def national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National weather: capacity-weighted means and capacity totals per zone, valid hour and vintage."""
    return weather.national_weather(staged_weather(spark, tables_dir))


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest pull per zone and interval of the staged generation."""
    return generation.latest_actuals(staged_generation(spark, tables_dir))


def fva(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every national vintage joined to the newest actual output of its zone and hour."""
    return compare.forecast_vs_actual(national(spark, tables_dir), latest(spark, tables_dir))


def parsed_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry unit elements parsed to raw text fields."""
    return registry.parse_registry_elements(read_table(spark, tables_dir, "registry_elements"))


def centroid_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcode centroid lookup: five-digit postcodes, the last line winning."""
    return registry.postcode_lookup(read_table(spark, tables_dir, "postcode_centroids"))


def units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located, operating wind and solar units."""
    return registry.located_units(
        parsed_registry(spark, tables_dir),
        centroid_lookup(spark, tables_dir),
    )


def four_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The two staged models and the two built from them, that the data tests cover.

    None is stored first: tests of keys read the key columns alone, and Spark
    leaves out the weighted means that they don't need.
    """
    return {
        "stg_weather": staged_weather(spark, tables_dir),
        "stg_generation": staged_generation(spark, tables_dir),
        "int_weather_national": national(spark, tables_dir),
        "int_forecast_vs_actual": fva(spark, tables_dir),
    }


def landed_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The landed tables graded by the freshness rules, by source name."""
    return {
        name: landing.in_newest_days(read_table(spark, tables_dir, table))
        for name, table in quality.FRESHNESS_SOURCES.items()
    }


# --- weather ---------------------------------------------------------------------------------


def stage_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed weather as the staged model, values unchanged."""
    return staged_weather(spark, tables_dir)


def weighted_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity-weighted mean of each forecast variable per zone, valid hour and vintage."""
    return weather.weighted_weather(staged_weather(spark, tables_dir))


def capacity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind and solar capacity behind each national forecast group."""
    return weather.capacity_totals(staged_weather(spark, tables_dir))


def national_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national weather model: weighted means and capacity totals in one row per group."""
    return national(spark, tables_dir)


def lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead time of each vintage and valid hour, exact and signed."""
    return weather.lead_time(staged_weather(spark, tables_dir))


def latest_national_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest vintage's national row per zone and valid hour."""
    return weather.latest_national_forecast(national(spark, tables_dir))


def forecast_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How successive vintages disagree about each zone and hour."""
    return weather.forecast_revision_spread(national(spark, tables_dir))


def weather_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing forecast values per pull and variable."""
    return weather.weather_null_report(staged_weather(spark, tables_dir))


def check_forecast_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed pull holds every grid cell for each of its hours, once."""
    return weather.check_forecast_completeness(
        staged_weather(spark, tables_dir), read_table(spark, tables_dir, "capacity_cells")
    )


def capacity_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capacity copied into each landed pull against the zone's current grid."""
    return weather.capacity_reconciliation(
        staged_weather(spark, tables_dir), read_table(spark, tables_dir, "capacity_cells")
    )


def approx_wind_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of wind at 120 m per pull."""
    return weather.approx_wind_speed_quantiles(staged_weather(spark, tables_dir))


# --- forecast responses ----------------------------------------------------------------------


# --- generation ------------------------------------------------------------------------------


def stage_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed generation as the staged model: renamed series, others dropped."""
    return staged_generation(spark, tables_dir)


def actual_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual wind and solar output per staged generation row."""
    return generation.actual_output(staged_generation(spark, tables_dir))


def latest_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest pull per zone and interval, NULLs kept."""
    return latest(spark, tables_dir)


def generation_time_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC instants of the zone-local interval starts of the raw responses."""
    return generation.generation_time_utc(read_table(spark, tables_dir, "generation_responses"))


def local_day_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw generation rows within the Brussels day each pull asked for."""
    return generation.local_day_slice(read_table(spark, tables_dir, "generation_responses"))


def generation_widen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw generation rows widened to one column per provider series label."""
    return generation.generation_widen(read_table(spark, tables_dir, "generation_responses"))


# Market-area names the generation provider's client expects for the bidding zones
# this deployment covers; DE is the fixed entry (the German-Luxembourg market area).
ZONE_AREAS = {
    **schemas.DEFAULT_ZONE_AREAS,
    "AT": "AT", "BE": "BE", "BG": "BG", "CH": "CH", "CZ": "CZ", "DK1": "DK_1", "DK2": "DK_2",
    "EE": "EE", "ES": "ES", "FI": "FI", "FR": "FR", "GR": "GR", "HR": "HR", "HU": "HU",
    "IE_SEM": "IE_SEM", "IT_NORD": "IT_NORD", "IT_SUD": "IT_SUD", "LT": "LT", "LV": "LV", "NL": "NL",
    "NO1": "NO_1", "NO2": "NO_2", "NO3": "NO_3", "NO4": "NO_4", "NO5": "NO_5", "PL": "PL", "PT": "PT",
    "RO": "RO", "RS": "RS", "SE1": "SE_1", "SE2": "SE_2", "SE3": "SE_3", "SE4": "SE_4", "SI": "SI",
    "SK": "SK",
}


ZONE_AREA_LOOKUP_SQL = (
    "SELECT zone, CASE zone "
    + " ".join(f"WHEN '{z}' THEN '{a}'" for z, a in ZONE_AREAS.items())
    + " END AS area_code FROM (SELECT DISTINCT zone FROM generation_responses)"
)

SOURCE_FRESHNESS_SQL = quality.SOURCE_FRESHNESS_SQL_TEMPLATE.format(as_of=DEFAULT_AS_OF.isoformat())

DATA_TEST_REPORT_SQL = quality.DATA_TEST_REPORT_SQL_TEMPLATE.format(freshness=SOURCE_FRESHNESS_SQL)


def zone_area_lookup(spark: SparkSession, tables_dir: str, areas: dict[str, str] | None = None) -> DataFrame:
    """Market-area code per zone; a zone without a code fails the query."""
    responses = read_table(spark, tables_dir, "generation_responses")
    return generation.zone_area_lookup(responses, ZONE_AREAS if areas is None else areas)


def renewable_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renewable share of output per zone and interval."""
    return generation.renewable_share(latest(spark, tables_dir))


def check_generation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing intervals in each zone's newest actuals."""
    return generation.check_generation_gaps(latest(spark, tables_dir))


def generation_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per zone, Brussels day and series from the newest actuals."""
    return generation.generation_mix_daily(latest(spark, tables_dir))


def generation_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How actual generation gets revised, per zone and interval."""
    return generation.generation_revision_audit(staged_generation(spark, tables_dir))


def approx_actual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of actual wind output per zone."""
    return generation.approx_actual_quantiles(compare.latest_output(latest(spark, tables_dir)))


# --- comparison ------------------------------------------------------------------------------


def forecast_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every national vintage with the newest actual output and the lead time."""
    return fva(spark, tables_dir)


def join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vintage: national hours and how many found an actual."""
    return compare.join_coverage(national(spark, tables_dir), latest(spark, tables_dir))


def wind_output_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone quadratic fit of wind output on next-day forecast wind at 120 m."""
    return compare.wind_output_regression(fva(spark, tables_dir))


def solar_output_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone proportional fit of solar output on next-day shortwave radiation."""
    return compare.solar_output_regression(fva(spark, tables_dir))


def wind_power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual wind output per 2 km/h band of next-day forecast wind at 120 m."""
    return compare.wind_power_curve(fva(spark, tables_dir))


def forecast_skill_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the next-day wind fit at each lead day."""
    return compare.forecast_skill_scores(fva(spark, tables_dir))


def low_output_events(
    spark: SparkSession, tables_dir: str, share: float = 0.1, min_hours: float = 3.0
) -> DataFrame:
    """Runs of intervals with wind plus solar output below a share of capacity."""
    return compare.low_output_events(
        latest(spark, tables_dir), read_table(spark, tables_dir, "capacity_cells"), share, min_hours
    )


# --- registry --------------------------------------------------------------------------------


def registry_xml_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry elements as raw text fields."""
    return parsed_registry(spark, tables_dir)


def units_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bag of unit elements of the wind file and all solar shards."""
    return registry.units_union(parsed_registry(spark, tables_dir))


def usable_unit_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating units that state a net capacity."""
    return registry.usable_unit_filter(parsed_registry(spark, tables_dir))


def unit_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable units with numeric coordinates and capacity in MW."""
    return registry.unit_normalize(registry.usable_unit_filter(parsed_registry(spark, tables_dir)))


def postcode_centroid_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The postcode centroid lookup."""
    return centroid_lookup(spark, tables_dir)


def postcode_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units located exactly or at their postcode's centroid; unlocated ones dropped."""
    return units(spark, tables_dir)


def shard_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry files with their place in the audit report."""
    return registry.shard_order(read_table(spark, tables_dir, "registry_elements"))


def extraction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registry file: elements read, rejected by reason, recovered and kept."""
    return registry.extraction_audit(
        parsed_registry(spark, tables_dir),
        centroid_lookup(spark, tables_dir),
    )


def capacity_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installed MW and units per technology and location source."""
    return registry.capacity_by_source(units(spark, tables_dir))


def capacity_grid_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit capacity per 0.5-degree cell, wind and solar."""
    return registry.capacity_grid_build(units(spark, tables_dir))


def grid_location_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per built cell: capacity placed at postcode centroids."""
    return registry.grid_location_quality(units(spark, tables_dir))


def grid_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Built capacity grid against the shipped grid of zone DE."""
    return registry.grid_drift(
        registry.capacity_grid_build(units(spark, tables_dir)), read_table(spark, tables_dir, "capacity_cells")
    )


def approx_distinct_unit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements and estimated distinct unit ids per registry file."""
    return registry.approx_distinct_unit_ids(parsed_registry(spark, tables_dir))


# --- data quality ----------------------------------------------------------------------------


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL keys in the four models: the twelve not-null tests."""
    return quality.check_not_null(four_models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones outside the accepted set in the staged models."""
    return quality.check_accepted_values(
        {"stg_weather": staged_weather(spark, tables_dir), "stg_generation": staged_generation(spark, tables_dir)}
    )


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys in the four models: the four uniqueness tests."""
    return quality.check_unique_key(four_models(spark, tables_dir))


def check_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparison rows with a lead time below minus 24 hours."""
    return quality.check_lead_time(fva(spark, tables_dir))


def source_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age and grade of each landed source's newest pull."""
    return quality.source_freshness(landed_sources(spark, tables_dir), as_of)


def check_ingest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows whose landing day is not the UTC date of their pull."""
    return quality.check_ingest_date(
        {
            "weather": read_table(spark, tables_dir, "weather_landed"),
            "generation": read_table(spark, tables_dir, "generation_landed"),
        }
    )


# --- jobs ------------------------------------------------------------------------------------
# Jobs write their outputs to a new folder under the session's shared folder
# (spark.checkpoint.dir) and return what they wrote, read back.

# The pull instant stamped by the ingest_stamp report.
STAMP_INSTANT = dt.datetime(2026, 7, 20, 6, 0, tzinfo=dt.timezone.utc)

INGEST_STAMP_SQL = f"""
SELECT zone, valid_time, TIMESTAMPTZ '{STAMP_INSTANT.isoformat()}' AS ingest_ts,
  DATE '{STAMP_INSTANT.date().isoformat()}' AS ingest_date, lat, lon, wind_mw, solar_mw,
  wind_speed_10m, wind_speed_80m, wind_speed_120m, wind_speed_180m,
  shortwave_radiation, direct_radiation, diffuse_radiation
FROM weather_landed
"""


def ingest_stamp(spark: SparkSession, tables_dir: str, ingest_ts: dt.datetime = STAMP_INSTANT) -> DataFrame:
    """Landed weather restamped with one pull instant and its UTC landing day."""
    return landing.ingest_stamp(read_table(spark, tables_dir, "weather_landed"), ingest_ts).select(
        *weather.WEATHER_COLUMNS
    )


def materialize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the national weather table twice; the second build replaces the first."""
    path = os.path.join(fresh_dir(spark, "national"), "int_weather_national")
    for _ in range(2):
        stored = versions.materialize(spark, national(spark, tables_dir), path)
    return stored


def registry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The located-units table written by the registry job, read back."""
    run = registry_plans.registry_job(
        spark,
        parsed_registry(spark, tables_dir),
        read_table(spark, tables_dir, "postcode_centroids"),
        fresh_dir(spark, "registry"),
    )
    return versions.read(spark, run.units_path, schemas.UNITS)


def capacity_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capacity grid table written from the located units, read back."""
    run_dir = fresh_dir(spark, "grid")
    return registry_plans.capacity_grid_job(spark, units(spark, tables_dir), os.path.join(run_dir, "capacity_grid"))


def _classified(spark: SparkSession, rows: DataFrame, share: float) -> DataFrame:
    hours = os.path.join(fresh_dir(spark, "low-output"), "labelled_hours")
    return classify.low_output_classifier(landing.staged(classify.labelled_hours(rows, share), hours))


def low_output_classifier(spark: SparkSession, tables_dir: str, share: float = 0.1) -> DataFrame:
    """Held-out hours flagged by the low-output classifier."""
    capacity = compare.zone_capacity(read_table(spark, tables_dir, "capacity_cells"))
    return _classified(spark, fva(spark, tables_dir).join(capacity, "zone"), share)


def low_output_classifier_scores(spark: SparkSession, tables_dir: str, share: float = 0.1) -> DataFrame:
    """How well the classifier flags the low hours of days it has not seen, per zone, over past comparisons."""
    history = read_table(spark, tables_dir, "comparison_history")
    rows = history.withColumn("capacity_mw", history["total_wind_mw"] + history["total_solar_mw"])
    return classify.classifier_scores(_classified(spark, rows, share))


def low_output_outlook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coming windows of low wind and solar output per zone, predicted from the newest forecasts."""
    return compare.low_output_outlook(
        weather.latest_national_forecast(national(spark, tables_dir)),
        read_table(spark, tables_dir, "comparison_history"),
        read_table(spark, tables_dir, "capacity_cells"),
    )


def zone_shortage_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often low output in one zone coincides with low output in another."""
    return compare.zone_shortage_overlap(read_table(spark, tables_dir, "comparison_history"))


def ingestion_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid that weather ingestion reads, with the German cells built anew from the registry."""
    path = os.path.join(fresh_dir(spark, "ingestion-grid"), "capacity_cells")
    return registry_plans.ingestion_grid_job(
        spark, units(spark, tables_dir), read_table(spark, tables_dir, "capacity_cells"), path
    )


def area_codes(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """The market-area code of each zone, a small table of fixed size."""
    return {r["zone"]: r["area_code"] for r in read_table(spark, tables_dir, "zone_areas").collect()}


# --- history ---------------------------------------------------------------------------------


def actuals_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of actual generation with the period in which it was current."""
    return history.actuals_versions(staged_generation(spark, tables_dir))


def storage_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The storage each zone would have needed to turn its wind and solar output into steady supply."""
    return history.storage_need(read_table(spark, tables_dir, "comparison_history"))


def outlook_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the low-output outlook would have warned at each lead day."""
    return history.outlook_backtest(read_table(spark, tables_dir, "comparison_history"))


def comparison_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison history, stored anew with the landed forecasts and actuals."""
    table = os.path.join(fresh_dir(spark, "comparison-history"), "comparison_history")
    versions.materialize(spark, read_table(spark, tables_dir, "comparison_history"), table)
    landed = [read_table(spark, tables_dir, name) for name in ("weather_landed", "generation_landed")]
    return history_plans.comparison_history_job(spark, table, *landed)
