"""Command-line entry points for the operational jobs.

    python -m voltcast daily --as-of 2026-07-21T06:00:00+00:00 --tables DIR \
        --weather-store DIR --generation-store DIR --models DIR --quarantine DIR [--areas DE=DE_LU,FR=FR]
    python -m voltcast weather --tables DIR --weather-store DIR --quarantine DIR [--cells PATH]
    python -m voltcast generation --tables DIR --generation-store DIR [--areas DE=DE_LU,FR=FR]
    python -m voltcast build --weather-store DIR --generation-store DIR --models DIR
    python -m voltcast test --as-of INSTANT --weather-store DIR --generation-store DIR --models DIR
    python -m voltcast backfill --tables DIR --weather-store DIR --generation-store DIR --models DIR \
        --quarantine DIR --progress DIR [--areas DE=DE_LU,FR=FR] [--max-days N]
    python -m voltcast registry --xml-dir DIR --plz-centroids PATH --out DIR
    python -m voltcast grid --units PATH --out PATH [--tables DIR --cells PATH --zone DE]

``--tables`` names the folder holding the stored responses
(``forecast_responses``, ``generation_responses``) and the grid
(``capacity_cells``). ``grid --cells`` also writes the capacity cells with the
new grid for one zone, to be read by ``weather --cells``. The Spark session comes
from the environment (``spark-submit`` or a default local session).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from voltcast import schemas
from voltcast.plans import ingest, models
from voltcast.plans import registry as registry_plans
from voltcast.sources.centroid_files import read_postcode_centroid_file
from voltcast.sources.registry_files import read_export
from voltcast.sources import versions
from voltcast.sources.tables import read_table


def _daily(spark: SparkSession, args: argparse.Namespace) -> dict:
    as_of = dt.datetime.fromisoformat(args.as_of)
    run = models.daily_job(
        spark,
        as_of,
        read_table(spark, args.tables, "forecast_responses"),
        read_table(spark, args.tables, "capacity_cells"),
        read_table(spark, args.tables, "generation_responses"),
        args.weather_store,
        args.generation_store,
        args.models,
        args.quarantine,
        areas=_areas(args.areas),
        fail_on_tests=args.fail_on_tests,
    )
    return {
        "weather_rows": run.weather.rows_written,
        "quarantined": run.weather.quarantined,
        "generation_rows": run.generation.rows_written,
        "steps": run.steps,
        "tests_failed": sorted(
            r["test_name"] for r in run.tests.where("status IN ('fail', 'error')").collect()
        ) if run.tests is not None else None,
    }


def _weather(spark: SparkSession, args: argparse.Namespace) -> dict:
    if args.cells:
        cells = versions.read(spark, args.cells, schemas.CAPACITY_CELLS)
    else:
        cells = read_table(spark, args.tables, "capacity_cells")
    responses = read_table(spark, args.tables, "forecast_responses")
    run = ingest.weather_ingest_job(spark, responses, cells, args.weather_store, args.quarantine, skip_landed=True)
    return {"weather_rows": run.rows_written, "quarantined": run.quarantined}


def _generation(spark: SparkSession, args: argparse.Namespace) -> dict:
    responses = read_table(spark, args.tables, "generation_responses")
    run = ingest.generation_ingest_job(spark, responses, args.generation_store, _areas(args.areas), skip_landed=True)
    return {"generation_rows": run.rows_written}


def _build(spark: SparkSession, args: argparse.Namespace) -> dict:
    rows = models.model_build_job(spark, args.weather_store, args.generation_store, args.models).count()
    return {"comparison_rows": rows}


def _test(spark: SparkSession, args: argparse.Namespace) -> dict:
    as_of = dt.datetime.fromisoformat(args.as_of)
    report = models.data_test_job(spark, args.weather_store, args.generation_store, args.models, as_of)
    return {"tests": report.count()}


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    days = models.catchup_backfill(
        spark,
        read_table(spark, args.tables, "forecast_responses"),
        read_table(spark, args.tables, "capacity_cells"),
        read_table(spark, args.tables, "generation_responses"),
        args.weather_store,
        args.generation_store,
        args.models,
        args.quarantine,
        args.progress,
        areas=_areas(args.areas),
        max_days=args.max_days,
    )
    return {"days_completed": days.count()}


def _areas(text: str | None) -> dict[str, str]:
    """``DE=DE_LU,FR=FR`` as a map; the fixed DE entry is always present."""
    areas = dict(schemas.DEFAULT_ZONE_AREAS)
    for item in filter(None, (text or "").split(",")):
        zone, _, area = item.partition("=")
        areas[zone.strip()] = area.strip()
    return areas


def _registry(spark: SparkSession, args: argparse.Namespace) -> dict:
    if args.plz_centroids.endswith(".csv"):
        centroids = read_postcode_centroid_file(spark, args.plz_centroids)
    else:
        centroids = spark.read.schema(schemas.POSTCODE_CENTROIDS).parquet(args.plz_centroids)
    run = registry_plans.registry_job(spark, read_export(spark, args.xml_dir), centroids, args.out)
    return {"units": run.units_written, "units_path": run.units_path, "audit_path": run.audit_path}


def _grid(spark: SparkSession, args: argparse.Namespace) -> dict:
    units = versions.read(spark, args.units, schemas.UNITS)
    cells = registry_plans.capacity_grid_job(spark, units, args.out).count()
    if args.cells:
        current = read_table(spark, args.tables, "capacity_cells")
        registry_plans.ingestion_grid_job(spark, units, current, args.cells, args.zone)
    return {"cells": cells, "path": args.out}


COMMANDS = {
    "daily": (_daily, "land responses, rebuild the models, run the data tests"),
    "weather": (_weather, "land stored forecast responses"),
    "generation": (_generation, "land stored generation responses"),
    "build": (_build, "rebuild the models from the landing stores"),
    "test": (_test, "run the data tests and freshness rules; fail if one fails"),
    "backfill": (_backfill, "replay the daily run day by day, resuming where it stopped"),
    "registry": (_registry, "registry export to located units and reports"),
    "grid": (_grid, "capacity grid from located units"),
}
REQUIRED = {
    "daily": ["as-of", "tables", "weather-store", "generation-store", "models", "quarantine"],
    "weather": ["tables", "weather-store", "quarantine"],
    "generation": ["tables", "generation-store"],
    "build": ["weather-store", "generation-store", "models"],
    "test": ["as-of", "weather-store", "generation-store", "models"],
    "backfill": ["tables", "weather-store", "generation-store", "models", "quarantine", "progress"],
    "registry": ["xml-dir", "plz-centroids", "out"],
    "grid": ["units", "out"],
}


def argument_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltcast")
    sub = parser.add_subparsers(dest="command", required=True)
    commands = {}
    for name, (_, what) in COMMANDS.items():
        commands[name] = sub.add_parser(name, help=what)
        for option in REQUIRED[name]:
            commands[name].add_argument(f"--{option}", required=True)
    for name in ("daily", "generation", "backfill"):
        commands[name].add_argument("--areas", help="zone to market-area codes, ZONE=AREA,... (DE=DE_LU is always set)")
    commands["daily"].add_argument("--fail-on-tests", action="store_true")
    commands["backfill"].add_argument("--max-days", type=int, help="stop after this many days")
    commands["weather"].add_argument("--cells", help="capacity cells to use instead of the table")
    commands["grid"].add_argument("--cells", help="also write the capacity cells of --tables with the new grid")
    commands["grid"].add_argument("--tables", help="folder with the capacity cells in use")
    commands["grid"].add_argument("--zone", default="DE", help="zone that the grid replaces")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and print its summary as JSON."""
    args = argument_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"voltcast-{args.command}").getOrCreate()
    print(json.dumps(COMMANDS[args.command][0](spark, args), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
