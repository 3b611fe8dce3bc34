"""Registry jobs: the units snapshot with its reports, and the capacity grid built from it."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import shard_number
from voltcast.operators import registry
from voltcast.sources import versions


@dataclass
class RegistryRun:
    units_path: str
    units_written: int
    audit_path: str
    capacity_path: str


def registry_job(spark: SparkSession, parsed: DataFrame, centroids: DataFrame, out_dir: str) -> RegistryRun:
    """Parsed registry units and postcode centroids to the located-units table and its reports.

    ``parsed`` holds the raw text fields of each unit, read from an export
    folder by ``sources.registry_files.read_export`` or from a table of XML
    elements by ``operators.registry.parse_registry_elements``. Writes, under ``out_dir``: ``units`` (replaced, row
    count reported), ``extraction_audit`` (one row per file, wind first, then
    solar shards by number) and ``capacity_by_source``.
    """
    lookup = registry.postcode_lookup(centroids)
    units_path = os.path.join(out_dir, "units")
    written = versions.snapshot_write(registry.located_units(parsed, lookup), units_path)
    audit_path = os.path.join(out_dir, "extraction_audit")
    audit = registry.extraction_audit(parsed, lookup).withColumn("shard_no", shard_number("source_file"))
    versions.materialize(spark, audit.orderBy(F.col("shard_no").asc_nulls_last(), "source_file"), audit_path)
    capacity_path = os.path.join(out_dir, "capacity_by_source")
    units = versions.read(spark, units_path, schemas.UNITS)
    versions.materialize(spark, registry.capacity_by_source(units), capacity_path)
    return RegistryRun(units_path, written, audit_path, capacity_path)


def ingestion_grid_job(spark: SparkSession, units: DataFrame, cells: DataFrame, path: str, zone: str = "DE") -> DataFrame:
    """Store ``cells`` at ``path`` with the rows of ``zone`` replaced by the grid built from its units.

    Weather ingestion reads the stored table from then on; landed forecasts
    keep the weights they were landed with.
    """
    others = cells.where(~F.col("zone").eqNullSafe(F.lit(zone)))
    built = registry.grid_cells(registry.capacity_grid_build(units), zone)
    return versions.materialize(spark, others.unionByName(built), path)


def capacity_grid_job(spark: SparkSession, units: DataFrame, grid_path: str, step: float = 0.5) -> DataFrame:
    """Build the capacity grid from located units and replace the grid table, sorted by lat, lon."""
    grid = registry.capacity_grid_build(units, step).orderBy("lat", "lon")
    return versions.materialize(spark, grid, grid_path)
