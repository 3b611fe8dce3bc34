"""Capacity grid files: one CSV text file per zone, read in file order.

Forecast responses list their locations in grid-file order, so each cell's
position (its 0-based data line) is part of its identity. Any number of files
or tasks gives the same positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.sources.csv_lines import read_numbered_lines

GRID_COLUMNS = ["lat", "lon", "wind_mw", "solar_mw"]

# Zone from the path: a ``zone=<zone>`` folder, else the file name ``<zone>.csv``.
ZONE_IN_PATH = r"(?:zone=([^/]+)/[^/]+|/([^/=]+)\.csv)$"


def read_capacity_grid_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data line of every grid file under ``path``: zone, pos, lat, lon, wind_mw, solar_mw.

    The header line (``lat,lon,wind_mw,solar_mw``) names the columns; blank
    lines are skipped. A field that is not a number fails the scan.
    """
    lines = read_numbered_lines(spark, path, GRID_COLUMNS)
    zone = F.coalesce(*[F.nullif(F.regexp_extract("file_path", ZONE_IN_PATH, i), F.lit("")) for i in (1, 2)])
    return lines.select(
        zone.alias("zone"),
        (F.col("line_no") - 1).cast("int").alias("pos"),
        *[F.trim(c).cast("double").alias(c) for c in GRID_COLUMNS],
    )
