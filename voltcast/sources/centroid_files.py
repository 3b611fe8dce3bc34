"""Postcode centroid CSV files: postcode, latitude, longitude by position, header skipped.

The later of two lines with one postcode wins, so lines are numbered; the result
has the shape of the centroid table (``line_no``, ``plz``, ``lat``, ``lng``)
that ``postcode_lookup`` reduces. Postcodes stay text, so leading zeros
survive; an empty coordinate is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.sources.csv_lines import read_numbered_lines


def read_postcode_centroid_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per data line: 1-based ``line_no`` after the header, ``plz`` text, ``lat``, ``lng``."""
    lines = read_numbered_lines(spark, path, ["plz", "lat", "lng"])
    numbers = [F.nullif(F.trim(c), F.lit("")).cast("double").alias(c) for c in ("lat", "lng")]
    return lines.select("line_no", "plz", *numbers)
