"""Scalar column expressions shared by the operators."""

from voltcast.functions.grid import snap, weighted_mean
from voltcast.functions.text import pad_postcode, series_column_of, shard_number, strip_whitespace, unit_postcode
from voltcast.functions.time import (
    elapsed,
    elapsed_micros,
    local_date,
    local_midnight,
    parse_offset_minutes,
    parse_utc_minutes,
    utc_date,
)

__all__ = [
    "elapsed",
    "elapsed_micros",
    "local_date",
    "local_midnight",
    "pad_postcode",
    "parse_offset_minutes",
    "parse_utc_minutes",
    "series_column_of",
    "shard_number",
    "snap",
    "strip_whitespace",
    "unit_postcode",
    "utc_date",
    "weighted_mean",
]
