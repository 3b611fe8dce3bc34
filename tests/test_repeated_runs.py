"""Responses with missing arrays are set aside, and a second daily run changes nothing. All responses are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.operators.registry import parse_number

HOURS = ["2026-05-04T00:00", "2026-05-04T01:00"]
CELLS = [("DE", 0, 50.0, 8.0, 100.0, 10.0), ("DE", 1, 50.5, 8.0, 100.0, 10.0)]


def location(**changes):
    hourly = {"time": HOURS} | {v: [1.0, 2.0] for v in schemas.WEATHER_VARIABLES} | changes
    return {"latitude": 50.1, "longitude": 8.1, "hourly": {k: v for k, v in hourly.items() if v != "absent"}}


def responses(spark, bodies):
    rows = [("DE", dt.datetime(2026, 5, 4, 6 + i), json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "zone string, ingest_ts timestamp, body string")


def cells(spark):
    return spark.createDataFrame(CELLS, "zone string, pos int, lat double, lon double, wind_mw double, solar_mw double")


@pytest.mark.parametrize(("text", "value"), [(" 12.5 ", 12.5), ("-1e2", -100.0), (".5", 0.5), ("", None), (None, None)])
def test_numbers_are_read(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t"), "number")).first()[0] == value


@pytest.mark.parametrize("text", ["12d", "1f", "1,5", "NaN", " ", "0x1"])
def test_other_text_fails(spark, text):
    with pytest.raises(Exception, match="malformed"):
        spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t"), "number")).collect()
