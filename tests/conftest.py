"""Shared fixtures: one local Spark session, the tables folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import tempfile
import time

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from voltcast import schemas

TABLES = [
    "weather_landed",
    "generation_landed",
    "capacity_cells",
    "forecast_responses",
    "generation_responses",
    "registry_elements",
    "postcode_centroids",
    "forecast_backlog",
    "generation_backlog",
    "comparison_history",
    "zone_areas",
]


# Collected timestamps come back as naive local datetimes; pin the local zone to UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="voltcast-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("voltcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests name their own shared folder only where the session has none.
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return session


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _june(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 6, 29) + dt.timedelta(days=day, hours=hour)


@pytest.fixture
def stored_responses(spark):
    """Two days of stored responses for one cell, made up for the tests."""
    def body(day):
        hours = [f"{_june(day, h):%Y-%m-%dT%H:%M}" for h in range(3)]
        return json.dumps([{"hourly": {"time": hours} | {v: [1.0, 2.0, 3.0] for v in schemas.WEATHER_VARIABLES}}])

    forecasts = spark.createDataFrame([("DE", _june(d, 6), body(d)) for d in (0, 1)], schemas.FORECAST_RESPONSES)
    cells = spark.createDataFrame([("DE", 0, 50.0, 8.0, 100.0, 50.0)], "zone string, pos int, lat double, lon double, wind_mw double, solar_mw double")
    series = spark.createDataFrame(
        [("DE", _june(d, 6), (_june(d - 1, h)).strftime("%Y-%m-%dT%H:%M+02:00"), "Solar", "Actual Aggregated", 5.0) for d in (0, 1) for h in range(4)],
        "zone string, ingest_ts timestamp, local_time string, production_type string, measure string, mw double",
    )
    return forecasts, cells, series


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, (dt.timedelta, pd.Timedelta)):
        return int(pd.Timedelta(v) / pd.Timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql, spark_df.columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b), f"first differing row:\n spark {a}\n sql   {b}"


def _close(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif x != y:
            return False
    return True
