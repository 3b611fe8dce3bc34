"""Rebuilds that fail at any step leave readers what they had."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_incremental import generation_rows, instant, weather_rows
from voltcast.sources import versions


def failing(df, condition="true"):
    """The same rows, but reading one that meets the condition fails, as a task does that keeps being lost."""
    return df.withColumn("zone", F.when(F.expr(condition), F.raise_error(F.lit("stopped"))).otherwise(F.col("zone")))


@pytest.fixture
def stores(spark, tmp_path):
    places = str(tmp_path / "weather"), str(tmp_path / "generation"), str(tmp_path / "models")
    weather_rows(spark, instant(0), range(5)).write.partitionBy("zone", "ingest_date").parquet(places[0])
    generation_rows(spark, instant(1), range(5)).write.partitionBy("zone", "ingest_date").parquet(places[1])
    return places


def test_a_plain_table_is_read_until_its_first_commit(spark, tmp_path):
    table, rows = str(tmp_path / "plain"), spark.createDataFrame([(dt.date(2026, 1, 1),)], "day date")
    assert versions.read(spark, table, rows.schema).count() == 0
    rows.write.parquet(table)
    assert versions.read(spark, table, rows.schema).count() == 1
    versions.materialize(spark, versions.read(spark, table, rows.schema).union(rows), table)
    assert versions.read(spark, table, rows.schema).count() == 2
