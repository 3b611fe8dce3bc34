"""Reading named tables and placing job outputs.

A tables folder holds one Parquet dataset per table name
(``<folder>/<name>.parquet``); a dataset may be a single file or a
partitioned folder, and is always read with its declared schema.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltcast import schemas

DECLARED = {
    "weather_landed": schemas.WEATHER_LANDED,
    "generation_landed": schemas.GENERATION_LANDED,
    "capacity_cells": schemas.CAPACITY_CELLS,
    "forecast_responses": schemas.FORECAST_RESPONSES,
    "generation_responses": schemas.GENERATION_RESPONSES,
    "registry_elements": schemas.REGISTRY_ELEMENTS,
    "postcode_centroids": schemas.POSTCODE_CENTROIDS,
    "forecast_backlog": schemas.FORECAST_RESPONSES,
    "generation_backlog": schemas.GENERATION_RESPONSES,
    "comparison_history": schemas.COMPARISON_HISTORY,
    "zone_areas": schemas.ZONE_AREAS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a named table with its declared schema; columns absent from a file read as NULL."""
    schema = schema or DECLARED[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """While a store is opened, let each task list many of its folders.

    Spark gives each day folder of a zone a task of its own, which takes far
    longer than to list it.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job outputs that must survive the loss of an executor, and lineage cuts,
    go here rather than to any machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return os.path.join(shared_dir(spark), "voltcast", f"{label}-{uuid.uuid4().hex[:12]}")
