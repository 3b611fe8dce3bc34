"""Jobs on stored history: taking over the files of an earlier pipeline, and keeping the comparison history up to date."""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from voltcast import schemas
from voltcast.operators import compare, generation, weather
from voltcast.operators.common import spread
from voltcast.sources import versions
from voltcast.sources.landing import PARTITION_COLUMNS, repaired_rows, staged
from voltcast.sources.tables import fresh_dir, listing_in_few_tasks

# Columns of the earlier generation files: "<production type> - <measure>", or the type alone.
SERIES_BY_LABEL = {" - ".join(filter(None, label)): column for label, column in zip(schemas.SERIES_LABELS, schemas.SERIES_COLUMNS, strict=True)}


def _in_schema(schema: pa.Schema, names: Mapping[str, str]):
    """Read whole files, whatever types they use, into the columns and types of ``schema``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                table = pq.read_table(io.BytesIO(content.as_buffer()))
                table = table.rename_columns([names.get(c, c) for c in table.column_names])
                zone, day = re.search(r"/zone=([^/]+)/ingest_date=([^/]+)/", path).groups()
                stored = {"zone": pa.scalar(unquote(zone)), "ingest_date": pa.scalar(day).cast(pa.date32())}
                columns = []
                for field in schema:
                    if field.name in stored:
                        columns.append(pa.repeat(stored[field.name], len(table)))
                    elif field.name not in table.column_names:
                        columns.append(pa.nulls(len(table), field.type))
                    elif pa.types.is_timestamp(field.type):
                        utc = table[field.name].cast(pa.timestamp("us", table[field.name].type.tz), safe=False)
                        columns.append(utc.cast(field.type))
                    else:
                        columns.append(table[field.name].cast(field.type))
                yield from pa.table(columns, schema=schema).to_batches()

    return of


def earlier_store(spark: SparkSession, store: str, schema: T.StructType, names: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of a store written by the earlier single-machine pipeline.

    Its files, one per pull, differ in columns, number types and the unit of
    their instants, which no single scan can read. Each is small and read whole
    by one task. ``names`` maps their column names to those of ``schema``.
    """
    with listing_in_few_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(store)
    return files.select("path", "content").mapInArrow(_in_schema(to_arrow_schema(schema), names or {}), schema)


def takeover_job(spark: SparkSession, earlier_weather: str, earlier_generation: str, weather_store: str, generation_store: str) -> None:
    """Append everything in the earlier stores to the landing stores, repeated rows too."""
    for rows, store in (
        (earlier_store(spark, earlier_weather, schemas.WEATHER_LANDED), weather_store),
        (earlier_store(spark, earlier_generation, schemas.GENERATION_LANDED, SERIES_BY_LABEL), generation_store),
    ):
        spread(rows, *PARTITION_COLUMNS, "ingest_ts").write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(store)


def comparison_history_job(spark: SparkSession, table: str, landed_weather: DataFrame, landed_generation: DataFrame) -> DataFrame:
    """Bring the stored comparison history up to date with landed forecasts and actuals; returns the stored result.

    New comparisons replace stored ones of the same forecast hour. All other
    vintages of an hour that has a newer actual take it over, missing values
    included. Pulls landed twice count once. Running the job again changes nothing.
    """
    history = versions.read(spark, table, schemas.COMPARISON_HISTORY)
    national = weather.national_weather(weather.stage_weather(repaired_rows(landed_weather)))
    latest = generation.latest_actuals(generation.stage_generation(repaired_rows(landed_generation)))
    new = compare.forecast_vs_actual(national, latest).select(*schemas.COMPARISON_HISTORY.fieldNames())
    new = staged(new, fresh_dir(spark, "new-comparisons"))
    actuals = compare.latest_output(latest).select(
        "zone", "valid_time", F.struct("actual_wind_mw", "actual_solar_mw").alias("newest")
    )
    kept = history.join(new, schemas.NATIONAL_KEY, "left_anti").join(actuals, ["zone", "valid_time"], "left")
    revised = {c: F.when(F.col("newest").isNotNull(), F.col(f"newest.{c}")).otherwise(F.col(c)) for c in ("actual_wind_mw", "actual_solar_mw")}
    return versions.materialize(spark, kept.withColumns(revised).drop("newest").unionByName(new), table)


def _history_sql() -> str:
    repaired = {t: f"(SELECT DISTINCT * REPLACE (CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date) FROM {t})" for t in ("weather_landed", "generation_landed")}

    def over_repaired(sql: str) -> str:
        for table, rows in repaired.items():
            sql = sql.replace(f"FROM {table}", f"FROM {rows}")
        return sql

    return f"""
WITH new AS (SELECT * EXCLUDE (lead_time) FROM ({over_repaired(compare.FORECAST_VS_ACTUAL_SQL)})),
a AS (SELECT zone, valid_time, wind_onshore_mw + COALESCE(wind_offshore_mw, 0) AS w, solar_mw AS s, true AS found
  FROM ({over_repaired(generation.LATEST_ACTUALS_SQL)}))
SELECT * FROM new
UNION ALL BY NAME
SELECT h.* REPLACE (CASE WHEN a.found THEN a.w ELSE h.actual_wind_mw END AS actual_wind_mw,
  CASE WHEN a.found THEN a.s ELSE h.actual_solar_mw END AS actual_solar_mw)
FROM comparison_history h LEFT JOIN a ON a.zone = h.zone AND a.valid_time = h.valid_time
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.zone = h.zone AND n.valid_time = h.valid_time AND n.ingest_ts = h.ingest_ts)
"""


COMPARISON_HISTORY_SQL = _history_sql()
