"""Structured Streaming versions of the models, fed by landed files as they arrive.

Each stream reads a folder of landed Parquet files with a declared schema and
keeps a model current with a built-in streaming aggregation: the aggregation
state lives in the query's checkpoint, so a restarted query resumes exactly
where it stopped, and no watermark is set, because late and revised rows must
never be dropped. Every micro-batch emits the groups it changed (update
mode); ``foreachBatch`` writes them once, to a new folder of the model table,
where they replace earlier rows of equal key. Follow-up refreshes read that
folder, so the stateful step never runs twice, and a micro-batch that is re-run
after a failure leaves the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast import schemas
from voltcast.operators import compare, generation, weather
from voltcast.plans import incremental
from voltcast.sources import versions

HOUR_KEY = ["zone", "valid_time"]


@dataclass
class StreamPaths:
    """Where a stream reads arriving files, keeps its checkpoint and writes its model table."""

    source: str
    checkpoint: str
    table: str


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(query_df: DataFrame, checkpoint: str, handler, mode: str = "update") -> None:
    """Process everything available now, then stop; a later call resumes from the checkpoint."""
    query = (
        query_df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- national weather ------------------------------------------------------------------------


def national_weather_updates(arriving: DataFrame) -> DataFrame:
    """Streaming national weather: capacity-weighted means per zone, valid hour and vintage."""
    return weather.national_weather(weather.stage_weather(arriving))


def run_weather_landing_stream(
    spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None, on_update=None
) -> None:
    """Keep the national weather table current while landed forecast files arrive.

    A pull's rows may arrive in several files and micro-batches; its groups
    are updated each time, from state that holds every row seen.
    """
    updates = national_weather_updates(
        _file_stream(spark, paths.source, schemas.WEATHER_LANDED, max_files_per_trigger)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = versions.upsert(spark, paths.table, batch.select(*schemas.NATIONAL_COLUMNS), schemas.NATIONAL_KEY, "valid_time")
        if on_update is not None:
            on_update(rows.select(*HOUR_KEY).distinct())

    _run(updates, paths.checkpoint, upsert)


def read_national_table(spark: SparkSession, table: str) -> DataFrame:
    """The national weather table a weather stream keeps."""
    return versions.read_upserted(spark, table, schemas.NATIONAL_WEATHER, schemas.NATIONAL_KEY)


# --- newest actuals --------------------------------------------------------------------------


def latest_actuals_updates(arriving: DataFrame) -> DataFrame:
    """Streaming newest row per zone and interval.

    ``max`` over a struct led by ``ingest_ts`` and then the tie-break series
    (NULL lowest) picks the same row as ``latest_actuals``; it is an ordinary
    combinable aggregate, so its state is one row per key.
    """
    staged = generation.stage_generation(arriving)
    ranked = F.struct(
        F.col("ingest_ts"), *[F.col(c) for c in schemas.LATEST_TIE_BREAK], F.col("ingest_date")
    )
    newest = staged.groupBy("zone", "valid_time").agg(F.max(ranked).alias("_r"))
    return newest.select(
        "zone",
        "valid_time",
        F.col("_r.ingest_ts").alias("ingest_ts"),
        F.col("_r.ingest_date").alias("ingest_date"),
        *[F.col(f"_r.{c}").alias(c) for c in schemas.STAGED_COLUMNS],
    )


def run_latest_actuals_stream(
    spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None, on_update=None
) -> None:
    """Upsert the newest generation row per zone and interval into the current-actuals table."""
    updates = latest_actuals_updates(
        _file_stream(spark, paths.source, schemas.GENERATION_LANDED, max_files_per_trigger)
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = versions.upsert(spark, paths.table, batch.select(*incremental.CURRENT_ACTUALS_COLUMNS), HOUR_KEY, "valid_time")
        if on_update is not None:
            on_update(rows.select(*HOUR_KEY).distinct())

    _run(updates, paths.checkpoint, upsert)


def read_actuals_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-actuals table an actuals stream keeps."""
    return versions.read_upserted(spark, table, incremental.CURRENT_ACTUALS_SCHEMA, HOUR_KEY)


# --- forecast versus actual ------------------------------------------------------------------

def refresh_comparison(spark: SparkSession, national_table: str, actuals_table: str, fva_table: str,
                       keys: DataFrame) -> None:
    """Recompute and replace the comparison rows of the given (zone, valid_time) keys.

    Every vintage of an hour is compared with the newest actual of that hour,
    so a newer actual replaces the compared values of all of them.
    """
    rows = compared_hours(spark, national_table, actuals_table, keys)
    versions.upsert(spark, fva_table, rows, HOUR_KEY, "valid_time")


def compared_hours(spark: SparkSession, national_table: str, actuals_table: str, keys: DataFrame) -> DataFrame:
    """The comparison of the given (zone, valid_time) keys.

    The log of each table says which hours a folder has, so only folders that
    can hold the span of these keys are opened, and in them only row groups
    that do.
    """
    first, last = keys.agg(F.unix_micros(F.min("valid_time")), F.unix_micros(F.max("valid_time"))).first()
    span = (first or 0, last or 0)
    within = F.col("valid_time").between(F.timestamp_micros(F.lit(span[0])), F.timestamp_micros(F.lit(span[1])))

    def wanted(table: str, schema: T.StructType, key: list[str]) -> DataFrame:
        rows = versions.read_upserted(spark, table, schema, key, between=span)
        return rows.where(within).join(keys, HOUR_KEY, "left_semi")

    national = wanted(national_table, schemas.NATIONAL_WEATHER, schemas.NATIONAL_KEY)
    return compare.forecast_vs_actual(national, wanted(actuals_table, incremental.CURRENT_ACTUALS_SCHEMA, HOUR_KEY))


def run_forecast_vs_actual_stream(
    spark: SparkSession,
    weather_paths: StreamPaths,
    actuals_paths: StreamPaths,
    fva_table: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep the comparison current as landed forecasts and generation both arrive.

    Both model streams run in turn; after each micro-batch the comparison rows
    of the hours it touched are recomputed from the two model tables. A forecast
    hour without an actual waits in the national table until one arrives.
    """

    def refresh(keys: DataFrame) -> None:
        refresh_comparison(spark, weather_paths.table, actuals_paths.table, fva_table, keys)

    run_weather_landing_stream(spark, weather_paths, max_files_per_trigger, on_update=refresh)
    run_latest_actuals_stream(spark, actuals_paths, max_files_per_trigger, on_update=refresh)


def read_comparison(spark: SparkSession, fva_table: str) -> DataFrame:
    """The comparison table the two streams keep."""
    return versions.read_upserted(spark, fva_table, schemas.FORECAST_VS_ACTUAL, HOUR_KEY)


# --- freshness -------------------------------------------------------------------------------

FRESHNESS_SCHEMA = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("newest_ingest_ts", T.TimestampType()), T.StructField("rows", T.LongType())]
)


def run_freshness_stream(
    spark: SparkSession,
    sources: dict[str, tuple[str, T.StructType]],
    checkpoint: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Track the newest pull time and the row count per source as landed files arrive.

    The result has one row per source, so the complete result is rewritten
    after every micro-batch.
    """
    parts = [
        _file_stream(spark, path, schema, max_files_per_trigger).select(
            F.lit(name).alias("source"), "ingest_ts"
        )
        for name, (path, schema) in sources.items()
    ]
    arriving = parts[0]
    for p in parts[1:]:
        arriving = arriving.unionByName(p)
    summary = arriving.groupBy("source").agg(
        F.max("ingest_ts").alias("newest_ingest_ts"), F.count(F.lit(1)).alias("rows")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        versions.materialize(spark, batch, table)

    _run(summary, checkpoint, replace, mode="complete")


def read_freshness(spark: SparkSession, table: str) -> DataFrame:
    """Newest pull time and rows seen per source."""
    return versions.read(spark, table, FRESHNESS_SCHEMA)
