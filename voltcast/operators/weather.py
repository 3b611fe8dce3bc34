"""Weather operators: staging, capacity-weighted national weather and pull reports.

Weights are copied onto every landed weather row at pull time, so averaging
over a zone's grid cells needs no join: the national model is one grouped
aggregation whose partial sums are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast import schemas
from voltcast.functions import elapsed, elapsed_micros, weighted_mean
from voltcast.functions.time import MICROS_PER_HOUR
from voltcast.operators.common import spread

WEATHER_COLUMNS = [f.name for f in schemas.WEATHER_LANDED.fields]


def stage_weather(landed: DataFrame) -> DataFrame:
    """The staged weather model: the fifteen landed columns, values unchanged."""
    return landed.select(*WEATHER_COLUMNS)


def _weighted_aggs() -> list[Column]:
    return [
        weighted_mean(F.col(v), F.col(schemas.VARIABLE_WEIGHT[v])).alias(f"{v}_weighted")
        for v in schemas.WEATHER_VARIABLES
    ]


def _total_aggs() -> list[Column]:
    return [F.sum("wind_mw").alias("total_wind_mw"), F.sum("solar_mw").alias("total_solar_mw")]


def national_weather(staged: DataFrame) -> DataFrame:
    """Capacity-weighted mean of each variable and the capacity behind it.

    One row per (zone, valid_time, ingest_ts); every row counts, repeated rows
    too. Wind speeds are weighted by ``wind_mw`` and radiation by ``solar_mw``.
    """
    return staged.groupBy(*schemas.NATIONAL_KEY).agg(*_weighted_aggs(), *_total_aggs())


def weather_sums(staged: DataFrame) -> DataFrame:
    """What national weather is made of, so that late rows can be added: weighted sums and the weights, per group."""
    return staged.groupBy(*schemas.NATIONAL_KEY).agg(
        *[F.sum(F.col(v) * F.col(schemas.VARIABLE_WEIGHT[v])).alias(f"{v}_sum") for v in schemas.WEATHER_VARIABLES], *_total_aggs()
    )


def national_of_sums(sums: DataFrame) -> DataFrame:
    """National weather from any number of ``weather_sums`` per group."""
    means = [
        F.try_divide(F.sum(f"{v}_sum"), F.sum(f"total_{schemas.VARIABLE_WEIGHT[v]}")).alias(f"{v}_weighted") for v in schemas.WEATHER_VARIABLES
    ]
    totals = [F.sum(f"total_{w}").alias(f"total_{w}") for w in ("wind_mw", "solar_mw")]
    return sums.groupBy(*schemas.NATIONAL_KEY).agg(*means, *totals)


def weighted_weather(staged: DataFrame) -> DataFrame:
    """The seven capacity-weighted means per zone, valid hour and vintage."""
    return staged.groupBy(*schemas.NATIONAL_KEY).agg(*_weighted_aggs())


def capacity_totals(staged: DataFrame) -> DataFrame:
    """Wind and solar capacity behind each national forecast group."""
    return staged.groupBy(*schemas.NATIONAL_KEY).agg(*_total_aggs())


def lead_time(staged: DataFrame) -> DataFrame:
    """Lead time of each vintage and valid hour: valid time minus pull time, exact and signed."""
    keys = staged.select(*schemas.NATIONAL_KEY).distinct()
    return keys.withColumn("lead_time", elapsed("valid_time", "ingest_ts"))


def latest_national_forecast(national: DataFrame) -> DataFrame:
    """Per zone and valid hour, the national row of the newest vintage."""
    w = Window.partitionBy("zone", "valid_time").orderBy(F.col("ingest_ts").desc())
    return (
        national.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
        .select(*schemas.NATIONAL_COLUMNS)
    )


def forecast_revision_spread(national: DataFrame) -> DataFrame:
    """How far successive vintages disagree about each zone and hour."""
    return national.groupBy("zone", "valid_time").agg(
        F.countDistinct("ingest_ts").alias("vintages"),
        F.min("wind_speed_120m_weighted").alias("wind_120m_min"),
        F.max("wind_speed_120m_weighted").alias("wind_120m_max"),
        F.min("shortwave_radiation_weighted").alias("shortwave_min"),
        F.max("shortwave_radiation_weighted").alias("shortwave_max"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )


def weather_null_report(staged: DataFrame) -> DataFrame:
    """Missing values per pull and variable, with cells that lack a variable entirely.

    Cells are reduced first (one row per pull and cell), so the pull-level
    aggregation shuffles per-cell partial counts, never raw rows.
    """
    per_cell = staged.groupBy("zone", "ingest_ts", "lat", "lon").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(v).isNull()).alias(f"{v}__nulls") for v in schemas.WEATHER_VARIABLES],
    )
    per_pull = per_cell.groupBy("zone", "ingest_ts").agg(
        F.sum("rows").alias("rows"),
        *[F.sum(f"{v}__nulls").alias(f"{v}__nulls") for v in schemas.WEATHER_VARIABLES],
        *[F.count_if(F.col(f"{v}__nulls") == F.col("rows")).alias(f"{v}__cells")
          for v in schemas.WEATHER_VARIABLES],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(v).alias("variable"),
                    F.col(f"{v}__nulls").alias("null_values"),
                    F.col(f"{v}__cells").alias("null_cells"),
                )
                for v in schemas.WEATHER_VARIABLES
            ]
        )
    )
    return per_pull.select("zone", "ingest_ts", "rows", stacked).select(
        "zone", "ingest_ts", "variable", "rows", "null_values", "null_cells"
    )


def zone_cell_counts(cells: DataFrame) -> DataFrame:
    """Number of grid cells and total capacity per zone."""
    return cells.groupBy("zone").agg(
        F.count(F.lit(1)).alias("expected_cells"),
        F.sum("wind_mw").alias("grid_wind_mw"),
        F.sum("solar_mw").alias("grid_solar_mw"),
    )


def check_forecast_completeness(staged: DataFrame, cells: DataFrame) -> DataFrame:
    """Whether every landed pull holds each grid cell of its zone for each of its hours, once.

    Hardly any row repeats another, so they are dealt out by hour before they
    are counted; counting them first would hold a whole input split in memory.
    """
    keys = staged.select("zone", "ingest_ts", "lat", "lon", "valid_time")
    per_cell_hour = spread(keys, "zone", "ingest_ts", "valid_time").groupBy("zone", "ingest_ts", "lat", "lon", "valid_time").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_pull = per_cell_hour.groupBy("zone", "ingest_ts").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("lat", "lon").alias("cells"),
        F.count_distinct("valid_time").alias("hours"),
        F.count(F.lit(1)).alias("distinct_cell_hours"),
        F.min("valid_time").alias("first_hour"),
        F.max("valid_time").alias("last_hour"),
        F.max(F.unix_micros("valid_time") % MICROS_PER_HOUR).alias("max_off_hour"),
    )
    counts = zone_cell_counts(cells).select("zone", "expected_cells")
    span_hours = elapsed_micros("last_hour", "first_hour") / MICROS_PER_HOUR + 1
    out = per_pull.join(counts, "zone", "left").withColumn(
        "expected_cells", F.coalesce("expected_cells", F.lit(0)).cast("bigint")
    )
    return out.select(
        "zone",
        "ingest_ts",
        F.col("rows").cast("bigint").alias("rows"),
        "cells",
        "hours",
        "expected_cells",
        (F.col("rows") - F.col("distinct_cell_hours")).cast("bigint").alias("repeated_rows"),
        (
            (F.col("cells") == F.col("expected_cells"))
            & (F.col("rows") == F.col("distinct_cell_hours"))
            & (F.col("rows") == F.col("cells") * F.col("hours"))
            & (F.col("max_off_hour") == 0)
            & (span_hours == F.col("hours"))
        ).alias("complete"),
    )


def capacity_reconciliation(staged: DataFrame, cells: DataFrame) -> DataFrame:
    """Compare the weights copied into each landed pull with the current grid of its zone."""
    per_cell = staged.groupBy("zone", "ingest_ts", "lat", "lon").agg(
        F.max("wind_mw").alias("wind_mw"), F.max("solar_mw").alias("solar_mw")
    )
    landed = per_cell.groupBy("zone", "ingest_ts").agg(
        F.sum("wind_mw").alias("landed_wind_mw"), F.sum("solar_mw").alias("landed_solar_mw")
    )
    grid = zone_cell_counts(cells).select("zone", "grid_wind_mw", "grid_solar_mw")
    out = landed.join(grid, "zone", "left").select(
        "zone",
        "ingest_ts",
        "landed_wind_mw",
        "landed_solar_mw",
        F.coalesce("grid_wind_mw", F.lit(0.0)).alias("grid_wind_mw"),
        F.coalesce("grid_solar_mw", F.lit(0.0)).alias("grid_solar_mw"),
    )
    return out.withColumn(
        "matches",
        _close(F.col("landed_wind_mw"), F.col("grid_wind_mw"))
        & _close(F.col("landed_solar_mw"), F.col("grid_solar_mw")),
    )


def _close(a: Column, b: Column, rel: float = 1e-9) -> Column:
    return F.coalesce(F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def approx_wind_speed_quantiles(staged: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of cell wind speed at 120 m per pull.

    One mergeable quantile sketch per pull answers all three percentiles, so
    the aggregation combines map-side and keeps one small sketch per group; a
    relative rank error of 1/accuracy is ten times inside one percent.
    """
    v = F.col("wind_speed_120m")
    q = F.percentile_approx(v, [0.1, 0.5, 0.9], accuracy)
    return staged.groupBy("zone", "ingest_ts").agg(F.count(v).alias("n"), q.alias("_q")).select(
        "zone", "ingest_ts", "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


WEIGHTED_WEATHER_SQL = """
SELECT zone, valid_time, ingest_ts,
  SUM(wind_speed_10m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_10m_weighted,
  SUM(wind_speed_80m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_80m_weighted,
  SUM(wind_speed_120m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_120m_weighted,
  SUM(wind_speed_180m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_180m_weighted,
  SUM(shortwave_radiation * solar_mw) / NULLIF(SUM(solar_mw), 0) AS shortwave_radiation_weighted,
  SUM(direct_radiation * solar_mw) / NULLIF(SUM(solar_mw), 0) AS direct_radiation_weighted,
  SUM(diffuse_radiation * solar_mw) / NULLIF(SUM(solar_mw), 0) AS diffuse_radiation_weighted
FROM weather_landed
GROUP BY zone, valid_time, ingest_ts
"""

CAPACITY_TOTALS_SQL = """
SELECT zone, valid_time, ingest_ts, SUM(wind_mw) AS total_wind_mw, SUM(solar_mw) AS total_solar_mw
FROM weather_landed
GROUP BY zone, valid_time, ingest_ts
"""

NATIONAL_WEATHER_SQL = """
SELECT zone, valid_time, ingest_ts,
  SUM(wind_speed_10m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_10m_weighted,
  SUM(wind_speed_80m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_80m_weighted,
  SUM(wind_speed_120m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_120m_weighted,
  SUM(wind_speed_180m * wind_mw) / NULLIF(SUM(wind_mw), 0) AS wind_speed_180m_weighted,
  SUM(shortwave_radiation * solar_mw) / NULLIF(SUM(solar_mw), 0) AS shortwave_radiation_weighted,
  SUM(direct_radiation * solar_mw) / NULLIF(SUM(solar_mw), 0) AS direct_radiation_weighted,
  SUM(diffuse_radiation * solar_mw) / NULLIF(SUM(solar_mw), 0) AS diffuse_radiation_weighted,
  SUM(wind_mw) AS total_wind_mw, SUM(solar_mw) AS total_solar_mw
FROM weather_landed
GROUP BY zone, valid_time, ingest_ts
"""

STAGED_WEATHER_SQL = """
SELECT zone, valid_time, ingest_ts, ingest_date, lat, lon, wind_mw, solar_mw,
  wind_speed_10m, wind_speed_80m, wind_speed_120m, wind_speed_180m,
  shortwave_radiation, direct_radiation, diffuse_radiation
FROM weather_landed
"""

LEAD_TIME_SQL = """
SELECT DISTINCT zone, valid_time, ingest_ts,
  to_microseconds(epoch_us(valid_time) - epoch_us(ingest_ts)) AS lead_time
FROM weather_landed
"""

LATEST_NATIONAL_FORECAST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY zone, valid_time ORDER BY ingest_ts DESC) AS rn
  FROM ({NATIONAL_WEATHER_SQL})
) WHERE rn = 1
"""

FORECAST_REVISION_SPREAD_SQL = f"""
SELECT zone, valid_time, COUNT(DISTINCT ingest_ts) AS vintages,
  MIN(wind_speed_120m_weighted) AS wind_120m_min, MAX(wind_speed_120m_weighted) AS wind_120m_max,
  MIN(shortwave_radiation_weighted) AS shortwave_min, MAX(shortwave_radiation_weighted) AS shortwave_max,
  MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts
FROM ({NATIONAL_WEATHER_SQL})
GROUP BY zone, valid_time
"""

WEATHER_NULL_REPORT_SQL = """
WITH long AS (
  SELECT zone, ingest_ts, lat, lon, variable, value
  FROM weather_landed
  UNPIVOT INCLUDE NULLS (value FOR variable IN (
    wind_speed_10m, wind_speed_80m, wind_speed_120m, wind_speed_180m,
    shortwave_radiation, direct_radiation, diffuse_radiation))
), per_cell AS (
  SELECT zone, ingest_ts, lat, lon, variable, COUNT(*) AS n, COUNT(value) AS present
  FROM long GROUP BY ALL
)
SELECT zone, ingest_ts, variable, SUM(n)::BIGINT AS rows, SUM(n - present)::BIGINT AS null_values,
  COUNT(*) FILTER (WHERE present = 0) AS null_cells
FROM per_cell GROUP BY zone, ingest_ts, variable
"""

CAPACITY_RECONCILIATION_SQL = """
WITH cell AS (
  SELECT zone, ingest_ts, lat, lon, MAX(wind_mw) AS w, MAX(solar_mw) AS s
  FROM weather_landed GROUP BY ALL
), landed AS (
  SELECT zone, ingest_ts, SUM(w) AS landed_wind_mw, SUM(s) AS landed_solar_mw FROM cell GROUP BY ALL
), grid AS (
  SELECT zone, SUM(wind_mw) AS gw, SUM(solar_mw) AS gs FROM capacity_cells GROUP BY zone
)
SELECT l.zone, l.ingest_ts, landed_wind_mw, landed_solar_mw,
  COALESCE(gw, 0.0) AS grid_wind_mw, COALESCE(gs, 0.0) AS grid_solar_mw,
  COALESCE(abs(landed_wind_mw - COALESCE(gw, 0.0))
           <= 1e-9 * greatest(abs(landed_wind_mw), abs(COALESCE(gw, 0.0))), false)
  AND COALESCE(abs(landed_solar_mw - COALESCE(gs, 0.0))
           <= 1e-9 * greatest(abs(landed_solar_mw), abs(COALESCE(gs, 0.0))), false)
  AS matches
FROM landed l LEFT JOIN grid g ON l.zone = g.zone
"""

CHECK_FORECAST_COMPLETENESS_SQL = """
WITH ch AS (
  SELECT zone, ingest_ts, lat, lon, valid_time, COUNT(*) AS n FROM weather_landed GROUP BY ALL
), pull AS (
  SELECT zone, ingest_ts, SUM(n)::BIGINT AS rows, COUNT(DISTINCT (lat, lon)) AS cells,
    COUNT(DISTINCT valid_time) AS hours, COUNT(*) AS dch,
    MIN(valid_time) AS first_hour, MAX(valid_time) AS last_hour,
    MAX(epoch_us(valid_time) % 3600000000) AS off_hour
  FROM ch GROUP BY zone, ingest_ts
), grid AS (SELECT zone, COUNT(*) AS expected_cells FROM capacity_cells GROUP BY zone)
SELECT p.zone, p.ingest_ts, rows, cells, hours, COALESCE(expected_cells, 0) AS expected_cells,
  rows - dch AS repeated_rows,
  (cells = COALESCE(expected_cells, 0) AND rows = dch AND rows = cells * hours AND off_hour = 0
   AND (epoch_us(last_hour) - epoch_us(first_hour)) / 3600000000 + 1 = hours) AS complete
FROM pull p LEFT JOIN grid g ON p.zone = g.zone
"""
