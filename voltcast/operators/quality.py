"""Data tests and freshness rules over the staged and modelled tables.

Each check returns the offending rows or groups (a check passes when there
are none) or a small report. Checks of one model are folded into one grouped
aggregation so a model is scanned once per check family.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast import schemas
from voltcast.functions import elapsed, elapsed_micros, utc_date
from voltcast.functions.time import MICROS_PER_HOUR

NOT_NULL_COLUMNS = ["zone", "valid_time", "ingest_ts"]

# Model name -> its unique key.
MODEL_KEYS = {
    "stg_weather": schemas.WEATHER_KEY,
    "stg_generation": schemas.NATIONAL_KEY,
    "int_weather_national": schemas.NATIONAL_KEY,
    "int_forecast_vs_actual": schemas.NATIONAL_KEY,
}
STAGED_MODELS = ["stg_weather", "stg_generation"]

# Columns of the report of all data tests.
REPORT_SCHEMA = T.StructType(
    [T.StructField("test_name", T.StringType()), T.StructField("failures", T.LongType()), T.StructField("status", T.StringType())]
)

LEAD_TIME_FLOOR_HOURS = -24
WARN_AFTER_HOURS = 26
ERROR_AFTER_HOURS = 50

# Source name -> the landed table it grades.
FRESHNESS_SOURCES = {"openmeteo_weather": "weather_landed", "entsoe_generation": "generation_landed"}


def check_not_null(models: Mapping[str, DataFrame], columns: Sequence[str] = NOT_NULL_COLUMNS) -> DataFrame:
    """NULL count of each key column of each model: one row per model and column."""
    parts = []
    for name, df in models.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.select(
                F.inline(
                    F.array(*[F.struct(F.lit(name).alias("model"), F.lit(c).alias("column_name"),
                                       F.col(c).alias("null_rows")) for c in columns])
                )
            )
        )
    return _union(parts)


def check_accepted_values(
    models: Mapping[str, DataFrame], accepted: Sequence[str] = tuple(schemas.ACCEPTED_ZONES), column: str = "zone"
) -> DataFrame:
    """Values outside the accepted set, with how many rows carry each; NULL is left to not-null."""
    parts = [
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .select(F.lit(name).alias("model"), "value", "n_records")
        for name, df in models.items()
    ]
    return _union(parts)


def check_unique_key(models: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = MODEL_KEYS) -> DataFrame:
    """Key combinations occurring in more than one row; NULLs group together."""
    parts = []
    for name, df in models.items():
        key = list(keys[name])
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
        parts.append(
            dup.select(
                F.lit(name).alias("model"),
                "zone",
                "valid_time",
                "ingest_ts",
                (F.col("lat") if "lat" in key else F.lit(None).cast("double")).alias("lat"),
                (F.col("lon") if "lon" in key else F.lit(None).cast("double")).alias("lon"),
                "n_records",
            )
        )
    return _union(parts)


def check_lead_time(fva: DataFrame, floor_hours: float = LEAD_TIME_FLOOR_HOURS) -> DataFrame:
    """Comparison rows whose lead time is strictly below the floor (-24 h by default)."""
    return fva.where(elapsed_micros("valid_time", "ingest_ts") < F.lit(int(floor_hours * MICROS_PER_HOUR)))


def grade(age_micros, warn_hours: float = WARN_AFTER_HOURS, error_hours: float = ERROR_AFTER_HOURS):
    """pass, warn or error for an age in microseconds (error when there is no pull)."""
    return (
        F.when(age_micros.isNull(), "error")
        .when(age_micros > F.lit(int(error_hours * MICROS_PER_HOUR)), "error")
        .when(age_micros > F.lit(int(warn_hours * MICROS_PER_HOUR)), "warn")
        .otherwise("pass")
    )


def source_freshness(
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime,
    warn_hours: float = WARN_AFTER_HOURS,
    error_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Age of each source's newest pull at ``as_of``, graded pass, warn or error.

    An empty source has no newest pull and grades as error.
    """
    now = F.lit(_aware(as_of))
    parts = [
        df.agg(F.max("ingest_ts").alias("newest_ingest_ts")).select(F.lit(name).alias("source"), "newest_ingest_ts")
        for name, df in sources.items()
    ]
    newest = _union(parts)
    age_us = elapsed_micros(now, F.col("newest_ingest_ts"))
    return newest.select(
        "source",
        "newest_ingest_ts",
        elapsed(now, F.col("newest_ingest_ts")).alias("age"),
        grade(age_us, warn_hours, error_hours).alias("status"),
    )


def check_ingest_date(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Landed rows whose landing day differs from the UTC date of their pull time."""
    parts = [
        df.where(F.col("ingest_date") != utc_date("ingest_ts"))
        .groupBy("zone", "ingest_ts", "ingest_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("source"), "zone", "ingest_ts", "ingest_date", "n_rows")
        for name, df in landed.items()
    ]
    return _union(parts)


def data_test_report(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    sources: Mapping[str, DataFrame],
    as_of: dt.datetime,
    accepted: Sequence[str] = tuple(schemas.ACCEPTED_ZONES),
) -> DataFrame:
    """One row per data test and freshness rule: failures and status.

    Not-null: NULL rows. Accepted values: distinct offending values. Unique:
    repeated key combinations. Lead time: rows below -24 h. Freshness: status
    from the age of the newest pull.
    """
    nn = check_not_null(models).select(
        F.concat(F.lit("not_null_"), "model", F.lit("_"), "column_name").alias("test_name"),
        F.col("null_rows").alias("failures"),
    )
    staged = {m: models[m] for m in STAGED_MODELS if m in models}
    av_rows = check_accepted_values(staged, accepted).groupBy("model").agg(F.count(F.lit(1)).alias("failures"))
    av = (
        spark.createDataFrame([(m,) for m in staged], "model string")
        .join(av_rows, "model", "left")
        .select(
            F.concat(F.lit("accepted_values_"), "model", F.lit("_zone")).alias("test_name"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        )
    )
    uq_rows = check_unique_key(models).groupBy("model").agg(F.count(F.lit(1)).alias("failures"))
    uq = (
        spark.createDataFrame([(m,) for m in models], "model string")
        .join(uq_rows, "model", "left")
        .select(
            F.concat(F.lit("unique_"), "model").alias("test_name"),
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        )
    )
    lt = check_lead_time(models["int_forecast_vs_actual"]).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("lead_time_not_absurdly_negative").alias("test_name"), "failures"
    )
    tests = _union([nn, av, uq, lt]).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
    fresh = source_freshness(sources, as_of).select(
        F.concat(F.lit("freshness_"), "source").alias("test_name"),
        F.lit(0).cast("bigint").alias("failures"),
        "status",
    )
    return tests.unionByName(fresh)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _aware(ts: dt.datetime) -> dt.datetime:
    if ts.tzinfo is None or ts.tzinfo.utcoffset(ts) is None:
        raise ValueError("as_of must be timezone-aware")
    return ts.astimezone(dt.timezone.utc)




def failed_tests(report_rows: Sequence) -> list[str]:
    """Names of tests that did not pass (freshness warnings do not fail a run)."""
    return [r["test_name"] for r in report_rows if r["status"] in ("fail", "error")]


CHECK_INGEST_DATE_SQL = """
SELECT 'weather' AS source, zone, ingest_ts, ingest_date, COUNT(*) AS n_rows FROM weather_landed
WHERE ingest_date <> CAST(timezone('UTC', ingest_ts) AS DATE) GROUP BY ALL
UNION ALL
SELECT 'generation', zone, ingest_ts, ingest_date, COUNT(*) FROM generation_landed
WHERE ingest_date <> CAST(timezone('UTC', ingest_ts) AS DATE) GROUP BY ALL
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT 'stg_weather' AS model, zone AS value, COUNT(*) AS n_records FROM weather_landed
WHERE zone IS NOT NULL AND zone NOT IN ('DE') GROUP BY zone
UNION ALL
SELECT 'stg_generation', zone, COUNT(*) FROM generation_landed
WHERE zone IS NOT NULL AND zone NOT IN ('DE') GROUP BY zone
"""


def _models_sql() -> dict[str, str]:
    from voltcast.operators.compare import FORECAST_VS_ACTUAL_SQL
    from voltcast.operators.generation import STAGED_GENERATION_SQL
    from voltcast.operators.weather import NATIONAL_WEATHER_SQL

    return {
        "stg_weather": "SELECT * FROM weather_landed",
        "stg_generation": STAGED_GENERATION_SQL,
        "int_weather_national": NATIONAL_WEATHER_SQL,
        "int_forecast_vs_actual": FORECAST_VS_ACTUAL_SQL,
    }


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM ({sql})"
    for m, sql in _models_sql().items()
    for c in NOT_NULL_COLUMNS
)

CHECK_UNIQUE_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, zone, valid_time, ingest_ts, "
    + ("lat, lon" if "lat" in MODEL_KEYS[m] else "CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS lon")
    + f", COUNT(*) AS n_records FROM ({sql}) GROUP BY {', '.join(MODEL_KEYS[m])} HAVING COUNT(*) > 1"
    for m, sql in _models_sql().items()
)

CHECK_LEAD_TIME_SQL = (
    f"SELECT * FROM ({_models_sql()['int_forecast_vs_actual']}) "
    "WHERE epoch_us(valid_time) - epoch_us(ingest_ts) < -86400000000"
)

SOURCE_FRESHNESS_SQL_TEMPLATE = """
WITH n AS (
  SELECT 'openmeteo_weather' AS source, MAX(ingest_ts) AS newest_ingest_ts FROM weather_landed
  UNION ALL SELECT 'entsoe_generation', MAX(ingest_ts) FROM generation_landed
), a AS (SELECT *, epoch_us(TIMESTAMPTZ '{as_of}') - epoch_us(newest_ingest_ts) AS age_us FROM n)
SELECT source, newest_ingest_ts, to_microseconds(age_us) AS age,
  CASE WHEN age_us IS NULL OR age_us > 50 * 3600000000 THEN 'error'
       WHEN age_us > 26 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""


DATA_TEST_REPORT_SQL_TEMPLATE = f"""
WITH tests AS (
  SELECT 'not_null_' || model || '_' || column_name AS test_name, null_rows AS failures FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL
  SELECT 'accepted_values_stg_weather_zone', COUNT(DISTINCT zone) FILTER (WHERE zone NOT IN ('DE'))
  FROM weather_landed
  UNION ALL
  SELECT 'accepted_values_stg_generation_zone', COUNT(DISTINCT zone) FILTER (WHERE zone NOT IN ('DE'))
  FROM generation_landed
  UNION ALL
  SELECT 'unique_' || m.model, COUNT(u.model)
  FROM (VALUES ('stg_weather'), ('stg_generation'), ('int_weather_national'), ('int_forecast_vs_actual')) m(model)
  LEFT JOIN ({CHECK_UNIQUE_KEY_SQL}) u ON u.model = m.model
  GROUP BY m.model
  UNION ALL
  SELECT 'lead_time_not_absurdly_negative', COUNT(*) FROM ({CHECK_LEAD_TIME_SQL})
)
SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM tests
UNION ALL
SELECT 'freshness_' || source, 0, status FROM ({{freshness}})
"""
