"""Key tests over a landing store that look at each landed pull once.

Every key contains the pull instant, so rows of different pulls never repeat
each other, and a pull needs no second look as long as nothing is landed under
it. A ledger (``sources.versions``) keeps the checked pulls, the number of rows
each had then, and what was found.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.operators.quality import NOT_NULL_COLUMNS
from voltcast.sources import versions
from voltcast.sources.landing import RECORD_SCHEMA, landing_scan, recorded_pulls, staged

LEDGER_SCHEMA = T.StructType([*RECORD_SCHEMA.fields, T.StructField("version", T.LongType())])


def _same_pull(a: str, b: str) -> Column:
    return F.col(f"{a}.zone").eqNullSafe(F.col(f"{b}.zone")) & F.col(f"{a}.ingest_ts").eqNullSafe(F.col(f"{b}.ingest_ts"))


def _findings_schema(schema: T.StructType, key: Sequence[str]) -> T.StructType:
    """The key of the rows in question, NULL where a test doesn't name it, the test and how many rows fail it."""
    fields = [f for f in schema.fields if f.name in key]
    return T.StructType([*fields, T.StructField("test", T.StringType()), T.StructField("failures", T.LongType()), T.StructField("version", T.LongType())])


def check_new_pulls(spark: SparkSession, store: str, schema: T.StructType, key: Sequence[str], ledger: str) -> DataFrame:
    """Test the pulls landed since the last call and return what was found in all pulls so far.

    One row per repeated key combination (test ``unique``) and per pull and key
    column with NULLs (``not_null_<column>``), with the number of rows.
    """
    checked = versions.read(spark, ledger, LEDGER_SCHEMA, "pulls")
    same = _same_pull("landed", "checked") & (F.col("landed.rows") == F.col("checked.rows"))
    new = recorded_pulls(spark, store).alias("landed").join(checked.alias("checked"), same, "left_anti")
    number = F.lit(versions.next_version(spark, ledger)).cast("bigint").alias("version")
    folder = versions.new_folder(ledger)
    new = staged(new.select("*", number), os.path.join(folder, "pulls"))
    days = [r.ingest_date for r in new.select("ingest_date").distinct().collect()]
    if days:
        rows = landing_scan(spark, store, schema).where(F.col("ingest_date").isin(days)).alias("rows")
        rows = rows.join(new.alias("new"), _same_pull("rows", "new"), "left_semi")
        findings = _repeated(rows, key).unionByName(_missing(rows), allowMissingColumns=True)
        names = _findings_schema(schema, key).fieldNames()[:-1]
        findings.select(*names, number).write.parquet(os.path.join(folder, "findings"))
        versions.commit(spark, ledger, folder, whole=False)
    return found_so_far(spark, schema, key, ledger)


def found_so_far(spark: SparkSession, schema: T.StructType, key: Sequence[str], ledger: str) -> DataFrame:
    """What the last test of each pull has found."""
    last = versions.read(spark, ledger, LEDGER_SCHEMA, "pulls").groupBy("zone", "ingest_ts").agg(F.max("version").alias("last"))
    findings = versions.read(spark, ledger, _findings_schema(schema, key), "findings").alias("found")
    current = _same_pull("found", "pulls") & (F.col("found.version") == F.col("pulls.last"))
    return findings.join(last.alias("pulls"), current, "left_semi").drop("version")


def _repeated(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("failures")).where("failures > 1")
    return counts.withColumn("test", F.lit("unique"))


def _missing(rows: DataFrame) -> DataFrame:
    tests = F.array(*[F.struct(F.lit(f"not_null_{c}").alias("test"), F.col(f"{c}_nulls").alias("failures")) for c in NOT_NULL_COLUMNS])
    counts = rows.groupBy("zone", "ingest_ts").agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in NOT_NULL_COLUMNS])
    return counts.select("zone", "ingest_ts", F.inline(tests)).where("failures > 0")
