"""The append-only landing store: stamping, guards, partitioned writes and scans.

Layout: ``<store>/zone=<zone>/ingest_date=<UTC date of the pull>/part-*.parquet``.
Every write appends, so two pulls on one day both survive; readers take the
newest pull per key. Stores are always read with a declared schema from the
root, so ``zone`` and ``ingest_date`` come back from the folder names and a
column missing from some files reads as NULL there.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.functions import utc_date
from voltcast.operators.common import spread
from voltcast.sources.small_files import write_text
from voltcast.sources.tables import listing_in_few_tasks
from voltcast.sources.versions import rows_if_any, stored_rows

PARTITION_COLUMNS = ["zone", "ingest_date"]
PULL_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)


def require_aware(ingest_ts: dt.datetime) -> dt.datetime:
    """The pull instant in UTC; an instant without a time zone is refused."""
    if not isinstance(ingest_ts, dt.datetime) or ingest_ts.tzinfo is None or ingest_ts.utcoffset() is None:
        raise ValueError("ingest_ts must be timezone-aware")
    return ingest_ts.astimezone(dt.timezone.utc)


def now_utc() -> dt.datetime:
    """The current instant, time-zone aware."""
    return dt.datetime.now(dt.timezone.utc)


def ingest_stamp(df: DataFrame, ingest_ts: dt.datetime) -> DataFrame:
    """Stamp the whole batch with one pull instant and the UTC landing day derived from it.

    The instant is fixed once on the driver and enters the plan as a literal,
    so every row and every task (and every retry) sees the same value. An
    ``ingest_ts`` or ``ingest_date`` already present is replaced.
    """
    ts = require_aware(ingest_ts)
    return df.withColumns({"ingest_ts": F.lit(ts), "ingest_date": F.lit(ts.date())})


def landing_guards(df: DataFrame, ingest_ts: dt.datetime | None) -> dt.datetime:
    """Refuse an empty batch, then an instant without a time zone, before anything is written."""
    if df.isEmpty():
        raise ValueError("refusing to land an empty batch")
    return require_aware(ingest_ts if ingest_ts is not None else now_utc())


# How notes spell an instant.
EXACT_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
RECORD_SCHEMA = T.StructType([*PULL_SCHEMA.fields, T.StructField("rows", T.LongType())])


def record_pulls(spark: SparkSession, store: str, pulls: Sequence[tuple], whole: bool = False) -> None:
    """Note which pulls (zone, ingest_ts, rows) were landed, in a folder of the store that scans skip.

    Written after the rows, so a pull without a note may be unfinished.
    ``whole`` says that the store now has every row of these pulls.
    """
    lines = []
    for zone, pulled, rows in pulls:
        instant = pulled.astimezone(dt.timezone.utc)
        lines.append(json.dumps({"zone": zone, "ingest_ts": instant.isoformat(timespec="microseconds"), "ingest_date": str(instant.date()), "rows": rows, "whole": whole}))
    write_text(spark, os.path.join(store, "_landed", "pulls", f"{uuid.uuid4().hex}.json"), "\n".join(lines))


def _notes(spark: SparkSession, store: str) -> DataFrame:
    path = os.path.join(store, "_landed", "pulls")
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("whole", T.BooleanType())])
    return rows_if_any(spark, schema, lambda: spark.read.schema(schema).json(path, timestampFormat=EXACT_INSTANT))


def whole_pulls(spark: SparkSession, store: str) -> DataFrame:
    """Pulls (zone, ingest_ts) noted as landed with every row."""
    return _notes(spark, store).where("whole").select("zone", "ingest_ts").distinct()


def recorded_pulls(spark: SparkSession, store: str) -> DataFrame:
    """Pulls whose landing was noted: zone, ingest_ts, landing day and rows, those of several landings added up."""
    return _notes(spark, store).groupBy(*PULL_SCHEMA.fieldNames()).agg(F.sum("rows").alias("rows"))


def in_newest_days(rows: DataFrame) -> DataFrame:
    """The rows of a landing store that can hold its newest pull, chosen by folder name.

    A pull shortly before midnight may lie under the next day, so the day
    before the newest counts too. Rows that are not stored by day all stay.
    """
    days = {m[1] for m in (re.search(r"/ingest_date=(\d{4}-\d\d-\d\d)/", path) for path in rows.inputFiles()) if m}
    if not days:
        return rows
    return rows.where((F.col("ingest_date") >= F.lit(dt.date.fromisoformat(max(days)) - dt.timedelta(1))) | F.col("ingest_date").isNull())


def _folder_value(value: str) -> str:
    """A value as it stands in a folder name, characters with a meaning in paths as their code."""
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def day_folder(store: str, zone: str, day: dt.date | None) -> str:
    """Where a store keeps what was pulled for a zone on a day; rows without a day have a folder that reads as NULL."""
    return os.path.join(store, f"zone={_folder_value(zone)}", f"ingest_date={day or '__HIVE_DEFAULT_PARTITION__'}")


def landing_write(
    df: DataFrame, store: str, zone: str, ingest_ts: dt.datetime | None = None
) -> int:
    """Append one pull to its zone and landing-day folder; returns the number of rows written.

    Guards run first. The rows are counted while they are written. No other
    folder is touched, so pulls of different zones or days can land at once.
    """
    ts = landing_guards(df, ingest_ts)
    folder = day_folder(store, zone, ts.date())
    written = Observation()
    stamped = ingest_stamp(df, ts).drop(*PARTITION_COLUMNS).observe(written, F.count(F.lit(1)).alias("rows"))
    stamped.write.mode("append").parquet(folder)
    rows = written.get["rows"]
    record_pulls(df.sparkSession, store, [(zone, ts, rows)])
    return rows


def write_counted(df: DataFrame, path: str) -> int:
    """Append ``df`` to an unpartitioned table and return the rows written; it is computed once (persisted, spilling to disk)."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = kept.count()
        kept.write.mode("append").parquet(path)
    finally:
        kept.unpersist()
    return rows


def land_pulls(rows: DataFrame, store: str, counts: DataFrame, allow_empty: bool = False) -> list[tuple]:
    """Append many stamped pulls (rows with ``zone``, ``ingest_ts``, ``ingest_date``) at once.

    ``rows`` has all that the store lacks of its pulls. ``counts`` has the rows
    of each pull and is read before the write; it is returned as (zone, ingest_ts, rows). A batch without rows is refused
    unless ``allow_empty``, in which case nothing is written. Each pull is
    written by one task into one file, so a stopped run leaves whole pulls.
    """
    per_pull = [tuple(r) for r in counts.select("zone", "ingest_ts", "rows").collect()]
    if not per_pull:
        if not allow_empty:
            raise ValueError("refusing to land an empty batch")
        return []
    spread(rows, "zone", "ingest_ts", most=len(per_pull)).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(store)
    record_pulls(rows.sparkSession, store, per_pull, whole=True)
    return per_pull


def landing_scan(spark: SparkSession, store: str, schema: T.StructType) -> DataFrame:
    """Read a whole landing store with a declared schema, partition folders included."""
    with listing_in_few_tasks(spark):
        return spark.read.schema(schema).parquet(store)


def missing_rows(
    spark: SparkSession, rows: DataFrame, counts: DataFrame, store: str, key: Sequence[str], staging: str
) -> tuple[DataFrame, DataFrame]:
    """What a store still lacks of the pulls in ``rows``, and how many rows of each.

    ``counts`` says how many rows each pull has in full. Pulls that are noted as
    landed are left out without a look at their rows. Of the others the landing
    days are read, and only pulls that a stopped run left half written are
    compared row by ``key``. The numbers are kept in ``staging``, a new folder,
    because they must not change when the store does.
    """
    noted = recorded_pulls(spark, store).select("zone", "ingest_ts", F.col("rows").alias("noted"))
    open_pulls = counts.join(noted, ["zone", "ingest_ts"], "left").where("noted IS NULL OR noted < rows").drop("noted")
    counts = staged(open_pulls.select("zone", "ingest_ts", "rows"), os.path.join(staging, "open"))
    if counts.isEmpty():
        return rows.limit(0), counts
    days = [r["day"] for r in counts.select(utc_date("ingest_ts").alias("day")).distinct().collect()]
    schema = rows.select(*key, "ingest_date").schema
    stored = stored_rows(spark, store, schema, days)
    held = stored.groupBy("zone", "ingest_ts").agg(F.count(F.lit(1)).alias("held"))
    lacking = counts.join(held, ["zone", "ingest_ts"], "left").select(
        "zone", "ingest_ts", (F.col("rows") - F.coalesce("held", F.lit(0))).alias("rows"), F.col("held").isNotNull().alias("begun")
    )
    lacking = staged(lacking.where("rows > 0"), os.path.join(staging, "lacking"))
    wanted = rows.join(lacking.select("zone", "ingest_ts"), ["zone", "ingest_ts"], "left_semi")
    if not lacking.where("begun").isEmpty():
        begun = stored.join(lacking.where("begun"), ["zone", "ingest_ts"], "left_semi").select(*key)
        wanted = wanted.join(begun, list(key), "left_anti")
    return wanted, lacking


def repaired_rows(rows: DataFrame, by: Sequence[str] = ("zone", "ingest_ts")) -> DataFrame:
    """Landed rows under their UTC pull day, repeated ones once.

    Rows are brought together by pull, or by other columns that repeated rows
    share, and then compared within them, so whatever is done by these columns
    afterwards needs no further shuffle.
    """
    return spread(rows.withColumn("ingest_date", utc_date("ingest_ts")), *by).distinct()


def landing_repair_job(spark: SparkSession, store: str, repaired: str, schema: T.StructType) -> DataFrame:
    """Write a landing store anew with each row under its UTC pull day and repeated rows once.

    Rows that differ in any column all stay. All pulls of a zone and day go to
    one file, because many small files take far longer to write than their
    rows. The repaired store is a new one, so a stopped repair leaves the old
    store as it was.
    """
    rows = repaired_rows(landing_scan(spark, store, schema), PARTITION_COLUMNS)
    rows.write.partitionBy(*PARTITION_COLUMNS).parquet(repaired)
    return landing_scan(spark, repaired, schema).select(*schema.fieldNames())


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
