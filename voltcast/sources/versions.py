"""Stored tables whose every change is a new folder, put into use by a small file that names all folders in use.

Layout::

    <table>/_versions/<id>/...        the files of one commit, never changed afterwards
    <table>/_versions/log/<n>.json    the commits that make up version n, written last

A commit either replaces the table (a rebuild) or adds to it (a merge). Readers
look up the newest version once and open only folders that it names, so they
never see a commit that is still being written, that failed, or that mixes two
rebuilds. Of two jobs that commit at the same time one fails. Folders no longer in use stay until they
are cleared by age, so running queries keep the files they started with.

A plain Parquet folder without a log reads as the table it is, until its first
commit.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.sources.small_files import exists, read_text, write_text
from voltcast.sources.tables import listing_in_few_tasks

# A table is written anew as one folder once more merges than this have gathered.
MOST_MERGES = 24


@dataclass(frozen=True)
class Commit:
    """A folder in use: since which version, what was merged, and the instants that its rows span, in microseconds."""

    version: int
    folder: str
    label: str | None = None
    first: int | None = None
    last: int | None = None


def rows_if_any(spark: SparkSession, schema: T.StructType, read: Callable[[], DataFrame]) -> DataFrame:
    """What ``read`` gives, or no rows as long as nothing has been written there."""
    try:
        with listing_in_few_tasks(spark):
            return read()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType, days: Sequence[dt.date] | None = None) -> DataFrame:
    """A plain Parquet table, without rows as long as nothing has been written there.

    With ``days``, a landing store's rows under these landing days; no other folder is listed.
    """
    if days is None:
        return rows_if_any(spark, schema, lambda: spark.read.schema(schema).parquet(path))
    folders = os.path.join(path, "zone=*", f"ingest_date={{{','.join(map(str, days))}}}")
    return rows_if_any(spark, schema, lambda: spark.read.schema(schema).option("basePath", path).parquet(folders))


def _state_path(table: str, version: int) -> str:
    return os.path.join(table, "_versions", "log", f"{version}.json")


def last_version(spark: SparkSession, table: str) -> int:
    """The number of the newest version, 0 if there is none; versions are numbered without gaps."""
    step = 1
    while exists(spark, _state_path(table, step)):
        step *= 2
    found = step // 2
    while step > 1:
        step //= 2
        if found + step and exists(spark, _state_path(table, found + step)):
            found += step
    return found


def _state(spark: SparkSession, table: str) -> dict:
    version = last_version(spark, table)
    return json.loads(read_text(spark, _state_path(table, version))) if version else {"version": 0, "commits": [], "labels": []}


def commits(spark: SparkSession, table: str) -> list[Commit]:
    """The commits that make up the table now, oldest first: its last rebuild and all merges since."""
    return [Commit(**c) for c in _state(spark, table)["commits"]]


def has_merged(spark: SparkSession, table: str, label: str) -> bool:
    """Whether a batch of this name was ever merged."""
    return label in _state(spark, table)["labels"]


def new_folder(table: str) -> str:
    """A folder for the files of the next commit."""
    return os.path.join(table, "_versions", uuid.uuid4().hex)


def commit(spark: SparkSession, table: str, folder: str, whole: bool = True, label: str | None = None,
           span: tuple[int, int] | None = None) -> int:
    """Put the finished ``folder`` into use; returns how many commits the table now consists of.

    ``label`` can name what was merged, and ``span`` the first and last instant
    that the folder has rows for, in microseconds.
    """
    before = _state(spark, table)
    version = before["version"] + 1
    used = [] if whole else before["commits"]
    used = [*used, asdict(Commit(version, os.path.basename(folder), label, *(span or (None, None))))]
    labels = before["labels"] + ([label] if label else [])
    write_text(spark, _state_path(table, version), json.dumps({"version": version, "commits": used, "labels": labels}))
    return len(used)


def read(spark: SparkSession, table: str, schema: T.StructType, part: str = "",
         between: tuple[int, int] | None = None) -> DataFrame:
    """The rows of all commits in use; of those alone that can have rows ``between`` two instants, if given.

    ``part`` names one of several tables that are committed together.
    """
    used = commits(spark, table)
    if not used:
        return stored_rows(spark, os.path.join(table, part), schema)
    if between is not None:
        used = [c for c in used if c.first is None or c.first <= between[1] and between[0] <= c.last]
    if not used:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(table, "_versions", c.folder, part) for c in used])


def materialize(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Rebuild a stored table in full and read it back; until it is complete, readers keep the one before."""
    return release(spark, table, {"": lambda _: df})[""]


def snapshot_write(df: DataFrame, table: str) -> int:
    """Replace a stored table with ``df``; returns the row count, taken from the written files."""
    return materialize(df.sparkSession, df, table).count()


def release(spark: SparkSession, table: str, builds: Mapping[str, Callable[[Mapping[str, DataFrame]], DataFrame]]) -> dict[str, DataFrame]:
    """Rebuild several tables and put them into use together.

    Each build gets the tables stored before it. If any of them fails, readers
    keep all tables of the release before.
    """
    folder, done = new_folder(table), {}
    for name, build in builds.items():
        df = build(done)
        path = os.path.join(folder, name)
        df.write.parquet(path)
        done[name] = spark.read.schema(df.schema).parquet(path)
    commit(spark, table, folder)
    return done


def next_version(spark: SparkSession, table: str) -> int:
    """The number of the next commit."""
    return last_version(spark, table) + 1


def upsert(spark: SparkSession, table: str, rows: DataFrame, key: Sequence[str], instant: str) -> DataFrame:
    """Add rows that replace those of equal key from earlier commits; returns them read back.

    Only these rows are written, with the number of the commit in ``version``.
    The span of ``instant`` goes to the log. Once ``MOST_MERGES`` have gathered
    the table is written anew as one folder.
    """
    folder, numbered = new_folder(table), rows.withColumn("version", F.lit(next_version(spark, table)).cast("bigint"))
    numbered.write.parquet(folder)
    written = spark.read.schema(numbered.schema).parquet(folder)
    first, last = written.agg(F.unix_micros(F.min(instant)), F.unix_micros(F.max(instant))).first()
    if commit(spark, table, folder, whole=False, span=None if first is None else (first, last)) > MOST_MERGES:
        current = read_upserted(spark, table, rows.schema, key).withColumn("version", F.lit(next_version(spark, table)).cast("bigint"))
        materialize(spark, current.orderBy(*key), table)
    return written.drop("version")


def read_upserted(spark: SparkSession, table: str, schema: T.StructType, key: Sequence[str],
                  between: tuple[int, int] | None = None) -> DataFrame:
    """The rows that count in a table kept by ``upsert``: for each key those of its last commit.

    With ``between``, only keys that hold the instant of the span can be relied on.
    """
    numbered = T.StructType([*schema.fields, T.StructField("version", T.LongType())])
    last = F.max("version").over(Window.partitionBy(*key))
    rows = read(spark, table, numbered, between=between)
    return rows.withColumn("_last", last).where("version = _last").drop("version", "_last")
