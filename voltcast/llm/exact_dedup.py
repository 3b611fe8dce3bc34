"""Exact duplicates: sorted runs of text digests, exchanged and merged in rounds until each text is in one run only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.storage import stored

KEY = ["run", "digest", "n_bytes"]


def _merged(best: str):
    """Merges sorted entries: neighbours of one text become one, with their number and the id that stays."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            entries = pa.Table.from_batches([*rest, batch]).group_by(KEY, use_threads=False).aggregate([("keep_id", best), ("group_size", "sum")])
            entries = entries.rename_columns(batch.schema.names).cast(batch.schema)
            whole = max(len(entries) - 1, 0)
            yield from entries.slice(0, whole).to_batches()
            rest = entries.slice(whole).to_batches()
        yield from rest

    return of


def exact_duplicates(docs: DataFrame, keep: str = "largest", fan_in: int = 16, lanes: int | None = None) -> DataFrame:
    """Group documents with identical text and name the one that stays.

    Every partition of the input makes a run of (digest, length, document),
    sorted by digest, in which each text has one entry with its number and the
    id that stays (``keep``: "largest" or "smallest"). The runs lie in ``lanes``
    (a power of two, by default as many as Spark's shuffle partitions or a few more). In
    each round, groups of ``fan_in`` lanes exchange parts of their runs, so
    that each lane gets one share of the group's digests, and merge what they
    get. After the last round a text has one entry in all, and the entries are
    still spread over all lanes. A text that fills many partitions meets itself
    as one entry per run, so no lane gets more than ``fan_in`` entries of it
    in a round, or one per partition in the first.

    Two texts are taken as equal if both their SHA-256 digests and their
    lengths are, which every merge compares.

    A null text counts as empty. Rows that repeat a doc_id and its text are all
    returned and share their fate. An empty table gives an empty result. Other columns of
    ``docs`` are ignored.

    Returns doc_id, keep_id, group_size (long), kept (boolean), text_sha256.
    """
    merged_by = _merged({"largest": "max", "smallest": "min"}[keep])
    lanes = lanes or 1 << max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    if lanes < 2 or lanes & (lanes - 1):
        raise ValueError("lanes must be a power of two, 2 or more")
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = stored(
        docs.select(
            F.col("doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.pmod(F.spark_partition_id(), F.lit(lanes)).alias("run"),
        ),
        "text-digests",
    )
    entries = digests.select(*KEY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    merged = entries.sortWithinPartitions(KEY).mapInArrow(merged_by, entries.schema)
    share = F.pmod(F.xxhash64("digest"), F.lit(lanes)).cast("int")
    step = 1
    while step < lanes:
        fan = min(fan_in, lanes // step)
        place = [F.floor(lane / step).cast("int") % fan for lane in (F.col("run"), share)]
        exchanged = merged.withColumn("run", (F.col("run") + (place[1] - place[0]) * step).cast("int"))
        merged = exchanged.repartitionById(lanes, "run").sortWithinPartitions(KEY).mapInArrow(merged_by, entries.schema)
        step *= fan
    return digests.join(merged.drop("run"), ["digest", "n_bytes"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """One document of each text, the one that ``exact_duplicates`` keeps, with all its columns.

    Of rows that repeat both the doc_id and the text one stays; rows that share
    only the doc_id are judged apart. A null doc_id is a value like any other.
    """
    same = ["doc_id", "__text_sha256"]
    judged = exact_duplicates(docs, keep).withColumnRenamed("text_sha256", "__text_sha256")
    gone = judged.filter(~F.col("kept")).select(same)
    repeated = stored(judged.filter("kept").groupBy(same).count().filter("count > 1").select(same), "repeated-rows")
    keyed = docs.withColumn("__text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    once = keyed.join(*_matching(keyed, gone.unionByName(repeated)), "left_anti")
    return once.unionByName(keyed.join(*_matching(keyed, repeated), "left_semi").dropDuplicates(same)).select(docs.columns)


def _matching(keyed: DataFrame, rows: DataFrame) -> tuple[DataFrame, Column]:
    """The rows to join with, and the condition that doc_id, null or not, and text are the same."""
    rows = rows.select(F.col("doc_id").alias("__doc_id"), F.col("__text_sha256").alias("__sha256"))
    return rows, keyed["doc_id"].eqNullSafe(rows["__doc_id"]) & (keyed["__text_sha256"] == rows["__sha256"])
