"""Long byte strings that occur more than once, found by run-length indexes over the places where texts repeat."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.run_index import repeated_starts
from voltcast.llm.storage import stored
from voltcast.llm.texts import BYTE, beside_keys, portions, rolling, runs, sliding_min, utf8

#: Bytes in the short string that represents a long one.
ANCHOR = 64
#: The lowest bit of an anchor's hash says whether its segments are too large for one index.
BUSY = np.uint64(1)


class _Windows:
    """The strings of ``length`` bytes in some texts: ``begin``/``end`` of each run of starts that share an anchor."""

    def __init__(self, texts: list[bytes | None], length: int):
        self.data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
        self.first = np.cumsum([0, *(len(t or b"") for t in texts)])
        grams = rolling(BYTE[self.data], ANCHOR)
        grams &= ~BUSY
        least = sliding_min(grams, length - ANCHOR + 1)
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        whole = np.flatnonzero(np.arange(len(least)) + length <= np.repeat(self.first[1:], np.diff(self.first))[: len(least)])
        a, b = runs(least[whole], text[whole])
        self.begin, self.end = (whole[a], whole[b - 1] + 1) if len(whole) else (a, b)
        self.anchor, self.text = least[self.begin], text[self.begin]

        # An anchor that a text has twice may repeat within one run, or in overlapping strings.
        near = np.flatnonzero(grams <= self.anchor.max(initial=0))
        keys = np.sort(self._own(grams[near], text[near]))
        self.twice = np.isin(self._own(self.anchor, self.text), keys[1:][keys[1:] == keys[:-1]])

    @staticmethod
    def _own(anchor: np.ndarray, text: np.ndarray) -> np.ndarray:
        return anchor * np.uint64(0xD6E8FEB86659FD93) + text.astype(np.uint64)


def _anchors(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            windows = _Windows(utf8(batch.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(windows.anchor.view(np.int64)),
                    batch.column("bucket").take(pa.array(windows.text)),
                    pa.array(windows.twice.astype(np.int64) + 1),
                    pa.array(windows.end - windows.begin + length),
                ],
                ["anchor", "bucket", "times", "n_bytes"],
            )

    return of


def _digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _segments(length: int, schema: pa.Schema):
    """Cuts out the runs whose anchor recurs, with room for the last string; texts without any are finished."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for recurring, part in beside_keys(batches, "anchor", lambda known: np.sort(np.concatenate([*known, np.zeros(0, np.uint64)]))):
            texts = utf8(part.column("text"))
            windows = _Windows(texts, length)
            hit = np.flatnonzero(np.isin(windows.anchor, recurring & ~BUSY))
            busy = np.isin(windows.anchor[hit] | BUSY, recurring)
            begin, end, data = windows.begin[hit], windows.end[hit] + length - 1, windows.data.tobytes()
            cuts = [data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            per_text = np.searchsorted(windows.text[hit], np.arange(len(texts) + 1))
            open_ = np.diff(per_text) > 0
            pieces = pa.StructArray.from_arrays(
                [pa.array(begin - windows.first[windows.text[hit]]), pa.array(windows.anchor[hit].view(np.int64)), pa.array(busy), pa.array(cuts, pa.binary())],
                fields=list(schema.field("segments").type.value_type),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(t or b"") for t in texts], pa.int64()),
                    pa.array([None if o else _digest(t or b"") for t, o in zip(texts, open_, strict=True)], pa.string()),
                    pa.array([t if o else None for t, o in zip(texts, open_, strict=True)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(per_text.astype(np.int32)), pieces),
                ],
                schema=schema,
            )

    return of


def _indexed(length: int, most: int):
    """Indexes segments, sorted by anchor, in blocks of about ``most`` bytes that keep an anchor's segments together.

    The strings of busy anchors leave as hashes instead.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[dict] = []
        size = 0
        for batch in portions(batches, "segment", most // 4):
            is_busy = batch.column("busy").to_numpy(zero_copy_only=False)
            if is_busy.any():
                yield _hashed(batch.filter(pa.array(is_busy)).to_pylist(), length)
            for row in batch.filter(pa.array(~is_busy)).to_pylist():
                if size > most // 2 and row["anchor"] != block[-1]["anchor"]:
                    yield _index(block, length)
                    block, size = [], 0
                block.append(row)
                size += len(row["segment"]) + 1
        if block:
            yield _index(block, length)

    return of


FOUND = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("spans", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))])


def _found(rows: list[dict], spans: list, hashes: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(([r["anchor"] for r in rows], [r["digest"] for r in rows], spans, hashes), FOUND, strict=True)], schema=FOUND)


def _index(rows: list[dict], length: int) -> pa.RecordBatch:
    """Where repeated strings start in each segment, as a flat list begin, end, begin, end, ..."""
    repeated = repeated_starts([r["segment"] for r in rows], length)
    spans = [np.flatnonzero(np.diff(np.concatenate([[False], r, [False]]).view(np.int8))) for r in repeated]
    return _found(rows, [_all_starts(r, length) or s for r, s in zip(rows, spans, strict=True)], [None] * len(rows))


def _hashed(rows: list[dict], length: int) -> pa.RecordBatch:
    hashes = [rolling(BYTE[np.frombuffer(r["segment"], np.uint8)], length).view(np.int64) for r in rows]
    return _found(rows, [_all_starts(r, length) for r in rows], hashes)


def _all_starts(row: dict, length: int) -> list[int] | None:
    """Every start of a segment that occurs more than once; None if this one does not."""
    return [0, len(row["segment"]) - length + 1] if row["times"] > 1 else None


def _cut(length: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                edges = np.zeros(len(text) + 1, np.int32)
                at = np.array(spans or [], np.int64).reshape(-1, 2) + [0, length - 1]
                for column, step in ((0, 1), (1, -1)):
                    np.add.at(edges, np.minimum(at[:, column], len(text)), step)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(text), int(gone.sum()), int(np.sum(np.diff(gone.view(np.int8), prepend=0) == 1)), _digest(kept), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 4 + (pa.string(), pa.binary()), strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return of


def repeated_strings(docs: DataFrame, length: int = 400, bucket_docs: int = 2_000, index_bytes: int = 1 << 20) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere else, in the same text or another.

    1. Each string is represented by one of the anchors of 64 bytes in it, chosen
       by the bytes alone, so that equal strings choose alike. Anchors that
       represent strings at two places recur.
    2. Runs of strings with the same recurring anchor are cut out as segments,
       and equal segments become one with their number.
    3. Blocks of segments, all those of an anchor together, get a run-compressed
       Burrows-Wheeler index sampled at the ends of runs, whose match lengths
       say where repeated strings start (``run_index``). All strings of a
       segment that occurs twice are repeated.
    4. An anchor whose segments exceed half of ``index_bytes`` is too busy for
       one task. Its strings are counted by hash over the whole cluster.

    A row gathered for an anchor holds at most one entry per bucket of
    documents. A null text is empty. An empty table gives an empty result. Rows
    that repeat a doc_id are texts of their own that share what is removed from
    any of them. Other columns are ignored.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept, the remaining bytes, null for texts without recurring
    anchors, which stay as they are.
    """
    n_buckets = -(-docs.count() // bucket_docs) or 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)).cast("int").alias("bucket"))
    recurring = (
        texts.mapInArrow(_anchors(length), "anchor long, bucket int, times long, n_bytes long")
        .groupBy("anchor", "bucket").agg(F.sum("times").alias("times"), F.sum("n_bytes").alias("n_bytes"))
        .groupBy("anchor").agg(F.collect_list("bucket").alias("buckets"), F.sum("times").alias("times"), F.sum("n_bytes").alias("n_bytes"))
        .filter("times > 1")
        .select((F.col("anchor") + (F.col("n_bytes") > index_bytes // 2).cast("long")).alias("anchor"), F.explode("buckets").alias("bucket"))
    )
    piece = pa.struct([("begin", pa.int64()), ("anchor", pa.int64()), ("busy", pa.bool_()), ("segment", pa.binary())])
    arrow = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.binary()), ("segments", pa.list_(piece))])
    located = stored(
        texts.unionByName(recurring, allowMissingColumns=True)
        .repartition("bucket").sortWithinPartitions("bucket", F.col("anchor").isNull())
        .mapInArrow(_segments(length, arrow), "doc_id long, n_bytes long, kept_sha256 string, text binary, segments array<struct<begin: long, anchor: long, busy: boolean, segment: binary>>"),
        "repeat-segments",
    )
    pieces = located.select("doc_id", F.explode("segments").alias("at")).select("doc_id", "at.*").withColumn("digest", F.xxhash64("segment"))

    different = pieces.groupBy("anchor", "busy", "digest", "segment").agg(F.count("*").alias("times"))
    found = stored(
        different.repartition("anchor", F.when(F.col("busy"), F.col("digest"))).sortWithinPartitions("anchor")
        .mapInArrow(_indexed(length, index_bytes), "anchor long, digest long, spans array<int>, hashes array<long>"),
        "repeat-index",
    )
    strings = found.filter("hashes is not null").select("anchor", "digest", F.posexplode("hashes").alias("start", "hash"))
    again = strings.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    counted = strings.join(again, "hash").groupBy("anchor", "digest").agg(F.flatten(F.collect_list(F.array("start", F.col("start") + 1))).alias("spans"))
    repeated = found.filter("size(spans) > 0").select("anchor", "digest", "spans").unionByName(counted)
    removed = stored(
        pieces.select("doc_id", "begin", "anchor", "digest").join(repeated, ["anchor", "digest"])
        .groupBy("doc_id").agg(F.flatten(F.collect_list(F.transform("spans", lambda at: at + F.col("begin")))).alias("spans")),
        "repeated-spans",
    )

    cut = located.filter("kept_sha256 is null").select("doc_id", "text").join(removed, "doc_id", "left").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    nothing = F.lit(0).cast("long")
    done = located.filter("kept_sha256 is not null").select(
        "doc_id", "n_bytes", nothing.alias("n_removed"), nothing.alias("n_spans"), "kept_sha256", F.lit(None).cast("binary").alias("kept")
    )
    return done.unionByName(cut)
