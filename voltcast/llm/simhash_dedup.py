"""Near duplicates by SimHash fingerprints, found through an index over segments of the fingerprint."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.components import components
from voltcast.llm.storage import stored
from voltcast.llm.texts import portions, runs, utf8

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit the majority of the hashes of all runs of ``shingle`` lower-case words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle, len(words))
    starts = np.cumsum([0, *(len(w) + 1 for w in words)])
    spans = zip(starts[: len(words) - width + 1].tolist(), (starts[width:] - 1).tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            prints = np.array([fingerprint(t or b"", shingle) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return of


def segment_masks(segments: int, distance: int) -> list[tuple[int, int, list[int]]]:
    """For each segment its first bit, its width and the changes to look up.

    Two fingerprints at most ``distance`` bits apart differ in few bits of some
    segment. With ``distance + 1`` shared out over the segments, that is one
    less than the share of at least one of them.
    """
    out, begin = [], 0
    for i in range(segments):
        width = (64 - begin) // (segments - i)
        radius = (distance + 1) // segments + (i < (distance + 1) % segments) - 1
        flips = [sum(1 << b for b in bits) for n in range(1, radius + 1) for bits in combinations(range(width), n)]
        out.append((begin, width, flips))
        begin += width
    return out


def _smaller(value: Column, flips: list[int]) -> Column:
    """The values below ``value`` that one of the changes leads to."""
    changed = F.transform(F.array(*map(F.lit, flips)).cast("array<long>"), lambda flip: value.bitwiseXOR(flip))
    return F.filter(changed, lambda key: key < value)


def _whole_buckets(batches: Iterator[pa.RecordBatch], least: int = 100_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of the sorted rows in portions that end with a bucket's last row."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append(tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        if sum(len(h[0]) for h in held) < least:
            continue
        rows = tuple(map(np.concatenate, zip(*held, strict=True)))
        last = runs(rows[0], rows[1])[0][-1]
        if last:
            yield tuple(c[:last] for c in rows)
        held = [tuple(c[last:] for c in rows)]
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked rows in ``root``; tells which links met two groups."""
    low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
    new = low != high
    if new.any():
        np.minimum.at(root, high[new], low[new])
        while ((up := root[root]) != root).any():
            root[:] = up
    return new


def _linked(distance: int):
    """Compares the fingerprints of each bucket and returns enough links to connect those that belong together."""

    def pairs(prints: np.ndarray, begin: np.ndarray, end: np.ndarray, stored_: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of one or many buckets, in which looked-up rows come after stored ones, at growing distance."""
        root, row = np.arange(len(prints)), np.flatnonzero(stored_)
        stop = np.repeat(end, end - begin)[row]
        step = 1
        while len(row):
            near = row + step < stop
            row, stop = row[near], stop[near]
            a, b = row, row + step
            close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
            a, b = a[close], b[close]
            new = _joined(root, a, b)
            yield prints[a[new]], prints[b[new]]
            step += 1

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, key, looked_up, prints in _whole_buckets(batches):
            begin, end = runs(segment, key)
            size, prints, own = end - begin, prints.view(np.uint64), ~looked_up.astype(bool)
            small = np.repeat(size <= 64, size)
            at = np.cumsum(np.where(size <= 64, size, 0))
            found = list(pairs(prints[small], (at - size)[size <= 64], at[size <= 64], own[small]))
            for i in np.flatnonzero(size > 64):
                part = slice(begin[i], end[i])
                found += pairs(prints[part], np.array([0]), size[i : i + 1], own[part])
            links = [np.concatenate(x).view(np.int64) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays(list(map(pa.array, links)), ["node", "other"])

    return of


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by steps of at most ``distance`` bits.

    Equal fingerprints are one entry from here on, however many documents have
    them. Each is stored in an index under every segment of its bits, and looks
    up all smaller values within the segment's radius; the whole distance is
    checked where they meet. A bucket returns only links that connect groups
    not yet connected, not all its pairs; its comparisons still grow with the
    square of its different fingerprints. ``segments`` trades lookups for
    bucket size: three suit up to some hundred million different texts, two
    (with radius two) more. The result is the same.

    A text with fewer words than ``shingle`` is one shingle; one without words,
    or null, has fingerprint zero and links like any other. An empty table
    gives an empty result. Rows that repeat a doc_id are each returned. Other
    columns are ignored.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached.
    """
    prints = stored(docs.select("doc_id", "text").mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long"), "fingerprints")
    texts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))

    entries = []
    for i, (begin, width, flips) in enumerate(segment_masks(segments, distance)):
        value = F.shiftrightunsigned("fingerprint", begin).bitwiseAND((1 << width) - 1)
        entries.append(F.struct(F.lit(i).alias("segment"), value.alias("value"), _smaller(value, flips).alias("smaller")))
    looked_up = texts.select("fingerprint", F.explode(F.array(*entries)).alias("entry")).select(
        F.col("entry.segment").alias("segment"),
        F.explode(F.concat(F.array("entry.value"), "entry.smaller")).alias("key"),
        (F.col("key") != F.col("entry.value")).alias("looked_up"),
        "fingerprint",
    )
    links = looked_up.repartition("segment", "key").sortWithinPartitions("segment", "key", "looked_up").mapInArrow(_linked(distance), "node long, other long")

    reached = components(links).withColumnRenamed("node", "fingerprint")
    grouped = texts.join(reached, "fingerprint")
    groups = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    joined = grouped.join(groups, "component").select("fingerprint", F.col("component_id").alias("linked_id"))
    # Written first, so that both sides of the last join are shuffled for it and Spark can split a fingerprint that many documents share.
    named = stored(texts.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("linked_id", "first").alias("component_id")), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of ``near_duplicates``, the one with the smallest doc_id, with all its columns."""
    copies = near_duplicates(docs, **options).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
