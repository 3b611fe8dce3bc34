"""Ranked search by Bloom signatures of documents, stored as slices of one bit each, with exact scores for what they leave."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.llm.storage import stored
from voltcast.llm.texts import Words, mixed, portions, runs, utf8

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Every byte as it counts in a term: A-Z in lower case, what separates terms as a space.
LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)], np.uint8)

#: Each term has this many bits in a signature that is 12 to 24 times as long as what it holds.
PROBES, BITS_PER_KEY, LEAST_WIDTH = 4, 12, 512
#: A signature tells how often a term occurs up to the next of 1, 2, 3, 5, 9, 17, ... times.
STEPS = np.array([1, *(2**i + 1 for i in range(40))], np.int64)
#: A block of slices holds at most so many bits, and documents of one signature length.
BLOCK_BITS, BLOCK_DOCS = 1 << 25, 1 << 12

SIGNATURES = "width long, doc_id array<long>, n_terms array<long>, slices binary, term array<long>, in_docs array<long>"


@dataclass(frozen=True)
class Item:
    """A query: its id, the weight of each of its terms, and the terms' hashes in the same order."""

    item_id: object
    weights: dict[bytes, int]
    hashes: np.ndarray


def terms(text: bytes | None) -> list[bytes]:
    return TERM.findall((text or b"").lower())


def term_hashes(words: list[bytes]) -> np.ndarray:
    return Words([b" ".join(words)], LETTERS).hashes()


def share(times, length_norm):
    """How much of a term's weight ``times`` occurrences earn, in millionths, in a document of this length norm."""
    return 1_000_000_000 * times // (1000 * times + 8 * length_norm)


def length_norm(n_terms, n_docs: int, all_terms: int):
    """100 for a document of average length, 10 for an empty one."""
    return 10 + 90 * n_terms * n_docs // all_terms


def _probes(term: np.ndarray, step: np.ndarray | int, width: int) -> np.ndarray:
    """Where the bits of "this term occurs at least STEPS[step] times" stand in a signature."""
    key = mixed(term + np.uint64(0x9E3779B97F4A7C15) * np.asarray(step, np.uint64))
    first, stride = key & np.uint64(0xFFFFFFFF), key >> np.uint64(32) | np.uint64(1)
    return ((first + stride * np.arange(PROBES, dtype=np.uint64)[:, None]) & np.uint64(width - 1)).astype(np.int64)


def _block(width: int, docs: list[tuple]) -> pa.RecordBatch:
    """One row of slices: bit b of the signatures of all its documents lies together."""
    doc_id, n_terms, term, times = zip(*docs, strict=True)
    doc = np.repeat(np.arange(len(docs)), [len(t) for t in term])
    term, times = np.concatenate(term), np.concatenate(times)
    bits = np.zeros((width, -(-len(docs) // 8) * 8), bool)
    for step, least in enumerate(STEPS):
        held = times >= least
        if not held.any():
            break
        bits[_probes(term[held], step, width), doc[held]] = True
    known, in_docs = np.unique(term, return_counts=True)
    return pa.RecordBatch.from_pydict({
        "width": [width], "doc_id": pa.array([doc_id], pa.list_(pa.int64())), "n_terms": pa.array([n_terms], pa.list_(pa.int64())),
        "slices": [np.packbits(bits, axis=1, bitorder="little").tobytes()],
        "term": [known.view(np.int64)], "in_docs": [in_docs.astype(np.int64)],
    })


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents whose signatures have the same length."""
    waiting: dict[int, list[tuple]] = {}
    for batch in portions(batches):
        words = Words(utf8(batch.column("text")), LETTERS)
        hashes, of = words.hashes(), words.text_of_word()
        order = np.lexsort((hashes, of))
        first, end = runs(of[order], hashes[order])
        term, times = hashes[order][first], end - first
        cuts = np.searchsorted(of[order][first], np.arange(len(batch) + 1))
        keys = np.concatenate([[0], np.cumsum(np.searchsorted(STEPS, times, "right"))])
        for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
            a, b = cuts[i], cuts[i + 1]
            if a == b:
                continue
            width = _width(int(keys[b] - keys[a]))
            group = waiting.setdefault(width, [])
            group.append((doc_id, int(words.first[i + 1] - words.first[i]), term[a:b], times[a:b]))
            if len(group) >= BLOCK_DOCS or len(group) * width >= BLOCK_BITS:
                yield _block(width, waiting.pop(width))
    for width, group in waiting.items():
        yield _block(width, group)


def _width(keys: int) -> int:
    """The length of a signature: a power of two with room for the keys."""
    return max(LEAST_WIDTH, 1 << (keys * BITS_PER_KEY - 1).bit_length())


def item_blocks(items: DataFrame, most: int = 1 << 20) -> Iterator[list[tuple]]:
    """Ids and texts of the queries, in blocks of about ``most`` bytes."""
    block, size = [], 0
    for item_id, text in items.select("item_id", F.encode("text", "UTF-8")).toLocalIterator(prefetchPartitions=False):
        block.append((item_id, bytes(text or b"")))
        size += len(block[-1][1])
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def weighted_items(index: DataFrame, texts: list[tuple], n_docs: int) -> list[Item]:
    """The terms of each query, once each, weighted by how few documents hold them."""
    words = sorted({t for _, text in texts for t in terms(text)})
    hashes = term_hashes(words)
    asked = np.unique(hashes)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term = batch.column("term").flatten().to_numpy().view(np.uint64)
            held = np.flatnonzero(np.isin(term, asked))
            yield pa.RecordBatch.from_arrays([pa.array(term[held].view(np.int64)), batch.column("in_docs").flatten().take(pa.array(held))], ["term", "in_docs"])

    found = index.select("term", "in_docs").mapInArrow(counted, "term long, in_docs long").groupBy("term").agg(F.sum("in_docs"))
    in_docs = {term & (1 << 64) - 1: n for term, n in found.collect()}
    hash_of = dict(zip(words, hashes.tolist(), strict=True))
    items = []
    for item_id, text in texts:
        weights = {}
        for term in dict.fromkeys(terms(text)):
            df = in_docs.get(hash_of[term], 0)
            if df:
                weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        items.append(Item(item_id, weights, np.array([hash_of[t] for t in weights], np.uint64)))
    return items


class Bounds:
    """Upper bounds of the scores of all documents of a block, for all queries."""

    def __init__(self, items: list[Item], n_docs: int, all_terms: int):
        self.n_docs, self.all_terms = n_docs, all_terms
        self.terms, self.place = np.unique(np.concatenate([np.zeros(0, np.uint64), *(i.hashes for i in items)]), return_inverse=True)
        self.weights = np.array([w for i in items for w in i.weights.values()], np.int64)
        self.item = np.repeat(np.arange(len(items)), [len(i.weights) for i in items])
        self.n_items = len(items)

    def of(self, width: int, n_terms: np.ndarray, slices: np.ndarray) -> np.ndarray:
        """A row for each query and a column for each document.

        The bits of a term are read for ever higher numbers of occurrences;
        each adds the term's weight times what so many occurrences earn at most.
        """
        slices = slices.reshape(width, -1)
        norm = length_norm(n_terms, self.n_docs, self.all_terms)
        total = np.zeros((self.n_items, len(n_terms)), np.int64)
        alive = np.arange(len(self.terms))
        held = np.full((len(self.terms), slices.shape[1]), 255, np.uint8)
        earned = np.zeros(len(n_terms), np.int64)
        for step in range(int(np.searchsorted(STEPS, n_terms.max(), "right"))):
            held = held & np.bitwise_and.reduce(slices[_probes(self.terms[alive], step, width)])
            some = held.any(axis=1)
            alive, held = alive[some], held[some]
            if not len(alive):
                break
            most = share(np.minimum(STEPS[step + 1] - 1, n_terms), norm)
            row_of = np.full(len(self.terms), -1)
            row_of[alive] = np.arange(len(alive))
            rows = row_of[self.place]
            use = np.flatnonzero(rows >= 0)
            first, _ = runs(self.item[use])
            for begin in range(0, slices.shape[1], 64):
                bits = np.unpackbits(held[:, begin : begin + 64], axis=1, bitorder="little")
                columns = slice(begin * 8, min(begin * 8 + bits.shape[1], len(n_terms)))
                weighted = bits[rows[use], : columns.stop - columns.start] * self.weights[use][:, None]
                total[self.item[use][first], columns] += np.add.reduceat(weighted, first) * (most - earned)[columns]
            earned = most
        return total


def _bounded(items: list[Item], n_docs: int, all_terms: int, choose):
    """The (item, doc_id, bound) that ``choose`` picks from the bounds of each block."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(items, n_docs, all_terms)
        for batch in batches:
            for i in range(len(batch)):
                n_terms = batch.column("n_terms")[i].values.to_numpy()
                found = bounds.of(batch.column("width")[i].as_py(), n_terms, np.frombuffer(batch.column("slices")[i].as_buffer(), np.uint8))
                item, doc = choose(found)
                ids = batch.column("doc_id")[i].values.take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), ids, pa.array(found[item, doc])], ["item", "doc_id", "bound"])

    return of


def _highest(top: int):
    """The ``top`` highest bounds of each query."""

    def choose(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top_here = min(top, bounds.shape[1])
        doc = np.argpartition(-bounds, top_here - 1, axis=1)[:, :top_here].ravel()
        item = np.repeat(np.arange(len(bounds)), top_here)
        held = bounds[item, doc] > 0
        return item[held], doc[held]

    return choose


def _rescored(docs: DataFrame, wanted: DataFrame, items: list[Item], n_docs: int, all_terms: int) -> DataFrame:
    """Exact scores of the documents in ``wanted`` (item, doc_id), from their texts."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            out: tuple[list, list, list] = [], [], []
            for doc_id, asked, text in zip(batch.column("doc_id").to_pylist(), batch.column("items").to_pylist(), utf8(batch.column("text")), strict=True):
                found = terms(text)
                times, norm = Counter(found), length_norm(len(found), n_docs, all_terms)
                for item in asked:
                    score = sum(w * share(times[t], norm) for t, w in items[item].weights.items() if t in times)
                    if score:
                        for column, value in zip(out, (item, doc_id, score), strict=True):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int32()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())], ["item", "doc_id", "score"])

    asked = stored(wanted.groupBy(F.col("doc_id").alias("wanted_id")).agg(F.collect_set("item").alias("items")), "search-candidates")
    texts = docs.join(asked, F.col("doc_id").eqNullSafe(F.col("wanted_id"))).select("doc_id", "items", "text")
    return texts.mapInArrow(of, "item int, doc_id long, score long")


def _ranked(rows: DataFrame, order: str, top: int) -> DataFrame:
    """The ``top`` rows of each item with a rank, equal ones by doc_id, a null doc_id last."""
    by = Window.partitionBy("item").orderBy(F.desc(order), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(by)).filter(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each query in ``items`` (item_id, text).

    A first pass gives every document a Bloom signature of its terms and of how
    often they occur. Signatures of one length are stored in slices, one for
    each bit, over blocks of documents. To answer queries, the slices of each
    term are combined into a bitmap of the documents that may hold it, and the
    weighted bitmaps add up to an upper bound of every score. The documents
    with the highest bounds are scored from their texts, which gives a score
    that the best ones must reach; all others whose bound reaches it are scored
    too. A signature never misses a term, so the result is that of scoring
    every document. Queries are answered in blocks, each of which reads the
    slices anew but only the texts that may matter.

    Terms are lower-cased in A-Z only. In documents they are counted by 64-bit
    hashes, so two terms can be taken for one with a chance of about one in
    10^8 for a thousand million different terms and a hundred asked for. A null
    text has no terms; documents without terms count for nothing. Each row of
    ``docs`` is a document and each row of ``items`` a query, also where ids
    repeat or are null. A query without terms in any document gives no rows,
    and neither does an empty table. Other columns are ignored.

    Returns item_id, rank (from 1), doc_id and score.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = stored(docs.mapInArrow(_signatures, SIGNATURES), "search-signatures")
    sizes = index.select(F.size("doc_id").alias("docs"), F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms"))
    n_docs, all_terms = sizes.agg(F.sum("docs"), F.sum("terms")).first()
    kind = items.select("item_id").schema["item_id"].dataType.simpleString()
    answers = [docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for texts in item_blocks(items) if n_docs else ():
        queries = weighted_items(index, texts, n_docs)
        slices = index.select("width", "doc_id", "n_terms", "slices")
        found = slices.mapInArrow(_bounded(queries, n_docs, all_terms, _highest(top)), "item int, doc_id long, bound long")
        seeds = _rescored(docs, _ranked(found, "bound", top), queries, n_docs, all_terms)
        reached = _ranked(seeds, "score", top).filter(F.col("rank") == top).select("item", "score").collect()
        least = np.ones(len(queries), np.int64)
        for item, score in reached:
            least[item] = score

        def reaching(bounds: np.ndarray, least: np.ndarray = least) -> tuple[np.ndarray, np.ndarray]:
            return np.nonzero(bounds >= least[:, None])

        wanted = slices.mapInArrow(_bounded(queries, n_docs, all_terms, reaching), "item int, doc_id long, bound long")
        scores = _ranked(_rescored(docs, wanted, queries, n_docs, all_terms), "score", top)
        names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], f"item int, item_id {kind}")
        answers.append(stored(scores.join(names, "item").select("item_id", "rank", "doc_id", "score"), "search-results"))
    result = answers[0]
    for answer in answers[1:]:
        result = result.unionByName(answer)
    return result
