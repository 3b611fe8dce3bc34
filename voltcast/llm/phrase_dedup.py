"""Passages that an earlier document already has: repeated phrases, found again by automata, then checked window by window."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.storage import stored
from voltcast.llm.texts import LARGEST, Words, beside_keys, portions, rolling, runs, sliding_min, utf8

#: Words in a phrase. Each word is spelled by one of sixteen letters, so a phrase fits 64 bits.
PHRASE = 16
LETTERS = np.frombuffer(b"0123456789abcdef", np.uint8)
SHUFFLE = 0xD6E8FEB86659FD93


def _spelled(words: np.ndarray) -> np.ndarray:
    """The phrase that begins at each word, as a number of sixteen letters."""
    phrase = words >> np.uint64(60)
    for step in (1, 2, 4, 8):
        phrase = (phrase[:-step] << np.uint64(4 * step)) | phrase[step:] if len(phrase) > step else phrase[:0]
    return phrase


def _ordered(phrase: np.ndarray) -> np.ndarray:
    """The phrases renumbered in an order that has nothing to do with their words; ``_letters`` undoes it."""
    x = phrase * np.uint64(SHUFFLE)
    return x ^ (x >> np.uint64(32))


def _letters(ordered: np.ndarray) -> list[str]:
    x = (ordered ^ (ordered >> np.uint64(32))) * np.uint64(pow(SHUFFLE, -1, 2**64))
    return [f"{p:016x}" for p in x.tolist()]


def _standing(phrases: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the phrase that stands for it: the least of those in it."""
    return sliding_min(phrases, window - PHRASE + 1)


def _phrases(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = Words(utf8(batch.column("text")))
            whole = words.whole_windows(window)
            standing = _standing(_ordered(_spelled(words.hashes())), window)[whole]
            text = words.text_of_word()[: len(whole)][whole]
            at, _ = runs(standing, text)
            rows = pa.array(text[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(standing[at].view(np.int64)), batch.column("bucket").take(rows), batch.column("doc_id").take(rows)],
                ["phrase", "bucket", "doc_id"],
            )

    return of


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _automaton(known: list[np.ndarray]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrases in known:
        for letters in _letters(phrases):
            automaton.add_word(letters)
    automaton.make_automaton()
    return automaton


def _located(window: int, schema: pa.Schema):
    """Streams every document through the automaton of its bucket."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for automaton, part in beside_keys(batches, "phrase", _automaton):
            yield _candidates(part, automaton, window, schema)

    return of


def _candidates(batch: pa.RecordBatch, automaton: ahocorasick.Automaton, window: int, schema: pa.Schema) -> pa.RecordBatch:
    texts = utf8(batch.column("text"))
    words = Words(texts)
    hashes = words.hashes()
    whole = words.whole_windows(window)
    hit = np.zeros(len(whole), bool)
    if len(automaton) and whole.any():
        phrases = _ordered(_spelled(hashes))
        letters = LETTERS[hashes >> np.uint64(60)].tobytes().decode("ascii")
        found = np.fromiter((end for end, _ in automaton.iter(letters)), np.int64) - PHRASE + 1
        repeated = np.full(len(phrases), LARGEST)
        repeated[found] = phrases[found]
        hit = whole & (_standing(repeated, window) == _standing(phrases, window))
    at = np.flatnonzero(hit)
    windows = rolling(hashes, window)[at].view(np.int64) if len(at) else np.zeros(0, np.int64)
    per_text = np.searchsorted(at, words.first)
    starts = (at - np.repeat(words.first[:-1], np.diff(per_text))).astype(np.int32)
    open_ = np.diff(per_text) > 0
    offsets = pa.array(per_text.astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(np.diff(words.first)),
            pa.array([None if o else _digest((t or b"").split()) for t, o in zip(texts, open_, strict=True)], pa.string()),
            pa.array([t if o else None for t, o in zip(batch.column("text").to_pylist(), open_, strict=True)], pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(starts)),
            pa.ListArray.from_arrays(offsets, pa.array(windows)),
        ],
        schema=schema,
    )


def _cut(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests, texts = [], [], []
            for text, starts in zip(utf8(batch.column("text")), batch.column("starts"), strict=True):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int32)
                if starts.is_valid:
                    at = np.asarray(starts.values)
                    np.add.at(edges, np.minimum(at, len(words)), 1)
                    np.add.at(edges, np.minimum(at + window, len(words)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                removed.append(int(gone.sum()))
                digests.append(_digest(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return of


def repeated_passages(docs: DataFrame, window: int = 50, bucket_docs: int = 2_000) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts in a document with a smaller doc_id.

    1. Each window is represented by one of its phrases of sixteen words, chosen
       by the words alone, so that equal windows choose alike. Phrases that
       represent windows of two documents recur.
    2. Documents are dealt into buckets. Each bucket gets an Aho-Corasick
       automaton of the recurring phrases that its documents have, and every
       document runs through the automaton of its bucket once. A phrase is
       spelled with a letter for each word, which keeps automata small.
    3. Windows whose phrase was found are compared by hash over the corpus, and
       those that a smaller doc_id has are cut out.

    A row gathered for a phrase holds at most one entry per bucket. A null text
    has no words. An empty table gives an empty result. Rows that repeat a
    doc_id count as one document for what is removed, and each gets a result.
    Other columns are ignored.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by
    one space) and kept_text, null for documents without recurring phrases,
    whose text stays as it is.
    """
    n_buckets = -(-docs.count() // bucket_docs) or 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)).cast("int").alias("bucket"))
    recurring = (
        texts.mapInArrow(_phrases(window), "phrase long, bucket int, doc_id long")
        .groupBy("phrase", "bucket").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .groupBy("phrase").agg(F.collect_list("bucket").alias("buckets"), F.min("least").alias("least"), F.max("most").alias("most"))
        .filter("least < most").select("phrase", F.explode("buckets").alias("bucket"))
    )
    found = "doc_id long, n_words long, kept_sha256 string, text string, starts array<int>, windows array<long>"
    arrow = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("kept_sha256", pa.string()), ("text", pa.string()),
                       ("starts", pa.list_(pa.int32())), ("windows", pa.list_(pa.int64()))])
    located = stored(
        texts.unionByName(recurring, allowMissingColumns=True)
        .repartition("bucket").sortWithinPartitions("bucket", F.col("phrase").isNull())
        .mapInArrow(_located(window, arrow), found),
        "phrase-windows",
    )
    windows = located.select("doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("at")).select("doc_id", "at.starts", "at.windows")
    # Written first, so that both sides of the join are shuffled for it and Spark can split a window that many documents share.
    first = stored(
        windows.groupBy("windows").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").select("windows", "first"),
        "first-windows",
    )
    removed = windows.join(first, "windows").filter("first < doc_id").groupBy("doc_id").agg(F.collect_set("starts").alias("starts"))
    open_ = located.filter("kept_sha256 is null").select("doc_id", "n_words", "text").join(removed, "doc_id", "left")
    done = located.filter("kept_sha256 is not null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256", F.lit(None).cast("string").alias("kept_text"))
    cut = open_.mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    return done.unionByName(cut)
