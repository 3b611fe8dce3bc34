"""Words and rolling hashes of many texts at once, as numpy arrays, for use inside tasks.

A word is a run of bytes other than ASCII white space, as in ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = 0x9E3779B97F4A7C15
#: A random 64-bit value for every byte.
BYTE = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)
LARGEST = np.uint64(2**64 - 1)


class _Powers:
    """Powers of an odd number modulo 2^64, as many as were asked for so far."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.values):
            steps = np.full(max(n, 1 << 20), self.base, np.uint64)
            steps[0] = 1
            self.values = np.multiply.accumulate(steps)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(BASE), _Powers(pow(BASE, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread, so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span of the values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _POWERS.upto(len(values)), out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """A hash of the values from start to end that does not depend on where they stand."""
    return mixed((prefix[end] - prefix[start]) * _INVERSES.upto(len(prefix))[start])


def rolling(values: np.ndarray, k: int) -> np.ndarray:
    """The hash of every k consecutive values."""
    if len(values) < k:
        return np.zeros(0, np.uint64)
    return span_hash(sums(values), slice(0, len(values) - k + 1), slice(k, None))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, in a few passes whatever the width."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    padded = np.full(-(-len(x) // width) * width, LARGEST, np.uint64)
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


class Words:
    """The words of a list of texts: where each starts and ends in ``data``, and each text's first word."""

    def __init__(self, texts: list[bytes | None], letters: np.ndarray | None = None):
        self.data = np.frombuffer(b"\n".join([b"", *(t or b"" for t in texts), b""]), np.uint8)
        if letters is not None:
            self.data = letters[self.data]
        edges = np.flatnonzero(np.diff(SPACE[self.data].view(np.int8))) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        begins = np.cumsum([1, *(len(t or b"") + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, begins)

    def hashes(self) -> np.ndarray:
        return span_hash(sums(BYTE[self.data]), self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def whole_windows(self, width: int) -> np.ndarray:
        """For every start that leaves room for ``width`` words: whether they all stand in one text."""
        n = max(0, len(self.starts) - width + 1)
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(width, n + width) <= last[:n]


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last index of each run of equal keys."""
    n = len(keys[0])
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.flatnonzero(np.logical_or.reduce([k[1:] != k[:-1] for k in keys])) + 1
    return np.concatenate([[0], cuts]), np.concatenate([cuts, [n]])


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of each come to about ``most`` bytes; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        begin, total = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > most:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if begin < len(sizes):
            yield batch.slice(begin)


def beside_keys(batches: Iterator[pa.RecordBatch], key: str, build: Callable[[list[np.ndarray]], Any]) -> Iterator[tuple[Any, pa.RecordBatch]]:
    """Documents with what ``build`` makes of the keys of their bucket.

    Rows are sorted by bucket; in each, rows with a key come before the
    documents, whose key is null.
    """
    current, known, built = None, [], None
    for batch in portions(batches):
        buckets = batch.column("bucket").to_numpy()
        is_text = batch.column(key).is_null().to_numpy(zero_copy_only=False)
        for begin, end in zip(*runs(buckets, is_text), strict=True):
            part = batch.slice(begin, end - begin)
            if buckets[begin] != current:
                current, known, built = buckets[begin], [], None
            if not is_text[begin]:
                known.append(part.column(key).to_numpy().view(np.uint64))
                continue
            if built is None:
                built, known = build(known), []
            yield built, part


def utf8(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()
