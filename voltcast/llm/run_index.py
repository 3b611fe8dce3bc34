"""An index of repetitive texts: the runs of their Burrows-Wheeler transform, sampled at the ends of each run."""

from __future__ import annotations

import numpy as np

from voltcast.llm.texts import BYTE, span_hash, sums

#: A sort key holds two ranks and a place, 21 bits each.
BITS = 21
MOST = (1 << BITS) - 1


def _sorted_places(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places of the text in the order of what follows them up to the end of their segment.

    ``left`` has the number of symbols to that end. Ranks by the first seven
    symbols are doubled in reach until they see whole segments.
    """
    n = len(symbols)
    rank, place, reach = np.zeros(n, np.uint64), np.arange(n, dtype=np.uint64), 7
    for i in range(reach):
        rank <<= np.uint64(9)
        rank[: n - i] |= np.where(left[: n - i] > i, symbols[i:], 0).astype(np.uint64)
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    while True:
        ahead = np.zeros(n, np.uint64)
        ahead[: n - reach] = np.where(left[: n - reach] > reach, rank[reach:] + np.uint64(1), 0)
        keys = np.sort(rank << np.uint64(2 * BITS) | ahead << np.uint64(BITS) | place)
        order = (keys & np.uint64(MOST)).astype(np.int64)
        reach *= 2
        if reach >= left.max(initial=0):
            return order
        keys >>= np.uint64(BITS)
        rank[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]])).astype(np.uint64)


def _common(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, least: int, most: np.ndarray) -> np.ndarray:
    """How far the texts at a and b agree, by bisection; they are known to agree for ``least``."""
    low, high = np.full(len(a), least), most
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hash(prefix, a, a + middle) == span_hash(prefix, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def repeated_starts(segments: list[bytes], length: int) -> list[np.ndarray]:
    """For each segment, whether the ``length`` bytes from each place also start at another place of any segment.

    The segments' suffixes are sorted, and the symbols before them form the
    transform. Inside a run of equal symbols, a suffix matches its neighbour by
    one byte less than the suffix one place earlier matches its own, so match
    lengths are taken only where runs meet and carried along the text from
    there. Matches end with their segment. The segments may have up to ``MOST``
    bytes in all, one more for each.
    """
    data = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
    sizes = np.array([len(s) for s in segments])
    ends = np.cumsum(sizes + 1) - 1
    left = np.repeat(ends, sizes + 1) - np.arange(len(data))
    symbols = data.astype(np.uint16) + 1
    symbols[ends] = 0

    order = _sorted_places(symbols, left)
    before = symbols[order - 1]
    meets = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
    a, b = order[meets], order[meets + 1]
    room = np.minimum(left[a], left[b])
    a, b, room = a[room >= length], b[room >= length], room[room >= length]
    prefix = sums(BYTE[data])
    long = span_hash(prefix, a, a + length) == span_hash(prefix, b, b + length)
    a, b, room = a[long], b[long], room[long]
    match = _common(prefix, a, b, length, room)

    until = np.zeros(len(data), np.int64)
    np.maximum.at(until, a, a + match)
    np.maximum.at(until, b, b + match)
    repeated = np.maximum.accumulate(until) - np.arange(len(data)) >= length
    return [repeated[e - s : e] for s, e in zip(sizes, ends, strict=True)]
