"""Fingerprints against a plain count of bits, and groups against all pairs."""

import random

import numpy as np
import pytest
import xxhash

from voltcast.llm.components import components
from voltcast.llm.simhash_dedup import near_duplicates, segment_masks, without_near_duplicates


def expected_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    root = {n: n for n in nodes}
    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_groups_equal_all_pairs(spark, segments):
    draw = random.Random(4)
    vocabulary = ["Ab", "b", "é", "word", "İ", "x" * 40, "1"]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE\n"), (4, "a b c"), (5, "a\tb  c"), (6, "same " * 3000)]
    for i in range(7, 150):
        words = [draw.choice(vocabulary) + str(draw.randrange(40)) for _ in range(draw.randint(1, 400))]
        rows += [(1000 * k + i, " ".join(w if draw.random() > 0.01 * k else "new" for w in words)) for k in range(draw.randint(1, 4))]
    rows += [(9000 + i, rows[60][1]) for i in range(50)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, first string").repartition(7)
    prints = {i: expected_print(t) for i, t in rows}
    want = groups(sorted(prints), [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs, segments=segments).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    if segments == 3:
        kept = without_near_duplicates(docs)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())


def test_a_crowd_of_close_fingerprints_is_one_group(spark):
    from voltcast.llm import simhash_dedup

    draw = np.random.default_rng(2)
    prints = np.unique(np.bitwise_xor.reduce(np.uint64(1) << draw.integers(0, 64, (3000, 3)).astype(np.uint64), axis=1))
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(prints), np.int32)), pa.array(np.zeros(len(prints), np.int64)), pa.array(np.zeros(len(prints), bool)), pa.array(prints.view(np.int64))], ["segment", "key", "looked_up", "fingerprint"])
    links = [r for b in simhash_dedup._linked(4)([batch]) for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
    nodes = prints.view(np.int64).tolist()
    want = {i: np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4).tolist() for i in range(len(prints))}
    assert len(set(groups(range(len(nodes)), [(i, j) for i, near in want.items() for j in near]).values())) == len(set(groups(nodes, links).values()))
    assert len(links) < 4 * len(nodes)


def test_every_small_distance_meets_in_a_segment():
    draw = random.Random(1)
    for segments in (2, 3, 4, 5, 7):
        masks = segment_masks(segments, 4)
        for _ in range(2000):
            change = sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4)))
            assert any((part := change >> begin & (1 << width) - 1) == 0 or part in flips for begin, width, flips in masks)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(100, 200)] + [(-5, 7), (900, 900), (901, 902), (902, 901)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {n: c for n, c in groups({n for a, b in links for n in (a, b) if a != b}, [(a, b) for a, b in links if a != b]).items()}


def test_empty_tables(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
