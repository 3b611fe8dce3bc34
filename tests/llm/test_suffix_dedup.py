"""Removed bytes against a count of every string, and the run index against the same on small alphabets."""

import hashlib
import random
from collections import Counter

import pytest

from voltcast.llm.run_index import repeated_starts
from voltcast.llm.suffix_dedup import repeated_strings


def test_run_index_equals_a_count_of_strings():
    for seed in range(150):
        draw = random.Random(seed)
        length, letters = draw.choice([1, 3, 8, 20]), draw.choice([b"ab", b"\0a\xff", bytes(range(256))])
        parts = [bytes(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(4)]
        segments = [b"".join(draw.choice(parts)[draw.randint(0, 5) :] for _ in range(draw.randint(0, 5))) for _ in range(draw.randint(1, 12))]
        count = Counter(s[i : i + length] for s in segments for i in range(len(s) - length + 1))
        want = [[len(s) - i >= length and count[s[i : i + length]] > 1 for i in range(len(s))] for s in segments]
        assert [r.tolist() for r in repeated_starts(segments, length)] == want


def expected(rows, length=400):
    texts = [(i, (t or "").encode()) for i, t in rows]
    count = Counter(t[s : s + length] for _, t in texts for s in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if count[t[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), len([p for p in bytes(gone).split(b"\0") if p]), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def corpus():
    draw = random.Random(9)
    noise = lambda n: "".join(draw.choice("abcdeé \n") for _ in range(n))
    passages = [noise(n) for n in (380, 399, 400, 450, 1500)]
    rows = [(0, None), (1, ""), (2, "x" * 399), (3, "y" * 401), (4, "z" * 3000), (5, "ab" * 700), (6, noise(300) * 4), (7, noise(350) * 2)]
    for i in range(8, 100):
        text = noise(draw.randint(0, 900))
        for _ in range(draw.randint(0, 3)):
            part = draw.choice(passages)
            if draw.random() < 0.3:
                at = draw.randrange(len(part))
                part = part[:at] + "#" + part[at:]
            at = draw.randint(0, len(text))
            text = text[:at] + part[draw.choice([0, 0, 30]) :] + text[at:]
        rows.append((i, text))
    return rows + [(200 + k, rows[40][1] + noise(600)) for k in range(20)]


@pytest.mark.parametrize("index_bytes", [1 << 20, 20_000])
def test_removed_bytes_equal_a_count_of_strings(spark, index_bytes):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, digest int").repartition(5)
    got = repeated_strings(docs, bucket_docs=30, index_bytes=index_bytes).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == expected(rows)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b " * 200), (1, "a b " * 200), (2, "short")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeated_strings(docs).collect()) == [(1, 800), (1, 800), (2, 0)]
    assert repeated_strings(docs.limit(0)).count() == 0
