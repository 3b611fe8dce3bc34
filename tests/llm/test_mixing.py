"""Targets against step-by-step resharing, seats against one-by-one awards, and the words taken against both."""

import random
import re
from collections import Counter

from voltcast.llm.mixing import apportion, mix_sources, mixed_documents


def test_seats_equal_one_by_one_awards():
    draw = random.Random(3)
    for _ in range(200):
        votes = [draw.choice([0, 1, 5, 5, 40, 900]) * draw.random() for _ in range(draw.randint(1, 12))]
        seats, won = draw.randint(0, 60), [0] * len(votes)
        for _ in range(seats if sum(votes) else 0):
            won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        assert apportion(votes, seats) == won


def targets(sizes):
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, out = 1.5 * sum(sizes.values()), set(sizes), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * share > 2 * sizes[s]}
        for s in full or open_:
            out[s] = 2 * sizes[s] if full else weight[s] * share
            left -= out[s]
        open_ -= full or open_
    return out


def test_mix_follows_the_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(draw.choice([0, 3, 40, 200, 900]))), draw.choice(["a", "b", "b", "b", "b", "é", "", None])) for i in range(400)]
    rows += [(400, None, "b"), (401, "\t\n ", "empty source")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    options = {"shard_docs": 60}
    got = {r.doc_id: r for r in mix_sources(docs, **options).collect()}
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for i, text, source in rows:
        assert got[i]["size"] == len((text or "").split())
        assert 0 <= got[i].taken <= 2 * got[i]["size"]
        sizes[source] += got[i]["size"]
        taken[source] += got[i].taken
    want = targets(dict(sizes))
    for i, _, source in rows:
        assert got[i].source_size == sizes[source]
        assert abs(got[i].target - want[source]) < 1e-6 * (1 + want[source])
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(3), **options).collect()} == {i: r.taken for i, r in got.items()}

    words = Counter()
    for r in mixed_documents(docs, **options).collect():
        assert r.text in " ".join((rows[r.doc_id][1] or "").split())
        words[r.doc_id] += len(re.findall(r"\S+", r.text))
    assert words == Counter({i: r.taken for i, r in got.items() if r.taken})


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(none).count() == 0 and mixed_documents(none).count() == 0
    assert [(r.target, r.taken) for r in mix_sources(spark.createDataFrame([(1, None, None)], none.schema)).collect()] == [(0.0, 0)]


def test_repeated_ids_are_not_multiplied(spark):
    rows = [(1, "a b c", "s")] * 3 + [(1, "d e", "s"), (2, "f", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(w for r in mixed_documents(docs, total_share=2, block_words=1).collect() for w in r.text.split())
    assert taken == {"a": 6, "b": 6, "c": 6, "d": 2, "e": 2, "f": 2}


def test_null_ids_are_mixed_too(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (None, "d e", "s"), (2, "f", "s")], "doc_id long, text string, source string")
    taken = Counter(w for r in mixed_documents(docs, total_share=2, block_words=1).collect() for w in r.text.split())
    assert taken == dict.fromkeys("abcdef", 2)
