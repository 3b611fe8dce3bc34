"""Groups of equal texts against a dictionary."""

import hashlib

import pytest

from voltcast.llm.exact_dedup import exact_duplicates, without_copies


@pytest.mark.parametrize(("keep", "best", "fan_in", "lanes"), [("largest", max, 2, 8), ("smallest", min, 4, 8), ("largest", max, 16, None)])
def test_groups_equal_a_dictionary(spark, keep, best, fan_in, lanes):
    texts = ["same", "same", None, "", "Same", "same ", "é" * 3000] + ["hot"] * 200 + ["é" * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string").repartition(40)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    want = {(i, best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs, keep, fan_in=fan_in, lanes=lanes).collect()} == want
    kept = without_copies(docs, keep)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(best(g) for g in groups.values())


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (0, "a")], "doc_id long, text string")
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()) == [(0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_lose_only_copies(spark):
    rows = [(1, "a"), (1, "a"), (0, "a"), (2, "b"), (2, "c"), (3, "b"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_copies(docs).collect())) == [(1, "a"), (2, "c"), (3, "b"), (4, None)]


def test_null_ids_lose_only_copies(spark):
    rows = [(None, "a"), (None, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_copies(docs).collect()), key=lambda r: r[1]) == [(1, "a"), (None, "b"), (None, "c")]
