"""The best documents against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from voltcast.llm.signature_search import search


def all_scores(docs, items, top):
    """The ranking written down plainly: every document scored for every query."""
    found = [(doc_id, re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for doc_id, text in docs]
    found = [(doc_id, terms) for doc_id, terms in found if terms]
    n_docs, all_terms = len(found), sum(len(t) for _, t in found)
    counts = [(doc_id, len(terms), Counter(terms)) for doc_id, terms in found]
    held = Counter(t for _, _, c in counts for t in c)
    out = []
    for item_id, text in items:
        asked = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in asked}
        scores = []
        for doc_id, n, c in counts:
            m = 10 + 90 * n * n_docs // all_terms
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t, w in weights.items())
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


def rows(df):
    return sorted((tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect()), key=repr)


@pytest.mark.parametrize("top", [1, 10])
def test_ranking_equals_scoring_everything(spark, top):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)] + ["É", "é", "İx", "日本", "THE", "the", "a_b", "x-1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 5, 60, 400])))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)] + [(5, docs[5][1]), (None, "w1 w2 w3"), (None, None)]
    docs += [(2000, None), (2001, ""), (2002, " !? "), (2003, "the " * 30000 + "w250"), (2004, "z" * 100000)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 12])))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "unseen"), (103, docs[7][1]), (None, "W1, the W1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id AS item", "text AS score").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "text AS doc_id")
    assert rows(search(table, asked, top)) == all_scores(docs, items, top)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rows(search(docs.limit(0), items)) == []
    assert rows(search(docs, items.limit(0))) == []
    assert len(rows(search(docs, items))) == 1
