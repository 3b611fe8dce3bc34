"""Held-out accuracy of the quality classifier on made-up texts, and its defined results without a model."""

import random

from pyspark.sql import functions as F

from voltcast.llm.quality import good_documents, quality_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def corpus():
    draw = random.Random(2)
    rows, good = [], {}
    for i in range(1500):
        good[i] = int(draw.random() < 0.8)
        words = ["".join(draw.choice("etaoinshrdlu") for _ in range(draw.randint(2, 8))) for _ in range(draw.randint(5, 80))]
        text = " ".join(words if good[i] else [w.upper() + draw.choice(["!!", "$$$", " |"]) for w in words])
        source = draw.choice("ab" if good[i] or draw.random() < 0.3 else "z")
        rows.append((i, text, "en", source, len(text), "x"))
    return rows, good


def test_held_out_documents_are_told_apart(spark):
    rows, good = corpus()
    docs = spark.createDataFrame([*rows, (9000, None, None, None, None, None), (9001, "", "en", "a", -5, "x")], SCHEMA)
    labels = spark.createDataFrame([(i, g, 0) for i, g in good.items() if i % 3 == 0] + [(1, None, 0), (3, good[3], 0), (77777, 1, 0)], "doc_id long, quality int, text int")
    got = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(got) == len(rows) + 2
    held = [i for i in good if i % 3]
    assert sum(got[i].kept == bool(good[i]) for i in held) > 0.97 * len(held)
    assert sum(got[i].kept for i in held if good[i]) > 0.98 * sum(good[i] for i in held)
    kept = good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_every_unlabelled_document_teaches(spark):
    """Junk of a kind that no label covers is known by its source; its ids are those that a sample by hash takes last."""
    draw = random.Random(4)
    ids = [r.id for r in spark.range(8000).orderBy(F.xxhash64("id")).collect()]
    rows, labels = [], []
    for place, i in enumerate(ids):
        rare, bad = place >= 7900, place % 5 == 0
        letters = "0123456789" if rare else "ETAOIN!" if bad else "etaoinshrdlu"
        text = " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(20))
        rows.append((i, text, "en", "z" if rare or bad else "a", len(text), "x"))
        if place < 1000:
            labels.append((i, int(not bad)))
    got = {r.doc_id: r.text_score for r in quality_scores(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    assert max(got[i] for i in ids[7900:]) < 0.5
    assert min(got[i] for i, _, _, source, *_ in rows if source == "a") > 0.5


def test_without_labels_all_are_kept(spark):
    docs = spark.createDataFrame(corpus()[0][:20], SCHEMA)
    for labels in ([], [(i, 1) for i in range(20)]):
        got = quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(got) == 20 and all(r.kept and r.score is None for r in got)
    assert quality_scores(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0
