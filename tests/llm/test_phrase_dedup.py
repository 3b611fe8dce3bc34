"""Removed words against a dictionary of every window."""

import hashlib
import random

from voltcast.llm.phrase_dedup import repeated_passages


def expected(rows, window=50):
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words, gone = (text or "").encode().split(), set()
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < i:
                gone.update(range(s, s + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def corpus():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcé") for _ in range(draw.randint(1, 6)))
    passage = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 200)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "x " * 300), (5, "x\n" * 120), (6, "a b " * 60), (7, "  y" * 70)]
    for i in range(8, 90):
        words = [word() for _ in range(draw.randint(0, 90))]
        for _ in range(draw.randint(0, 3)):
            p = list(draw.choice(passage))
            if draw.random() < 0.3:
                p[draw.randrange(len(p))] = word()
            if draw.random() < 0.3:
                p = p[draw.randrange(20):]
            at = draw.randint(0, len(words))
            words[at:at] = p
        rows.append((i, draw.choice([" ", "\n", "  "]).join(words)))
    rows += [(200 + k, rows[50][1]) for k in range(20)] + [(300, " ".join(word() for _ in range(30_000)) + " " + " ".join(passage[4]))]
    return rows


def test_removed_words_equal_a_dictionary_of_windows(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, starts int").repartition(5)
    got = repeated_passages(docs, bucket_docs=20).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got) == expected(rows)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in got if r.kept_text is not None)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeated_passages(docs).collect()) == [(1, 0), (1, 0), (2, 60)]
    assert repeated_passages(docs.limit(0)).count() == 0
