"""Overlaps against a comparison of every benchmark item with every place of every document."""

import math
import random
import re
from itertools import combinations

from voltcast.llm.decontamination import contaminated, decontaminated


def words(text):
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    out = set()
    for d, text in docs:
        have = words(text)
        for i, question in items:
            want = words(question)
            width = min(13, len(want))
            if not want:
                continue
            least = width if len(want) < 8 else 0.8 * width
            for shift in range(-len(want), len(have)):
                same = [0 <= shift + k < len(have) and have[shift + k] == w for k, w in enumerate(want)]
                inside = [0 <= shift + k < len(have) for k in range(len(want))]
                if any(sum(same[k : k + width]) >= least and all(inside[k : k + width]) for k in range(len(want) - width + 1)):
                    out.add((d, i))
    return out


def test_overlaps_equal_a_full_comparison(spark):
    draw = random.Random(6)
    word = lambda: draw.choice("abcdefgh") + draw.choice("äeiou") + draw.choice("xyz")
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([13, 14, 30, 60, 13, 7, 2, *range(1, 13)])] + [(20, None), (21, "")]
    items += [(22, items[2][1])]
    docs = [(100, None), (101, ""), (102, items[0][1].upper().replace(" ", ", ")), (103, items[6][1]), (104, items[0][1])]
    for d in range(80):
        text = [word() for _ in range(draw.randint(0, 60))]
        question = draw.choice(items[:19])[1].split()
        low = draw.randint(0, 8) if len(question) > 12 else 0
        part = [w if draw.random() > draw.choice([0, 0.1, 0.2]) else word() for w in question[low : low + draw.choice([12, 13, 14, 40])]]
        at = draw.randint(0, len(text))
        docs.append((d, " ".join(text[:at] + part + text[at:])))
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    want = expected(docs, items)
    assert len(want) > 30
    for block_bytes in (8 << 20, 100):
        found = contaminated(table, benchmark, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want and len(found) == len(want)
    clean = decontaminated(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_short_items_are_found_with_every_placement_of_changes(spark):
    items, docs = [], []
    for n in range(1, 14):
        question = [f"w{n}x{k}" for k in range(n)]
        items.append((n, " ".join(question)))
        most = n - math.ceil(0.8 * n) if n >= 8 else 0
        for changes in (most, most + 1):
            for places in combinations(range(n), changes):
                text = ["before", *("other" if k in places else w for k, w in enumerate(question)), "after"]
                docs.append((len(docs), " ".join(text), n if changes == most else None))
    table = spark.createDataFrame(docs, "doc_id long, text string, item long")
    found = contaminated(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(d, n, 1) for d, _, n in docs if n]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a " * 20)], "doc_id long, text string"), spark.createDataFrame([(1, "a " * 20)], "item_id long, text string")
    assert contaminated(docs, items).count() == 1
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0
