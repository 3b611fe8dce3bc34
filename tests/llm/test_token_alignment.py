"""Links and groups against comparing every token of one tokenizer with every token of the other."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from voltcast.llm.bpe import byte_letters
from voltcast.llm.token_alignment import aligned


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    end = 0
    for i, token in tokens:
        yield i, end, end + len(token)
        end += len(token)


def by_hand(rows, paths):
    library, model, letters = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1]), byte_letters()
    library.encode_special_tokens = True
    out, links = [], []
    for _, text in rows:
        a = [(i, bytes(letters[c] for c in library.id_to_token(i))) for i in library.encode(" " + (text or ""), add_special_tokens=False).ids]
        names = [(i, model.id_to_piece(i)) for i in model.encode(text or "")]
        b = [(i, bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]
        if not text or b"".join(t for _, t in a) != b" " + text.encode() or b"".join(t for _, t in b) != b" " + text.encode():
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([i for i, _, e in a if s < e <= c], [i for i, _, e in b if s < e <= c]) for s, c in zip([0, *cuts], cuts, strict=False)]
        out.append([len(a), len(b), len(groups), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)])
    count = Counter(link for doc in links for link in doc)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return sorted(
        [(rows[i][0], *o[:3], len(ls), sum(count[x] == best[x[1]] for x in ls), sum(count[x] for x in ls), o[3]) for i, (o, ls) in enumerate(zip(out, links, strict=True))],
        key=repr,
    )


def test_alignment_equals_comparing_all_tokens(spark, paths):
    draw = random.Random(5)
    parts = ["the", "ing", "Wind", " ", " ", "  ", "\n", "é", "日本", "😀", "12", ".", "<|endoftext|>", "<s>", " ", "½", "x", "'s"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(1, 60)))) for i in range(150)]
    rows += [(200 + i, " ".join(draw.choices(["wind", "solar", "output", "forecasting", "1234"], k=40))) for i in range(60)]
    rows += [(300, None), (301, ""), (302, " "), (303, "the " * 300 + "end"), (1, "repeated id"), (1, "repeated id"), (None, "no id"), (304, "\x00")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS groups", "doc_id AS block").repartition(4)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted((tuple(r) for r in aligned(docs, *paths).select(columns).collect()), key=repr) == by_hand(rows, paths)


def test_empty_table_and_kept_part(spark, paths):
    docs = spark.createDataFrame([(1, "wind"), (2, None)], "doc_id long, text string")
    assert aligned(docs.limit(0), *paths).count() == 0
    assert {r.doc_id: r.groups for r in aligned(docs, *paths, keep=lambda text: str(text.count("|"))).collect()} == {1: "1", 2: ""}
