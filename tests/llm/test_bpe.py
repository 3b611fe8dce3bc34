"""Token ids against the tokenizers library, which encodes every text whole."""

import os
import random

import pytest
from tokenizers import Tokenizer

from voltcast.llm.bpe import decoded, encoded, vocabulary


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


PARTS = ["a", "the", "ing", "'", "'s", "'re", " ", "  ", "\n", "é", "日本", "😀", "1", "23", "!", "<|endoftext|>", "<|", "endof", "|>", "\x85", " ", "é", "\x00"]


def texts(seed, n, longest):
    """Made-up texts of few different parts, so that runs, quotes and special tokens meet the cuts."""
    draw = random.Random(seed)
    return ["".join(draw.choices(draw.sample(PARTS, draw.randint(1, 8)), k=draw.randint(0, longest))) for _ in range(n)]


def test_joined_halves_are_the_whole(path):
    library, words, draw = Tokenizer.from_file(path), vocabulary(path), random.Random(1)
    for text in texts(2, 2000, 300):
        cut = draw.randint(0, len(text))
        joined = words.join(words.encode(text[:cut]), words.encode(text[cut:]))
        assert joined.tolist() == library.encode(text, add_special_tokens=False).ids, (text, cut)


def test_ids_and_texts_equal_the_library(spark, path):
    library = Tokenizer.from_file(path)
    rows = list(enumerate([None, "", *texts(3, 150, 2000), "a" * 70000, " " * 9000, "word " * 20000, "日本語" * 9000]))
    rows += [(1, "repeated id"), (1, "repeated id"), (None, "x" * 3000), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text AS ids", "doc_id AS part").repartition(4)
    got = decoded(encoded(docs, path, most=500), path).collect()
    want = [(doc_id, library.encode(text or "", add_special_tokens=False).ids) for doc_id, text in rows]
    want = [(doc_id, ids, library.decode(ids, skip_special_tokens=False)) for doc_id, ids in want]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert encoded(docs.limit(0), path).count() == 0
