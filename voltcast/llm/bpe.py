"""Byte-level BPE: texts to token ids and back, long texts in halves that are joined again."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.storage import stored
from voltcast.llm.texts import portions

#: How the byte-level pre-tokenizer splits a text.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible ones stand for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A tokenizer file: encodes texts and knows the bytes of every token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        merged = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m.replace(" ", "")] for m in merged]
        if order != sorted(order):
            raise ValueError(f"the ids of {path} are not in the order of its merges")
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.longest_special = max(map(len, special), default=0)
        self.bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.bytes[i] = token
        #: Whether a token begins with the first byte of a character.
        self.begins = np.array([not t or t[0] & 0xC0 != 0x80 for t in self.bytes])
        self.lengths = np.array([len(t) for t in self.bytes])

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Token ids; with ``special`` the strings of special tokens in the text become those tokens."""
        return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def join(self, left: np.ndarray, right: np.ndarray, width: int = 32) -> np.ndarray:
        """The tokens of a text whose two parts were encoded apart.

        The last tokens of the left part and the first of the right one are
        encoded again as one text, in a window that doubles until its outer
        quarters, or the ends of the text, come out as they were. From there
        on the tokens do not depend on what lies beyond, because BPE keeps a
        sequence exactly if it keeps each two neighbours. Windows are longer
        than any special token, so none hides across their borders.
        """
        width = max(width, self.longest_special)
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a and not self.begins[left[a]]:
                a -= 1
            while b < len(right) and not self.begins[right[b]]:
                b += 1
            window = self.encode(self.decode(np.concatenate([left[a:], right[:b]])))
            same = width // 4
            if (not a or np.array_equal(window[:same], left[a : a + same])) and (
                b == len(right) or np.array_equal(window[-same:], right[b - same : b])
            ):
                return np.concatenate([left[:a], window, right[b:]])
            width *= 2


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _halved(most: int):
    """Each text in halves of halves, until none has over ``most`` characters."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in portions(batches):
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").to_pylist(), strict=True):
                parts = 1 << (-(-len(text) // most) - 1).bit_length()
                cuts = [len(text) * i // parts for i in range(parts + 1)]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row] * parts, pa.int64()),
                    "part": pa.array(range(parts), pa.int32()),
                    "doc_id": pa.array([doc_id.as_py()] * parts, pa.int64()),
                    "text": [text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)],
                })
                row += 1

    return of


def _ids(arrays: list[np.ndarray]) -> pa.Array:
    """One list of ids for each text."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.uint32), *arrays]).astype(np.int32)))


def _encoded(path: str):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(path)
        for batch in portions(batches):
            ids = _ids([words.encode(t or "") for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], [*batch.schema.names[:-1], "ids"])

    return of


def _joined(path: str):
    """Neighbouring halves joined as soon as both are there, then the halves they make."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, current, waiting = vocabulary(path), None, []

        def whole() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current[1]], pa.int64()), _ids([waiting[0][1]])], ["doc_id", "ids"])

        for batch in batches:
            for row, doc_id, ids in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                if current and current[0] != row:
                    yield whole()
                    waiting = []
                current = row, doc_id
                waiting.append((0, ids.values.to_numpy().view(np.uint32)))
                while len(waiting) > 1 and waiting[-1][0] == waiting[-2][0]:
                    (height, left), (_, right) = waiting[-2:]
                    waiting[-2:] = [(height + 1, words.join(left, right))]
        if current:
            yield whole()

    return of


def encoded(docs: DataFrame, tokenizer: str, most: int = 1 << 14) -> DataFrame:
    """The token ids of every text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on every
    machine. Strings of its special tokens become those tokens. A text of over
    ``most`` characters is halved until its parts are short enough; the parts
    are encoded wherever there is room, whatever text they belong to, and then
    joined two by two, which gives the tokens of the whole text.

    A null text counts as empty and has no tokens. Every row is encoded by
    itself, also where a doc_id is null or repeats. An empty table gives an
    empty result. Other columns of ``docs`` are ignored.

    Returns doc_id and ids.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    long = F.coalesce(F.length("text") > most, F.lit(False))
    short = texts.filter(~long).mapInArrow(_encoded(tokenizer), "doc_id long, ids array<int>")
    parts = stored(texts.filter(long).mapInArrow(_halved(most), "row long, part int, doc_id long, text string"), "text-halves")
    ids = parts.repartition("row", "part").mapInArrow(_encoded(tokenizer), "row long, part int, doc_id long, ids array<int>")
    whole = ids.repartition("row").sortWithinPartitions("row", "part").mapInArrow(_joined(tokenizer), "doc_id long, ids array<int>")
    return short.unionByName(whole)


def decoded(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """The text of every list of ``ids``, in a further column ``text``; null ids give an empty text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(tokenizer)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = [words.encoding.decode_bytes(i or []).decode("utf-8", "replace") for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(of, "doc_id long, ids array<int>, text string")
