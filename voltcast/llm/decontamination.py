"""Benchmark passages in training documents, found by spaced seeds that leave room for changed words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.texts import Words, mixed, portions, runs, utf8

#: Words compared (1) and ignored (0). Of any 13 words in a row, two may differ and one of these still fits.
SEEDS = ("11001111", "1110001011")
#: With fewer words a passage must be equal word for word: a few common words in a row prove nothing.
LEAST_CHANGED = 8

#: Letters in lower case; ASCII characters that are neither letters nor digits part words.
FOLDED = np.arange(256, dtype=np.uint8)
for _code in range(128):
    FOLDED[_code] = ord(chr(_code).lower()) if chr(_code).isalnum() else ord(" ")


def _seeds(width: int, changes: int) -> tuple[str, ...]:
    """Seeds of which one fits wherever at most ``changes`` of ``width`` words in a row differ."""
    if width >= 13 and changes <= 2:
        return SEEDS
    # The changes part the equal words into runs; the longest has at least this many.
    return ("1" * max(1, -(-(width - changes) // (changes + 1))),)


def _seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """The hash of the compared words for every place of the seed."""
    n = max(0, len(words) - len(seed) + 1)
    total = np.zeros(n, np.uint64)
    for i, compared in enumerate(seed):
        if compared == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mixed(total)


class Questions:
    """The words of benchmark items and, for each seed, its hashes in order with their places."""

    def __init__(self, ids: list[int], texts: list[bytes | None], overlap: int, similarity: float):
        words = Words(texts, FOLDED)
        self.ids, self.first, self.hashes, self.item = ids, words.first, words.hashes(), words.text_of_word()
        self.length = np.diff(words.first)
        self.width = np.minimum(overlap, self.length)
        self.least = np.where(self.length < LEAST_CHANGED, self.width, np.ceil(similarity * self.width)).astype(np.int64)
        sought: dict[str, np.ndarray] = {}
        for width, least in set(zip(self.width.tolist(), self.least.tolist(), strict=True)) - {(0, 0)}:
            for seed in _seeds(width, width - least):
                sought[seed] = sought.get(seed, False) | ((self.width == width) & (self.least == least))
        self.seeds = []
        for seed, items in sought.items():
            whole = words.whole_windows(len(seed))
            at = np.flatnonzero(whole & items[self.item[: len(whole)]])
            hashes = _seed_hashes(self.hashes, seed)[at]
            order = np.argsort(hashes, kind="stable")
            bits = max(16, int(len(at)).bit_length() + 6)
            present = np.zeros(1 << bits, bool)
            present[hashes >> np.uint64(64 - bits)] = True
            self.seeds.append((seed, hashes[order], at[order], present, np.uint64(64 - bits)))

    def diagonals(self, words: np.ndarray) -> np.ndarray:
        """Pairs (item, place in the texts of the item's first word) where a seed fits, each once."""
        found = [np.zeros((0, 2), np.int64)]
        for seed, known, places, present, shift in self.seeds:
            hashes = _seed_hashes(words, seed)
            at = np.flatnonzero(present[hashes >> shift])
            low, high = np.searchsorted(known, hashes[at]), np.searchsorted(known, hashes[at], "right")
            many = high - low
            at = np.repeat(at, many)
            place = places[np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)]
            item = self.item[place]
            found.append(np.stack([item, at - place + self.first[item]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def whole(self, texts: Words, words: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
        """Text, item, equal words and place where items fit as a whole: for each text and item the most equal and first."""
        item, begin = diagonals[(diagonals[:, 1] >= 0) & (diagonals[:, 1] < len(words))].T
        text = np.searchsorted(texts.first, begin, "right") - 1
        inside = begin + self.length[item] <= texts.first[text + 1]
        item, begin, text = item[inside], begin[inside], text[inside]
        equal = np.zeros(len(item), np.int64)
        for k in range(self.length[item].max(initial=0)):
            at = np.flatnonzero(self.length[item] > k)
            equal[at] += words[begin[at] + k] == self.hashes[self.first[item[at]] + k]
        found = np.stack([text, item, equal, begin - texts.first[text]], axis=1)[equal >= self.least[item]]
        found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
        return found[runs(found[:, 0], found[:, 1])[0]]


def _overlaps(questions: Questions):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = Words(utf8(batch.column("text")), FOLDED)
            words = texts.hashes()
            diagonals = questions.diagonals(words)
            short = questions.length[diagonals[:, 0]] == questions.width[diagonals[:, 0]]
            best = {(text, item): (equal, -at) for text, item, equal, at in questions.whole(texts, words, diagonals[short]).tolist()}
            for item, begin in diagonals[~short].tolist():
                question = questions.hashes[questions.first[item] : questions.first[item + 1]]
                width = questions.width[item]
                low, high = max(0, begin), min(len(words), begin + len(question))
                equal = np.concatenate([[0], np.cumsum(words[low:high] == question[low - begin : high - begin])])
                # One diagonal can cross several short texts; each is looked at alone.
                for text in range(np.searchsorted(texts.first, low, "right") - 1, np.searchsorted(texts.first, high, "left")):
                    a, b = max(low, texts.first[text]) - low, min(high, texts.first[text + 1]) - low
                    if b - a < width:
                        continue
                    same = equal[a + width : b + 1] - equal[a : b + 1 - width]
                    if same.max() >= questions.least[item]:
                        entry = (int(equal[b] - equal[a]), -int(a + low - texts.first[text]))
                        best[text, item] = max(best.get((text, item), entry), entry)
            rows = pa.array([text for text, _ in best], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    pa.array([questions.ids[item] for _, item in best], pa.int64()),
                    pa.array([n for n, _ in best.values()], pa.int64()),
                    pa.array([-at for _, at in best.values()], pa.int64()),
                ],
                ["doc_id", "item_id", "equal_words", "first_word"],
            )

    return of


def contaminated(docs: DataFrame, benchmark: DataFrame, overlap: int = 13, similarity: float = 0.8, block_bytes: int = 8 << 20) -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to a few changed words.

    Seeds with gaps are hashed at every word of the benchmark and of the
    documents. Where two hashes meet, the texts are laid side by side: they
    overlap if among some ``overlap`` words in a row a share of ``similarity``
    are equal in place. Every such overlap is found, as one of the seeds fits
    wherever no more words differ. An item with fewer words must fit as a
    whole, and one with fewer than ``LEAST_CHANGED`` word for word; an item
    without words is never found. Letter case and punctuation don't count.

    The benchmark is sent to the executors in blocks of at most about
    ``block_bytes`` of text, and all documents are compared with each block.

    Null texts have no words. Empty tables give an empty result. Repeated
    documents are each reported, and repeated items too. Other columns are
    ignored.

    Returns doc_id, item_id, equal_words (in the whole item's place) and
    first_word, where in the document the overlap begins. A clean document has
    no row.
    """
    rows = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = total // block_bytes + 1
    result = None
    for block in range(n_blocks):
        items = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        questions = Questions([r.item_id for r in items], [r.text.encode() for r in items], overlap, similarity)
        found = docs.select("doc_id", "text").mapInArrow(
            _overlaps(questions), "doc_id long, item_id long, equal_words long, first_word long"
        )
        result = found if result is None else result.unionByName(found)
    return result


def decontaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without a passage of the benchmark, with all their columns."""
    return docs.join(contaminated(docs, benchmark, **options).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
