"""Tokens of two tokenizers laid over each other, and how often each two of them meet in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltcast.llm.bpe import vocabulary
from voltcast.llm.storage import stored
from voltcast.llm.texts import portions, runs

#: Documents share bitmaps in blocks of at most so many documents and about so many bytes of text.
BLOCK_DOCS, BLOCK_BYTES = 1 << 16, 16 << 20
DOC_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = (
    "block long, doc_id array<long>, groups array<string>, " + ", ".join(f"{c} array<long>" for c in DOC_COUNTS)
    + ", pair array<long>, pair_docs array<long>, pair_links array<long>, gaps binary, planes binary"
)


class Pieces:
    """A sentencepiece model and the bytes of each of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.lengths = np.array([len(b) for b in self.bytes])


@cache
def pieces(path: str) -> Pieces:
    return Pieces(path)


@cache
def _marked(n: int) -> np.ndarray:
    """Ids below n as text, each followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(n)] for mark in ",|;"], object)


@dataclass
class Block:
    """What is known of the documents of one block."""

    doc_id: list = field(default_factory=list)
    groups: list[str] = field(default_factory=list)
    counts: list[np.ndarray] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)
    size: int = 0


def _overlaps(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The A and B token of every overlap, where it ends, and which tokens end together with one of the other kind.

    Between two neighbouring ends lies one A and one B token, and each two
    tokens that overlap share exactly one such stretch.
    """
    at = np.zeros(int(a_ends[-1]) + 1 if len(a_ends) else 1, np.uint8)
    at[a_ends] |= 1
    at[b_ends] |= 2
    ends = np.flatnonzero(at)
    kinds = at[ends]
    of_a, of_b = (np.cumsum(kinds & k > 0) - (kinds & k > 0) for k in (1, 2))
    return a[of_a], b[of_b], ends, at[a_ends] == 3, at[b_ends] == 3


def _group_texts(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> list[str]:
    """The groups of each document as ``a1,a2|b1;a3|b2,b3``."""
    marked = _marked(1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length())
    before_b = np.concatenate([[0], np.flatnonzero(b_last) + 1])
    until_a = np.concatenate([np.flatnonzero(a_last) + 1, [0]])
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + before_b[np.cumsum(a_last) - a_last]] = marked[a_last.astype(np.int8), a]
    out[np.arange(len(b)) + until_a[np.cumsum(b_last) - b_last]] = marked[b_last * np.int8(2), b]
    cuts = (a_first + b_first).tolist()
    return ["".join(out[i:j].tolist())[:-1] for i, j in zip(cuts, cuts[1:], strict=False)]


def _add(block: Block, batch: pa.RecordBatch, byte_bpe: str, piece_bpe: str, keep: Callable[[str], str] | None) -> None:
    words, parts = vocabulary(byte_bpe), pieces(piece_bpe)
    texts = [t or "" for t in batch.column("text").to_pylist()]
    b_ids = parts.model.encode(texts, num_threads=1)
    nothing = np.zeros(0, np.int64)
    a_all, b_all = [], []
    for text, ids in zip(texts, b_ids, strict=True):
        a = words.encode(" " + text, special=False) if text and b"".join([parts.bytes[i] for i in ids]) == b" " + text.encode() else nothing
        a_all.append(a)
        b_all.append(ids if len(a) else nothing)
    a_first, b_first = (np.cumsum([0, *map(len, x)]) for x in (a_all, b_all))
    a, b = (np.concatenate([nothing, *x]).astype(np.int64) for x in (a_all, b_all))
    a_ends, b_ends = np.cumsum(words.lengths[a]), np.cumsum(parts.lengths[b])
    of_a, of_b, ends, a_last, b_last = _overlaps(a, b, a_ends, b_ends)

    doc_ends = np.concatenate([[0], a_ends])[a_first[1:]]
    first_link = np.concatenate([[0], np.searchsorted(ends, doc_ends, "right")])
    n_links = np.diff(first_link)
    n_groups = np.diff(np.concatenate([[0], np.cumsum(a_last)])[a_first])
    doc = np.repeat(np.arange(len(texts)) + len(block.doc_id), n_links)
    block.links.append((of_a * len(parts.bytes) + of_b) * BLOCK_DOCS + doc)
    block.counts.append(np.stack([np.diff(a_first), np.diff(b_first), n_groups, n_links]))
    written = _group_texts(a, b, a_last, b_last, a_first, b_first)
    block.groups += [keep(w) if keep and w else w for w in written]
    block.doc_id += batch.column("doc_id").to_pylist()
    block.size += sum(map(len, texts))


def _bitmaps(links: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each pair of ids a bitmap of documents in planes: plane j has those whose number of links has bit j.

    Only bytes that hold a document in any plane are kept, with the gap to the
    byte before. OR over the planes gives the documents of a pair; the bits of
    plane j count 2^j links each.

    Returns the pairs, the documents and the links of each, the gaps and the planes.
    """
    links = np.sort(links)
    first, end = runs(links)
    where, times = links[first], end - first
    byte_first, _ = runs(where >> 3)
    bit = (1 << (where & 7)).astype(np.uint8)
    planes = np.stack([np.bitwise_or.reduceat(np.where(times >> j & 1, bit, 0).astype(np.uint8), byte_first) for j in range(int(times.max()).bit_length())])
    at = where[byte_first] >> 3
    pair_first, _ = runs(at // (BLOCK_DOCS >> 3))
    pair = at[pair_first] // (BLOCK_DOCS >> 3)
    docs = np.add.reduceat(np.bitwise_count(np.bitwise_or.reduce(planes)).astype(np.int64), pair_first)
    weights = np.int64(1) << np.arange(len(planes))
    total = np.add.reduceat(weights @ np.bitwise_count(planes).astype(np.int64), pair_first)
    ordinal = np.repeat(np.arange(len(pair)), np.diff([*pair_first, len(at)]))
    gaps = np.diff(ordinal * (BLOCK_DOCS >> 3) + at % (BLOCK_DOCS >> 3), prepend=0)
    return pair, docs, total, gaps.astype(np.uint32), planes


def _packed(array: np.ndarray) -> bytes:
    return pa.compress(array.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), kind)


def _block_row(number: int, block: Block) -> pa.RecordBatch:
    links = np.concatenate(block.links)
    pair, docs, total, gaps, planes = _bitmaps(links) if len(links) else (links, links, links, links, links.reshape(1, 0))
    counts = np.concatenate(block.counts, axis=1)
    shape = np.array([len(gaps), len(planes)], np.int64).tobytes()
    columns = {
        "block": [number], "doc_id": pa.array([block.doc_id], pa.list_(pa.int64())), "groups": pa.array([block.groups], pa.list_(pa.string())),
        **{name: [c] for name, c in zip(DOC_COUNTS, counts, strict=True)},
        "pair": [pair], "pair_docs": [docs], "pair_links": [total],
        "gaps": [shape + _packed(gaps.astype(np.uint32))], "planes": [_packed(planes.astype(np.uint8))],
    }
    return pa.RecordBatch.from_pydict(columns)


def _blocks(byte_bpe: str, piece_bpe: str, keep: Callable[[str], str] | None):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 33, Block()
        for batch in portions(batches):
            if block.doc_id and (block.size >= BLOCK_BYTES or len(block.doc_id) + len(batch) > BLOCK_DOCS):
                yield _block_row(number, block)
                number, block = number + 1, Block()
            _add(block, batch, byte_bpe, piece_bpe, keep)
        if block.doc_id:
            yield _block_row(number, block)

    return of


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bit of a pair's bitmaps brings the pair's score to its document."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            n = len(row["doc_id"])
            sums, best = np.zeros(n, np.int64), np.zeros(n, np.int64)
            if row["score"].values is not None and len(row["score"].values):
                score, is_best = (row["score"].values.field(f).to_numpy(zero_copy_only=False).astype(np.int64) for f in ("links", "is_best"))
                gaps = row["gaps"].as_py()
                size, depth = np.frombuffer(gaps[:16], np.int64).tolist()
                at = np.cumsum(_unpacked(gaps[16:], size * 4, np.uint32), dtype=np.int64)
                planes = _unpacked(row["planes"].as_py(), size * depth, np.uint8).reshape(depth, size)
                for j, plane in enumerate(planes):
                    held = np.flatnonzero(plane)
                    entry, bit = np.nonzero(np.unpackbits(plane[held], bitorder="little").reshape(-1, 8))
                    pair, byte = np.divmod(at[held][entry], BLOCK_DOCS >> 3)
                    np.add.at(sums, byte * 8 + bit, score[pair] << j)
                    np.add.at(best, byte * 8 + bit, is_best[pair] << j)
            columns = [row["doc_id"].values, *(row[c].values for c in DOC_COUNTS), pa.array(best), pa.array(sums), row["groups"].values]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *DOC_COUNTS, "n_best", "count_sum", "groups"])


def pair_counts(blocks: DataFrame, pieces_in_b: int) -> DataFrame:
    """Documents and links of each pair of ids over all blocks, and whether no other pair with its B id has more links."""
    found = blocks.select(F.inline(F.arrays_zip("pair", "pair_docs", "pair_links")))
    counts = found.groupBy("pair").agg(F.sum("pair_docs").alias("docs"), F.sum("pair_links").alias("links"))
    b = (F.col("pair") % pieces_in_b).alias("b")
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("pair", F.floor(F.col("pair") / pieces_in_b).alias("a"), b, "docs", "links").withColumn("is_best", F.col("links") == most)


def aligned(docs: DataFrame, byte_bpe: str, piece_bpe: str, keep: Callable[[str], str] | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE tokenizer (A) and of a sentencepiece one (B) in every text.

    The paths name the tokenizer files on every machine. A encodes a space and
    the text, B the text, to which it adds the space; special tokens are plain
    text. Where tokens of both end at the same byte, a group ends. Every A and
    B token that share a byte are linked, and the number of links between two
    ids in all documents says how well they correspond.

    Documents are worked on in blocks. For each pair of ids a block has
    compressed bitmaps of its documents, one for each binary digit of the
    number of links. Their bits are counted, the counts of all blocks added up,
    and the sums go back to the documents along the same bitmaps, so no row is
    ever made for a single link. Pairs are at most as many as the vocabularies
    allow, however large the corpus.

    A null or empty text has no tokens, and neither has one that B doesn't
    give back byte for byte: all counts are zero and ``groups`` is empty. Rows
    with equal or null doc_id are each aligned and returned. An empty table
    gives an empty result. Other columns of ``docs`` are ignored.

    Returns doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair has the most links of all pairs with its B id), count_sum (the
    links of each link's pair, added up) and groups, written as
    ``a1,a2|b1;a3|b2,b3``. With ``keep`` that column holds what this function
    makes of the text of the groups, which is longer than the document.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = stored(texts.mapInArrow(_blocks(byte_bpe, piece_bpe, keep), BLOCK), "alignment-blocks")
    counts = stored(pair_counts(blocks, len(pieces(piece_bpe).bytes)).select("pair", "links", "is_best"), "pair-counts")
    scores = blocks.select("block", F.explode("pair").alias("pair")).join(counts, "pair")
    by_block = scores.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("pair", "links", "is_best"))).alias("score"))
    back = blocks.drop("pair", "pair_docs", "pair_links").join(by_block, "block", "left")
    result = "doc_id long, " + ", ".join(f"{c} long" for c in DOC_COUNTS) + ", n_best long, count_sum long, groups string"
    return back.mapInArrow(_scored, result)
