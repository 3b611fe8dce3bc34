"""A quality classifier from two views of a document that teach each other: its text and its page's metadata."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.storage import shuffle_files_removed, stored
from voltcast.llm.texts import portions, utf8

TEXT_BINS, METADATA_BINS = 256, 96
#: The bin of every pair of neighbouring bytes.
PAIR_BIN = np.random.default_rng(12).integers(0, TEXT_BINS, 1 << 16).astype(np.int64)


def _text_view(texts: list[bytes | None]) -> np.ndarray:
    """How often pairs of bytes occur in each text: spelling, letter case, symbols and layout."""
    data = np.frombuffer(b"\0".join([*(t or b"" for t in texts), b""]), np.uint8).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), [len(t or b"") + 1 for t in texts])
    counts = np.bincount(text[:-1] * TEXT_BINS + PAIR_BIN[data[:-1] << 8 | data[1:]], minlength=len(texts) * TEXT_BINS)
    counts = counts[: len(texts) * TEXT_BINS].reshape(-1, TEXT_BINS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _metadata_view(langs: list, sources: list, sizes: list) -> np.ndarray:
    """Language, source and magnitude of the stated length, each as one of 32 bins; null is a value of its own."""
    view = np.zeros((len(langs), METADATA_BINS), np.float32)
    for row, (lang, source, size) in enumerate(zip(langs, sources, sizes, strict=True)):
        view[row, [zlib.crc32(repr(lang).encode()) % 32, 32 + zlib.crc32(repr(source).encode()) % 32, 64 + min(31, max(0, size or 0).bit_length())]] = 1
    return view


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return _text_view(utf8(batch.column("text"))), _metadata_view(*(batch.column(c).to_pylist() for c in ("lang", "source", "n_chars")))


def _sums(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of rows, loss, gradient and curvature of a logistic regression in one array; those of parts of the rows add up."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    logit = x @ weights
    p = _chance(logit)
    curvature = (x * (p * (1 - p) + 1e-9).astype(x.dtype)[:, None]).T @ x
    return np.concatenate([[len(x), (np.logaddexp(0, logit) - good * logit).sum()], (good - p) @ x, curvature.ravel()])


class _Descent:
    """Newton's method for one view; a step that does not lower the loss is halved."""

    def __init__(self, start: np.ndarray, penalty: float = 1.0):
        self.best, self.trial, self.loss = start, start, np.inf
        self.ridge = np.full(len(start), penalty)
        self.ridge[-1] = 1e-6
        self.step, self.gain = np.zeros(len(start)), np.inf

    def take(self, sums: np.ndarray) -> None:
        """Move on, given the sums at ``trial``."""
        n = len(self.trial)
        loss = sums[1] + self.ridge @ self.trial**2 / 2
        if loss <= self.loss:
            self.best, self.loss = self.trial, loss
            slope = sums[2 : n + 2] - self.ridge * self.best
            self.step = np.linalg.solve(sums[n + 2 :].reshape(n, n) + np.diag(self.ridge), slope)
            self.gain = slope @ self.step
        else:
            self.step, self.gain = self.step / 2, self.gain / 2
        self.trial = self.best + self.step

    def done(self) -> bool:
        return self.gain <= 1e-5 * (1 + self.loss)


def _fit(x: np.ndarray, good: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Logistic regression; the last weight is the constant."""
    x, descent = x.astype(np.float64), _Descent(np.zeros(x.shape[1] + 1), penalty)
    for _ in range(steps):
        descent.take(_sums(x, good, descent.trial))
        if descent.done():
            break
    return descent.best


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class Model:
    """Weights of the two views and of their combination."""

    text: np.ndarray
    metadata: np.ndarray
    both: np.ndarray

    def logits(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        return np.stack([v @ w[:-1] + w[-1] for v, w in zip(views, (self.text, self.metadata), strict=True)], axis=1)

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        logits = self.logits(views)
        return _chance(logits[:, 0]), _chance(logits[:, 1]), _chance(logits @ self.both[:-1] + self.both[-1])


#: Given the weights that teach and those that learn: for each view, ``_sums`` over the unlabelled rows that the other view is sure of.
Lessons = Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]]


def co_train(views: tuple[np.ndarray, np.ndarray], good: np.ndarray, lessons: Lessons, rounds: int = 3, steps: int = 12) -> Model | None:
    """Fit both views on labelled rows (``good`` is 1 or 0), then in each round also on what the other view is sure of among the rest.

    However many unlabelled rows there are, the labelled ones together count as
    much, so that they still correct what a view is wrongly sure of. A fifth of
    the labelled rows of each class is held back to calibrate the views and weigh
    them against each other, so that a view that knows nothing counts for
    nothing. None if the labels don't have both classes.
    """
    held = np.argsort(good, kind="stable")[::5]
    taught = np.setdiff1d(np.arange(len(good)), held)
    if any(len(np.unique(good[part])) < 2 for part in (held, taught)):
        return None
    weights = [_fit(v[taught], good[taught]) for v in views]
    for _ in range(rounds):
        descents = [_Descent(w) for w in weights]
        for _ in range(steps):
            for view, descent, learned in zip(views, descents, lessons(weights, [d.trial for d in descents]), strict=True):
                descent.take(learned + max(1.0, learned[0] / len(taught)) * _sums(view[taught].astype(np.float64), good[taught], descent.trial))
            if all(d.done() for d in descents):
                break
        weights = [d.best for d in descents]
    model = Model(*weights, np.zeros(3))
    model.both = _fit(model.logits((views[0][held], views[1][held])), good[held], 0.01)
    return model


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _stored_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        text, metadata = _views(batch)
        columns = [pa.array([r.tobytes() for r in v], pa.binary()) for v in (text, np.packbits(metadata > 0, axis=1))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "text", "metadata"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for sums in batch.column("sums"):
            part = np.frombuffer(sums.as_buffer())
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])


def _lessons(rest: DataFrame, sure: float) -> Lessons:
    """What all rows of ``rest`` teach, added up in their tasks, then in a few, then here."""
    cut = 2 + (TEXT_BINS + 1) * (TEXT_BINS + 2)

    def lessons(teachers: list[np.ndarray], students: list[np.ndarray]) -> list[np.ndarray]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                if not len(batch):
                    continue
                views = _matrix(batch.column("text"), np.float32), np.unpackbits(_matrix(batch.column("metadata"), np.uint8), axis=1).astype(np.float32)
                parts = []
                for view, other in ((0, 1), (1, 0)):
                    chance = _chance(views[other] @ teachers[other][:-1] + teachers[other][-1])
                    certain = (chance >= sure) | (chance <= 1 - sure)
                    parts.append(_sums(views[view][certain], np.round(chance[certain]), students[view]))
                total = total + np.concatenate(parts)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

        with shuffle_files_removed(rest.sparkSession):
            rows = rest.select("text", "metadata").mapInArrow(sums, "sums binary").repartition(8).mapInArrow(_added, "sums binary").collect()
        total = sum((np.frombuffer(r.sums) for r in rows), np.zeros(cut + 2 + (METADATA_BINS + 1) * (METADATA_BINS + 2)))
        return [total[:cut], total[cut:]]

    return lessons


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 12_000, sure: float = 0.97) -> Model | None:
    """Fit a model on at most ``most_labelled`` labelled documents, picked by a hash of the id, and on all without a label.

    ``labels`` has doc_id and quality (1 good, 0 bad). Of repeated labels the
    lower counts; null labels are none. A view teaches the other one what it
    gives a chance of at least ``sure``.
    """
    labels = labels.filter("quality is not null")
    known = labels.groupBy("doc_id").agg(F.min("quality").cast("double").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    picked = docs.join(F.broadcast(known), "doc_id")

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            columns = [pa.array([r.tobytes() for r in v], pa.binary()) for v in _views(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("good"), *columns], ["doc_id", "good", "text", "metadata"])

    rows = picked.mapInArrow(labelled, "doc_id long, good double, text binary, metadata binary").toArrow().sort_by("doc_id")
    if not len(rows):
        return None
    rest = stored(docs.mapInArrow(_stored_views, "doc_id long, text binary, metadata binary").join(labels.select("doc_id"), "doc_id", "left_anti"), "unlabelled-views")
    return co_train((_matrix(rows["text"], np.float32), _matrix(rows["metadata"], np.float32)), rows["good"].to_numpy(), _lessons(rest, sure))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The chance that each document is of good quality, by text, by metadata and by both.

    The model is fitted on a bounded sample of the labelled documents and on all
    others (``train``); every document is scored by its whole text. Documents with a score below ``least`` are not
    kept. A null text counts as empty and is judged by the other evidence.
    Without labels of both classes there is no model: scores are null and all
    documents are kept. Repeated rows are each scored. Other columns are
    ignored.

    Returns doc_id, text_score, metadata_score, score and kept.
    """
    model = train(docs, labels, **options)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            scores = model.scores(_views(batch)) if model else ()
            columns = [pa.array(s.astype(np.float64)) for s in scores] or [pa.nulls(len(batch), pa.float64())] * 3
            kept = pa.array(scores[2] >= least) if scores else pa.array([True] * len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, kept], ["doc_id", "text_score", "metadata_score", "score", "kept"])

    return docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(
        scored, "doc_id long, text_score double, metadata_score double, score double, kept boolean"
    )


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that ``quality_scores`` keeps, with all their columns."""
    rejected = quality_scores(docs, labels, **options).filter("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
