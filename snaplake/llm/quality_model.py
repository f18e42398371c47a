"""Text quality as a factorisation machine.

A text is a sparse vector of hashed words, hashed word endings, and statistics
of its structure in steps (length, share of capitals, symbols, digits, line
breaks, repeated words).  The machine scores it with a weight for each feature
and a low-rank weight for each pair of features.  The pair term takes linear
time: half of (sum of v x) squared minus the sum of (v x) squared, per factor.

Labels are read for training only, from a bounded sample (``TRAIN_ROWS``) drawn
by a hash of the id, so reruns agree; every text is scored whole.  Null and
empty texts are scored by their statistics alone.  Without usable labels every
score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import in_fold, read
from snaplake.llm.words import Words, chunks, find_words, mix

#: Labelled documents that the model learns from, at most.
TRAIN_ROWS = 4000
FACTORS = 8
WORD_BITS = 15
#: Texts whose features are held at once, in bytes; features take many times their size.
TEXT_BYTES = 1 << 20
THRESHOLD = 0.3
_STEPS = 16
_STATS = 8
SIZE = (1 << WORD_BITS) + _STATS * _STEPS

_CLASS = np.zeros((4, 256), bool)
_CLASS[0, 0x41:0x5B] = True
_CLASS[1, [*b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"]] = True
_CLASS[2, 0x30:0x3A] = True
_CLASS[3, 0x0A] = True


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _statistics(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Each text's structure statistics, as steps from 0 to ``_STEPS`` - 1."""
    size = np.maximum(np.diff(words.offsets), 1)
    count = words.counts
    shares = [_sums(kind[words.data], words.offsets) / size for kind in _CLASS]
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    length = (words.end - words.start)
    shares += [_sums(same, words.first) / np.maximum(count, 1),
               _sums(length == 1, words.first) / np.maximum(count, 1)]
    steps = [np.ceil(np.sqrt(np.clip(x, 0, 1)) * (_STEPS - 1)) for x in shares]
    steps += [np.log2(count + 1), _sums(length, words.first) / np.maximum(count, 1)]
    return np.clip(np.stack(steps, 1), 0, _STEPS - 1).astype(np.int64)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and each text's range in both."""
    words = find_words(texts)
    hashes = words.hashes()
    tail = words.data[words.end - 1].astype(np.uint64) if len(hashes) else hashes
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64) if len(hashes) else hashes
    endings = mix(tail * np.uint64(256) + before + np.uint64(1 << 40))
    rows, texts_n = words.counts, len(texts)
    bounds = np.concatenate([[0], np.cumsum(2 * rows + _STATS)])
    index = np.empty(bounds[-1], np.int64)
    value = np.empty(bounds[-1], np.float32)
    at = np.arange(len(hashes)) + np.repeat(bounds[:-1] - words.first[:-1], rows)
    weight = np.repeat((1 / np.maximum(rows, 1)).astype(np.float32), rows)
    shift = np.uint64(64 - WORD_BITS)
    index[at], value[at] = (hashes >> shift).astype(np.int64), weight
    at += np.repeat(rows, rows)
    index[at], value[at] = (endings >> shift).astype(np.int64), weight
    at = (bounds[1:] - _STATS)[:, None] + np.arange(_STATS)
    index[at] = _statistics(words, hashes) + np.arange(_STATS) * _STEPS + (1 << WORD_BITS)
    value[at] = np.full((texts_n, _STATS), 0.5, np.float32)
    return index, value, bounds


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, index: np.ndarray, value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One score for each text; every text has a feature."""
        linear = np.add.reduceat(self.weights[index] * value, bounds[:-1])
        scaled = self.factors[index] * value[:, None]
        total = np.add.reduceat(scaled, bounds[:-1])
        scaled *= scaled
        squares = np.add.reduceat(scaled, bounds[:-1])
        return self.bias + linear + 0.5 * (total * total - squares).sum(1)

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        index, value, owner = merged(*features(texts))
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return 1 / (1 + np.exp(-self.logits(index, value, bounds).astype(float)))


def merged(index: np.ndarray, value: np.ndarray, bounds: np.ndarray):
    """The same vectors with each feature once in a text."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys, where = np.unique(owner * SIZE + index, return_inverse=True)
    return keys % SIZE, np.bincount(where, value).astype(np.float32), keys // SIZE


def train(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
          passes: int = 8, batch: int = 64, rate: float = 0.1,
          decay: float = 1e-5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss; the order is fixed."""
    rng = np.random.default_rng(11)
    model = FactorisationMachine(0.0, np.zeros(SIZE, np.float32),
                                 rng.normal(0, 0.05, (SIZE, FACTORS)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        return FactorisationMachine(0.0, model.weights, np.zeros_like(model.factors))
    sums = np.full(SIZE, 1e-3, np.float32), np.full((SIZE, FACTORS), 1e-3, np.float32)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            parts = [vectors[r] for r in rows]
            index = np.concatenate([p[0] for p in parts])
            value = np.concatenate([p[1] for p in parts])
            bounds = np.concatenate([[0], np.cumsum([len(p[0]) for p in parts])])
            error = 1 / (1 + np.exp(-model.logits(index, value, bounds))) - labels[rows]
            counts = np.diff(bounds)
            pull = np.repeat(error, counts).astype(np.float32) * value
            used, where = np.unique(index, return_inverse=True)
            scaled = model.factors[index] * value[:, None]
            total = np.repeat(np.add.reduceat(scaled, bounds[:-1]), counts, axis=0)
            pairs = pull[:, None] * (total - scaled)
            step = np.bincount(where, pull) / len(rows) + decay * model.weights[used]
            sums[0][used] += step * step
            model.weights[used] -= rate * step / np.sqrt(sums[0][used])
            for k in range(FACTORS):
                step = np.bincount(where, pairs[:, k]) / len(rows) + decay * model.factors[used, k]
                sums[1][used, k] += step * step
                model.factors[used, k] -= 0.5 * rate * step / np.sqrt(sums[1][used, k])
            model.bias -= 0.1 * float(error.mean())
    return model


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, size=TEXT_BYTES):
            index, value, owner = merged(*features(part.column("text")))
            cuts = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("label"),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(index.astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(value))],
                ["label", "index", "value"])


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                train_rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """Learn ``label`` (0 or 1) from at most ``train_rows`` labelled documents.

    ``labels`` may repeat a ``doc_id``; the largest label counts.  Rows with a
    null id or label are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("float").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = (texts.select("doc_id", "label", "text").orderBy("doc_id", "text")
            .mapInArrow(_vectors, "label float, index array<int>, value array<float>").toArrow())
    vectors = list(zip(*(_split(rows.column(c).combine_chunks()) for c in ("index", "value")), strict=True))
    return train(vectors, rows.column("label").to_numpy().astype(np.float32))


def _split(lists: pa.ListArray) -> list[np.ndarray]:
    flat = lists.flatten().to_numpy()
    return np.split(flat, np.cumsum(lists.value_lengths().to_numpy())[:-1]) if len(lists) else []


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1, higher is better) of every document."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


def accepted(documents: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score ``threshold`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, size=TEXT_BYTES):
                yield part.filter(pa.array(model.score(part.column("text")) >= threshold))

    return documents.mapInArrow(keep, documents.schema)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model fitted to the labels outside the held-out fold."""
    documents = read(spark, base_dir, "documents")
    labels = read(spark, base_dir, "labels").where(~in_fold(5, 0))
    scored = score_quality(documents, fit_quality(documents, labels))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
