"""Toxicity by a bidirectional gated recurrent network over overlapping windows.

A text is read in windows of ``WINDOW`` words, each starting ``STRIDE`` words
after the last.  A word enters as three hashed vectors: of the word, of its first
``STEM`` letters, and the mean of its letter triples, so new endings and spellings
of a known word still look like it.  Two
gated recurrent layers read a window from both ends, attention pools their
states, and the text's score is that of its worst window.

The network learns in numpy from at most ``TRAIN_ROWS`` labelled texts, drawn by
a hash of the id.  A label holds for a whole text, so each text teaches the
windows whose words lean most towards toxic texts, and quiet texts some others; later the network itself picks the worst windows.

Null and empty texts have one window without words.  Without both kinds of label
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import in_fold, read
from snaplake.llm.words import Words, chunks, find_words, mix

#: Labelled documents that the network learns from, at most.
TRAIN_ROWS = 3000
WINDOW, STRIDE = 32, 16
THRESHOLD = 0.3
WORD_BITS, LETTER_BITS = 14, 12
WIDTH, STATE = 8, 8
STEM = 6  # bytes
#: Training texts that must hold a word before it gets a vector of its own.
COMMON = 8
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += 32


def bare_words(words: Words) -> Words:
    """The words without signs at either end; one made of signs alone stays."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):
        start += ~_LETTER[words.data[start]] & (end - start > 1)
        end -= ~_LETTER[words.data[end - 1]] & (end - start > 1)
    return replace(words, start=start, end=end)


def letter_triples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of each word, and each word's range of them."""
    size = words.end - words.start
    bounds = np.concatenate([[0], np.cumsum(size)])
    spot = np.arange(bounds[-1]) + np.repeat(words.start - bounds[:-1], size)
    letters = _LOWER[words.data[spot]]
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[bounds[:-1]] = after[bounds[1:] - 1] = 0
    triples = mix((before << np.uint64(16)) | (letters << np.uint64(8)) | after)
    return (triples >> np.uint64(64 - LETTER_BITS)).astype(np.int64), bounds


@dataclass
class Spellings:
    """What the network sees of some distinct words: hashes of word and stem, and letter triples."""

    hashes: np.ndarray
    stems: np.ndarray
    triples: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> tuple[Spellings, np.ndarray]:
        """The distinct words, and which of them each word is."""
        keys, where, which = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
        stems = replace(words, end=np.minimum(words.end, words.start + STEM)).hashes(lower=True)
        distinct = replace(words, start=words.start[where], end=words.end[where])
        return cls(_slots(keys), _slots(stems[where]), *letter_triples(distinct)), which

    def take(self, used: np.ndarray) -> Spellings:
        size = np.diff(self.bounds)[used]
        cuts = np.concatenate([[0], np.cumsum(size)])
        spot = np.arange(cuts[-1]) + np.repeat(self.bounds[used] - cuts[:-1], size)
        return Spellings(self.hashes[used], self.stems[used], self.triples[spot], cuts)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def windows_of(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of all windows, -1 where a text has ended, and the text of each window."""
    counts = np.diff(first)
    pieces = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < counts[text][:, None], first[text][:, None] + place, -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


@dataclass
class GatedNetwork:
    """Parameters by name; gates stand in the order keep, reset, new."""

    values: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, seed: int = 5) -> GatedNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"word": (1 << WORD_BITS, WIDTH), "stem": (1 << WORD_BITS, WIDTH),
                  "letters": (1 << LETTER_BITS, WIDTH), "into": (2, 3 * WIDTH, 3 * STATE), "state": (2, STATE, 3 * STATE), "gate": (2, 3 * STATE),
                  "focus": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
        values = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        for k in ("word", "stem", "letters"):
            values[k] *= 0.02  # what was never learnt then says nothing
        values["gate"][:] = 0
        values["bias"][:] = 0
        return cls(values)

    def inputs(self, words: Spellings) -> np.ndarray:
        """The vector of each word."""
        v = self.values
        size = np.maximum(np.diff(words.bounds), 1)[:, None]
        spelt = (np.add.reduceat(v["letters"][words.triples], words.bounds[:-1]) / size if len(words.triples)
                 else np.zeros((0, WIDTH), np.float32))
        return np.concatenate([v["word"][words.hashes], v["stem"][words.stems], spelt], 1)

    def read(self, gates: np.ndarray, inside: np.ndarray, way: int, trace: list | None = None) -> np.ndarray:
        """States (step, window, unit) of one direction; ``gates`` are (step, window, 3 * unit)."""
        recur = self.values["state"][way]
        states = np.zeros((len(gates), gates.shape[1], STATE), np.float32)
        now = np.zeros((gates.shape[1], STATE), np.float32)
        for t in range(len(gates)) if way == 0 else range(len(gates) - 1, -1, -1):
            inner = now @ recur
            both = _sigmoid(gates[t, :, :2 * STATE] + inner[:, :2 * STATE])
            keep, reset = both[:, :STATE], both[:, STATE:]
            new = np.tanh(gates[t, :, 2 * STATE:] + reset * inner[:, 2 * STATE:])
            if trace is not None:
                trace.append((t, now, keep, reset, new, inner[:, 2 * STATE:]))
            now = now + inside[t][:, None] * (1 - keep) * (new - now)
            states[t] = now
        return states

    def pool(self, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention over the steps: each step's share, and the pooled state."""
        heat = np.where(inside, states @ self.values["focus"], -1e9)
        share = np.exp(heat - heat.max(0)) * inside
        share /= np.maximum(share.sum(0), 1e-9)
        return share, (share[:, :, None] * states).sum(0)

    def logits(self, vectors: np.ndarray, places: np.ndarray, batch: int = 4096) -> np.ndarray:
        """A value for each window of ``places`` (rows of ``vectors``, -1 for none)."""
        v = self.values
        gates = [np.append(vectors @ v["into"][k] + v["gate"][k], np.zeros((1, 3 * STATE), np.float32), 0)
                 for k in range(2)]
        out = [np.zeros(0)]
        for at in range(0, len(places), batch):
            part = places[at:at + batch].T
            states = np.concatenate([self.read(gates[k][part], part >= 0, k) for k in range(2)], 2)
            out.append(self.pool(states, part >= 0)[1] @ v["out"] + v["bias"][0])
        return np.concatenate(out)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's score from 0 to 1."""
        if not len(texts):
            return np.zeros(0)
        words = bare_words(find_words(texts))
        spellings, which = Spellings.of(words)
        vectors = self.inputs(spellings)
        places, text = windows_of(words.first)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, self.logits(vectors, np.append(which, -1)[places]))
        return _sigmoid(worst)


def _gradients(net: GatedNetwork, words: Spellings, places: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the logistic loss on some windows, by going back through time."""
    v, places = net.values, places.T
    inside = places >= 0
    vectors = net.inputs(words)
    padded = np.append(vectors, np.zeros((1, 3 * WIDTH), np.float32), 0)[places]
    traces: list[list] = [[], []]
    states = np.concatenate([net.read(padded @ v["into"][k] + v["gate"][k], inside, k, traces[k])
                             for k in range(2)], 2)
    share, pooled = net.pool(states, inside)
    error = ((_sigmoid(pooled @ v["out"] + v["bias"][0]) - labels) / len(labels)).astype(np.float32)
    grads = {k: np.zeros_like(x) for k, x in v.items()}
    grads["out"], grads["bias"][0] = error @ pooled, error.sum()
    to_pooled = error[:, None] * v["out"]
    to_share = (states * to_pooled).sum(2)
    to_heat = share * (to_share - (share * to_share).sum(0))
    grads["focus"] = np.einsum("tb,tbh->h", to_heat, states)
    to_states = share[:, :, None] * to_pooled + to_heat[:, :, None] * v["focus"]
    to_vectors = np.zeros_like(padded)
    for k in range(2):
        recur, back = v["state"][k], np.zeros((places.shape[1], STATE), np.float32)
        for t, old, keep, reset, new, inner in reversed(traces[k]):
            back = back + to_states[t, :, k * STATE:(k + 1) * STATE]
            live = back * inside[t][:, None]
            to_new = live * (1 - keep) * (1 - new * new)
            to_keep = live * (old - new) * keep * (1 - keep)
            to_reset = to_new * inner * reset * (1 - reset)
            to_gates = np.concatenate([to_keep, to_reset, to_new], 1)
            to_inner = np.concatenate([to_keep, to_reset, to_new * reset], 1)
            grads["state"][k] += old.T @ to_inner
            grads["into"][k] += padded[t].T @ to_gates
            grads["gate"][k] += to_gates.sum(0)
            to_vectors[t] += to_gates @ v["into"][k].T
            back = back - live * (1 - keep) + to_inner @ recur.T
    each = np.zeros((len(vectors) + 1, 3 * WIDTH), np.float32)
    np.add.at(each, places, to_vectors)
    of_word, of_stem, of_letters = np.split(each[:-1], 3, axis=1)
    np.add.at(grads["word"], words.hashes, of_word)
    np.add.at(grads["stem"], words.stems, of_stem)
    size = np.diff(words.bounds)
    np.add.at(grads["letters"], words.triples, np.repeat(of_letters / size[:, None], size, 0))
    return grads


def _texts_with(slots: np.ndarray, text: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """By label and slot, how many texts have a word in the slot."""
    size = 1 << WORD_BITS
    pairs = np.unique(text * size + slots)
    toxic = labels[pairs // size] > 0
    return np.stack([np.bincount(pairs[toxic == kind] % size, minlength=size) for kind in (False, True)])


def train(texts: pa.Array, labels: np.ndarray, steps: int = 500, batch: int = 128,
          rate: float = 0.01, decay: float = 1e-3) -> GatedNetwork:
    """Fit the network to texts labelled 0 or 1; the same input gives the same network."""
    net = GatedNetwork.fresh()
    if len(set(labels.tolist())) < 2:
        net.values["out"][:] = 0
        return net
    words = bare_words(find_words(texts))
    spellings, which = Spellings.of(words)
    # How much each stem leans towards toxic texts, by the number of texts that hold it.
    held = _texts_with(spellings.stems[which], words.text_of, labels)
    # Vectors of words and stems in few texts stay near zero, as those of unknown ones are.
    rare = {"stem": held.sum(0) < COMMON,
            "word": _texts_with(spellings.hashes[which], words.text_of, labels).sum(0) < COMMON}
    of = [(labels == kind).sum() for kind in (0, 1)]
    lean = np.maximum(np.log((held[1] + 0.5) / (of[1] + 1)) - np.log((held[0] + 0.5) / (of[0] + 1)), 0)
    lean = np.where(held[1] < 3, 0, lean)[spellings.stems]
    places, text = windows_of(words.first)
    ids = np.append(which, -1)[places]
    positive = labels[text] > 0

    def worst(weight: np.ndarray) -> np.ndarray:
        best = np.full(len(labels), -np.inf)
        np.maximum.at(best, text, weight)
        return weight >= best[text]

    peak = worst(np.append(lean, 0)[ids].sum(1))
    rng = np.random.default_rng(3)
    means = {k: np.zeros_like(x) for k, x in net.values.items()}
    squares = {k: np.zeros_like(x) for k, x in net.values.items()}
    for step in range(1, steps + 1):
        if step % (steps // 5) == 0:  # from now on the network itself tells the worst windows
            peak = worst(net.logits(net.inputs(spellings), ids))
        groups = (peak & positive, batch // 2), (peak & ~positive, batch // 4), (~positive, batch // 4)
        rows = np.concatenate([rng.choice(np.flatnonzero(g), n) for g, n in groups])
        used, local = np.unique(ids[rows], return_inverse=True)
        local = local.reshape(len(rows), WINDOW) - (used[0] < 0)
        used = used[used >= 0]
        grads = _gradients(net, spellings.take(used), local, labels[text[rows]])
        for k, slots in rare.items():
            grads[k][slots] = 0
        for k, g in grads.items():
            g += decay * net.values[k]
            means[k] += 0.1 * (g - means[k])
            squares[k] += 0.01 * (g * g - squares[k])
            net.values[k] -= (rate * (1 - step / steps) * (means[k] / (1 - 0.9 ** step))
                              / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-6))
    return net


def fit_toxicity(documents: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> GatedNetwork:
    """Learn ``labels.toxic`` (0 or 1) from at most ``train_rows`` labelled documents.

    Where an id repeats, the largest label counts; null ids and labels are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("float").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").select("label", "text").toArrow())
    return train(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float32))


def score_toxicity(documents: DataFrame, network: GatedNetwork) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1, higher is more toxic) of every document."""
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(network.score(part.column("text")).astype(float))],
                    ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scores, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a network fitted to the labels outside the held-out fold."""
    documents = read(spark, base_dir, "documents")
    network = fit_toxicity(documents, read(spark, base_dir, "labels").where(~in_fold(4, 2)))
    scored = score_toxicity(documents, network)
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
