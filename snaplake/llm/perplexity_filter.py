"""Quality rules: repetition, length, and a band of perplexity for each language.

Spark counts all runs of four bytes in the corpus.  Every byte is a symbol of its own,
so letters of all scripts, capitals and signs are told apart.  Texts of one language
share most of their runs, so there are few new ones as a corpus grows.  The counts make
a modified Kneser-Ney model, kept in arrays of sorted run codes.  A text's perplexity is
taken by word: words with signs stuck to them or unlikely letters raise it, filler
and endless short words lower it.

Each language has its own band around its median perplexity, ``WIDTH`` times the
spread of its middle half to either side and at least ``LEAST_WIDTH`` of the
median.  Documents outside the band are rejected, as are those with fewer than
``LEAST_WORDS`` words or with more than half of their words in repeated runs of
three.  Documents without a language form a group of their own.

Null texts have no words, so they are rejected.  Repeated rows count as often as
they occur, and each keeps its row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import read, written
from snaplake.llm.words import Words, chunks, find_words, mix, shingles

ORDER = 4
BITS = 8
LEAST_WORDS = 50
REPEATED_PERCENT = 50
WIDTH = 2.6
LEAST_WIDTH = 0.05
_SPACE = 0x20


def runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, the code of the ``ORDER`` bytes up to it; a text starts after spaces."""
    pad = ORDER - 1
    texts = len(offsets) - 1
    symbols = np.full(len(data) + pad * texts, _SPACE, np.uint8)
    spots = np.arange(len(data)) + np.repeat(pad * np.arange(1, texts + 1), np.diff(offsets))
    symbols[spots] = data
    codes = np.zeros(len(symbols), np.uint32)
    for back in range(pad, -1, -1):
        codes <<= BITS
        codes[back:] += symbols[:len(symbols) - back]
    return codes[spots]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        for part in chunks(batch):
            words = find_words(part.column("text"))
            found, n = np.unique(runs(words.data, words.offsets), return_counts=True)
            known, which = np.unique(np.concatenate([known, found]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, n]), len(known)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(known.astype(np.int64)), pa.array(counts)], ["run", "n"])


@dataclass
class KneserNey:
    """Modified Kneser-Ney: for each order, sorted run codes with log2 chances, and
    sorted contexts with the log2 weight of the order below."""

    runs: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    def log_chance(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log2 of the chance of each run's last symbol after the ones before it."""
        if not order:
            return np.full(len(codes), -float(BITS))
        known, chances = self.runs[order - 1], self.chances[order - 1]
        out = np.zeros(len(codes))
        spot = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hit = known[spot] == codes
        out[hit] = chances[spot[hit]]
        missed = codes[~hit]
        if len(missed):
            contexts = self.contexts[order - 1]
            spot = np.minimum(np.searchsorted(contexts, missed >> BITS), len(contexts) - 1)
            weight = np.where(contexts[spot] == missed >> BITS, self.weights[order - 1][spot], 0.0)
            out[~hit] = weight + self.log_chance(missed & ((1 << BITS * (order - 1)) - 1), order - 1)
        return out


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> KneserNey:
    """Build the model from sorted run codes and how often each occurs (one at least)."""
    levels = [(codes, counts)]
    for order in range(ORDER - 1, 0, -1):  # lower orders count the symbols seen before a run
        levels.append(np.unique(levels[-1][0] & ((1 << BITS * order) - 1), return_counts=True))
    model = KneserNey([], [], [], [])
    for order, (keys, n) in enumerate(reversed(levels), 1):
        of = [max(int((n == k).sum()), 1) for k in range(1, 5)]
        share = of[0] / (of[0] + 2 * of[1])
        cuts = np.array([np.clip(k - (k + 1) * share * of[k] / of[k - 1], 0.1, k - 0.1) for k in (1, 2, 3)])
        cut = cuts[np.minimum(n, 3) - 1]
        contexts, which = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(which, n)
        weight = np.bincount(which, cut) / total
        below = 2.0 ** model.log_chance(keys & ((1 << BITS * (order - 1)) - 1), order - 1)
        model.runs.append(keys)
        model.chances.append(np.log2((n - cut) / total[which] + weight[which] * below))
        model.contexts.append(contexts)
        model.weights.append(np.log2(weight))
    return model


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def repeated_lines(words: Words) -> np.ndarray:
    """Each text's lines that hold a word and equal an earlier line."""
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 0x0A)
    start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    start = start[start < len(data)]
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)],
                     offsets[np.searchsorted(offsets, start, "right")])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    text = np.searchsorted(offsets, start, "right") - 1
    lines = Words(data, offsets, start, end, np.searchsorted(start, offsets)).hashes()
    first = np.unique(mix(lines + text.astype(np.uint64)), return_index=True)[1]
    again = np.ones(len(lines), np.int64)
    again[first] = 0
    return np.bincount(text, again, len(offsets) - 1).astype(np.int64)


def repeated_words(words: Words) -> np.ndarray:
    """Each text's words in runs of three that the text holds twice or more."""
    windows, bounds = shingles(words.hashes(), words.first, 3)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    _, which, n = np.unique(mix(windows + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    spot = (np.arange(len(windows)) + np.repeat(words.first[:-1] - bounds[:-1], counts))[n[which] > 1]
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[spot + k] = True
    return _sums(covered, words.first)


_SIGN = np.zeros(256, bool)
_SIGN[[*b"#*$%&|<>"]] = True
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_CHARACTER[[0x20, *range(0x09, 0x0E)]] = False
_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, bits double"


def _measure(model: KneserNey):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = find_words(part.column("text"))
                data, offsets = words.data, words.offsets
                found, which = np.unique(runs(data, offsets), return_inverse=True)
                bits = -_sums(model.log_chance(found.astype(np.int64))[which], offsets) if len(found) else np.zeros(part.num_rows)
                measures = [words.counts, _sums(_CHARACTER[data], offsets), _sums(_SIGN[data], offsets),
                            repeated_lines(words), repeated_words(words), bits / np.maximum(words.counts, 1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("lang"), *map(pa.array, measures)],
                    ["doc_id", "lang", *(m.split()[0] for m in _MEASURES.split(", "))])
    return run


def judge_quality(documents: DataFrame) -> DataFrame:
    """Each document's measures, ``perplexity`` by word, ``base_failed`` and ``kept``."""
    counted = (documents.select("text").mapInArrow(_count_runs, "run long, n long")
               .groupBy("run").agg(F.sum("n").alias("n")).orderBy("run").toArrow())
    model = kneser_ney(counted["run"].to_numpy(), counted["n"].to_numpy())
    kind = documents.schema["doc_id"].dataType.simpleString()
    measured = written(documents.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        _measure(model), f"doc_id {kind}, lang string, {_MEASURES}"), "perplexity-filter")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))
    measured = measured.withColumn("base_failed", failed)
    quarter = F.percentile_approx("bits", [0.25, 0.5, 0.75], 10000)
    bands = (measured.where("not base_failed").groupBy(F.col("lang").alias("of_lang")).agg(quarter.alias("q"))
             .select("of_lang", F.col("q")[1].alias("middle"), F.greatest(
                 WIDTH * (F.col("q")[2] - F.col("q")[0]), LEAST_WIDTH * F.col("q")[1]).alias("width")))
    inside = F.abs(F.col("bits") - F.col("middle")) <= F.col("width")
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
            .withColumn("perplexity", F.pow(F.lit(2.0), "bits"))
            .drop("of_lang", "middle", "width", "bits"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by the rules and by perplexity."""
    return judge_quality(read(spark, base_dir, "documents")).drop("lang")
