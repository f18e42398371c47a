"""Score texts with a class-based word model (Brown classes).

The chance of a word is the chance of its class after the word before it, times the
chance of the word in its class.  A text ends with an end token, which is also what
stands before its first word.  Words are runs without white space, A-Z lower-cased.

* Exchange clustering gives the ``SEEDS`` most frequent words their classes: each word
  in turn moves to the class that raises the likelihood of all word pairs most.
* All other words that occur ``LEAST_COUNT`` times or more move in parallel, each to the
  class that makes its neighbours likeliest: first the ``FREQUENT`` words that every task
  knows, then all others, whose neighbours meet in a shuffle.  So the clustered vocabulary
  grows with the corpus; what goes to every task does not.
* Words seen less often belong to the class of their form (last sign, script, digits,
  length).  Inside it, absolute discounting sets aside the share of words never seen,
  which one unseen word gets.
* What a word tells about the next one is its class if it is among the ``FREQUENT``
  words, else its form.

Null and empty texts are scored as an end token alone.  Rows that share an id are
scored one by one; rows without an id belong to the training text.  Without
training text, all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import in_fold, read, written
from snaplake.llm.words import Words, chunks, find_words, mix

#: Words that are clustered one by one, and the classes of all words.
SEEDS, CLASSES = 2048, 48
#: Words whose counts and classes every task holds.
FREQUENT = 1 << 17
#: Words seen less often have too few neighbours to show their class.
LEAST_COUNT = 3
SWEEPS = 4
_FORMS = 24
_END = CLASSES + _FORMS
_KINDS = _END + 1
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_forms(words: Words, spot: np.ndarray) -> np.ndarray:
    """A number under ``_FORMS`` for the form of the words at ``spot``."""
    if not len(spot):
        return np.zeros(0, np.int64)
    start, end = words.start[spot], words.end[spot]
    last = words.data[end - 1]
    sign = np.where(_LETTER[last], 0, np.where((last == 0x2E) | (last == 0x2C), 1, 2))
    foreign = np.concatenate([[0], np.cumsum((words.data >= 0x80) | ((words.data >= 0x30) & (words.data < 0x3A)))])
    wide = foreign[end] > foreign[start]
    return sign * 8 + wide * 4 + np.clip((end - start) // 4, 0, 3)


def _distinct(part: pa.RecordBatch):
    """A batch's words, its distinct hashes, where each first stands, and which one every word is."""
    words = find_words(part.column("text"))
    keys, where, which = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True)
    return words, keys, where, which


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            words, keys, where, which = _distinct(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(word_forms(words, where).astype(np.int32)),
                 pa.array(np.bincount(which, minlength=len(keys)))], ["word", "form", "n"])


@dataclass
class Frequent:
    """The most frequent words: sorted hashes, counts, ranks by count, and kinds.

    A kind is a class, or ``CLASSES`` + a form for a word without one."""

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    kinds: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in ``words``, -1 if nowhere."""
        if not len(self.words):
            return np.full(len(keys), -1)
        spot = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[spot] == keys, spot, -1)

    def read(self, part: pa.RecordBatch):
        """A batch's words, its distinct hashes, which one every word is, and the place in
        ``words`` and the kind of each distinct word."""
        words, keys, where, which = _distinct(part)
        spot = self.find(keys)
        return words, keys, which, spot, np.where(
            spot >= 0, np.append(self.kinds, 0)[spot], CLASSES + word_forms(words, where))


def _symbols(words: Words, keys: np.ndarray, where: np.ndarray, frequent: Frequent) -> np.ndarray:
    """Each distinct word as its rank if it is clustered, else as ``SEEDS`` + its form."""
    spot = frequent.find(keys)
    rank = np.append(frequent.ranks, SEEDS)[spot]
    return np.where(rank < SEEDS, rank, SEEDS + word_forms(words, where))


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
    """The values of all texts in one row, each text followed by ``end``."""
    out = np.full(len(values) + len(first) - 1, end)
    out[np.arange(len(values)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = values
    return out


def _count_pairs(frequent: Frequent):
    size = SEEDS + _FORMS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words, keys, where, which = _distinct(part)
                row = _with_ends(_symbols(words, keys, where, frequent)[which], words.first, size - 1)
                pairs, n = np.unique(np.append(size - 1, row[:-1]) * size + row, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["cell", "n"])
    return run


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, movable: int, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word: the first ``movable`` share ``classes``, each other has its own.

    ``pairs[v, w]`` counts word w after word v; words are in order of frequency.
    """
    size = len(pairs)
    assigned = np.concatenate([np.arange(movable) % classes, classes + np.arange(size - movable)])
    total = classes + size - movable
    member = np.zeros((size, total))
    member[np.arange(size), assigned] = 1
    after = pairs @ member          # after[w, c]: class c after word w
    before = pairs.T @ member       # before[w, c]: class c before word w
    between = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for w in range(movable):
            old, right, left, own = assigned[w], after[w].copy(), before[w].copy(), pairs[w, w]
            right[old] -= own
            left[old] -= own
            between[old] -= right
            between[:, old] -= left
            between[old, old] -= own
            rows, columns = between[:classes], between[:, :classes].T
            gain = (_xlogx(rows + right) - _xlogx(rows)).sum(1) + (_xlogx(columns + left) - _xlogx(columns)).sum(1)
            inner = between.diagonal()[:classes]
            right_in, left_in = right[:classes], left[:classes]
            gain += (_xlogx(inner + right_in + left_in + own) + _xlogx(inner)
                     - _xlogx(inner + right_in) - _xlogx(inner + left_in))
            for sums, add in ((rows.sum(1) + left_in, right.sum() + own),
                              (columns.sum(1) + right_in, left.sum() + own)):
                gain -= _xlogx(sums + add) - _xlogx(sums)
            new = int(np.argmax(gain))
            between[new] += right
            between[:, new] += left
            between[new, new] += own
            if new != old:
                moved += 1
                assigned[w] = new
                follows, leads = pairs[w], pairs[:, w]
                after[:, old] -= leads
                after[:, new] += leads
                before[:, old] -= follows
                before[:, new] += follows
        if not moved:
            break
    return assigned


def _count_neighbours(frequent: Frequent):
    """How often each frequent word that still needs a class has each kind before (codes
    under ``_KINDS``) and after it."""
    movable = np.append((frequent.ranks >= SEEDS) & (frequent.counts >= LEAST_COUNT), False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(frequent.words), 2 * _KINDS), np.int32)
        for batch in batches:
            for part in chunks(batch):
                words, _, which, spot, kinds = frequent.read(part)
                row = _with_ends(kinds[which], words.first, _END)
                place = _with_ends(spot[which], words.first, -1)
                own = np.flatnonzero(movable[place])
                np.add.at(counts, (place[own], np.where(own, row[own - 1], _END)), 1)
                np.add.at(counts, (place[own], _KINDS + row[own + 1]), 1)
        for at in range(0, len(counts), 1 << 12):
            word, code = np.nonzero(counts[at:at + (1 << 12)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(word + at), pa.array(code.astype(np.int32)), pa.array(counts[word + at, code].astype(np.int64))],
                ["word", "code", "n"])
    return run


def _count_rare(frequent: Frequent):
    """How often each kind stands before each other word.  Frequent words are counted by
    kind alone: ``form`` is -1, and ``word`` a number for both kinds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(_KINDS * _KINDS, np.int64)
        names = ["word", "form", "code", "n"]
        for batch in batches:
            for part in chunks(batch):
                words, keys, which, spot, kinds = frequent.read(part)
                row = _with_ends(kinds[which], words.first, _END)
                before = np.append(_END, row[:-1])
                place = _with_ends(np.where(spot < 0, np.arange(len(spot)), -1)[which], words.first, -1)
                rare = place >= 0
                pairs += np.bincount(before[~rare] * _KINDS + row[~rare], minlength=len(pairs))
                cells, n = np.unique(place[rare] * _KINDS + before[rare], return_counts=True)
                word, code = np.divmod(cells, _KINDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[word].view(np.int64)), pa.array((kinds[word] - CLASSES).astype(np.int32)),
                     pa.array(code.astype(np.int32)), pa.array(n)], names)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(np.full(len(found), -1, np.int32)),
             pa.array((found // _KINDS).astype(np.int32)), pa.array(pairs[found])], names)
    return run


def class_weights(between: np.ndarray) -> np.ndarray:
    """What a neighbour of each code says for each class; ``between[a, b]`` counts kind b after kind a.

    The class of most weight is the one in which the word and its neighbours are likeliest."""
    single = between.sum(0) + 1.0
    smooth = between + 0.5 * single / single.sum()
    chance = np.log(smooth / smooth.sum(1, keepdims=True))
    return np.concatenate([(chance - np.log(single))[:, :CLASSES], chance[:CLASSES].T])


def _place(weights: np.ndarray):
    """Add the ``kind`` of words, given the codes of their neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("neighbours")
            code, n = (lists.flatten().field(i).to_numpy() for i in (0, 1))
            counts = np.zeros((batch.num_rows, len(weights)))
            np.add.at(counts, (np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy()), code), n)
            form, word = batch.column("form").to_numpy(), batch.column("word").to_numpy()
            kind = np.where(batch.column("n").to_numpy() >= LEAST_COUNT, (counts @ weights).argmax(1), CLASSES + form)
            kind = np.where(form < 0, word % _KINDS, kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(kind.astype(np.int32))], [*batch.schema.names, "kind"])
    return run


def place_words(neighbours: DataFrame, weights: np.ndarray) -> DataFrame:
    """The ``kind`` of each ``word``, from rows of ``word``, ``form``, neighbour's ``code`` and count ``n``.

    The rows of a word meet once; they are few, as frequent words are counted by task."""
    listed = (neighbours.repartition("word").groupBy("word", "form", "code").agg(F.sum("n").alias("n"))
              .groupBy("word", "form").agg(F.sum("n").alias("n"), F.collect_list(F.struct("code", "n")).alias("neighbours")))
    return listed.mapInArrow(
        _place(weights), "word long, form int, n long, neighbours array<struct<code: int, n: bigint>>, kind int")


@dataclass
class ClassModel:
    """All that scoring a text takes, but for the words beyond the frequent ones."""

    frequent: Frequent
    transitions: np.ndarray   # log10 of the chance of a kind after a kind
    emissions: np.ndarray     # log10 of the chance of a frequent word in its kind
    tokens: np.ndarray        # of each kind
    discounts: np.ndarray     # of each form: what its words give to unseen ones
    unseen: np.ndarray        # of each form: log10 of the chance of an unseen word
    ends: int                 # training texts
    words: int                # distinct training words
    total: int                # training tokens


def _matrix(rows: DataFrame, size: int) -> np.ndarray:
    """Sums of ``n`` by ``cell``, for under ``size ** 2`` cells."""
    counted = rows.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cells = np.zeros(size * size)
    cells[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return cells.reshape(size, size)


def seed_classes(texts: DataFrame, frequent: Frequent) -> np.ndarray:
    """Give the seeds their classes; returns how often each kind follows each."""
    size = SEEDS + _FORMS + 1
    pairs = _matrix(texts.mapInArrow(_count_pairs(frequent), "cell long, n long"), size)
    kinds = exchange(pairs, SEEDS, CLASSES)
    seeds = frequent.ranks < SEEDS
    frequent.kinds[seeds] = kinds[frequent.ranks[seeds]]
    member = np.zeros((size, _KINDS))
    member[np.arange(size), kinds] = 1
    return member.T @ pairs @ member


def fit_classes(texts: DataFrame, vocabulary: DataFrame) -> tuple[ClassModel, DataFrame]:
    """Cluster the words of ``texts``; ``vocabulary`` has their ``word``, ``form`` and count ``n``.

    Returns the model and, for the words beyond the frequent ones, ``word``, ``n`` and ``kind``."""
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    keys, counts, forms = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), top["form"].to_numpy()
    order = np.argsort(keys)
    frequent = Frequent(keys[order], counts[order], order, CLASSES + forms[order].astype(np.int64))
    weights = class_weights(seed_classes(texts, frequent))

    neighbours = texts.mapInArrow(_count_neighbours(frequent), "word long, code int, n long")
    placed = place_words(neighbours.withColumn("form", F.lit(0)), weights).select("word", "kind").toArrow()
    frequent.kinds[placed["word"].to_numpy()] = placed["kind"].to_numpy()
    rare = written(place_words(texts.mapInArrow(_count_rare(frequent), "word long, form int, code int, n long"), weights),
                   "class-model")
    between = _matrix(rare.select("kind", F.inline("neighbours")).select(
        (F.col("code") * _KINDS + F.col("kind")).alias("cell"), "n"), _KINDS)
    tokens = between.sum(0)
    kinds = (between > 0).sum(1, keepdims=True) + 1.0
    transitions = (between + kinds * (tokens + 0.5) / (tokens + 0.5).sum()) / (between.sum(1, keepdims=True) + kinds)

    # Words without a class, by form.
    distinct = vocabulary.count()
    words, once, twice = stats = np.zeros((3, _FORMS))
    for row in vocabulary.where(F.col("n") < LEAST_COUNT).groupBy("form").agg(
            F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once"),
            F.count_if(F.col("n") == 2).alias("twice")).collect():
        stats[:, row["form"]] = row["words"], row["once"], row["twice"]
    head, head_forms = counts[:SEEDS], forms[:SEEDS]
    for row, weight in zip(stats, (head < LEAST_COUNT, head == 1, head == 2), strict=True):
        row -= np.bincount(head_forms, weight, _FORMS)
    discounts = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
    in_form = tokens[CLASSES:_END]
    unseen = np.where(words > 0, discounts * words / np.maximum(in_form, 1), 1.0)
    given = np.append(np.zeros(CLASSES), discounts)[frequent.kinds]
    emissions = np.log10((frequent.counts - given) / tokens[frequent.kinds])
    model = ClassModel(frequent, np.log10(transitions), emissions, tokens, discounts, np.log10(unseen),
                       int(tokens[_END]), distinct, int(tokens.sum()))
    return model, rare.where("form >= 0").select("word", "n", "kind")


def _score(model: ClassModel):
    """A row for each text with what its frequent words give, and one for each other word."""
    frequent = model.frequent
    per_word = np.stack([np.append(np.log10(frequent.counts + 1), 0), np.append(model.emissions, 0),
                         np.append(np.ones(len(model.emissions)), 0)], 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words, keys, which, spot, kinds = frequent.read(part)
                row = _with_ends(kinds[which], words.first, _END)
                before = np.append(_END, row[:-1])
                known_here = _with_ends(spot[which] >= 0, words.first, 1).astype(bool)
                steps = np.where(known_here, model.transitions[before, row], 0)
                chance = np.add.reduceat(steps, words.first[:-1] + np.arange(part.num_rows))
                sums = np.concatenate([np.zeros((1, 3)), np.cumsum(per_word[spot][which], 0)])
                base, emitted, known = (sums[words.first[1:]] - sums[words.first[:-1]]).T
                rare, places = np.flatnonzero(spot[which] < 0), np.flatnonzero(~known_here)
                gap, none = np.zeros(len(rare)), pa.nulls(len(rare), pa.int64())
                # A text's own row has a key of its own, so that no key is frequent in the join.
                rows = part.column("row").to_numpy()
                own = mix(rows.astype(np.uint64) + np.uint64(1 << 63))
                ends = np.full(len(rows), -1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([rows[words.text_of[rare]], rows])),
                    pa.concat_arrays([none, part.column("doc_id")]),
                    pa.array(np.concatenate([keys[which[rare]], own]).view(np.int64)),
                    pa.array(np.concatenate([row[places] - CLASSES, ends]).astype(np.int32)),
                    pa.array(np.concatenate([before[places], ends]).astype(np.int32)),
                    pa.array(np.concatenate([gap, words.counts + 1]).astype(np.int64)),
                    pa.array(np.concatenate([gap, np.round(known) + (model.ends > 0)]).astype(np.int64)),
                    pa.array(np.concatenate([gap, base + np.log10(model.ends + 1)])),
                    pa.array(np.concatenate([gap, chance + emitted]))],
                    ["row", "doc_id", "word", "form", "before", "tokens", "known", "base", "score"])
    return run


def _looked_up(values: np.ndarray, at: Column) -> Column:
    """The value at a place of a constant array."""
    return F.get(F.split(F.lit(",".join(map(repr, values.reshape(-1).tolist()))), ",").cast("array<double>"), at)


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where ``training`` holds; score all rows.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (log10 chance by single words with add-one smoothing) and
    ``score`` (by the class model).
    """
    texts = documents.where(training).select("text")
    vocabulary = written(texts.mapInArrow(_count_words, "word long, form int, n long")
                         .groupBy("word").agg(F.min("form").alias("form"), F.sum("n").alias("n")), "class-model")
    model, others = fit_classes(texts, vocabulary)

    parts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _score(model), "row long, doc_id long, word long, form int, before int, tokens long, known long, "
                       "base double, score double")
    seen, rare, form = F.col("n").isNotNull(), F.col("form") >= 0, F.col("form")
    kind = F.coalesce("kind", form + CLASSES)
    given = F.when(kind < CLASSES, 0.0).otherwise(_looked_up(model.discounts, form))
    word = (F.when(seen, F.log10((F.col("n") - given) / _looked_up(model.tokens, kind)))
            .otherwise(_looked_up(model.unseen, form)))
    step = _looked_up(model.transitions, F.col("before") * _KINDS + kind)
    scored = (parts.join(others, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + (rare & seen).cast("int")).alias("n_known"),
        F.sum(F.col("base") + F.when(rare & seen, F.log10(F.col("n") + 1)).otherwise(0.0)).alias("base"),
        F.sum(F.col("score") + F.when(rare, step + word).otherwise(0.0)).alias("score")))
    space = model.total + model.words + (model.ends > 0) + 1
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                         (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(space)))).alias("base_score"),
                         "score" if model.total else F.lit(0.0).alias("score"))


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model learnt outside the held-out fold."""
    scored = score_texts(read(spark, base_dir, "documents"), ~in_fold(7, 2))
    return scored.select("doc_id", in_fold(7, 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
