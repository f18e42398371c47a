"""Find documents that hold benchmark passages, even with some words changed.

Spaced seeds: a mask looks at some word positions of a stretch and ignores the
rest, so a changed word in an ignored place does no harm.  Each document stretch
and each benchmark stretch is hashed through every mask; where the hashes meet,
the words around the hit are compared one by one.  A document overlaps an item
when, of ``STRETCH`` consecutive words of the item (all of them in a shorter
one), at least ``SIMILARITY`` percent stand in the document at the same distance
from each other.  The two masks find every such stretch with up to two changed
words.

Items shorter than a stretch are cut into one run of words more than may change,
so one run always stays whole and leads to the item.  Items with fewer words than
a mask spans are found as exact copies only.

Everything stays in DataFrame operations, without a shuffle of texts.  Up to
``SEEDS`` rows of seeds are broadcast, each with the few words around it, and
documents are read once.  Of a larger benchmark only the hashes are broadcast; the
hits, with the words near them, are then joined to its seeds in a shuffle.  Beyond
``HASHES`` they are broadcast one block after another, with one reading of the
documents for each, so memory stays bounded however large the benchmark is.

Words are runs without white space, A-Z lower-cased.  Null or empty texts overlap
with nothing.  Rows without an id have no row in the result; repeated rows of one
id count as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.corpus import read, written

STRETCH = 13
SIMILARITY = 80
#: Word positions that each mask looks at.
MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 3, 5, 6, 7))
SPAN = 8
#: Benchmark seeds in one broadcast with their words, at most.
SEEDS = 200_000
#: Hashes of seeds in one broadcast, at most.
HASHES = 2_000_000


def _word_hashes(text: Column) -> Column:
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.split(lower, r"[\x20\x09-\x0D]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _run_hash(words: str, at: Column, width: int) -> Column:
    return F.xxhash64(F.lit(-width), *(F.get(words, at + k) for k in range(width)))


def _seeds(rows: DataFrame, words: str, at: str, widths: Sequence[int] = ()) -> DataFrame:
    """One row for each stretch and mask, and for each run of so many words, with its hash as ``seed``."""
    last = F.size(words) - min([SPAN, *widths])
    # Not a filter: it would be moved to before the words are made, and split each text once more.
    stretches = rows.withColumn(at, F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    hashed = [F.xxhash64(F.lit(k), *(F.get(words, F.col(at) + p) for p in mask))
              for k, mask in enumerate(MASKS)]
    return stretches.withColumn("seed", F.explode(F.array(*hashed, *(_run_hash(words, F.col(at), w) for w in widths))))


def short_runs(length: int) -> list[tuple[int, int]]:
    """Start and width of the runs that lead to an item of so many words."""
    count = 1 + (length * (100 - SIMILARITY) // 100 if length >= SPAN else 0)
    cuts = [length * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _short_seeds(items: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """The seeds of the items that have one of these numbers of words."""
    runs = F.lit(None)
    for length in lengths:
        runs = F.when(F.size("item_words") == length, F.array(*(
            F.struct(F.lit(a).alias("item_at"), _run_hash("item_words", F.lit(a), width).alias("seed"))
            for a, width in short_runs(length)))).otherwise(runs)
    return items.withColumn("run", F.explode(runs)).select("item_id", "item_words", "run.item_at", "run.seed")


def _near_hit(seeds: DataFrame) -> DataFrame:
    """Keep of each item only the words of the stretches that can hold the hit."""
    first = F.greatest(F.lit(0), F.col("item_at") + SPAN - STRETCH)
    return seeds.select("item_id", F.slice("item_words", first + 1, F.least(
        F.col("item_at") + STRETCH, F.size("item_words")) - first).alias("item_words"),
        (F.col("item_at") - first).alias("item_at"), "seed")


def _hits(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Where documents and items share a seed, with the words ``near`` it, from word ``first`` on.

    All hits of a document wait in memory together, so none carries the whole text.
    """
    first = F.greatest(F.lit(0), F.col("at") - STRETCH)
    near = [first.alias("first"), F.slice("words", first + 1, F.col("at") + STRETCH - first).alias("near")]
    if seeds.count() <= SEEDS:
        return texts.join(F.broadcast(seeds), "seed").select("doc_id", "at", *near, "item_id", "item_words", "item_at")
    hashes = seeds.select("seed").distinct()
    blocks = -(-hashes.count() // HASHES)
    found = []
    for block in range(blocks):
        part = hashes.where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == block)
        hits = texts.join(F.broadcast(part), "seed", "left_semi").select("doc_id", "at", *near, "seed")
        # Written, a block's hashes leave memory before those of the next come.
        found.append(hits if blocks == 1 else written(hits, "benchmark_hits"))
    # A benchmark of a few MB makes many times that in seeds, so its size must not lead to a broadcast.
    return reduce(DataFrame.union, found).join(seeds.hint("merge"), "seed")


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item that overlap.

    ``similarity`` is the best share of equal words in a stretch; ``first_word``
    and ``last_word`` bound the overlap in the document, counted from 0.
    """
    items = (benchmark.where("item_id is not null and text is not null")
             .select("item_id", _word_hashes(F.col("text")).alias("item_words")))
    size = F.size("item_words")
    lengths = sorted(r[0] for r in items.where((size > 0) & (size < STRETCH)).select(size).distinct().collect())
    seeds = _near_hit(_seeds(items.where(size >= STRETCH), "item_words", "item_at"))
    if lengths:
        seeds = seeds.union(_short_seeds(items, lengths))
    texts = _seeds(documents.where("doc_id is not null and text is not null")
                   .select("doc_id", _word_hashes(F.col("text")).alias("words")), "words", "at",
                   sorted({width for n in lengths for _, width in short_runs(n)}))
    hits = _hits(texts, seeds.distinct()).withColumn("length", F.least(F.lit(STRETCH), size))

    # Every stretch of the item that holds the whole hit.
    last = F.least(F.col("item_at"), size - F.col("length"))
    begins = F.sequence(F.least(last, F.greatest(F.lit(0), F.col("item_at") + SPAN - F.col("length"))), last)
    place = F.col("at") - F.col("item_at") + F.col("begin")
    equal = F.aggregate(
        F.zip_with(F.slice("near", F.col("place") - F.col("first") + 1, F.col("length")),
                   F.slice("item_words", F.col("begin") + 1, F.col("length")),
                   lambda x, y: F.when(x == y, 1).otherwise(0)),
        F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0)))
    return (hits.withColumn("begin", F.explode(begins)).withColumn("place", place)
            .where("place >= 0").withColumn("equal", equal)
            .where(F.col("equal") * 100 >= F.col("length") * SIMILARITY)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.col("equal") / F.col("length")).alias("similarity"),
                 F.min("place").alias("first_word"),
                 F.max(F.col("place") + F.col("length") - 1).alias("last_word")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the place."""
    return benchmark_overlaps(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
