"""Mix sources to target weights by weighted fair queueing.

Every source plays its documents in a shuffled but fixed order, and again from
the start when its target exceeds its size.  A document's virtual finish time is
the number of words its source has played up to its end, divided by the source's
target.  The mix is all documents in order of that time, cut at the total
budget: sources with more weight advance faster, and all reach their targets
together.  The document that a source is playing at the cut counts up to there.

Running totals never gather a source in one task: documents fall into slots by
hashed order (or by finish time), slots are summed, and only the documents of one
slot are ordered against each other.

Null or empty texts have size 0 and are never taken.  Rows without a source form
one of their own.  Rows that share an id are separate documents, unless they are
equal in source and size too, when they share one place in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.llm.corpus import WORD, read, written

#: Slots that order the documents of a source; the mix's time has 16 times as many.
SLOTS = 1 << 12
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Each source's ``target`` in words, from one row of ``source`` and ``source_size`` each.

    Sources in order of code point, null last, take ``weights`` in turn and share
    ``share`` of all words.  A target stops at ``most`` times the source's size;
    the excess is shared again by weight.  This raises one common level until the
    budget is spent: sources whose limit lies under the level stop there.
    """
    named = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = ((F.row_number().over(named) - 1) % len(weights)).cast("int")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "limit")
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    # With the sources before it at their limits, each source implies a level; the largest is the true one.
    return (sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("level", (F.sum("source_size").over(everywhere) * F.lit(float(share)) - full) / rest)
            .withColumn("target", F.least("limit", F.max("level").over(everywhere) * F.col("weight")))
            .select("source", "source_size", "weight", "target"))


def _running(rows: DataFrame, keys: list[str], slot: str, order: Sequence[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same keys that come earlier.

    Rows are ordered by ``slot`` and then by ``order``.
    """
    earlier = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = (rows.groupBy(*keys, slot).agg(F.sum(value).alias("total"))
             .withColumn("offset", F.coalesce(F.sum("total").over(earlier), F.lit(0))).drop("total")
             .withColumnsRenamed({k: f"of_{k}" for k in [*keys, slot]}))
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in [*keys, slot]]
    inside = Window.partitionBy(*keys, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(slots, same)
            .withColumn("before", F.col("offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .select(*rows.columns, "before"))


def mix_order(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
              most: float = MOST_REPEATS, seed: int = 42) -> DataFrame:
    """The mix: a row for each time that a document is played, with its place ``at`` in words.

    ``words`` is what the mix takes of that copy, ``digest`` a hash of id and text.  A document that is never
    played has one row with 0 words and no place.
    """
    sized = written(documents.select(
        "doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("doc_id", "text").alias("digest"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("row", F.monotonically_increasing_id()), "source-mix")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = round(share * (sizes.agg(F.sum("source_size")).first()[0] or 0))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "name")

    place = F.xxhash64(F.lit(seed), "doc_id")
    queued = _running(sized.withColumn("place", place).withColumn("slot", F.shiftrightunsigned(place, 52)),
                      ["source"], "slot", ["place", "doc_id", "size", "row"], "size")
    queued = queued.join(targets, F.col("source").eqNullSafe(F.col("name")))
    start = F.col("before") + F.col("play") * F.col("source_size")
    plays = F.when((F.col("size") > 0) & (F.col("target") > F.col("before")),
                   F.sequence(F.lit(0), F.floor((F.col("target") - F.col("before")) / F.col("source_size")).cast("int")))
    played = (queued.select("row", "doc_id", "digest", "source", "size", "source_size", "target", "before",
                            F.explode_outer(plays).alias("play"))
              .withColumn("words", F.when(F.col("play").isNull(), 0).otherwise(F.greatest(
                  F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))))
              .withColumn("finish", (start + F.col("words")) / F.col("target")))
    # Documents that are never played add no words; slots of their own, below 0, spread them.
    slot = F.coalesce(F.floor(F.col("finish") * (SLOTS * 16)), -1 - F.pmod(F.xxhash64("row"), F.lit(SLOTS * 16)))
    timed = _running(played.withColumnRenamed("before", "queue").withColumn("slot", slot),
                     [], "slot", ["finish", "source", "queue", "play", "row"], "words")
    left = F.greatest(F.lit(0), F.lit(budget) - F.col("before"))
    return (timed.withColumn("words", F.least("words", left))
            .withColumn("at", F.when(F.col("words") > 0, F.col("before")))
            .select("row", "doc_id", "digest", "source", "size", "source_size", "target", "play", "words", "at"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    mixed = mix_order(read(spark, base_dir, "documents"))
    return (mixed.groupBy("row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("at").alias("first_at")).drop("row"))
