"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

A document's set holds its distinct shingles of ``width`` words, lower-cased
A-Z; with fewer words the whole sequence is its one shingle, and without words
(or with a null text) the set is empty and linked with nothing.  Two documents
are linked when their sets' Jaccard similarity reaches ``similarity`` percent.

1. One pass sketches every set.  Documents with the same set (one digest of
   the whole set) become one, so exact copies cost one row, however many.
2. Bands of the sketch put similar sets into buckets; buckets with the same
   members are compared once.
3. Each bucket compares the full sets of its members and passes on one link for
   each document it connects, never all pairs.  A bucket of more than ``BLOCK``
   documents or ``BLOCK_SHINGLES`` shingles is compared in blocks, each together with
   one document that all blocks of the bucket share.
4. Connected components give every document the smallest id it reaches.  Look-alikes
   are one component by now.  Where the members of a bucket are still in several, all
   outside the largest one are compared with all others too, so no link is lost.

With 40 bands of 6, two sets at similarity 0.8 meet in no bucket with a chance
of 5 in a million, and closer ones less.  Rows that share an id count as one
document; rows without an id are linked with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.components import components
from snaplake.llm.corpus import read, written
from snaplake.llm.sketches import band_keys, sketch
from snaplake.llm.words import chunks, find_words, mix, shingles

BANDS, ROWS = 40, 6
#: Documents of one bucket, and their shingles, that one comparison holds at once.
BLOCK, BLOCK_SHINGLES = 500, 1 << 21
#: Documents in one numpy step: their number leads the 52-bit shingle hashes.
_TEXTS = 4096


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted, as 52-bit hashes, and its range of them."""
    words = find_words(texts)
    hashes = words.hashes(lower=True)
    joined, bounds = shingles(hashes, words.first, width)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    few = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(few):
        whole = mix(np.array([int(np.bitwise_xor.reduce(mix(
            hashes[words.first[i]:words.first[i + 1]] + np.arange(words.counts[i], dtype=np.uint64))))
            for i in few], np.uint64))
        joined, owner = np.concatenate([joined, whole]), np.concatenate([owner, few])
    keys = np.sort((owner.astype(np.uint64) << np.uint64(52)) | (joined >> np.uint64(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    ranges = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), ranges


def _small_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, size=1 << 20):
            for at in range(0, part.num_rows, _TEXTS - 1):
                yield part.slice(at, _TEXTS - 1)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small_chunks(batches):
            sets, bounds = shingle_sets(part.column("text"), width)
            counts = np.diff(bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(salt)))])
                    for salt in (1, 2)]
            digests = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
            keys = band_keys(sketch(sets, bounds, BANDS * ROWS), ROWS).view(np.int64)
            spans = np.concatenate([[0], np.cumsum(np.where(counts > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), *digests,
                 pa.ListArray.from_arrays(pa.array(spans), pa.array(keys[counts > 0].reshape(-1)))],
                ["doc_id", "n_shingles", "digest1", "digest2", "bands"])
    return run


def _set_rows(width: int):
    """A row with the document's set for each group that compares it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _small_chunks(batches):
            sets, bounds = shingle_sets(part.column("text"), width)
            blobs = pa.array([sets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                             pa.binary())
            groups = part.column("groups")
            row = pa.array(np.repeat(np.arange(part.num_rows), groups.value_lengths().to_numpy()))
            for at in range(0, len(row), 1000):
                rows = row.slice(at, 1000)
                yield pa.RecordBatch.from_arrays(
                    [groups.flatten().slice(at, 1000), part.column("doc_id").take(rows), blobs.take(rows)],
                    ["group", "doc_id", "shingles"])
    return run


def linked(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set, the first set that it reaches through links."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    reached = np.arange(count)
    mark = np.zeros(len(values), bool)
    for i in range(count - 1):
        if (reached[i + 1:] == reached[i]).all():
            continue
        own = codes[bounds[i]:bounds[i + 1]]
        mark[own] = True
        common = np.add.reduceat(mark[codes[bounds[i + 1]:]], bounds[i + 1:-1] - bounds[i + 1],
                                 dtype=np.int64)
        mark[own] = False
        near = 100 * common >= similarity * (sizes[i] + sizes[i + 1:] - common)
        joined = np.unique(np.append(reached[i + 1:][near], reached[i]))
        if len(joined) > 1:
            reached[np.isin(reached, joined)] = joined[0]
    return reached


def _links(similarity: int):
    """Compare the sets of each group; the rows come sorted by group."""
    def compare(ids: list, blobs: list) -> tuple[list, list]:
        if len(ids) < 2:
            return [], []
        reached = linked([np.frombuffer(b, np.uint64) for b in blobs], similarity)
        moved = np.flatnonzero(reached != np.arange(len(ids)))
        return [ids[k] for k in moved], [ids[reached[k]] for k in moved]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, blobs = None, [], []
        for batch in batches:
            u, v = [], []
            for key, doc, blob in zip(*(batch.column(c).to_pylist() for c in
                                        ("group", "doc_id", "shingles")), strict=True):
                if key != group:
                    found = compare(ids, blobs)
                    u += found[0]
                    v += found[1]
                    group, ids, blobs = key, [], []
                ids.append(doc)
                blobs.append(blob)
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])
        u, v = compare(ids, blobs)
        yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])
    return run


def _compared(documents: DataFrame, groups: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links found by comparing the documents of each ``group``.

    The groups grow with the documents, so both are shuffled, however small they look."""
    listed = groups.groupBy("doc_id").agg(F.collect_set("group").alias("groups"))
    return (documents.join(listed.hint("merge"), "doc_id").select("doc_id", "text", "groups")
            .mapInArrow(_set_rows(width), "group long, doc_id long, shingles binary")
            .repartition("group").sortWithinPartitions("group", "doc_id")
            .mapInArrow(_links(similarity), "u long, v long"))


def _block(count: str, salt: int) -> Column:
    """A block under ``count`` for each document."""
    return F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col(count))


def _still_apart(large: DataFrame, reached: DataFrame) -> DataFrame:
    """Groups that bring the members of large buckets together that no link connects yet:
    all outside a bucket's largest component with all of the bucket.

    ``large`` has ``band``, ``doc_id`` and the bucket's number of ``blocks``."""
    placed = (large.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    most = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                     (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
    mixed = placed.join(most, "band").withColumn("parts", F.ceil(F.col("apart") / F.lit(BLOCK)))
    every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    whole = mixed.withColumn("own", _block("blocks", 5)).withColumn("part", F.explode(every))
    apart = (mixed.where("component <> largest").withColumn("part", _block("parts", 7))
             .withColumn("own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    return whole.select("doc_id", "band", "own", "part").union(apart.select("doc_id", "band", "own", "part")).select(
        "doc_id", F.xxhash64("band", "own", "part").alias("group"))


def near_copies(documents: DataFrame, width: int = 5, similarity: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id that links reach; the document that
    bears it is the one ``kept``.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = written(documents.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, digest1 long, digest2 long, bands array<long>"),
        "near-copies")
    same = ["n_shingles", "digest1", "digest2"]
    firsts = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = (sketched.drop("bands").join(firsts, same)
              .select("doc_id", "first").where("doc_id <> first"))

    # Buckets with the same members, told by two sums over their ids, count once.
    members = (sketched.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id")
               .select("doc_id", "n_shingles", F.explode("bands").alias("band")).distinct())
    blocks = F.ceil(F.greatest(F.col("size") / F.lit(BLOCK), F.col("shingles") / F.lit(BLOCK_SHINGLES)))
    buckets = (members.groupBy("band")
               .agg(F.count("*").alias("size"), F.min("doc_id").alias("least"), F.sum("n_shingles").alias("shingles"),
                    F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("sum"))
               .where("size > 1").groupBy("size", "least", "sum")
               .agg(F.min("band").alias("band"), F.max(blocks).alias("blocks")))
    placed = written(members.select("doc_id", "band").join(buckets.select("band", "least", "blocks"), "band"), "near-copies")
    # The least member of a bucket stands in all its blocks.
    own = F.when(F.col("doc_id") == F.col("least"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(
        F.array(_block("blocks", 5)))
    groups = placed.withColumn("own", F.explode(own)).select("doc_id", F.xxhash64("band", "own").alias("group"))
    reached = components(_compared(documents, groups, width, similarity).union(copies), "near-copies")

    apart = written(_still_apart(placed.where("blocks > 1"), reached), "near-copies")
    if not apart.isEmpty():
        reached = components(_compared(documents, apart, width, similarity).union(reached), "near-copies")
    return (sketched.select("doc_id", "n_shingles")
            .join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document, on shingles of four words."""
    return near_copies(read(spark, base_dir, "documents"), width=4)
