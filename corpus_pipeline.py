"""Prepare a document corpus for training: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, base_dir)``, works on everything that the stage
before it kept, and returns a DataFrame.  All stages but the last return the
columns of ``docs``.  ``run`` writes each stage's result to the session's shared
folder and reads it back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.benchmark_overlap import benchmark_overlaps
from snaplake.llm.corpus import free_name, in_fold, read, written
from snaplake.llm.near_copies import near_copies
from snaplake.llm.quality_model import accepted, fit_quality
from snaplake.llm.repeated_passages import remove_repeats
from snaplake.llm.source_mix import mix_order


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read(spark, base_dir, "labels").where(~in_fold(5, 0))
    model = fit_quality(read(spark, base_dir, "documents"), labels)
    return accepted(docs, model)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    dropped = near_copies(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document left without words goes."""
    count = free_name(docs, "n_removed")
    cut = remove_repeats(docs, count)
    left = cut.where((F.col(count) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text").cast("long"))
                               .otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    found = benchmark_overlaps(docs, read(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: each play of a document with its text, its words and its place in the mix."""
    # Documents may share an id or have none, so the text's digest finds the right one.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key")
    texts = (docs.select(key, F.xxhash64("doc_id", "text").alias("digest"), "text")
             .dropDuplicates(["key", "digest"]))
    return (mix_order(docs).where("words > 0").drop("row").select("*", key)
            .join(texts, ["key", "digest"]).drop("key", "digest"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), "corpus-pipeline")
    return docs
