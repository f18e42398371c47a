"""The corpus pipeline on a small corpus: every stage works on what the last one kept."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from snaplake.llm.corpus import read, written
from snaplake.llm.source_mix import mix_order


def test_stages_keep_columns_and_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = read(spark, base, "documents").withColumn("score", F.lit("own"))
    kept = [{r["doc_id"] for r in docs.select("doc_id").collect()}]
    for _, stage in corpus_pipeline.STAGES:
        out = written(stage(spark, docs, base), "pipeline-test")
        kept.append({r["doc_id"] for r in out.select("doc_id").collect()})
        assert kept[-1] and kept[-1] <= kept[-2]
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert out.dtypes == docs.dtypes
            assert out.where("score <> 'own'").isEmpty()
            docs = out
    good = read(spark, base, "labels").where("quality = 1").count()
    first = kept[0] - kept[1]
    assert read(spark, base, "labels").where(F.col("quality") == 1).where(
        F.col("doc_id").isin(sorted(first))).count() <= 0.05 * good


def test_the_mix_carries_the_texts_it_was_given(spark, data_dir):
    rows = [(1, "a b", "s"), (1, "c d e", "s"), (None, "f g", "s"), (None, "h", "t"), (2, "i j", "t"), (2, "i j", "t"), (3, None, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, data_dir).collect()
    assert len(mixed) == mix_order(docs).where("words > 0").count()
    assert {(r["doc_id"], r["text"], r["source"]) for r in mixed} <= set(rows)
    assert all(len(r["text"].split()) == r["size"] for r in mixed)


def test_stages_accept_an_empty_corpus(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = read(spark, base, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0
