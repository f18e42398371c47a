"""Streaming jobs converge to the batch results and survive restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from snaplake.plans import lake, manifests
from snaplake.sources.staged import load_raw, raw_json
from snaplake.streaming import damage_type_stream, file_stream, ledger_stream, line_stream


def test_raw_ingest_equals_batch_raw_rows_and_resumes(spark, data_dir, workspace):
    base = f"{data_dir}/odd"
    first = line_stream.stream_raw_ingest(spark, base, workspace=workspace)
    expected = spark_rows(raw_json(load_raw(spark, base)))
    assert spark_rows(first) == expected
    again = line_stream.stream_raw_ingest(spark, base, workspace=workspace)
    assert spark_rows(again) == expected


def test_stage_files_stream_equals_batch_staging(spark, data_dir, workspace):
    base = f"{data_dir}/sf0.01"
    streamed = file_stream.stream_stage_files(spark, base, workspace=workspace)
    batch = lake.stage_component_files(spark, base)
    assert spark_rows(streamed) == spark_rows(batch)
    rerun = file_stream.stream_stage_files(spark, base, workspace=workspace)
    assert spark_rows(rerun) == spark_rows(batch)


def test_ledger_stream_equals_batch_status(spark, data_dir, workspace):
    base = f"{data_dir}/odd"
    streamed = ledger_stream.stream_ledger_status(spark, base, workspace=workspace)
    batch = manifests.ledger_last_success(spark, base).select(
        "url", "last_success_at", "fetches", "failures")
    assert spark_rows(streamed) == spark_rows(batch)


def test_late_line_stream_equals_batch_audit(spark, data_dir, workspace):
    from snaplake.plans import quality
    from snaplake.streaming import late_line_stream
    base = f"{data_dir}/odd"
    streamed = late_line_stream.stream_late_line_audit(spark, base, workspace=workspace)
    assert spark_rows(streamed) == spark_rows(quality.late_line_audit(spark, base))
    again = late_line_stream.stream_late_line_audit(spark, base, workspace=workspace)
    assert spark_rows(again) == spark_rows(streamed)


def test_raw_ingest_quarantine_and_compaction(spark, data_dir, workspace):
    import collections
    from snaplake.plans.lake import rejected_lines
    from snaplake.sources.staged import parsed_lines, staged_lines
    base = f"{data_dir}/odd"
    ingest = line_stream.RawIngest(spark, workspace)
    ingest.run(line_stream.stream_table(spark, base, "entity_rows"))
    lines = staged_lines(spark, base, "source_file", "line_no", "component", "snapshot_id",
                         "id", "json")
    expected = collections.Counter()
    for *line, copies in rejected_lines(parsed_lines(lines)).where("reason <> 'repeated'").collect():
        expected[tuple(line)] += copies
    assert collections.Counter(tuple(r) for r in ingest.quarantine().collect()) == expected
    before = spark_rows(ingest.raw_table())
    ingest.compact()
    assert spark_rows(ingest.raw_table()) == before


def test_streams_over_empty_tables(spark, workspace):
    from snaplake.sources.tables import SCHEMAS
    from snaplake.streaming import damage_type_stream
    base = f"{workspace}/empty"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    assert line_stream.stream_raw_ingest(spark, base, workspace=f"{workspace}/a").count() == 0
    assert file_stream.stream_stage_files(spark, base, workspace=f"{workspace}/b").count() == 0
    assert ledger_stream.stream_ledger_status(spark, base, workspace=f"{workspace}/c").count() == 0
    assert damage_type_stream.stream_damage_type_sync(
        spark, base, workspace=f"{workspace}/d").count() == 0


def test_freshness_alerts_in_shuffled_batches_with_a_restart(spark, data_dir, workspace):
    """Rows in any order and many batches give the alerts of the whole ledger; a late success
    withdraws the alert that it disproves."""
    from snaplake.streaming import freshness_stream
    base = f"{data_dir}/odd"
    expected = spark_rows(freshness_stream.stream_freshness_alerts(spark, base))
    ledger = spark.read.parquet(f"{base}/fetch_ledger.parquet")
    folder = f"{workspace}/in/fetch_ledger.parquet"
    halves = ledger.randomSplit([0.5, 0.5], 3)
    for half in halves:
        half.repartition(5).write.mode("append").parquet(folder)
        rows = spark_rows(freshness_stream.stream_freshness_alerts(spark, f"{workspace}/in", workspace, 1))
    assert rows == expected and expected
    assert spark_rows(freshness_stream.stream_freshness_alerts(spark, f"{workspace}/in", workspace, 1)) == expected
    alert = expected[0]
    late = spark.createDataFrame([(alert[0], "C", alert[1], 1, 200)], ledger.schema).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("interval 30 minutes"))
    late.write.mode("append").parquet(folder)
    after = spark_rows(freshness_stream.stream_freshness_alerts(spark, f"{workspace}/in", workspace, 1))
    assert alert not in after and len(set(expected) - set(after)) == 1


@pytest.mark.parametrize("table,job", [
    ("entity_rows", line_stream.stream_raw_ingest), ("component_files", file_stream.stream_stage_files),
    ("fetch_ledger", ledger_stream.stream_ledger_status), ("entity_rows", damage_type_stream.stream_damage_type_sync)])
def test_shuffled_batches_with_a_restart_give_the_same_table(spark, data_dir, workspace, table, job):
    base = f"{data_dir}/sf0.001"
    expected = spark_rows(job(spark, base))
    for half in spark.read.parquet(f"{base}/{table}.parquet").randomSplit([0.5, 0.5], 5):
        half.repartition(3).write.mode("append").parquet(f"{workspace}/in/{table}.parquet")
        result = job(spark, f"{workspace}/in", f"{workspace}/out", 1)
    assert expected and spark_rows(result) == expected
    assert spark_rows(job(spark, f"{workspace}/in", f"{workspace}/out", 1)) == expected
