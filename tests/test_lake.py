"""Tables, staging files and lake rebuilds: atomic publishing, CSV round
trips, file explosion and the all-or-nothing raw lake."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from snaplake.operators.tables import create_if_absent, read_table, replace_table
from snaplake.plans import history, lake
from snaplake.session import prepare
from snaplake.sources.component_files import inspect, members
from snaplake.sources.staging_csv import read_staging_csv, write_staging_csv


def test_failed_replace_leaves_old_table(spark, workspace):
    table = f"{workspace}/t"
    replace_table(spark.createDataFrame([(1,)], "x int"), table)
    failing = spark.createDataFrame([(2,)], "x int").select(
        F.when(F.col("x") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).cast("int")
        .alias("x"))
    with pytest.raises(Exception):
        replace_table(failing, table)
    assert [r.x for r in read_table(spark, table).collect()] == [1]


def test_create_if_absent_keeps_first_table(spark, workspace):
    table = f"{workspace}/w"
    create_if_absent(spark.createDataFrame([(1,)], "x int"), table)
    again = create_if_absent(spark.createDataFrame([(2,)], "x int"), table)
    assert [r.x for r in again.collect()] == [1]


def test_staging_csv_round_trip_keeps_awkward_text(spark, workspace):
    # Made-up payload texts with separators, quotes, escapes, line breaks,
    # surrounding spaces and non-ASCII characters.
    texts = ['{"a":"x, y"}', '{"q":"say \\"hi\\""}', '{"b":"back\\\\slash"}', '{\n "n": 1\r\n}',
             '  {"pad":true}  ', '{"u":"é 星 🙂"}', '"', 'a""b', '{"a":"x, y"}']
    rows = [("C" if i % 2 else "D", i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "component string, id bigint, json string")
    write_staging_csv(df, f"{workspace}/csv")
    back = read_staging_csv(spark, f"{workspace}/csv").collect()
    assert collections.Counter(map(tuple, back)) == collections.Counter(rows)


def test_staging_csv_roundtrip_job_is_lossless(spark, data_dir):
    base = f"{data_dir}/odd"
    got = lake.staging_csv_roundtrip(spark, base).collect()
    lines = spark.read.parquet(f"{base}/entity_rows.parquet").where(
        "snapshot_id = 4 AND id IS NOT NULL AND json IS NOT NULL AND json <> ''")
    expected = [(r.component, r.id, r.json) for r in lines.collect()]
    assert collections.Counter(map(tuple, got)) == collections.Counter(expected)


def test_component_file_explosion(spark):
    prepare(spark)
    # Made-up file bodies: a repeated name, a zero-padded name, an empty object,
    # a truncated body, an array and a non-integer name.
    files = [("A.1.json", "A", 5, '{"1":{"a":1},"1":{"a":2},"0123":{},"2":null}'),
             ("B.1.json", "B", 5, "{}"), ("C.1.json", "C", 5, '{"1":{'),
             ("D.1.json", "D", 5, "[1]"), ("E.1.json", "E", 5, '{"x":{}}')]
    df = spark.createDataFrame(files, "file_name string, component string, snapshot_id bigint, "
                                      "body string")
    status = {r.file_name: r.status for r in inspect(df).collect()}
    assert status == {"A.1.json": "ok", "B.1.json": "empty", "C.1.json": "invalid",
                      "D.1.json": "invalid", "E.1.json": "invalid"}
    got = sorted((r.id, r.j) for r in members(df).select("id", F.to_json("v").alias("j")).collect())
    assert got == [(1, '{"a":2}'), (2, "null"), (123, "{}")]


def test_load_raw_lake_fails_whole_on_missing_component(spark, data_dir, workspace):
    base = f"{data_dir}/sf0.01"
    good = lake.load_raw_lake(spark, base, list_id=1, snapshot=4, workspace=workspace)
    before = good.count()
    with pytest.raises(ValueError, match="UnlockFlagDefinition"):
        lake.load_raw_lake(spark, base, list_id=3, snapshot=4, workspace=workspace)
    assert read_table(spark, f"{workspace}/datalake/raw").count() == before
    keys = good.groupBy("table_name", "id").count().where("count > 1").count()
    assert keys == 0


def _canon(text):
    return json.dumps(json.loads(text), sort_keys=True)


def _raw_python(base, spark):
    lines = spark.read.parquet(f"{base}/entity_rows.parquet").collect()
    payloads = collections.defaultdict(set)
    for r in lines:
        if r.id is None or r.json is None:
            continue
        try:
            json.loads(r.json)
        except ValueError:
            continue
        payloads[(r.component, r.snapshot_id, r.id)].add(r.json)
    return {k: _canon(next(iter(v))) for k, v in payloads.items() if len(v) == 1}


def test_snapshot_churn_matches_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    raw = _raw_python(base, spark)
    snaps = {k[1] for k in raw} | {r.snapshot_id for r in
                                   spark.read.parquet(f"{base}/entity_rows.parquet").collect()}
    expected = {}
    comps = {k[0] for k in raw}
    for c in comps:
        for s in snaps:
            if s + 1 not in snaps:
                continue
            a = {k[2]: v for k, v in raw.items() if k[0] == c and k[1] == s}
            b = {k[2]: v for k, v in raw.items() if k[0] == c and k[1] == s + 1}
            if not a and not b:
                continue
            expected[(c, s)] = (len(b.keys() - a.keys()), len(a.keys() - b.keys()),
                                sum(1 for i in a.keys() & b.keys() if a[i] != b[i]),
                                sum(1 for i in a.keys() & b.keys() if a[i] == b[i]))
    got = {(r.component, r.from_snapshot): (r.added, r.removed, r.changed, r.unchanged)
           for r in history.snapshot_churn(spark, base).collect()}
    assert got == expected


def test_entity_history_runs_match_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    raw = _raw_python(base, spark)
    per = collections.defaultdict(dict)
    for (c, s, i), v in raw.items():
        if 1 <= s <= 4:
            per[(c, i)][s] = v
    expected = set()
    for (c, i), states in per.items():
        run = None
        for s in sorted(states):
            if run and run[1] == s - 1 and run[2] == states[s]:
                run = (run[0], s, run[2])
            else:
                if run:
                    expected.add((c, i, run[0], run[1]))
                run = (s, s, states[s])
        expected.add((c, i, run[0], run[1]))
    got = {(r.component, r.id, r.valid_from, r.valid_to)
           for r in history.entity_history(spark, base).collect()}
    assert got == expected


def test_approximate_reports_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{base}/entity_rows.parquet").collect()
    exact = collections.defaultdict(set)
    for r in lines:
        if r.id is not None:
            exact[(r.component, r.snapshot_id)].add(r.id)
    for r in history.approx_distinct_entities(spark, base).collect():
        n = len(exact[(r.component, r.snapshot_id)])
        assert abs(r.approx_ids - n) <= 0.05 * n
    for r in history.approx_snapshot_overlap(spark, base).collect():
        a, b = exact[(r.component, r.from_snapshot)], exact[(r.component, r.to_snapshot)]
        assert abs(r.jaccard - len(a & b) / len(a | b)) <= 0.05


def test_stage_files_rerun_replaces_staging_csv(spark, data_dir, workspace):
    from snaplake.sources.staging_csv import read_current_staging_csv
    base = f"{data_dir}/sf0.01"
    first = lake.stage_component_files(spark, base, workspace=workspace).count()
    lake.stage_component_files(spark, base, workspace=workspace)
    again = read_current_staging_csv(spark, f"{workspace}/staging/csv")
    assert again.count() == first
    assert read_table(spark, f"{workspace}/staging/entity_lines").count() == first


def test_incremental_ingest_keeps_what_it_loaded_on_a_rerun(spark, data_dir, workspace):
    from snaplake.plans import manifests
    from snaplake.sources.component_files import inspect, landed_files
    base = f"{data_dir}/sf0.01"
    files = inspect(landed_files(spark, base).where("snapshot_id = 5")).select("component", "status").collect()
    bad = {r["component"] for r in files if r["status"] == "invalid"}
    good = {r["component"] for r in files} - bad
    first = {r["component"] for r in manifests.incremental_ingest(spark, base, workspace=workspace).collect()}
    staged = read_table(spark, f"{workspace}/staging/entity_lines")
    before = staged.count()
    assert before > 0
    assert {r["component"] for r in staged.select("component").distinct().collect()} <= first & good
    again = {r["component"] for r in manifests.incremental_ingest(spark, base, workspace=workspace).collect()}
    assert again == first - good
    assert read_table(spark, f"{workspace}/staging/entity_lines").count() == before


def test_weapon_catalog_from_published_lake(spark, data_dir, workspace):
    from snaplake.plans import weapons
    from conftest import spark_rows
    base = f"{data_dir}/sf0.01"
    lake.load_raw_lake(spark, base, list_id=1, snapshot=4, workspace=workspace)
    published = read_table(spark, f"{workspace}/datalake/raw")
    raw = lake.raw_from_lake(published, [weapons.ITEM, weapons.DAMAGE_TYPE, weapons.EQUIPMENT_SLOT])
    from_lake = weapons.catalog_from_raw(raw).select(*weapons.WEAPON_COLUMNS)
    assert spark_rows(from_lake) == spark_rows(weapons.weapon_catalog(spark, base))


def test_scan_documents_and_flat_csv_layout(spark, workspace):
    import os
    from snaplake.sources.component_files import scan_documents
    from snaplake.sources.staging_csv import read_component_csvs
    # Made-up landed files and staging CSV files.
    os.makedirs(f"{workspace}/json")
    with open(f"{workspace}/json/StatDefinition.json", "w", encoding="utf-8") as f:
        f.write('{"1": {"hash": 1,\n "name": "a, \\"b\\""}}')
    with open(f"{workspace}/json/ItemDefinition.p001.json", "w", encoding="utf-8") as f:
        f.write("{}")
    docs = {r.file_name: (r.component, r.body) for r in scan_documents(spark, f"{workspace}/json").collect()}
    assert docs["StatDefinition.json"][0] == "StatDefinition"
    assert docs["ItemDefinition.p001.json"] == ("ItemDefinition", "{}")
    os.makedirs(f"{workspace}/csv")
    with open(f"{workspace}/csv/StatDefinition.csv", "w", encoding="utf-8", newline="") as f:
        f.write('id,json\r\n1,"{""hash"": 1, ""n"": ""a,b""}"\r\n2,{}\r\n')
    rows = sorted(tuple(r) for r in read_component_csvs(spark, f"{workspace}/csv").collect())
    assert rows == [("StatDefinition", 1, '{"hash": 1, "n": "a,b"}'), ("StatDefinition", 2, "{}")]


def test_a_load_parses_lines_for_the_tables_and_once_for_the_rest(spark, workspace, monkeypatch):
    """Only the raw tables and the checked lines are made from staged lines; the quarantine and
    the report read the checked lines."""
    # Made-up lines: a copy, an equal payload, a conflict, and lines without id, json or valid json.
    rows = [("AbC", 4, 1, '{"a":1}', "f", 1), ("AbC", 4, 1, '{"a":1}', "f", 1), ("AbC", 4, 1, '{"a": 1.0}', "f", 2),
            ("AbC", 4, 2, "{}", "f", 3), ("AbC", 4, 2, "[]", "f", 4), ("AbC", 4, None, "{}", "f", 5),
            ("AbC", 4, None, "{}", "f", 5), ("AbC", 4, 3, None, "f", 6), ("AbC", 4, 3, "{", "f", 7), ("AbC", 4, 4, "null", "f", 8)]
    spark.createDataFrame(rows, "component string, snapshot_id bigint, id bigint, json string, source_file string, "
                          "line_no bigint").write.parquet(f"{workspace}/entity_rows.parquet")
    scans = []

    def noting(write):
        def noted(df, *args, **kwargs):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().mkString(" ")
            scans.append(leaves.count("json#"))
            return write(df, *args, **kwargs)
        return noted

    monkeypatch.setattr(lake, "publish", noting(lake.publish))
    monkeypatch.setattr(lake, "write_intermediate", noting(lake.write_intermediate))
    report = lake.raw_lake_load_report(spark, workspace, workspace=f"{workspace}/lake")
    assert [tuple(r) for r in report.collect()] == [("ab_c", 10, 2, 2, 2, 2, 2)]
    left_out = read_table(spark, f"{workspace}/lake/quarantine/raw").select("line_no", "reason", "lines").collect()
    assert sorted(map(tuple, left_out)) == [
        (1, "repeated", 1), (2, "repeated", 1), (3, "conflicting_payload", 1), (4, "conflicting_payload", 1),
        (5, "null_id", 2), (6, "null_json", 1), (7, "malformed_json", 1)]
    assert scans == [1, 1, 0, 0]  # raw tables, checked lines, quarantine, report
