"""Bad texts, cut files, unknown lists and old snapshots must not pass as good data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snaplake.functions.json import parse
from snaplake.operators.tables import read_table
from snaplake.operators.validate import id_hash_problems
from snaplake.plans import damage_types, history, lake, stat_types
from snaplake.session import prepare
from snaplake.sources.component_files import inspect
from snaplake.sources.staging_csv import read_component_csvs


def test_only_one_whole_json_value_is_valid(spark):
    prepare(spark)
    # Made-up texts; the second half is not JSON.
    good = ['{"a":1}', ' [1, 2] ', '"x"', "null", "-1.5e3", '{"a":{"b":[]}}']
    bad = ['{"a":1} x', '{"a":1}}', "1 2", "1,2", "[1],[2", "NaN", "{'a':1}", "", '{"a":']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r["t"] for r in df.where(parse("t").isNotNull()).collect()}
    assert got == set(good)


def test_component_files_with_text_after_the_object_are_invalid(spark):
    # Made-up file bodies.
    bodies = {"ok": '{"1":{"hash":1}}', "empty": "{}", "tail": '{"1":{}} x', "quotes": "{'1':{}}",
              "nan": '{"1":NaN}', "newline": '{"12\\n":{}}', "list": "[1]", "two": '{"1":{}},{"2":{}}'}
    rows = [(k, "C", 5, None, None, b) for k, b in bodies.items()]
    files = spark.createDataFrame(rows, "file_name string, component string, snapshot_id bigint, "
                                        "landed_at timestamp, byte_size bigint, body string")
    got = {r["file_name"]: r["status"] for r in inspect(files).collect()}
    assert got == {k: k if k in ("ok", "empty") else "invalid" for k in bodies}


@pytest.mark.parametrize("a,b", [(1, 3), (4, 3), (1, 4)])
def test_snapshot_diff_of_any_two_snapshots(spark, data_dir, a, b):
    base = f"{data_dir}/sf0.01"
    from snaplake.sources.staged import load_raw
    rows = load_raw(spark, base, snapshots=[a, b]).select(
        "component", "id", "snapshot_id", F.to_json("v").alias("j")).collect()
    side = {s: {(r["component"], r["id"]): r["j"] for r in rows if r["snapshot_id"] == s} for s in (a, b)}
    expected = {(*k, "removed" if k not in side[b] else "added" if k not in side[a] else "changed")
                for k in side[a].keys() | side[b].keys() if side[a].get(k) != side[b].get(k)}
    assert expected
    assert {tuple(r) for r in history.snapshot_diff(spark, base, a, b).collect()} == expected


def test_unknown_load_list_leaves_the_lake_alone(spark, data_dir, workspace):
    base = f"{data_dir}/sf0.01"
    assert lake.load_raw_lake(spark, base, list_id=99, workspace=workspace).count() == 0
    before = lake.load_raw_lake(spark, base, workspace=workspace).count()
    assert lake.load_raw_lake(spark, base, list_id=99, workspace=workspace).count() == before
    assert read_table(spark, f"{workspace}/datalake/raw").count() == before


def test_staging_csv_with_an_open_quote_fails(spark, workspace):
    os.makedirs(f"{workspace}/csv")
    with open(f"{workspace}/csv/Stat.csv", "w", newline="") as f:
        f.write('id,json\r\n1,"{}"\r\n2,"{\r\n3,{}\r\n')  # made up: the second field never closes
    with pytest.raises(ValueError, match="not closed"):
        read_component_csvs(spark, f"{workspace}/csv")


@pytest.mark.parametrize("landed,synced", [
    (damage_types.damage_type_merge_landed, damage_types.damage_type_sync),
    (stat_types.stat_type_merge_landed, stat_types.stat_type_sync)])
def test_older_snapshots_never_replace_landed_rows(spark, data_dir, workspace, landed, synced):
    base = f"{data_dir}/sf0.01"
    first = sorted(map(tuple, landed(spark, base, table=f"{workspace}/t").collect()), key=repr)
    for again in (synced, landed):
        assert sorted(map(tuple, again(spark, base, table=f"{workspace}/t").collect()), key=repr) == first


def test_line_without_an_id_mismatches_an_unreadable_hash(spark):
    prepare(spark)
    row = ("f", 1, "C", 1, None, '{"hash":true}')  # made up
    lines = spark.createDataFrame([row], "source_file string, line_no bigint, component string, "
                                         "snapshot_id bigint, id bigint, json string")
    assert [r["problem"] for r in id_hash_problems(lines).collect()] == ["mismatch"]
