"""Field, load and download reports against plain Python over the same tables."""

from __future__ import annotations

import collections
import datetime
import json
import os
import re

import pytest

from conftest import spark_rows
from snaplake.operators.tables import read_table
from snaplake.plans import fields, history, lake, manifests, weapons
from snaplake.session import prepare

FOLDERS = ["sf0.001", "odd"]


def number(text: str):
    """1.0 and 1 are one JSON number."""
    value = float(text)
    return int(value) if value.is_integer() else value


def parsed(text):
    try:
        return json.loads(text, parse_float=number) if text is not None else ValueError
    except ValueError:
        return ValueError


def same(value) -> str:
    return json.dumps(value, sort_keys=True)


def raw(rows) -> dict:
    """(component, snapshot, id) -> payload of every accepted entity."""
    seen = collections.defaultdict(dict)
    for r in rows:
        doc = parsed(r.json)
        if r.id is not None and doc is not ValueError:
            seen[(r.component, r.snapshot_id, r.id)][same(doc)] = doc
    return {k: next(iter(v.values())) for k, v in seen.items() if len(v) == 1}


def walk(value, path=""):
    """(path, value) of everything below a value."""
    if isinstance(value, dict):
        for name, child in value.items():
            yield from visit(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from visit(child, f"{path}[]")


def visit(value, path):
    yield path, value
    yield from walk(value, path)


def kind(value) -> str:
    return {dict: "object", list: "array", str: "string", bool: "boolean", int: "number",
            float: "number", type(None): "null"}[type(value)]


def found_fields(doc) -> set:
    return {(path, kind(value)) for path, value in walk(doc)} if isinstance(doc, dict) else set()


def table_name(component: str) -> str:
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", component).lower()


@pytest.fixture(params=FOLDERS)
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def rows(spark, base):
    return spark.read.parquet(f"{base}/entity_rows.parquet").collect()


def test_path_profile(spark, base, rows):
    lines = {(r.source_file, r.line_no): r for r in rows}
    expected = collections.Counter(
        (r.component, *field) for r in lines.values() for field in found_fields(parsed(r.json)))
    assert {tuple(r)[:3]: r.rows for r in fields.payload_path_profile(spark, base).collect()} == expected


def test_fields_of_odd_lines(spark, workspace):
    """Made-up lines: a copy, no json, broken json, no object, no id, one id with two payloads."""
    rows = [("C", 1, 1, '{"a":1,"b":[{"c":null},2]}', "f", 1), ("C", 1, 1, '{"a":1,"b":[{"c":null},2]}', "f", 1),
            ("C", 1, 2, None, "f", 2), ("C", 1, 3, '{"a":', "f", 3), ("C", 1, 4, "[1]", "f", 4), ("C", 1, None, '{"a":true}', "f", 5),
            ("C", 1, 5, '{"x":1}', "f", 6), ("C", 1, 5, '{"x":2}', "f", 7), ("C", 2, 1, '{"a":"1"}', "f", 8), ("C", 2, 3, "{", "f", 9)]
    spark.createDataFrame(rows, "component string, snapshot_id bigint, id bigint, json string, source_file string, "
                          "line_no bigint").write.parquet(f"{workspace}/entity_rows.parquet")
    b = [("b", "array"), ("b[]", "number"), ("b[]", "object"), ("b[].c", "null")]
    assert spark_rows(fields.payload_path_profile(spark, workspace)) == sorted(
        [("C", "a", "boolean", 1), ("C", "a", "number", 1), ("C", "a", "string", 1), ("C", "x", "number", 2),
         *(("C", *field, 1) for field in b)], key=repr)
    assert spark_rows(fields.payload_schema_drift(spark, workspace)) == sorted(
        [("C", 1, "a", "string", "appeared", 1), *(("C", 1, *field, "vanished", 1) for field in [("a", "number"), *b])], key=repr)


def test_schema_drift(spark, base, rows):
    counts, present = collections.Counter(), set()
    for (component, snapshot, _), doc in raw(rows).items():
        present.add((component, snapshot))
        counts.update((component, snapshot, *field) for field in found_fields(doc))
    expected = set()
    for (component, snapshot, *field), n in counts.items():
        if (component, snapshot + 1) in present and (component, snapshot + 1, *field) not in counts:
            expected.add((component, snapshot, *field, "vanished", n))
        if (component, snapshot - 1) in present and (component, snapshot - 1, *field) not in counts:
            expected.add((component, snapshot - 1, *field, "appeared", n))
    assert set(map(tuple, fields.payload_schema_drift(spark, base).collect())) == expected


def integer(value):
    if isinstance(value, int) and not isinstance(value, bool):
        return value
    return int(value) if isinstance(value, str) and re.fullmatch(r"-?\d+", value) else None


def test_reference_map(spark, base, rows):
    docs = [(c, doc) for (c, snapshot, _), doc in raw(rows).items() if snapshot == 4]
    hashes = collections.defaultdict(set)
    for component, doc in docs:
        if isinstance(doc, dict) and integer(doc.get("hash")) is not None:
            hashes[component].add(integer(doc["hash"]))
    refs = collections.defaultdict(list)
    for component, doc in docs:
        for path, value in walk(doc) if isinstance(doc, dict) else ():
            if re.search(r"Hash$|Hashes\[\]$", path) and integer(value) is not None:
                refs[(component, path)].append(integer(value))
    expected = {(*field, target, len(values), sum(v in known for v in values))
                for field, values in refs.items() for target, known in hashes.items()
                if any(v in known for v in values)}
    assert expected
    assert set(map(tuple, fields.hash_reference_map(spark, base).collect())) == expected


def test_load_report(spark, base, rows, workspace):
    accepted = raw(rows)
    expected = collections.defaultdict(collections.Counter)
    loaded = set()
    for r in rows:
        if r.snapshot_id != 4:
            continue
        key = (r.component, 4, r.id)
        reason = ("null_id" if r.id is None else "bad_json" if parsed(r.json) is ValueError else
                  "conflicting" if key not in accepted else "repeated" if key in loaded else "loaded")
        loaded.add(key) if reason == "loaded" else None
        expected[table_name(r.component)].update(["lines", reason])
    report = lake.raw_lake_load_report(spark, base, workspace=workspace)
    got = {r["table_name"]: {k: v for k, v in r.asDict().items() if k != "table_name" and v}
           for r in report.collect()}
    assert got == expected
    name = "stat_definition"
    table = lake.raw_table(read_table(spark, f"{workspace}/datalake/raw"), name)
    assert table.count() == expected[name]["loaded"]


@pytest.mark.parametrize("a,b", [(3, 4), (4, 1), (2, 2)])
def test_lake_diff_is_the_snapshot_diff(spark, base, a, b):
    expected = sorted((table_name(r["component"]), r["id"], r["change"])
                      for r in history.snapshot_diff(spark, base, a, b).collect())
    assert bool(expected) == (a != b)
    assert spark_rows(lake.raw_lake_diff(spark, base, a, b)) == sorted(expected, key=repr)


def downloads(rows, ttl=3600) -> dict:
    by_url = collections.defaultdict(list)
    for r in set(rows):
        if r.status_code == 200:
            by_url[r.url].append((r.ingested_at, r.byte_size))
    out = {}
    for url, found in by_url.items():
        last, late = None, []
        for at, size in sorted(found, key=lambda d: (d[0], -1 * (d[1] if d[1] is not None else -1))):
            if last is None or at - last >= datetime.timedelta(seconds=ttl):
                last = at
            else:
                late.append(size or 0)
        out[url] = (len(found), len(late), sum(late))
    return out


def test_redundant_downloads(spark, base):
    rows = spark.read.parquet(f"{base}/fetch_ledger.parquet").collect()
    got = {r.url: tuple(r)[1:] for r in manifests.redundant_downloads(spark, base).collect()}
    assert got == downloads(rows)


def test_redundant_downloads_do_not_prolong_freshness(spark, workspace):
    # Made-up log: needed at 0, 3600 and 7300 seconds; the copy of a row counts once.
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    times = [(0, 5), (0, 9), (0, None), (3599, 7), (3600, 1), (7100, 2), (7100, 2), (7300, 3)]
    log = [("u", "C", start + datetime.timedelta(seconds=s), size, 200) for s, size in times]
    spark.createDataFrame(log + [("u", "C", None, 4, 200), ("u", "C", start, 4, 500)],
                          "url string, component string, ingested_at timestamp, byte_size bigint, "
                          "status_code int").write.parquet(f"{workspace}/fetch_ledger.parquet")
    assert spark_rows(manifests.redundant_downloads(spark, workspace)) == [("u", 8, 4, 14)]


def test_weapon_jobs_shuffle_only_the_members_they_read(spark, data_dir):
    prepare(spark)
    rows = weapons.catalog_raw(spark, f"{data_dir}/sf0.001", [4])
    names = {name for r in rows.select("v").collect() for name in json.loads(r.v.toJson())}
    assert names <= set(weapons.CATALOG_MEMBERS)


def test_incremental_load(spark, base, rows, workspace):
    """Components without a fresh download and with good files are replaced."""
    ledger = spark.read.parquet(f"{base}/fetch_ledger.parquet").where("status_code = 200").collect()
    newest = max(r.ingested_at for r in spark.read.parquet(f"{base}/fetch_ledger.parquet")
                 .where("ingested_at is not null").collect())
    fresh = {r.url for r in ledger if r.ingested_at and newest - r.ingested_at < datetime.timedelta(hours=1)}
    listed = {r.component: r.url for r in manifests.manifest_components(spark, base).collect()}
    files = collections.defaultdict(list)
    for r in spark.read.parquet(f"{base}/component_files.parquet").where("snapshot_id = 5").collect():
        files[r.component].append(parsed(r.body))
    replaced = {c for c, docs in files.items() if c in listed and listed[c] not in fresh and all(
        isinstance(d, dict) and all(re.fullmatch(r"-?\d+", name) for name in d) for d in docs)}
    assert replaced
    expected = {(c, i): (s, same(doc)) for (c, s, i), doc in raw(rows).items() if s == 4 and c not in replaced}
    for component in replaced:
        found = collections.defaultdict(set)
        for name, value in (item for doc in files[component] for item in doc.items()):
            found[int(name)].add(same(value))
        expected |= {(component, i): (5, v.pop()) for i, v in found.items() if len(v) == 1}

    def lake_rows():
        loaded = manifests.incremental_load(spark, base, workspace=workspace).collect()
        assert len({r[:2] for r in loaded}) == len(loaded)
        return {(r.component, r.id): (r.snapshot_id, same(parsed(r.json))) for r in loaded}

    assert lake_rows() == expected
    assert lake_rows() == expected  # a rerun neither empties nor repeats what is loaded


def test_load_of_an_unknown_manifest_changes_nothing(spark, data_dir, workspace):
    base = f"{data_dir}/sf0.001"
    with pytest.raises(ValueError, match="manifest 99"):
        manifests.incremental_load(spark, base, 99, workspace)
    assert not os.listdir(workspace)
    loaded = manifests.incremental_load(spark, base, 5, workspace)
    assert loaded.where("snapshot_id = 4").count() and loaded.where("snapshot_id = 5").count()
