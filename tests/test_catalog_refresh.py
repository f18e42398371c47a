"""The refreshed catalog holds what the landed files say."""

from __future__ import annotations

import collections
import glob
import json
import re

import pytest

from snaplake.operators.tables import read_table
from snaplake.plans.catalog import catalog_refresh, catalog_table, refresh_catalog
from snaplake.sources import component_files


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_refresh(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    payloads = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in spark.read.parquet(f"{base}/component_files.parquet").collect():
        try:
            doc = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict) and all(re.fullmatch(r"-?[0-9]+", k) for k in doc):
            table = payloads[r.file_name.split(".")[0]]
            for name, value in doc.items():
                table[int(name)][json.dumps(value, sort_keys=True)] = value
    raw = {c: [next(iter(v.values())) for v in t.values() if len(v) == 1] for c, t in payloads.items()}
    expected = {re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", c).lower(): len(t) for c, t in raw.items()}

    def shown(entity, name):
        return (entity.get("displayProperties") or {}).get(name)

    def hashes(component):
        return collections.Counter(str(e["hash"]) for e in raw.get(component, []) if e.get("hash") is not None)

    damage, slots = hashes("DamageTypeDefinition"), hashes("EquipmentSlotDefinition")
    expected["damage_type"] = sum(shown(e, "icon") is not None for e in raw.get("DamageTypeDefinition", []))
    expected["stat_type"] = sum(bool(shown(e, "name")) for e in raw.get("StatDefinition", []))
    expected["weapon"] = sum(
        damage[str(e.get("defaultDamageTypeHash"))]
        * slots[str((e.get("equippingBlock") or {}).get("equipmentSlotTypeHash"))]
        for e in raw.get("InventoryItemDefinition", []) if str(e.get("itemType")) == "3")
    got = {r["table_name"]: r["rows"] for r in catalog_refresh(spark, base).collect()}
    assert got == expected


def test_steps_of_a_refresh(spark, workspace, tmp_path):
    # Made-up files: a cut one, an array, a name that is no integer, and an id with two payloads.
    files = {"StatDefinition.0.json": '{"1":{"hash":1,"displayProperties":{"name":"Range"}},"2":{"a":1},"02":{"a":2}}',
             "StatDefinition.1.json": '{"3":{"hash":3', "SlotTable.json": "[1]", "NodeA.json": '{"x":{}}', "Empty.json": "{}"}
    for name, body in files.items():
        (tmp_path / name).write_text(body)
    counts = {"stat_definition": 1, "empty": 0, "damage_type": 0, "stat_type": 1, "weapon": 0}
    assert {r["table_name"]: r["rows"] for r in refresh_catalog(spark, str(tmp_path), workspace).collect()} == counts
    run, = glob.glob(f"{workspace}/refreshes/*")
    assert {tuple(r) for r in read_table(spark, f"{run}/quarantine/component_files").select("file_name", "reason").collect()} == {
        ("StatDefinition.1.json", "invalid_json"), ("SlotTable.json", "not_an_object"), ("NodeA.json", "member_name_not_integer")}
    assert {tuple(r) for r in read_table(spark, f"{run}/quarantine/raw").select("id", "reason").collect()} == {(2, "conflicting_payload")}

    def names():
        return [r["stat_type_name"] for r in catalog_table(spark, workspace, "stat_type").collect()]

    assert names() == ["Range"] and len(catalog_table(spark, workspace, "stat_type").columns) == 13
    assert [r["id"] for r in catalog_table(spark, workspace, "stat_definition").collect()] == [1]
    before = catalog_table(spark, workspace, "stat_type")
    (tmp_path / "StatDefinition.0.json").write_text('{"1":{"hash":1,"index":"high","displayProperties":{"name":"New"}}}')
    with pytest.raises(Exception, match="high"):
        refresh_catalog(spark, str(tmp_path), workspace)
    assert names() == ["Range"]
    (tmp_path / "StatDefinition.0.json").write_text('{"1":{"hash":1,"displayProperties":{"name":"New"}}}')
    refresh_catalog(spark, str(tmp_path), workspace)
    assert names() == ["New"] and before.first()["stat_type_name"] == "Range"


def test_a_refresh_does_not_parse_files_again_to_name_its_tables(spark, workspace, tmp_path, monkeypatch):
    parses, member_map = [], component_files.member_map
    monkeypatch.setattr(component_files, "member_map", lambda body: parses.append(body) or member_map(body))
    # Made-up files: one without members, one that is cut.
    (tmp_path / "Empty.json").write_text("{}")
    (tmp_path / "Cut.json").write_text('{"3":{"hash":3')
    found = {r["table_name"] for r in refresh_catalog(spark, str(tmp_path), workspace).collect()}
    assert found == {"empty", "damage_type", "stat_type", "weapon"} and len(parses) == 1
