"""Typed-table models on small hand-built catalogs.

The entities below are made up for the tests.  They cover the surprising
cases: a merge that swaps name and description on insert, a row frozen once
its icon is gone, quoted numbers, unnamed stats, empty and missing traits,
dangling keys and a non-weapon with bad traits.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from snaplake.plans import damage_types, stat_types, weapons
from snaplake.session import prepare
from snaplake.sources.staged import raw_rows

DAMAGE_V1 = {
    "10": {"hash": 10, "displayProperties": {"name": "Ember", "description": "burns", "icon": "/10"},
           "color": {"red": 240, "green": 100, "blue": 30, "alpha": 255},
           "transparentIconPath": "/t10"},
    "11": {"hash": 11, "displayProperties": {"name": "Frost", "description": "slows", "icon": "/11"}},
    "12": {"hash": 12, "displayProperties": {"name": "Hidden", "description": "no icon"}},
    "13": {"hash": 13, "displayProperties": {"name": "Nulled", "icon": None}},
    "4000000000": {"hash": 4000000000, "displayProperties": {"name": "Big", "icon": ""}},
}
DAMAGE_V2 = {
    "10": {"hash": 10, "displayProperties": {"name": "Ember II", "description": "burns", "icon": "/10"}},
    "11": {"hash": 11, "displayProperties": {"name": "Frost II", "description": "slows"}},
    "12": {"hash": 12, "displayProperties": {"name": "Hidden", "description": "no icon"}},
    "14": {"hash": 14, "displayProperties": {"name": "Gale", "description": "pushes", "icon": "/14"}},
}
DAMAGE_V3 = {
    "11": {"hash": 11, "displayProperties": {"name": "Frost III", "description": "slows", "icon": "/11"}},
    "14": {"hash": 14, "displayProperties": {"name": "Gale", "description": "pushes", "icon": "/14"}},
}


def raw_of(spark, component, snapshot, entities):
    rows = [(component, snapshot, int(k), json.dumps(v), "f.csv", i + 2)
            for i, (k, v) in enumerate(entities.items())]
    lines = spark.createDataFrame(
        rows, "component string, snapshot_id bigint, id bigint, json string, "
              "source_file string, line_no bigint")
    return raw_rows(lines)


def by_id(df, *cols):
    return {r[0]: tuple(r[1:]) for r in df.select(*cols).collect()}


def test_damage_type_build_and_guarded_merges(spark, workspace):
    prepare(spark)
    table = f"{workspace}/damage_type"
    cols = ["damage_type_id", "damage_type_name", "damage_type_description", "damage_type_url", "red"]
    v1 = damage_types.sync(spark, table, damage_types.typed_rows(
        raw_of(spark, "DamageTypeDefinition", 1, DAMAGE_V1)))
    assert by_id(v1, *cols) == {10: ("Ember", "burns", "/10", 240), 11: ("Frost", "slows", "/11", None),
                                4000000000: ("Big", None, "", None)}
    v2 = damage_types.sync(spark, table, damage_types.typed_rows(
        raw_of(spark, "DamageTypeDefinition", 2, DAMAGE_V2)))
    assert by_id(v2, *cols) == {10: ("Ember II", "burns", "/10", None),
                                11: ("Frost II", "slows", None, None),
                                14: ("pushes", "Gale", "/14", None),
                                4000000000: ("Big", None, "", None)}
    v3 = damage_types.sync(spark, table, damage_types.typed_rows(
        raw_of(spark, "DamageTypeDefinition", 3, DAMAGE_V3)))
    assert by_id(v3, *cols) == {10: ("Ember II", "burns", "/10", None),
                                11: ("Frost II", "slows", None, None),
                                14: ("Gale", "pushes", "/14", None),
                                4000000000: ("Big", None, "", None)}


def test_merge_without_swap_inserts_straight(spark, workspace):
    prepare(spark)
    target = damage_types.build(damage_types.typed_rows(raw_of(spark, "DamageTypeDefinition", 1, DAMAGE_V1)))
    source = damage_types.typed_rows(raw_of(spark, "DamageTypeDefinition", 2, DAMAGE_V2))
    merged = damage_types.merge_into(target, source, swap_on_insert=False)
    assert by_id(merged, "damage_type_id", "damage_type_name")[14] == ("Gale",)


def test_merge_rejects_two_source_rows_for_one_target_row(spark):
    prepare(spark)
    target = spark.createDataFrame([(1, "a")], "k bigint, name string")
    source = spark.createDataFrame([(1, "b"), (1, "c"), (2, "d"), (2, "e"), (None, "f")],
                                   "k bigint, name string")
    with pytest.raises(Exception, match="source rows match"):
        from snaplake.operators.merge import upsert
        upsert(target, source, "k").collect()


def test_merge_inserts_unmatched_duplicates_and_null_keys(spark):
    from snaplake.operators.merge import upsert
    target = spark.createDataFrame([(1, "a"), (None, "z")], "k bigint, name string")
    source = spark.createDataFrame([(2, "d"), (2, "e"), (None, "f")], "k bigint, name string")
    got = sorted(upsert(target, source, "k").collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "a"), (None, "z"), (2, "d"), (2, "e"), (None, "f")], key=repr)


def test_failed_guard_keeps_target_once(spark):
    from snaplake.operators.merge import merge
    target = spark.createDataFrame([(1, None)], "k bigint, url string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k bigint, url string")
    got = merge(target, source, "k", update_if=lambda t: t["url"].isNotNull()).collect()
    assert [tuple(r) for r in got] == [(1, None)]


STATS = {
    "1": {"hash": 1, "index": 7, "redacted": False, "blacklisted": False, "interpolate": True,
          "statCategory": 1, "aggregationType": 2, "hasComputedBlock": False,
          "displayProperties": {"name": "Reach", "hasIcon": True, "iconHash": 2147483647,
                                "description": "how far", "icon": "/s1"}},
    "2": {"hash": 2, "index": "8", "redacted": "true", "displayProperties": {"name": "Grip"}},
    "3": {"hash": 3, "displayProperties": {"name": ""}},
    "4": {"hash": 4},
    "5": {"hash": 5, "displayProperties": {"name": " ", "icon": ""}},
}


def test_stat_type_build_then_upsert(spark, workspace):
    prepare(spark)
    table = f"{workspace}/stat_type"
    source = stat_types.typed_rows(raw_of(spark, "StatDefinition", 1, STATS))
    cols = ["stat_type_id", "stat_type_index", "redacted", "stat_type_name", "stat_type_icon"]
    first = by_id(stat_types.sync(spark, table, source), *cols)
    fallback = stat_types.FALLBACK_ICON
    assert first == {1: (7, False, "Reach", "/s1"), 2: (8, True, "Grip", fallback),
                     5: (None, None, " ", "")}
    second = by_id(stat_types.sync(spark, table, source), *cols)
    assert second == {**first, 3: (None, None, "", fallback), 4: (None, None, None, fallback)}


def test_stat_type_bad_cast_fails(spark):
    prepare(spark)
    bad = {"9": {"hash": 9, "index": 1.5, "displayProperties": {"name": "Odd"}}}
    with pytest.raises(Exception):
        stat_types.build(stat_types.typed_rows(raw_of(spark, "StatDefinition", 1, bad))).collect()


ITEMS = {
    "1": {"hash": 1, "itemType": 3, "traitIds": ["item.bow", "releases.v7.season"],
          "displayProperties": {"name": "Long \"Yew\", é", "icon": "/i1"},
          "itemTypeDisplayName": "Bow", "inventory": {"tierTypeName": "Rare"},
          "flavorText": "a\\b\nc", "defaultDamageTypeHash": 10,
          "equippingBlock": {"ammoType": 1, "equipmentSlotTypeHash": 100}},
    "2": {"hash": 2, "itemType": 3, "traitIds": [], "defaultDamageTypeHash": 12,
          "equippingBlock": {"ammoType": 2, "equipmentSlotTypeHash": 100}},
    "3": {"hash": 3, "itemType": "3", "traitIds": ["plain"], "defaultDamageTypeHash": 4000000000,
          "equippingBlock": {"ammoType": 3, "equipmentSlotTypeHash": 100}},
    "4": {"hash": 4, "itemType": 3, "traitIds": ["releases.v1.core", "item.bow"],
          "defaultDamageTypeHash": 11, "equippingBlock": {"ammoType": 0, "equipmentSlotTypeHash": 100}},
    "5": {"hash": 5, "itemType": 3, "defaultDamageTypeHash": 10,
          "equippingBlock": {"equipmentSlotTypeHash": 100}},
    "6": {"hash": 6, "itemType": 2, "traitIds": "not an array", "defaultDamageTypeHash": 10,
          "equippingBlock": {"equipmentSlotTypeHash": 100}},
    "7": {"hash": 7, "itemType": 3, "defaultDamageTypeHash": 99,
          "equippingBlock": {"equipmentSlotTypeHash": 100}},
    "8": {"hash": 8, "itemType": 3, "defaultDamageTypeHash": 10},
}
SLOTS = {"100": {"hash": 100, "displayProperties": {"name": "Front", "description": "first slot"}}}


def test_weapon_catalog_cases(spark):
    prepare(spark)
    raw = (raw_of(spark, "InventoryItemDefinition", 1, ITEMS)
           .unionByName(raw_of(spark, "DamageTypeDefinition", 1, DAMAGE_V1))
           .unionByName(raw_of(spark, "EquipmentSlotDefinition", 1, SLOTS)))
    got = by_id(weapons.catalog_from_raw(raw), "weapon_id", "version", "version_type",
                "weapon_ammo_type", "damage_type_name", "weapon_name", "weaopon_flavor_text")
    assert got == {
        1: ("v7", "season", "Primary", "Ember", "Long \"Yew\", é", "a\\b\nc"),
        2: (None, None, "Special", "Hidden", None, None),
        3: ("", "", "Power", "Big", None, None),
        4: ("bow", "", None, "Frost", None, None),
        5: (None, None, None, "Ember", None, None),
    }


def test_weapon_with_bad_traits_fails(spark):
    prepare(spark)
    bad = {"1": {"hash": 1, "itemType": 3, "traitIds": {"a": 1}, "defaultDamageTypeHash": 10,
                 "equippingBlock": {"equipmentSlotTypeHash": 100}}}
    raw = (raw_of(spark, "InventoryItemDefinition", 1, bad)
           .unionByName(raw_of(spark, "DamageTypeDefinition", 1, DAMAGE_V1))
           .unionByName(raw_of(spark, "EquipmentSlotDefinition", 1, SLOTS)))
    with pytest.raises(Exception, match="traitIds"):
        weapons.catalog_from_raw(raw).collect()


def test_raw_rule_drops_conflicts_and_keeps_one_copy(spark):
    prepare(spark)
    rows = [("C", 1, 1, '{"a":1}', "f", 2), ("C", 1, 1, '{"a":1}', "f", 2),
            ("C", 1, 2, '{"a":1}', "f", 3), ("C", 1, 2, '{"a":2}', "f", 4),
            ("C", 1, None, '{"a":1}', "f", 5), ("C", 1, 3, "{bad", "f", 6),
            ("C", 1, 4, None, "f", 7), ("C", 1, 5, "[1]", "f", 8)]
    lines = spark.createDataFrame(rows, "component string, snapshot_id bigint, id bigint, "
                                        "json string, source_file string, line_no bigint")
    got = sorted((r["id"], r["j"]) for r in
                 raw_rows(lines).select("id", F.to_json("v").alias("j")).collect())
    assert got == [(1, '{"a":1}'), (5, "[1]")]


def test_field_predicates(spark):
    from snaplake.functions.json import parse
    from snaplake.operators.project import equals_int, non_empty, present
    # Made-up payloads: missing, JSON null, empty, blank, quoted and bare numbers.
    docs = ['{}', '{"a": null}', '{"a": ""}', '{"a": " "}', '{"a": "3"}', '{"a": 3}',
            '{"a": 3.5}', '{"a": {"b": 1}}']
    df = spark.createDataFrame([(d,) for d in docs], "j string").select(
        "j", parse("j").alias("v"))
    got = [(r.j, r.p, r.n, r.e) for r in df.select(
        "j", present(F.col("v"), "$.a").alias("p"), non_empty(F.col("v"), "$.a").alias("n"),
        equals_int(F.col("v"), "$.a", 3).alias("e")).collect()]
    assert got == [
        ('{}', False, False, False), ('{"a": null}', False, False, False),
        ('{"a": ""}', True, False, False), ('{"a": " "}', True, True, False),
        ('{"a": "3"}', True, True, True), ('{"a": 3}', True, True, True),
        ('{"a": 3.5}', True, True, False), ('{"a": {"b": 1}}', True, True, False)]


def test_sync_resumes_after_last_applied_snapshot(spark, data_dir, workspace):
    from conftest import spark_rows
    base = f"{data_dir}/sf0.01"
    table = f"{workspace}/damage_type"
    damage_types.sync_snapshots(spark, base, [1, 2], f"{workspace}/a", table)
    assert damage_types.applied_snapshot(spark, table) == 2
    resumed = damage_types.sync_snapshots(spark, base, [1, 2, 3, 4], f"{workspace}/b", table)
    straight = damage_types.damage_type_sync(spark, base)
    assert damage_types.applied_snapshot(spark, table) == 4
    assert spark_rows(resumed) == spark_rows(straight)
    again = damage_types.sync_snapshots(spark, base, [1, 2, 3, 4], f"{workspace}/c", table)
    assert spark_rows(again) == spark_rows(straight)
