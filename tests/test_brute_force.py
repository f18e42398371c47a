"""Queries without DuckDB SQL checked against plain-Python computations
over the same tables."""

from __future__ import annotations

import collections
import json
import re

from snaplake.plans import damage_types, history, lake, stat_types, weapons
from snaplake.sources.staged import ITEM, DAMAGE_TYPE, EQUIPMENT_SLOT, STAT

INTEGER_NAME = re.compile(r"^-?[0-9]+$")


def landed_members(spark, base, any_names=False):
    """(file_name, component, name, value) of every member of good bodies; a
    repeated name keeps its last value."""
    out = []
    for r in spark.read.parquet(f"{base}/component_files.parquet").collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        if not any_names and not all(INTEGER_NAME.match(k) and -2**63 <= int(k) < 2**63
                                     for k in doc):
            continue
        out.extend((r.file_name, r.component, k, v) for k, v in doc.items())
    return out


def numbers_by_value(value):
    """JSON values compare by value: 3.0 and 3 are the same number."""
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, dict):
        return {k: numbers_by_value(v) for k, v in value.items()}
    if isinstance(value, list):
        return [numbers_by_value(v) for v in value]
    return value


def canon(value):
    return json.dumps(numbers_by_value(value), sort_keys=True)


def as_int(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"\s*-?[0-9]+\s*", value):
        return int(value)
    return None


def get(doc, *path):
    for p in path:
        if not isinstance(doc, dict) or p not in doc:
            return None
        doc = doc[p]
    return doc


def text(doc, *path):
    value = get(doc, *path)
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def test_stage_component_files_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    expected = collections.Counter(
        (f, c, int(k), canon(v)) for f, c, k, v in landed_members(spark, base))
    got = collections.Counter(
        (r.file_name, r.component, r.id, canon(json.loads(r.json)))
        for r in lake.stage_component_files(spark, base).collect())
    assert got == expected


def test_weapon_catalog_landed_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    entities = [(c, v) for _, c, _, v in landed_members(spark, base) if isinstance(v, dict)]
    damage = [v for c, v in entities if c == DAMAGE_TYPE]
    slots = [v for c, v in entities if c == EQUIPMENT_SLOT]
    ammo = {1: "Primary", 2: "Special", 3: "Power"}
    expected = collections.Counter()
    for c, item in entities:
        if c != ITEM or as_int(item.get("itemType")) != 3:
            continue
        traits = item.get("traitIds")
        last = traits[-1] if isinstance(traits, list) and traits else None
        parts = last.split(".") if isinstance(last, str) else None
        version = (parts[1] if len(parts) > 1 else "") if parts is not None else None
        version_type = (parts[2] if len(parts) > 2 else "") if parts is not None else None
        for d in damage:
            if as_int(d.get("hash")) is None or as_int(d.get("hash")) != as_int(
                    item.get("defaultDamageTypeHash")):
                continue
            for s in slots:
                if as_int(s.get("hash")) is None or as_int(s.get("hash")) != as_int(
                        get(item, "equippingBlock", "equipmentSlotTypeHash")):
                    continue
                expected[(as_int(item.get("hash")), text(item, "displayProperties", "name"),
                          version, version_type, text(item, "itemTypeDisplayName"),
                          text(d, "displayProperties", "name"),
                          text(s, "displayProperties", "name"),
                          text(s, "displayProperties", "description"),
                          text(d, "displayProperties", "description"),
                          text(item, "inventory", "tierTypeName"),
                          ammo.get(as_int(get(item, "equippingBlock", "ammoType"))),
                          text(item, "flavorText"), text(item, "screenshot"),
                          text(item, "displayProperties", "icon"),
                          text(d, "transparentIconPath"))] += 1
    got = collections.Counter(tuple(r) for r in weapons.weapon_catalog_landed(spark, base).collect())
    assert got == expected


def _merge_python(target, source, key, update_if, insert_if, insert_map):
    """SQL MERGE over lists of dicts, as a row-by-row reading of its rules."""
    out = []
    source_keys = collections.Counter(s[key] for s in source if s[key] is not None)
    target_keys = {t[key] for t in target if t[key] is not None}
    for t in target:
        matches = [s for s in source if t[key] is not None and s[key] == t[key]]
        if matches and update_if(t):
            assert len(matches) == 1
            out.append(dict(matches[0]))
        else:
            out.append(dict(t))
    for s in source:
        if (s[key] is None or s[key] not in target_keys) and insert_if(s):
            out.append(insert_map(s))
    assert all(n >= 1 for n in source_keys.values())
    return out


def _rows(df):
    return collections.Counter(tuple(sorted(r.asDict().items())) for r in df.collect())


def test_damage_type_merge_landed_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    synced = [r.asDict() for r in damage_types.damage_type_sync(spark, base).collect()]
    fields = [("damage_type_id", ("hash",), "int"),
              ("damage_type_name", ("displayProperties", "name"), "text"),
              ("damage_type_description", ("displayProperties", "description"), "text"),
              ("damage_type_url", ("displayProperties", "icon"), "text"),
              ("red", ("color", "red"), "int"), ("green", ("color", "green"), "int"),
              ("blue", ("color", "blue"), "int"), ("alpha", ("color", "alpha"), "int")]
    source = []
    for _, c, _, v in landed_members(spark, base, any_names=True):
        if c == DAMAGE_TYPE:
            source.append({n: (as_int(get(v, *p)) if t == "int" else text(v, *p))
                           for n, p, t in fields})

    def swap(s):
        out = dict(s)
        out["damage_type_name"], out["damage_type_description"] = (
            s["damage_type_description"], s["damage_type_name"])
        return out

    expected = _merge_python(synced, source, "damage_type_id",
                             lambda t: t["damage_type_url"] is not None,
                             lambda s: s["damage_type_url"] is not None, swap)
    got = _rows(damage_types.damage_type_merge_landed(spark, base))
    assert got == collections.Counter(tuple(sorted(r.items())) for r in expected)


def test_stat_type_merge_landed_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    synced = [r.asDict() for r in stat_types.stat_type_sync(spark, base).collect()]

    def boolean(value):
        if isinstance(value, bool) or value is None:
            return value
        return {"true": True, "false": False}[str(value).strip().lower()]

    source = []
    for _, c, _, v in landed_members(spark, base, any_names=True):
        if c != STAT:
            continue
        source.append({
            "stat_type_id": as_int(get(v, "hash")), "stat_type_index": as_int(get(v, "index")),
            "redacted": boolean(get(v, "redacted")), "blacklisted": boolean(get(v, "blacklisted")),
            "interpolate": boolean(get(v, "interpolate")),
            "stat_category": as_int(get(v, "statCategory")),
            "aggregation_type": as_int(get(v, "aggregationType")),
            "has_computed_block": boolean(get(v, "hasComputedBlock")),
            "stat_type_name": text(v, "displayProperties", "name"),
            "has_icon": boolean(get(v, "displayProperties", "hasIcon")),
            "stat_type_icon_hash": as_int(get(v, "displayProperties", "iconHash")),
            "description": text(v, "displayProperties", "description"),
            "stat_type_icon": text(v, "displayProperties", "icon") or (
                "" if text(v, "displayProperties", "icon") == "" else stat_types.FALLBACK_ICON),
        })
    expected = _merge_python(synced, source, "stat_type_id", lambda t: True, lambda s: True,
                             dict)
    got = _rows(stat_types.stat_type_merge_landed(spark, base))
    assert got == collections.Counter(tuple(sorted(r.items())) for r in expected)


def test_json_normalize_keeps_values(spark, data_dir):
    base = f"{data_dir}/odd"
    lines = spark.read.parquet(f"{base}/entity_rows.parquet").collect()
    expected = collections.Counter()
    for r in lines:
        if r.json is None:
            continue
        try:
            expected[(r.source_file, r.line_no, canon(json.loads(r.json)))] += 1
        except ValueError:
            continue
    got = collections.Counter()
    for r in lake.json_normalize(spark, base).collect():
        assert "\n" not in r.json_norm and ", " not in r.json_norm.replace('", "', "")
        got[(r.source_file, r.line_no, canon(json.loads(r.json_norm)))] += 1
    assert got == expected


def test_payload_size_quantiles_within_rank_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    sizes = collections.defaultdict(list)
    for r in spark.read.parquet(f"{base}/entity_rows.parquet").collect():
        if r.json is not None:
            sizes[r.component].append(len(r.json.encode("utf-8")))
    for r in history.approx_payload_size_quantiles(spark, base).collect():
        values = sorted(sizes[r.component])
        n = len(values)
        assert r.lines == n and r.max_bytes == values[-1]
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i for i, x in enumerate(values, 1) if x == got]
            assert ranks, (r.component, q, got)
            target = q * n
            assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n) + 1


def test_entity_latest_payloads(spark, data_dir):
    base = f"{data_dir}/odd"
    payloads = collections.defaultdict(set)
    for r in spark.read.parquet(f"{base}/entity_rows.parquet").collect():
        if r.id is None or r.json is None:
            continue
        try:
            json.loads(r.json)
        except ValueError:
            continue
        payloads[(r.component, r.snapshot_id, r.id)].add(r.json)
    latest = {}
    for (c, s, i), texts in payloads.items():
        if len(texts) == 1 and ((c, i) not in latest or latest[(c, i)][0] < s):
            latest[(c, i)] = (s, canon(json.loads(next(iter(texts)))))
    got = {(r.component, r.id): (r.snapshot_id, canon(json.loads(r.json)))
           for r in history.entity_latest(spark, base).collect()}
    assert got == latest
