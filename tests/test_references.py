"""Dependencies, load order and documents against plain Python over the same tables."""

from __future__ import annotations

import collections
import json
import os

import pyarrow as pa
import pytest

from snaplake.operators.tables import current_location
from snaplake.plans import references
from snaplake.plans.references import load_stages
from test_fields_and_loads import integer, raw, same, walk

ITEM = "InventoryItemDefinition"


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture
def entities(spark, base) -> dict:
    """(component, id) -> payload in snapshot 4."""
    rows = spark.read.parquet(f"{base}/entity_rows.parquet").collect()
    return {(c, i): doc for (c, s, i), doc in raw(rows).items() if s == 4}


@pytest.fixture
def links(entities) -> dict:
    """(component, id) -> all entities that it refers to."""
    by_hash = collections.defaultdict(set)
    for key, doc in entities.items():
        if isinstance(doc, dict) and integer(doc.get("hash")) is not None:
            by_hash[integer(doc["hash"])].add(key)
    return {key: {target for path, value in walk(doc) if path.endswith(("Hash", "Hashes[]"))
                  for target in by_hash.get(integer(value), ())} for key, doc in entities.items()}


def weapons_of(entities) -> list:
    return [key for key, doc in entities.items() if key[0] == ITEM and integer(doc.get("itemType")) == 3]


def test_weapon_dependencies(spark, base, entities, links):
    expected = {}
    for weapon in weapons_of(entities):
        distance, seen, frontier = 0, {weapon}, {weapon}
        while frontier:
            distance += 1
            frontier = {target for key in frontier for target in links[key]} - seen
            seen |= frontier
            expected |= {(weapon[1], *key): distance for key in frontier}
    rows = references.weapon_dependencies(spark, base).collect()
    assert expected and len(rows) == len(expected)
    assert {tuple(r)[:3]: r.distance for r in rows} == expected


def test_references_are_given_out_a_few_payloads_at_a_time():
    count = 4 * references.PAYLOADS
    texts = [json.dumps({"aHash": i, "perkHashes": list(range(50))}) for i in range(count)]
    batch = pa.RecordBatch.from_pydict({"component": [ITEM] * count, "id": list(range(count)), "json": texts})
    found = list(references.find_references(iter([batch])))
    assert max(part.num_rows for part in found) <= 51 * references.PAYLOADS
    rows = [tuple(r.values()) for part in found for r in part.to_pylist()]
    assert sorted(rows) == sorted((ITEM, i, str(value)) for i in range(count) for value in {i, *range(50)})


def test_component_load_order(spark, base, links):
    needs = collections.defaultdict(set)
    for (component, _), targets in links.items():
        needs[component] |= {target for target, _ in targets} - {component}
    rows = references.component_load_order(spark, base).collect()
    assert sorted(tuple(r) for r in rows) == sorted(load_stages(needs))
    stage, circle = {r.component: r.stage for r in rows}, {r.component: r.circle for r in rows}
    for component, found in needs.items():
        assert all(stage[t] < stage[component] or t in circle[component] for t in found)


def test_circles_share_a_stage():
    needs = {"a": {"b"}, "b": {"c"}, "c": {"a", "d"}, "d": set(), "e": {"a", "f"}, "f": {"f"}}
    assert sorted(load_stages(needs)) == [
        ("a", 1, ["a", "b", "c"]), ("b", 1, ["a", "b", "c"]), ("c", 1, ["a", "b", "c"]),
        ("d", 0, []), ("e", 2, []), ("f", 0, [])]


def test_weapon_documents(spark, base, entities, links, workspace):
    expected = {}
    for weapon in weapons_of(entities):
        found = collections.defaultdict(list)
        for key in sorted(links[weapon]):
            found[key[0]].append(entities[key])
        expected[weapon[1]] = same({"weapon": entities[weapon], "references": found})
    for _ in range(2):  # a rerun replaces the export
        rows = references.weapon_documents(spark, base, workspace=workspace).collect()
        assert {r.weapon_id: same(json.loads(r.document)) for r in rows} == expected
        folder = current_location(spark, f"{workspace}/documents")
        lines = [line for name in os.listdir(folder) if name.startswith("part-")
                 for line in open(f"{folder}/{name}", encoding="utf-8")]
        assert sorted(same(json.loads(line)) for line in lines) == sorted(expected.values())
