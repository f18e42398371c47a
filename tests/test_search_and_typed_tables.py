"""Catalog search and typed tables against plain Python over the same tables."""

from __future__ import annotations

import collections
import json
import math
import re

import pytest

from snaplake.plans import search, typed
from test_fields_and_loads import raw, same, table_name


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def words(value) -> list[str]:
    return re.findall(r"[^\W_]+", value.lower()) if isinstance(value, str) else []


def shown(doc, name):
    shown_ = doc.get("displayProperties") if isinstance(doc, dict) else None
    return shown_.get(name) if isinstance(shown_, dict) else None


def test_catalog_search(spark, base):
    docs = {k: doc for k, doc in raw(spark.read.parquet(f"{base}/entity_rows.parquet").collect()).items() if k[1] == 4}
    held = {(c, i): collections.Counter(words(shown(doc, "name")) + words(shown(doc, "description")))
            for (c, _, i), doc in docs.items()}
    held = {k: n for k, n in held.items() if n}
    mean = sum(n.total() for n in held.values()) / len(held)
    expected = []
    for query in {shown(doc, "name") for (c, _, _), doc in docs.items() if c == "DamageTypeDefinition"} - {None}:
        scores = collections.Counter()
        for word in set(words(query)):
            having = {k: n for k, n in held.items() if word in n}
            for k, n in having.items():
                weight = math.log(1 + (len(held) - len(having) + 0.5) / (len(having) + 0.5))
                scores[k] += weight * 2.2 * n[word] / (n[word] + 0.3 + 0.9 * n.total() / mean)
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 6), s[0]))[:10]
        expected += [(query, rank, *k, pytest.approx(score)) for rank, (k, score) in enumerate(best, 1)]
    assert len(expected) > 10
    rows = search.catalog_search(spark, base).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_search_for_given_words(spark, base):
    assert search.catalog_search(spark, base, queries=["", "?!", "no such words"]).count() == 0


def test_a_frequent_word_leads_to_no_entities_beside_a_rarer_one(spark):
    held = [("ii", "A", i, 1.0 + i / 1000) for i in range(300)] + [("arc", "A", i, 5.0) for i in range(20)]
    parts = spark.createDataFrame(held, "word string, component string, id bigint, part double")
    wanted = spark.createDataFrame([("Arc II", "arc"), ("Arc II", "ii"), ("II", "ii")], "query string, word string")
    leading = {(r.query, r.word): r for r in search.leading_words(wanted, parts, 10).collect()}
    assert set(leading) == {("Arc II", "arc"), ("II", "ii")}
    assert sorted(leading["Arc II", "arc"].words) == ["arc", "ii"]
    assert sum(part >= leading["II", "ii"].needed for word, *_, part in held if word == "ii") == 10


class Text(str):
    """A number as it is written."""


def leaves(value, path=""):
    if isinstance(value, dict):
        for name, member in value.items():
            yield from leaves(member, f"{path}.{name}" if path else name)
    elif value is not None:
        yield path, value


def test_typed_lake(spark, base, workspace):
    rows = spark.read.parquet(f"{base}/entity_rows.parquet").collect()
    accepted = raw(rows)
    texts = {(r.component, r.snapshot_id, r.id): r.json for r in rows if r.json}
    tables, values = collections.defaultdict(dict), collections.defaultdict(list)
    for key in accepted:
        if key[1] == 4:
            doc = json.loads(texts[key], parse_int=Text, parse_float=Text)
            tables[key[0]][key[2]] = dict(leaves(doc)) if isinstance(doc, dict) else {}
            for path, value in tables[key[0]][key[2]].items():
                values[key[0], path].append(value)

    def typed_as(found):
        texts_ = [{True: "true", False: "false"}.get(v, v) if isinstance(v, bool) else v for v in found]
        if all(t in ("true", "false") for t in texts_ if not isinstance(t, list)) and not any(isinstance(t, list) for t in texts_):
            return "boolean", len(set(texts_))
        if all(isinstance(t, str) and re.fullmatch(r"-?(0|[1-9]\d*)", t) and -2**63 <= int(t) < 2**63 for t in texts_):
            return "bigint", len({int(t) for t in texts_})
        if all(isinstance(t, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", t) for t in texts_):
            return "double", len({float(t) for t in texts_})
        return "string", len({same(json.loads(json.dumps(t))) if isinstance(t, list) else t for t in texts_})

    expected = {key: (*typed_as(found), len(found)) for key, found in values.items()}
    report = typed.typed_lake(spark, base, workspace=workspace).collect()
    assert {(r.component, r.path): (r.column_type, r.distinct_values, r.filled) for r in report} == expected
    assert {e[0] for e in expected.values()} == {"boolean", "bigint", "double", "string"}
    for component, entities in tables.items():
        table = typed.typed_table(spark, workspace, table_name(component))
        assert {r["id"] for r in table.collect()} == set(entities)
    items = typed.typed_table(spark, workspace, "inventory_item_definition")
    for r in items.select("id", "hash", "`displayProperties.name`").collect():
        found = tables["InventoryItemDefinition"][r[0]]
        assert (r[1], r[2]) == (int(found["hash"]) if "hash" in found else None, found.get("displayProperties.name"))


def test_names_that_differ_in_case_get_columns_of_their_own():
    assert typed.column_names(["ID", "name", "Name", ""]) == {"": "_", "ID": "ID_", "Name": "Name", "name": "name_"}
