"""Manifest and ledger jobs against plain-Python computations over the same
tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from snaplake.plans import manifests, quality, weapons


def _manifests(spark, base):
    rows = spark.read.parquet(f"{base}/manifest_docs.parquet").collect()
    out = {}
    for r in rows:
        try:
            paths = json.loads(r.body)["Response"]["jsonWorldComponentContentPaths"]["en"]
        except (ValueError, KeyError, TypeError):
            paths = None
        out[r.manifest_id] = (r.fetched_at, paths)
    return out


def test_manifest_url_changes_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = _manifests(spark, base)
    usable = sorted(((f, m) for m, (f, p) in docs.items() if p is not None))
    expected = set()
    for (_, a), (_, b) in zip(usable, usable[1:]):
        pa, pb = docs[a][1], docs[b][1]
        for c in pa.keys() | pb.keys():
            if c not in pa:
                expected.add((a, b, c, "added"))
            elif c not in pb:
                expected.add((a, b, c, "removed"))
            elif pa[c] != pb[c]:
                expected.add((a, b, c, "moved"))
    got = {tuple(r) for r in manifests.manifest_url_changes(spark, base).collect()}
    assert got == expected


def test_staging_coverage_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = _manifests(spark, base)
    staged = {}
    for r in spark.read.parquet(f"{base}/entity_rows.parquet").select(
            "snapshot_id", "component").collect():
        staged.setdefault(r.snapshot_id, set()).add(r.component)
    expected = set()
    for s, comps in staged.items():
        listed = set((docs.get(s) or (None, None))[1] or {})
        for c in listed ^ comps:
            expected.add((s, c, c in listed, c in comps))
    got = {tuple(r) for r in quality.staging_coverage(spark, base).collect()}
    assert got == expected


def test_manifest_components_and_failures(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = _manifests(spark, base)
    got = {(r.component, r.url) for r in manifests.manifest_components(spark, base, 5).collect()}
    assert got == set(docs[5][1].items())
    broken = [m for m, (_, p) in docs.items() if p is None]
    assert broken
    for m in broken:
        with pytest.raises(Exception, match="no usable en locale"):
            manifests.manifest_components(spark, base, m).collect()
    assert manifests.manifest_components(spark, base, 999).count() == 0


def test_incremental_ingest_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = _manifests(spark, base)
    ledger = spark.read.parquet(f"{base}/fetch_ledger.parquet").collect()
    as_of = max(r.ingested_at for r in ledger)
    fresh = {r.url for r in ledger if r.status_code == 200
             and as_of - dt.timedelta(seconds=3600) < r.ingested_at <= as_of}
    expected = {(c, u) for c, u in docs[5][1].items() if u not in fresh}
    got = {tuple(r) for r in manifests.incremental_ingest(spark, base).collect()}
    assert got == expected


def test_weapon_catalog_diff_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = weapons.weapon_catalog_all_snapshots(spark, base).collect()
    by = {3: {}, 4: {}}
    for r in rows:
        if r.snapshot_id in by and r.weapon_id is not None:
            by[r.snapshot_id].setdefault(r.weapon_id, []).append(tuple(r)[1:])
    expected = set()
    for w in by[3].keys() | by[4].keys():
        a, b = sorted(by[3].get(w, []), key=repr), sorted(by[4].get(w, []), key=repr)
        if not a:
            expected.add((w, "added", ()))
        elif not b:
            expected.add((w, "removed", ()))
        elif a != b:
            cols = tuple(c for i, c in enumerate(weapons.WEAPON_COLUMNS)
                         if sorted((x[i] for x in a), key=repr) != sorted((x[i] for x in b), key=repr))
            expected.add((w, "changed", cols))
    got = {(r.weapon_id, r.change, tuple(r.changed_columns))
           for r in weapons.weapon_catalog_diff(spark, base).collect()}
    assert got == expected
