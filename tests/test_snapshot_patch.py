"""Patches turn one snapshot into the next, checked by a plain comparison and by replaying them."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from snaplake.functions import values
from snaplake.operators.tables import read_if_exists, read_table
from snaplake.plans import patches
from test_fields_and_loads import raw, same


def edits(before, after, path=""):
    """Edits between two payloads; ``...`` stands for a missing one."""
    if before is ... or after is ...:
        yield path, "remove" if after is ... else "add", None if after is ... else same(after)
    elif isinstance(before, dict) and isinstance(after, dict):
        for name in {*before, *after}:
            step = name.replace("~", "~0").replace("/", "~1")
            yield from edits(before.get(name, ...), after.get(name, ...), f"{path}/{step}")
    elif same(before) != same(after):
        yield path, "replace", same(after)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("a,b", [(3, 4), (4, 1), (2, 2)])
def test_snapshot_patch(spark, data_dir, workspace, folder, a, b):
    base = f"{data_dir}/{folder}"
    accepted = raw(spark.read.parquet(f"{base}/entity_rows.parquet").collect())
    sides = [{(c, i): doc for (c, s, i), doc in accepted.items() if s == snapshot} for snapshot in (a, b)]
    expected = {(*key, *edit) for key in {*sides[0], *sides[1]}
                for edit in edits(sides[0].get(key, ...), sides[1].get(key, ...))}
    rows = patches.snapshot_patch(spark, base, a, b, workspace).collect()
    assert bool(expected) == (a != b) and len(rows) == len(expected)
    assert {(r.component, r.id, r.path, r.op, r.value and same(json.loads(r.value))) for r in rows} == expected
    assert read_table(spark, f"{workspace}/patch").count() == len(rows)


def test_a_patch_that_does_not_fit_is_not_published(spark, data_dir, workspace, monkeypatch):
    whole = patches.patch_between
    monkeypatch.setattr(patches, "patch_between", lambda *args: whole(*args).where(F.col("op") != "replace"))
    with pytest.raises(ValueError, match="snapshot 4"):
        patches.snapshot_patch(spark, f"{data_dir}/sf0.001", workspace=workspace)
    assert read_if_exists(spark, f"{workspace}/patch") is None


def test_edits_replay_on_random_documents():
    rng = random.Random(2)

    def value(depth: int):
        kind = rng.randrange(8 if depth else 6)
        if kind >= 6:
            return {rng.choice(["a", "b/c", "~1", "", "é", "0"]): value(depth - 1) for _ in range(rng.randrange(4))}
        return [None, True, 1, 1.5, '"x"\n', [1, {"a": None}]][kind]

    for _ in range(3000):
        before, after = (values.load(json.dumps(value(3))) for _ in range(2))
        wanted = values.dump(after)
        assert patches.edited(before, list(patches.edits_between(before, after)) or [("", "replace", wanted)]) == wanted
