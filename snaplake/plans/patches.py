"""The edits that turn one snapshot of the catalog into another.

An edit adds, removes or replaces the value at a JSON Pointer in one entity's
payload.  Objects are compared member by member at any depth, arrays as a whole.
A patch is published only after it has been applied to the older snapshot and has
given the newer one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import canonical, to_text
from snaplake.functions.values import dump, load
from snaplake.operators.tables import publish, write_intermediate
from snaplake.plans.history import snapshot_diff
from snaplake.session import new_workspace, prepare
from snaplake.sources.staged import load_raw

ADD, REMOVE, REPLACE = "add", "remove", "replace"
EDITS = "component string, id bigint, path string, op string, value string"
_MISSING = object()


def edits_between(before, after, path: str = "") -> Iterator[tuple[str, str, str | None]]:
    """``(path, op, value)`` of each edit that turns ``before`` into ``after``."""
    if before is _MISSING:
        yield path, ADD, dump(after)
    elif after is _MISSING:
        yield path, REMOVE, None
    elif isinstance(before, dict) and isinstance(after, dict):
        for name in sorted(before.keys() | after.keys()):
            step = name.replace("~", "~0").replace("/", "~1")
            yield from edits_between(before.get(name, _MISSING), after.get(name, _MISSING), f"{path}/{step}")
    elif dump(before) != dump(after):
        yield path, REPLACE, dump(after)


def edited(document, edits: Iterable[tuple[str, str, str | None]]):
    """The document after its edits; ``None`` stands for no document at all."""
    for path, op, value in edits:
        new = None if op == REMOVE else load(value)
        if not path:
            return None if op == REMOVE else dump(new)
        *steps, last = (s.replace("~1", "/").replace("~0", "~") for s in path.split("/")[1:])
        place = document
        for step in steps:
            place = place[step]
        if op == REMOVE:
            del place[last]
        else:
            place[last] = new
    return dump(document)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            [(component, id_, *edit) for component, id_, before, after in batch.itertuples(index=False, name=None)
             for edit in edits_between(*(_MISSING if text is None else load(text) for text in (before, after)))],
            columns=["component", "id", "path", "op", "value"])


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(component, id_, edited(None if text is None else load(text),
                                        [(e["path"], e["op"], e["value"]) for e in edits]))
                for component, id_, text, edits in batch.itertuples(index=False, name=None)]
        yield pd.DataFrame(rows, columns=["component", "id", "json"])


def patch_between(before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
    """The edits between two sets of raw rows, for the ``(component, id)`` in ``changed``."""
    def side(raw: DataFrame, is_after: bool) -> DataFrame:
        return raw.join(changed, ["component", "id"], "left_semi").select(
            "component", "id", to_text("v").alias("json"), F.lit(is_after).alias("is_after"))

    both = side(before, False).unionByName(side(after, True)).groupBy("component", "id").agg(
        F.max(F.when(~F.col("is_after"), F.col("json"))).alias("before"),
        F.max(F.when(F.col("is_after"), F.col("json"))).alias("after"))
    return both.mapInPandas(_compare, EDITS)


def apply_patch(raw: DataFrame, patch: DataFrame) -> DataFrame:
    """The entities after a patch: ``(component, id, json)``."""
    edits = patch.groupBy("component", "id").agg(F.collect_list(F.struct("path", "op", "value")).alias("edits"))
    texts = raw.select("component", "id", to_text("v").alias("json"))
    same = texts.join(edits, ["component", "id"], "left_anti")
    changed = edits.join(texts, ["component", "id"], "left").select("component", "id", "json", "edits")
    return same.unionByName(changed.mapInPandas(_apply, "component string, id bigint, json string")
                            .where(F.col("json").isNotNull()).withColumn("json", canonical("json")))


def differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """The ``(component, id)`` whose ``json`` is not the same on both sides."""
    prints = [side.select("component", "id", F.lit(weight).alias("side"), F.xxhash64("json").alias("h1"),
                          F.hash("json").alias("h2")) for side, weight in ((left, 1), (right, 2))]
    return (prints[0].unionByName(prints[1]).groupBy("component", "id")
            .agg(F.sum("side").alias("sides"), ((F.min("h1") == F.max("h1")) & (F.min("h2") == F.max("h2"))).alias("same"))
            .where((F.col("sides") != 3) | ~F.col("same")).select("component", "id"))


def snapshot_patch(spark: SparkSession, base_dir: str, a: int = 3, b: int = 4,
                   workspace: str | None = None) -> DataFrame:
    """Publish the edits that turn snapshot ``a`` into ``b`` at ``<workspace>/patch``.

    If the written patch does not turn one into the other, the job fails and the
    patch published before stays."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "snapshot_patch")
    before, after = (load_raw(spark, base_dir, snapshots=[s]) for s in (a, b))
    patch = write_intermediate(patch_between(before, after, snapshot_diff(spark, base_dir, a, b).select("component", "id")),
                               f"{workspace}/unchecked/{uuid.uuid4().hex}")
    wrong = differing(apply_patch(before, patch), after.select("component", "id", to_text("v").alias("json"))).first()
    if wrong is not None:
        raise ValueError(f"the patch from snapshot {a} does not give {wrong['component']} {wrong['id']} of snapshot {b}")
    return publish(patch, f"{workspace}/patch")
