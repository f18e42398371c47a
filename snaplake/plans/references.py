"""What entities need: everything a weapon depends on, the order in which components
load, and self-contained weapon documents.

An entity refers to others by their top-level ``hash``, from members named
``...Hash`` and arrays named ``...Hashes`` at any depth.  A hash may belong to
entities of several components; a reference then means all of them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import lenient, to_text
from snaplake.operators.profile import references
from snaplake.operators.tables import publish, write_intermediate
from snaplake.plans.weapons import is_weapon
from snaplake.session import new_workspace, prepare
from snaplake.sources.staged import ITEM, load_raw, raw_json

#: Payloads that are parsed at once.
PAYLOADS = 256


def find_references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different references of each ``(component, id, json)``, with few payloads held at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, PAYLOADS):
            rows = [(component, id_, value)
                    for component, id_, text in zip(*(c.to_pylist() for c in batch.slice(at, PAYLOADS).columns))
                    for value in {value for _, value in references(json.loads(text))}]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.string()))],
                ["component", "id", "reference"])


def entity_references(raw: DataFrame) -> DataFrame:
    """The different hashes that each raw row refers to: ``(component, id, reference)``."""
    found = raw_json(raw).select("component", "id", "json").mapInArrow(
        find_references, "component string, id bigint, reference string")
    return (found.withColumn("reference", F.col("reference").try_cast("bigint"))
            .where(F.col("reference").isNotNull()))


def entity_hashes(spark: SparkSession, base_dir: str, snapshot: int) -> DataFrame:
    """``(component, id, hash)`` of every raw row that has one."""
    raw = load_raw(spark, base_dir, snapshots=[snapshot], members=["hash"])
    return (raw.select("component", "id", lenient(F.col("v"), "$.hash", "bigint").alias("hash"))
            .where(F.col("hash").isNotNull()))


def weapon_ids(spark: SparkSession, base_dir: str, snapshot: int) -> DataFrame:
    items = load_raw(spark, base_dir, [ITEM], [snapshot], ["itemType"])
    return items.where(is_weapon(F.col("v"))).select(F.col("id").alias("weapon_id"))


def reached_from(starts: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """Follow ``links`` from the ``starts`` until nothing new is found.

    ``starts`` has ``start``, ``component`` and ``id``; ``links`` lead from
    ``(from_component, from_id)`` to ``(component, id)``.  Returns each start with the
    entities that it reaches, itself excepted, and their ``distance`` in links.
    Each round follows only what the round before found, and is written to
    ``folder``, so circles end and a lost executor costs one round at most.
    """
    spark, key = starts.sparkSession, ["start", "component", "id"]
    newest = write_intermediate(starts.select(*key, F.lit(0).cast("bigint").alias("distance")), f"{folder}/0")
    reached, distance = newest, 0
    while not newest.isEmpty():
        distance += 1
        here = newest.select("start", F.col("component").alias("from_component"), F.col("id").alias("from_id"))
        found = (here.join(links, ["from_component", "from_id"]).select(*key).distinct()
                 .join(reached, key, "left_anti")
                 .select(*key, F.lit(distance).cast("bigint").alias("distance")))
        newest = write_intermediate(found, f"{folder}/{distance}")
        reached = spark.read.schema(newest.schema).parquet(*[f"{folder}/{k}" for k in range(distance + 1)])
    return reached.where(F.col("distance") > 0)


def weapon_dependencies(spark: SparkSession, base_dir: str, snapshot: int = 4,
                        workspace: str | None = None) -> DataFrame:
    """Every entity that a weapon refers to, directly or through others, with the
    fewest references to follow.  References that match nothing are ignored."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "weapon_dependencies")
    hashes = entity_hashes(spark, base_dir, snapshot)
    links = write_intermediate(
        entity_references(load_raw(spark, base_dir, snapshots=[snapshot]))
        .withColumnsRenamed({"component": "from_component", "id": "from_id"})
        .join(hashes, F.col("reference") == F.col("hash"))
        .select("from_component", "from_id", "component", "id").distinct(), f"{workspace}/links")
    starts = weapon_ids(spark, base_dir, snapshot).select(
        F.col("weapon_id").alias("start"), F.lit(ITEM).alias("component"), F.col("weapon_id").alias("id"))
    return reached_from(starts, links, f"{workspace}/reached").withColumnRenamed("start", "weapon_id")


def load_stages(needs: dict[str, set[str]]) -> list[tuple[str, int, list[str]]]:
    """``(name, stage, circle)`` for names that need others.

    Names that need each other form a circle and share a stage, one above the highest
    stage of what the circle needs."""
    closed = {name: {name, *found} for name, found in needs.items()}
    for middle in closed:
        for found in closed.values():
            if middle in found:
                found |= closed[middle]
    stages: dict[str, int] = {}
    out = []
    for name in sorted(closed, key=lambda n: (len(closed[n]), n)):  # what a name needs, needs less
        circle = sorted(other for other in closed[name] if name in closed[other])
        stages[name] = max((stages[n] + 1 for n in closed[name].difference(circle)), default=0)
        out.append((name, stages[name], circle if len(circle) > 1 else []))
    return out


def component_load_order(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """The stage at which each component can load, after all that it refers to, and the
    components with which it forms a circle.

    References are reduced to pairs of components in Spark.  Components are entity
    types, about a hundred however many entities there are, so their order is found on
    the driver."""
    prepare(spark)
    hashes = (entity_hashes(spark, base_dir, snapshot)
              .select("hash", F.col("component").alias("target")).distinct())
    refs = (entity_references(load_raw(spark, base_dir, snapshots=[snapshot]))
            .select("component", F.col("reference").alias("hash")).distinct())
    pairs = refs.join(hashes, "hash").where("component <> target").select("component", "target").distinct()
    present = load_raw(spark, base_dir, snapshots=[snapshot], members=["hash"]).select("component").distinct()
    needs: dict[str, set[str]] = {}
    for row in present.join(pairs, "component", "left").collect():
        needs.setdefault(row["component"], set()).update({row["target"]} - {None})
    return spark.createDataFrame(load_stages(needs), "component string, stage bigint, circle array<string>")


def weapon_documents(spark: SparkSession, base_dir: str, snapshot: int = 4,
                     workspace: str | None = None) -> DataFrame:
    """One JSON document for each weapon, with the payloads of all that it refers to.

    The documents are also published as JSON Lines at ``<workspace>/documents``; a rerun
    replaces them."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "weapon_documents")
    items = load_raw(spark, base_dir, [ITEM], [snapshot]).where(is_weapon(F.col("v")))
    refs = entity_references(items).select(F.col("id").alias("weapon_id"), F.col("reference").alias("hash"))
    raw = load_raw(spark, base_dir, snapshots=[snapshot]).select(
        "component", "id", lenient(F.col("v"), "$.hash", "bigint").alias("hash"), to_text("v").alias("json"))
    lists = (refs.join(raw.where(F.col("hash").isNotNull()), "hash")
             .groupBy("weapon_id", "component").agg(F.sort_array(F.collect_list(F.struct("id", "json"))).alias("found"))
             .select("weapon_id", F.concat(
                 F.regexp_extract(F.to_json(F.array("component")), r"^\[(.*)\]$", 1), F.lit(":["),
                 F.array_join("found.json", ","), F.lit("]")).alias("member"))
             .groupBy("weapon_id").agg(F.array_join(F.sort_array(F.collect_list("member")), ",").alias("members")))
    documents = write_intermediate(
        items.select(F.col("id").alias("weapon_id"), to_text("v").alias("weapon")).join(lists, "weapon_id", "left")
        .select("weapon_id", F.concat(F.lit('{"weapon":'), "weapon", F.lit(',"references":{'),
                                      F.coalesce("members", F.lit("")), F.lit("}}")).alias("document")),
        f"{workspace}/rows/{uuid.uuid4().hex}")
    publish(documents.select("document"), f"{workspace}/documents", fmt="text")
    return documents
