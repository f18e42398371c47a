"""What the schemaless payloads hold: their field paths, how these change from
snapshot to snapshot, and which fields refer to other entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.json import canonical, lenient
from snaplake.operators.profile import count_facts, path_types, references
from snaplake.operators.validate import is_json_object_text
from snaplake.session import prepare
from snaplake.sources.staged import load_raw, raw_json, staged_lines

# Marks a document itself among the facts about its fields.
DOCUMENT = ("", "document")


def payload_path_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field paths of the payloads per component, with how many lines carry
    each JSON type at each path.  Copies of a line count once."""
    prepare(spark)
    lines = staged_lines(spark, base_dir, "component", "source_file", "line_no", "json")
    docs = (lines.where(is_json_object_text(F.col("json")))
            .dropDuplicates(["source_file", "line_no"])
            .select("component", canonical("json").alias("json")))
    return count_facts(docs, ["component"], path_types, ["path", "json_type"], "rows")


def _fields_and_document(doc) -> set[tuple[str, str]]:
    return path_types(doc) | {DOCUMENT}


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields (a path with a JSON type) found in only one of two consecutive
    snapshots of a component, with how many entities have them there.

    Payloads are reduced to counts per field first; each count then stands on the
    later side of one pair of snapshots and on the earlier side of the next.
    """
    prepare(spark)
    counts = count_facts(raw_json(load_raw(spark, base_dir)), ["component", "snapshot_id"],
                         _fields_and_document, ["path", "json_type"], "entities")
    s = F.col("snapshot_id")
    sides = counts.select("component", "path", "json_type", "entities", F.inline(F.array(
        F.struct(s.alias("from_snapshot"), F.lit(True).alias("_earlier")),
        F.struct((s - 1).alias("from_snapshot"), F.lit(False).alias("_earlier")))))
    fields = sides.groupBy("component", "from_snapshot", "path", "json_type").agg(
        F.max(F.when(F.col("_earlier"), F.col("entities"))).alias("_before"),
        F.max(F.when(~F.col("_earlier"), F.col("entities"))).alias("_after"))
    before, after = F.col("_before"), F.col("_after")
    in_both = before.isNotNull() & after.isNotNull()
    is_document = F.col("json_type") == DOCUMENT[1]
    pair = Window.partitionBy("component", "from_snapshot")
    return (fields.withColumn("_pair", F.max(is_document & in_both).over(pair))
            .where(F.col("_pair") & ~in_both)
            .select("component", "from_snapshot", "path", "json_type",
                    F.when(before.isNull(), F.lit("appeared")).otherwise(F.lit("vanished"))
                    .alias("change"),
                    F.coalesce(before, after).alias("entities")))


def hash_reference_map(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """Which payload fields of each component refer to entities of which component.

    References are counted per distinct value before they meet the known hashes,
    so a value that most entities share costs one row.  ``refs`` counts all
    references at a path, ``matched`` those that name an entity of the target.
    """
    prepare(spark)
    refs = count_facts(raw_json(load_raw(spark, base_dir, snapshots=[snapshot])), ["component"],
                       references, ["path", "value"], "n")
    known = (load_raw(spark, base_dir, snapshots=[snapshot], members=["hash"])
             .select(lenient(F.col("v"), "$.hash", "bigint").alias("_hash"), "component")
             .where(F.col("_hash").isNotNull())
             .groupBy("_hash").agg(F.collect_set("component").alias("_targets")))
    # Every reference counts once without a target, which gives the total, and
    # once for each component that has its value as a hash.
    nowhere = F.array(F.lit(None).cast("string"))
    found = (refs.join(known, F.col("value").try_cast("bigint") == F.col("_hash"), "left")
             .select("component", "path", "n", F.explode(
                 F.concat(nowhere, F.coalesce("_targets", F.array().cast("array<string>"))))
                 .alias("target_component"))
             .groupBy("component", "path", "target_component").agg(F.sum("n").alias("matched")))
    total = F.max(F.when(F.col("target_component").isNull(), F.col("matched")))
    return (found.withColumn("refs", total.over(Window.partitionBy("component", "path")))
            .where(F.col("target_component").isNotNull())
            .select("component", "path", "target_component", "refs", "matched"))
