"""The weapon catalog as it was known at a moment in the past.

Two times count: when a manifest was fetched, which decides the newest snapshot, and
when a line was staged, which decides what was known of it.  An entity is accepted
from the moment its first payload is staged until a different one arrives (two payloads
of one id contradict each other).  This period is worked out once for each entity, so
asking for many moments does not repeat the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.json import lenient, only_members, text
from snaplake.plans.weapons import is_weapon
from snaplake.session import prepare
from snaplake.sources.manifests import manifest_docs
from snaplake.sources.staged import (
    DAMAGE_TYPE, ENTITY_KEY, EQUIPMENT_SLOT, ITEM, parsed_lines, select_scope, staged_lines,
)
from snaplake.sources.tables import LOAD_LISTS, read

_MEMBERS = ["hash", "itemType", "displayProperties", "defaultDamageTypeHash", "equippingBlock"]


def newest_snapshots(requests: DataFrame, manifests: DataFrame, lines: DataFrame) -> DataFrame:
    """Each request's ``snapshot_id``: the one fetched last, of those with staged lines by then."""
    staged = lines.groupBy(F.col("snapshot_id").alias("manifest_id")).agg(F.min("staged_at").alias("staged_from"))
    known = F.greatest("fetched_at", "staged_from") <= F.col("requested_at")
    return (requests.join(F.broadcast(manifests.join(staged, "manifest_id")), known)
            .groupBy("list_id", "requested_at")
            .agg(F.max(F.struct("fetched_at", "manifest_id"))["manifest_id"].alias("snapshot_id")))


def accepted_periods(lines: DataFrame) -> DataFrame:
    """Raw rows with the time ``known_from`` which, and ``known_until`` which, they are accepted."""
    parsed = parsed_lines(lines.where(F.col("id").isNotNull() & F.col("json").isNotNull()))
    payloads = (parsed.where(F.col("v").isNotNull()).withColumn("v", only_members(F.col("v"), _MEMBERS))
                .groupBy(*ENTITY_KEY, "_h1", "_h2")
                .agg(F.min("staged_at").alias("known_from"), F.any_value("v").alias("v")))
    by_time = Window.partitionBy(*ENTITY_KEY).orderBy("known_from", "_h1", "_h2")
    return (payloads.withColumn("known_until", F.lead("known_from").over(by_time))
            .withColumn("_place", F.row_number().over(by_time)).where(F.col("_place") == 1)
            .select(*ENTITY_KEY, "v", "known_from", "known_until"))


def weapon_catalog_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weapons that each load request could have seen, with damage type and slot.

    Lines staged after a request never change its rows.  Load requests and manifests
    are few however many entities there are, so they go to every task."""
    prepare(spark)
    requests = newest_snapshots(
        read(spark, base_dir, LOAD_LISTS, "list_id", "requested_at"),
        manifest_docs(spark, base_dir, "manifest_id", "fetched_at"),
        staged_lines(spark, base_dir, "snapshot_id", "staged_at"))
    lines = select_scope(staged_lines(spark, base_dir, *ENTITY_KEY, "json", "staged_at"),
                         [ITEM, DAMAGE_TYPE, EQUIPMENT_SLOT])
    v, at = F.col("v"), F.col("requested_at")
    known = (accepted_periods(lines).join(F.broadcast(requests), "snapshot_id")
             .where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (at < F.col("known_until")))))
    name = text(v, "$.displayProperties.name")
    weapons = known.where((F.col("component") == ITEM) & is_weapon(v)).select(
        "list_id", "snapshot_id", lenient(v, "$.hash", "bigint").alias("weapon_id"), name.alias("weapon_name"),
        lenient(v, "$.defaultDamageTypeHash", "bigint").alias("damage_key"),
        lenient(v, "$.equippingBlock.equipmentSlotTypeHash", "bigint").alias("slot_key"))

    def lookup(component: str, key: str, column: str) -> DataFrame:
        return known.where(F.col("component") == component).select(
            "list_id", lenient(v, "$.hash", "bigint").alias(key), name.alias(column))

    return (weapons.join(lookup(DAMAGE_TYPE, "damage_key", "damage_type_name"), ["list_id", "damage_key"])
            .join(lookup(EQUIPMENT_SLOT, "slot_key", "equipment_slot_name"), ["list_id", "slot_key"])
            .select("list_id", "snapshot_id", "weapon_id", "weapon_name", "damage_type_name", "equipment_slot_name"))


# DuckDB SQL: the weapons that each load request could have seen.
WEAPON_CATALOG_AS_OF_SQL = """
WITH request AS (
  SELECT l.list_id, l.requested_at,
         (max((m.fetched_at, m.manifest_id)))[2] AS snapshot_id
  FROM load_lists l JOIN manifest_docs m ON m.fetched_at <= l.requested_at
  WHERE EXISTS (SELECT 1 FROM entity_rows e
                WHERE e.snapshot_id = m.manifest_id AND e.staged_at <= l.requested_at)
  GROUP BY ALL),
raw AS (
  SELECT list_id, component, snapshot_id, id, any_value(json) AS json
  FROM (SELECT DISTINCT r.list_id, e.component, e.snapshot_id, e.id, e.json
        FROM request r JOIN entity_rows e
          ON e.snapshot_id = r.snapshot_id AND e.staged_at <= r.requested_at
        WHERE e.id IS NOT NULL AND e.json IS NOT NULL AND json_valid(e.json))
  GROUP BY ALL HAVING count(*) = 1),
entity AS (
  SELECT *, TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS hash,
         json_extract_string(json, '$.displayProperties.name') AS name FROM raw)
SELECT w.list_id, w.snapshot_id, w.hash AS weapon_id, w.name AS weapon_name,
       d.name AS damage_type_name, s.name AS equipment_slot_name
FROM entity w
JOIN entity d ON d.list_id = w.list_id AND d.component = 'DamageTypeDefinition'
  AND d.hash = TRY_CAST(json_extract_string(w.json, '$.defaultDamageTypeHash') AS BIGINT)
JOIN entity s ON s.list_id = w.list_id AND s.component = 'EquipmentSlotDefinition'
  AND s.hash = TRY_CAST(json_extract_string(w.json, '$.equippingBlock.equipmentSlotTypeHash') AS BIGINT)
WHERE w.component = 'InventoryItemDefinition'
  AND TRY_CAST(json_extract_string(w.json, '$.itemType') AS INTEGER) = 3
"""
