"""The weapon catalog: weapons with release, ammo label, damage type and slot.

Weapons are inventory items whose ``itemType`` reads as 3.  Each is joined to
the damage type named by ``defaultDamageTypeHash`` and to the equipment slot
named by ``equippingBlock.equipmentSlotTypeHash`` (both lookups are the raw
entity rows of the same snapshot, icon or not).  A missing or dangling key
drops the weapon; a hash found twice in a lookup repeats it.

The release comes from the last element of ``traitIds``: its 2nd and 3rd
dot-separated parts are the version and version type (``releases.v700.season``
gives ``v700`` and ``season``), "" past the end, NULL for a missing or empty
array.  A weapon whose ``traitIds`` is present but not an array fails the job;
other items are never evaluated for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import (
    array_length, dotted_part, is_present, last_element, lenient, strict, string_array, text,
)
from snaplake.functions.names import decode
from snaplake.operators.lookup import count_matches, enrich
from snaplake.operators.project import equals_int
from snaplake.operators.tables import create_if_absent
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import load_members
from snaplake.sources.staged import (
    DAMAGE_TYPE, EQUIPMENT_SLOT, ITEM, RAW_ROWS_SQL, STAT, load_raw,
)

WEAPON_ITEM_TYPE = 3

# Ammo type codes and their labels.
AMMO_LABELS = {1: "Primary", 2: "Special", 3: "Power"}

# Top-level payload members that the weapon catalog reads.
CATALOG_MEMBERS = [
    "hash", "itemType", "displayProperties", "traitIds", "itemTypeDisplayName", "inventory",
    "equippingBlock", "defaultDamageTypeHash", "flavorText", "screenshot", "transparentIconPath",
]

# Output columns of the weapon table, in order.  "weaopon_flavor_text" keeps the
# spelling of the established table so existing readers keep working.
WEAPON_COLUMNS = [
    "weapon_id", "weapon_name", "version", "version_type", "weapon_display_name",
    "damage_type_name", "equipment_slot_name", "equipment_slot_description",
    "damage_type_description", "weapon_tier_type_name", "weapon_ammo_type",
    "weaopon_flavor_text", "weapon_screenshot_url", "weapon_icon_url",
    "damage_type_transparent_icon_url",
]


# DuckDB SQL computing the weapon catalog of every snapshot (the flagship plus a
# snapshot_id column), from the raw rows.
WEAPON_CATALOG_ALL_SNAPSHOTS_SQL = RAW_ROWS_SQL + """,
w AS (
  SELECT snapshot_id,
         CAST(json_extract_string(json, '$.hash') AS BIGINT) AS weapon_id,
         json_extract_string(json, '$.displayProperties.name') AS weapon_name,
         CASE WHEN json_array_length(json, '$.traitIds') > 0
              THEN json_extract_string(json, '$.traitIds[#-1]') END AS last_trait,
         json_extract_string(json, '$.itemTypeDisplayName') AS weapon_display_name,
         json_extract_string(json, '$.inventory.tierTypeName') AS weapon_tier_type_name,
         CASE TRY_CAST(json_extract_string(json, '$.equippingBlock.ammoType') AS INTEGER)
              WHEN 1 THEN 'Primary' WHEN 2 THEN 'Special' WHEN 3 THEN 'Power' END
           AS weapon_ammo_type,
         TRY_CAST(json_extract_string(json, '$.equippingBlock.equipmentSlotTypeHash') AS BIGINT)
           AS slot_key,
         TRY_CAST(json_extract_string(json, '$.defaultDamageTypeHash') AS BIGINT) AS damage_key,
         json_extract_string(json, '$.flavorText') AS weaopon_flavor_text,
         json_extract_string(json, '$.screenshot') AS weapon_screenshot_url,
         json_extract_string(json, '$.displayProperties.icon') AS weapon_icon_url
  FROM raw
  WHERE component = 'InventoryItemDefinition'
    AND TRY_CAST(json_extract_string(json, '$.itemType') AS INTEGER) = 3),
d AS (
  SELECT snapshot_id, TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS k,
         json_extract_string(json, '$.displayProperties.name') AS damage_type_name,
         json_extract_string(json, '$.displayProperties.description') AS damage_type_description,
         json_extract_string(json, '$.transparentIconPath') AS damage_type_transparent_icon_url
  FROM raw WHERE component = 'DamageTypeDefinition'),
e AS (
  SELECT snapshot_id, TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS k,
         json_extract_string(json, '$.displayProperties.name') AS equipment_slot_name,
         json_extract_string(json, '$.displayProperties.description') AS equipment_slot_description
  FROM raw WHERE component = 'EquipmentSlotDefinition')
SELECT w.snapshot_id, w.weapon_id, w.weapon_name,
       split_part(w.last_trait, '.', 2) AS version,
       split_part(w.last_trait, '.', 3) AS version_type,
       w.weapon_display_name, d.damage_type_name, e.equipment_slot_name,
       e.equipment_slot_description, d.damage_type_description, w.weapon_tier_type_name,
       w.weapon_ammo_type, w.weaopon_flavor_text, w.weapon_screenshot_url, w.weapon_icon_url,
       d.damage_type_transparent_icon_url
FROM w
JOIN d ON d.snapshot_id = w.snapshot_id AND d.k = w.damage_key
JOIN e ON e.snapshot_id = w.snapshot_id AND e.k = w.slot_key
"""

# DuckDB SQL computing the flagship weapon catalog of snapshot 4.
WEAPON_CATALOG_SQL = (
    "SELECT * EXCLUDE (snapshot_id) FROM (" + WEAPON_CATALOG_ALL_SNAPSHOTS_SQL
    + ") WHERE snapshot_id = 4")


def item_type(v: Column) -> Column:
    """``itemType`` read as an integer ("3" too); NULL when it is not one."""
    return lenient(v, "$.itemType", "int")


def is_weapon(v: Column) -> Column:
    """Predicate: the item's ``itemType`` reads as the weapon type."""
    return equals_int(v, "$.itemType", WEAPON_ITEM_TYPE)


def trait_array(v: Column) -> Column:
    return string_array(v, "$.traitIds")


def traits_ok(v: Column) -> Column:
    """False when ``traitIds`` is present but not an array (JSON null included)."""
    return ~(is_present(v, "$.traitIds") & trait_array(v).isNull())


def last_trait(v: Column) -> Column:
    return last_element(trait_array(v))


def weapon_items(raw: DataFrame) -> DataFrame:
    """Typed weapon rows (with join keys) from raw inventory item rows."""
    items = raw.where(F.col("component") == ITEM)
    weapons = items.where(is_weapon(F.col("v")))
    v = F.col("v")
    trait = F.when(~traits_ok(v), F.raise_error(F.format_string(
        "weapon %s: traitIds is not an array", text(v, "$.hash")))).otherwise(last_trait(v))
    return weapons.select(
        "snapshot_id",
        strict(v, "$.hash", "bigint").alias("weapon_id"),
        text(v, "$.displayProperties.name").alias("weapon_name"),
        trait.alias("_trait"),
        text(v, "$.itemTypeDisplayName").alias("weapon_display_name"),
        text(v, "$.inventory.tierTypeName").alias("weapon_tier_type_name"),
        decode(lenient(v, "$.equippingBlock.ammoType", "int"), AMMO_LABELS)
        .alias("weapon_ammo_type"),
        lenient(v, "$.equippingBlock.equipmentSlotTypeHash", "bigint").alias("_slot_key"),
        lenient(v, "$.defaultDamageTypeHash", "bigint").alias("_damage_key"),
        text(v, "$.flavorText").alias("weaopon_flavor_text"),
        text(v, "$.screenshot").alias("weapon_screenshot_url"),
        text(v, "$.displayProperties.icon").alias("weapon_icon_url"),
    ).select("*", dotted_part(F.col("_trait"), 2).alias("version"),
             dotted_part(F.col("_trait"), 3).alias("version_type")).drop("_trait")


def damage_type_lookup(raw: DataFrame) -> DataFrame:
    """Damage type attributes by hash, from every raw damage type row."""
    v = F.col("v")
    return (raw.where(F.col("component") == DAMAGE_TYPE)
            .select(F.col("snapshot_id").alias("_dt_snapshot"),
                    lenient(v, "$.hash", "bigint").alias("_dt_key"),
                    text(v, "$.displayProperties.name").alias("damage_type_name"),
                    text(v, "$.displayProperties.description").alias("damage_type_description"),
                    text(v, "$.transparentIconPath").alias("damage_type_transparent_icon_url"))
            .where(F.col("_dt_key").isNotNull()))


def slot_lookup(raw: DataFrame) -> DataFrame:
    """Equipment slot attributes by hash, from every raw slot row."""
    v = F.col("v")
    return (raw.where(F.col("component") == EQUIPMENT_SLOT)
            .select(F.col("snapshot_id").alias("_slot_snapshot"),
                    lenient(v, "$.hash", "bigint").alias("_slot_id"),
                    text(v, "$.displayProperties.name").alias("equipment_slot_name"),
                    text(v, "$.displayProperties.description").alias("equipment_slot_description"))
            .where(F.col("_slot_id").isNotNull()))


def catalog_from_raw(raw: DataFrame) -> DataFrame:
    """``snapshot_id`` plus the weapon columns, for every snapshot in ``raw``.

    ``raw`` holds raw entity rows of the item, damage type and slot components.
    """
    weapons = weapon_items(raw)
    with_damage = enrich(weapons, damage_type_lookup(raw),
                         ["snapshot_id", "_damage_key"], ["_dt_snapshot", "_dt_key"])
    with_slot = enrich(with_damage, slot_lookup(raw),
                       ["snapshot_id", "_slot_key"], ["_slot_snapshot", "_slot_id"])
    return with_slot.select("snapshot_id", *WEAPON_COLUMNS)


def catalog_raw(spark: SparkSession, base_dir: str, snapshots=None) -> DataFrame:
    return load_raw(spark, base_dir, [ITEM, DAMAGE_TYPE, EQUIPMENT_SLOT], snapshots,
                    CATALOG_MEMBERS)


def weapon_catalog(spark: SparkSession, base_dir: str, snapshot: int = 4,
                   table: str | None = None) -> DataFrame:
    """Flagship job: the weapon table of one snapshot, created only when absent.

    The table lives at ``table`` (default: a fresh folder under the session's
    shared root).  When it already exists it is returned unchanged.
    """
    prepare(spark)
    table = table or f"{new_workspace(spark, 'weapon_catalog')}/bronze/weapon"
    catalog = catalog_from_raw(catalog_raw(spark, base_dir, [snapshot]))
    return create_if_absent(catalog.select(*WEAPON_COLUMNS), table)


def weapon_catalog_all_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weapon catalog of every staged snapshot, with the snapshot as a column."""
    prepare(spark)
    return catalog_from_raw(catalog_raw(spark, base_dir))


def weapon_catalog_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weapon catalog computed straight from the landed component files,
    before they are staged (files that are not one object with integer member
    names are skipped)."""
    prepare(spark)
    entities = load_members(spark, base_dir, [ITEM, DAMAGE_TYPE, EQUIPMENT_SLOT])
    return catalog_from_raw(entities).select(*WEAPON_COLUMNS)


def _row_hash(cols) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")


def weapon_release_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per weapon in the catalog of any staged snapshot: the first and last
    snapshot it appears in, how many snapshots that is, and its release version
    and type at its first and latest appearance.

    The catalog rows are reduced to one per (weapon, snapshot) - the release
    comes from the item alone - and then aggregated per weapon.
    """
    prepare(spark)
    catalog = (catalog_from_raw(catalog_raw(spark, base_dir))
               .where(F.col("weapon_id").isNotNull())
               .select("weapon_id", "snapshot_id", "version", "version_type").distinct())
    s = F.col("snapshot_id")
    return catalog.groupBy("weapon_id").agg(
        F.min(s).alias("first_snapshot"), F.max(s).alias("last_snapshot"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("version", s).alias("first_version"),
        F.min_by("version_type", s).alias("first_version_type"),
        F.max_by("version", s).alias("latest_version"),
        F.max_by("version_type", s).alias("latest_version_type"))


def weapon_catalog_diff(spark: SparkSession, base_dir: str, a: int = 3, b: int = 4) -> DataFrame:
    """Weapons that entered (``added``), left (``removed``) or changed between
    the catalogs of snapshots ``a`` and ``b``, with the changed columns in
    catalog order.

    A weapon's rows are compared as a multiset through order-independent sums
    of row and column hashes, so the comparison is one aggregation keyed by
    weapon, with no pairing of rows.
    """
    prepare(spark)
    rows = (catalog_from_raw(catalog_raw(spark, base_dir, [a, b]))
            .where(F.col("weapon_id").isNotNull()))
    in_a, in_b = F.col("snapshot_id") == a, F.col("snapshot_id") == b
    aggs = [F.count(F.when(in_a, 1)).alias("_na"), F.count(F.when(in_b, 1)).alias("_nb"),
            F.sum(F.when(in_a, _row_hash(WEAPON_COLUMNS))).alias("_ra"),
            F.sum(F.when(in_b, _row_hash(WEAPON_COLUMNS))).alias("_rb")]
    for i, c in enumerate(WEAPON_COLUMNS):
        aggs += [F.sum(F.when(in_a, _row_hash([c]))).alias(f"_a{i}"),
                 F.sum(F.when(in_b, _row_hash([c]))).alias(f"_b{i}")]
    per = rows.groupBy("weapon_id").agg(*aggs)
    same = (F.col("_na") == F.col("_nb")) & F.col("_ra").eqNullSafe(F.col("_rb"))
    change = (F.when(F.col("_na") == 0, F.lit("added"))
              .when(F.col("_nb") == 0, F.lit("removed"))
              .when(~same, F.lit("changed")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_a{i}").eqNullSafe(F.col(f"_b{i}")), F.lit(c))
        for i, c in enumerate(WEAPON_COLUMNS)]))
    return (per.select("weapon_id", change.alias("change"), differing.alias("_cols"))
            .where(F.col("change").isNotNull())
            .select("weapon_id", "change",
                    F.when(F.col("change") == "changed", F.col("_cols"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def dangling_item_refs(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """Weapons the catalog drops because a damage type or slot reference is
    missing (absent or JSON null) or points at no known hash."""
    prepare(spark)
    raw = catalog_raw(spark, base_dir, [snapshot])
    v = F.col("v")
    weapons = (raw.where(F.col("component") == ITEM)
               .where(is_weapon(v))
               .select(lenient(v, "$.hash", "bigint").alias("item_id"),
                       text(v, "$.defaultDamageTypeHash").alias("_dmg_text"),
                       lenient(v, "$.defaultDamageTypeHash", "bigint").alias("_dmg"),
                       text(v, "$.equippingBlock.equipmentSlotTypeHash").alias("_slot_text"),
                       lenient(v, "$.equippingBlock.equipmentSlotTypeHash", "bigint")
                       .alias("_slot")))
    known_damage = (damage_type_lookup(raw).select(F.col("_dt_key").alias("_known_dmg"))
                    .distinct())
    known_slot = slot_lookup(raw).select(F.col("_slot_id").alias("_known_slot")).distinct()
    flagged = (weapons
               .join(known_damage, F.col("_dmg") == F.col("_known_dmg"), "left")
               .join(known_slot, F.col("_slot") == F.col("_known_slot"), "left"))
    problems = F.array_compact(F.array(
        F.when(F.col("_dmg_text").isNull(), F.lit("missing_damage_type"))
        .when(F.col("_known_dmg").isNull(), F.lit("unknown_damage_type")),
        F.when(F.col("_slot_text").isNull(), F.lit("missing_slot"))
        .when(F.col("_known_slot").isNull(), F.lit("unknown_slot"))))
    return flagged.select("item_id", F.explode(problems).alias("problem"))


def weapons_by_release(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """Catalog weapons counted per release version, release type and damage type."""
    prepare(spark)
    catalog = catalog_from_raw(catalog_raw(spark, base_dir, [snapshot]))
    return (catalog.groupBy("version", "version_type", "damage_type_name")
            .agg(F.count(F.lit(1)).alias("weapons")))


def damage_type_weapon_counts(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """Every damage type of a snapshot with the number of weapons whose default
    damage type it is (0 when none); slots play no part."""
    prepare(spark)
    raw = load_raw(spark, base_dir, [ITEM, DAMAGE_TYPE], [snapshot],
                   ["hash", "itemType", "defaultDamageTypeHash", "displayProperties"])
    v = F.col("v")
    weapons = (raw.where(F.col("component") == ITEM)
               .where(is_weapon(v))
               .select(lenient(v, "$.defaultDamageTypeHash", "bigint").alias("_dmg")))
    damage = (raw.where(F.col("component") == DAMAGE_TYPE)
              .select(lenient(v, "$.hash", "bigint").alias("damage_type_id"),
                      text(v, "$.displayProperties.name").alias("damage_type_name"))
              .where(F.col("damage_type_id").isNotNull()))
    counted = count_matches(weapons, damage, "_dmg", "damage_type_id", "weapons")
    return counted.select("damage_type_id", "damage_type_name", "weapons")


def item_release_versions(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """Release version of every inventory item from its last trait; items whose
    ``traitIds`` is not an array are reported (``traits_ok`` false), not failed."""
    prepare(spark)
    v = F.col("v")
    items = load_raw(spark, base_dir, [ITEM], [snapshot], ["hash", "itemType", "traitIds"])
    arr = trait_array(v)
    return items.select(
        lenient(v, "$.hash", "bigint").alias("item_id"),
        item_type(v).alias("item_type"),
        array_length(v, "$.traitIds").alias("trait_count"),
        dotted_part(last_element(arr), 2).alias("version"),
        dotted_part(last_element(arr), 3).alias("version_type"),
        traits_ok(v).alias("traits_ok"))


def weapon_stats(spark: SparkSession, base_dir: str, snapshot: int = 4) -> DataFrame:
    """The stat sheet of every weapon of a snapshot: one row per element of its
    ``investmentStats``, with the stat's name (NULL for an unknown stat)."""
    prepare(spark)
    raw = load_raw(spark, base_dir, [ITEM, STAT], [snapshot],
                   ["hash", "itemType", "displayProperties", "investmentStats"])
    v, stat = F.col("v"), F.col("_stat")
    sheets = (raw.where((F.col("component") == ITEM) & is_weapon(v))
              .select(lenient(v, "$.hash", "bigint").alias("weapon_id"),
                      text(v, "$.displayProperties.name").alias("weapon_name"),
                      F.explode(F.try_variant_get(v, "$.investmentStats", "array<variant>"))
                      .alias("_stat"))
              .select("weapon_id", "weapon_name",
                      lenient(stat, "$.statTypeHash", "bigint").alias("stat_type_id"),
                      lenient(stat, "$.value", "bigint").alias("value")))
    names = (raw.where(F.col("component") == STAT)
             .select(lenient(v, "$.hash", "bigint").alias("_stat_id"),
                     text(v, "$.displayProperties.name").alias("stat_type_name")))
    return enrich(sheets, names, ["stat_type_id"], ["_stat_id"], "left").select(
        "weapon_id", "weapon_name", "stat_type_id", "stat_type_name", "value")


# DuckDB SQL: the stats of every weapon of snapshot 4.
WEAPON_STATS_SQL = RAW_ROWS_SQL + """,
w AS (SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS weapon_id,
             json_extract_string(json, '$.displayProperties.name') AS weapon_name,
             unnest(CASE WHEN json_type(json, '$.investmentStats') = 'ARRAY'
                         THEN json_extract(json, '$.investmentStats[*]') END) AS e
      FROM raw WHERE component = 'InventoryItemDefinition' AND snapshot_id = 4
        AND TRY_CAST(json_extract_string(json, '$.itemType') AS INTEGER) = 3),
s AS (SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS k,
             json_extract_string(json, '$.displayProperties.name') AS stat_type_name
      FROM raw WHERE component = 'StatDefinition' AND snapshot_id = 4)
SELECT w.weapon_id, w.weapon_name,
       TRY_CAST(json_extract_string(e, '$.statTypeHash') AS BIGINT) AS stat_type_id,
       s.stat_type_name, TRY_CAST(json_extract_string(e, '$.value') AS BIGINT) AS value
FROM w LEFT JOIN s ON s.k = TRY_CAST(json_extract_string(e, '$.statTypeHash') AS BIGINT)
"""

# DuckDB SQL: weapons of snapshot 4 per release version, type and damage type.
WEAPONS_BY_RELEASE_SQL = (
    "SELECT version, version_type, damage_type_name, count(*) AS weapons FROM ("
    + WEAPON_CATALOG_ALL_SNAPSHOTS_SQL
    + ") WHERE snapshot_id = 4 GROUP BY version, version_type, damage_type_name")

# DuckDB SQL: damage types of snapshot 4 with their weapon counts.
DAMAGE_TYPE_WEAPON_COUNTS_SQL = RAW_ROWS_SQL + """,
d AS (SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS damage_type_id,
             json_extract_string(json, '$.displayProperties.name') AS damage_type_name
      FROM raw WHERE component = 'DamageTypeDefinition' AND snapshot_id = 4),
w AS (SELECT TRY_CAST(json_extract_string(json, '$.defaultDamageTypeHash') AS BIGINT) AS k
      FROM raw WHERE component = 'InventoryItemDefinition' AND snapshot_id = 4
        AND TRY_CAST(json_extract_string(json, '$.itemType') AS INTEGER) = 3)
SELECT d.damage_type_id, d.damage_type_name,
       (SELECT count(*) FROM w WHERE w.k = d.damage_type_id) AS weapons
FROM d WHERE d.damage_type_id IS NOT NULL
"""

# DuckDB SQL: missing and dangling damage type / slot references of snapshot 4.
DANGLING_ITEM_REFS_SQL = RAW_ROWS_SQL + """,
w AS (SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS item_id,
             json_extract_string(json, '$.defaultDamageTypeHash') AS dmg,
             json_extract_string(json, '$.equippingBlock.equipmentSlotTypeHash') AS slot
      FROM raw WHERE component = 'InventoryItemDefinition' AND snapshot_id = 4
        AND TRY_CAST(json_extract_string(json, '$.itemType') AS INTEGER) = 3),
kd AS (SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS k FROM raw
       WHERE component = 'DamageTypeDefinition' AND snapshot_id = 4),
ks AS (SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS k FROM raw
       WHERE component = 'EquipmentSlotDefinition' AND snapshot_id = 4)
SELECT item_id, CASE WHEN dmg IS NULL THEN 'missing_damage_type'
                     ELSE 'unknown_damage_type' END AS problem
FROM w WHERE dmg IS NULL OR NOT EXISTS (SELECT 1 FROM kd WHERE kd.k = TRY_CAST(w.dmg AS BIGINT))
UNION ALL
SELECT item_id, CASE WHEN slot IS NULL THEN 'missing_slot' ELSE 'unknown_slot' END
FROM w WHERE slot IS NULL OR NOT EXISTS (SELECT 1 FROM ks WHERE ks.k = TRY_CAST(w.slot AS BIGINT))
"""

# DuckDB SQL: release version of every inventory item of snapshot 4.
ITEM_RELEASE_VERSIONS_SQL = RAW_ROWS_SQL + """,
i AS (SELECT json,
             json_type(json, '$.traitIds') AS tt,
             CASE WHEN json_type(json, '$.traitIds') = 'ARRAY'
                   AND json_array_length(json, '$.traitIds') > 0
                  THEN json_extract_string(json, '$.traitIds[#-1]') END AS last_trait
      FROM raw WHERE component = 'InventoryItemDefinition' AND snapshot_id = 4)
SELECT TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS item_id,
       TRY_CAST(json_extract_string(json, '$.itemType') AS INTEGER) AS item_type,
       CASE WHEN tt = 'ARRAY' THEN CAST(json_array_length(json, '$.traitIds') AS INTEGER) END
         AS trait_count,
       split_part(last_trait, '.', 2) AS version,
       split_part(last_trait, '.', 3) AS version_type,
       (tt IS NULL OR tt = 'ARRAY') AS traits_ok
FROM i
"""

# DuckDB SQL: per weapon, the snapshots it spans in the catalog and its release
# at first and latest appearance.
WEAPON_RELEASE_TIMELINE_SQL = """
WITH per AS (SELECT DISTINCT weapon_id, snapshot_id, version, version_type
             FROM (""" + WEAPON_CATALOG_ALL_SNAPSHOTS_SQL + """) WHERE weapon_id IS NOT NULL),
b AS (SELECT weapon_id, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
             count(*) AS snapshots FROM per GROUP BY weapon_id)
SELECT b.weapon_id, b.first_snapshot, b.last_snapshot, b.snapshots,
       f.version AS first_version, f.version_type AS first_version_type,
       l.version AS latest_version, l.version_type AS latest_version_type
FROM b
JOIN per f ON f.weapon_id = b.weapon_id AND f.snapshot_id = b.first_snapshot
JOIN per l ON l.weapon_id = b.weapon_id AND l.snapshot_id = b.last_snapshot
"""
