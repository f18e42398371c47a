"""Staged entity lines and the raw-row rule.

A staged line is one entity of one component in one snapshot: ``(component,
snapshot_id, id, json)`` plus where and when it was staged.  The raw tables
accept a line when

* its id is not NULL, its json is not NULL and is valid JSON,
* repeats count once, payloads being compared as parsed JSON, and
* its id carries one payload only: an id with two different payloads within a
  component snapshot is left out entirely (it would break the key).

``raw_rows`` applies the rule in a single aggregation keyed by ``(component,
snapshot_id, id)``.  Each line is parsed once, into a VARIANT that the
aggregation carries, so later steps read fields without parsing again and
filters on payload fields cannot be pushed below it (which would parse again).
Two payloads of one id are told apart by two independent hashes of their
canonical text (96 bits in all), so the shuffle carries one payload per group and
map task, plus four numbers, never two copies of the text.  Jobs that read a few
members only shuffle these.  Map-side partial aggregation collapses repeats before
the shuffle, so a group of copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import only_members, parse, to_text
from snaplake.sources.tables import ENTITY_ROWS, read

ENTITY_KEY = ["component", "snapshot_id", "id"]
RAW_COLUMNS = ENTITY_KEY + ["json"]
LINE_COLUMNS = ["component", "snapshot_id", "id", "json", "source_file",
                "line_no", "staged_at"]
ENTITY_ROWS_COLUMNS = LINE_COLUMNS

# DuckDB SQL for the raw-row rule over a view named entity_rows, as a WITH
# clause defining ``raw(component, snapshot_id, id, json)``; tests and checking
# queries build on it.
RAW_ROWS_SQL = """
WITH raw AS (
  SELECT component, snapshot_id, id, any_value(json) AS json
  FROM (SELECT DISTINCT component, snapshot_id, id, json FROM entity_rows
        WHERE id IS NOT NULL AND json IS NOT NULL AND json_valid(json))
  GROUP BY component, snapshot_id, id
  HAVING count(*) = 1)
"""

# Component names of the entity types the typed tables read.
ITEM = "InventoryItemDefinition"
DAMAGE_TYPE = "DamageTypeDefinition"
EQUIPMENT_SLOT = "EquipmentSlotDefinition"
STAT = "StatDefinition"


def staged_lines(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The staged entity lines (all columns unless some are named)."""
    return read(spark, base_dir, ENTITY_ROWS, *(columns or LINE_COLUMNS))


def select_scope(lines: DataFrame,
                 components: Iterable[str] | None = None,
                 snapshots: Iterable[int] | None = None) -> DataFrame:
    """Keep lines of the given components and snapshots (filters reach the scan)."""
    if components is not None:
        lines = lines.where(F.col("component").isin(list(components)))
    if snapshots is not None:
        lines = lines.where(F.col("snapshot_id").isin([int(s) for s in snapshots]))
    return lines


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with their payload parsed once: adds ``v`` (VARIANT, NULL when the
    json is NULL or invalid) and ``_h1``/``_h2``, two independent hashes of
    the canonical payload."""
    return hashed(lines.select("*", parse("json").alias("v")))


def hashed(parsed: DataFrame) -> DataFrame:
    """Add the two payload hashes to rows that have their payload as ``v``."""
    canonical = to_text("v")
    return parsed.select("*", F.xxhash64(canonical).alias("_h1"), F.hash(canonical).alias("_h2"))


PARTIAL_COLUMNS = ["v", "_h1_lo", "_h1_hi", "_h2_lo", "_h2_hi"]


def partial_accept(parsed: DataFrame) -> DataFrame:
    """Per entity key: one valid payload and the range of payload hashes
    (``_h1_lo`` ... ``_h2_hi``).  Partials of disjoint sets of lines combine
    exactly with ``combine_partials``, which is what lets a stream append
    them batch by batch.

    Keys without a valid payload are dropped after the aggregation: a filter on ``v``
    before it would move below the parsing and parse every line a second time."""
    valid = F.col("v").isNotNull()
    return (parsed.where(F.col("id").isNotNull())
            .groupBy(*ENTITY_KEY).agg(
                F.any_value("v", ignoreNulls=True).alias("v"),
                F.min(F.when(valid, F.col("_h1"))).alias("_h1_lo"),
                F.max(F.when(valid, F.col("_h1"))).alias("_h1_hi"),
                F.min(F.when(valid, F.col("_h2"))).alias("_h2_lo"),
                F.max(F.when(valid, F.col("_h2"))).alias("_h2_hi"))
            .where(valid))


def combine_partials(partials: DataFrame) -> DataFrame:
    """Fold partials of the same keys into one partial per key."""
    return partials.groupBy(*ENTITY_KEY).agg(
        F.any_value("v", ignoreNulls=True).alias("v"),
        F.min("_h1_lo").alias("_h1_lo"), F.max("_h1_hi").alias("_h1_hi"),
        F.min("_h2_lo").alias("_h2_lo"), F.max("_h2_hi").alias("_h2_hi"))


def finish_accept(partials: DataFrame) -> DataFrame:
    """Keys whose valid payloads all hash alike: ``(component, snapshot_id, id, v)``."""
    return (partials.where(F.col("v").isNotNull()
                           & (F.col("_h1_lo") == F.col("_h1_hi"))
                           & (F.col("_h2_lo") == F.col("_h2_hi")))
            .select(*ENTITY_KEY, "v"))


def conflicting_keys(partials: DataFrame) -> DataFrame:
    """Keys whose valid payloads differ."""
    return (partials.where((F.col("_h1_lo") != F.col("_h1_hi"))
                           | (F.col("_h2_lo") != F.col("_h2_hi")))
            .select(*ENTITY_KEY))


def accept(parsed: DataFrame) -> DataFrame:
    """The raw-row rule over parsed lines: ``(component, snapshot_id, id, v)``,
    one row per entity with a non-NULL id and exactly one valid payload."""
    return finish_accept(partial_accept(parsed))


def raw_rows(lines: DataFrame,
             components: Iterable[str] | None = None,
             snapshots: Iterable[int] | None = None,
             members: Iterable[str] | None = None, by_entity: bool = False) -> DataFrame:
    """One row per accepted entity: ``(component, snapshot_id, id, v)`` where
    ``v`` is the parsed payload (VARIANT).

    With ``by_entity``, all snapshots of an entity stay in one partition, so jobs that
    bring them together shuffle payloads once.

    With ``members``, ``v`` holds only these top-level members of the payload, so
    the rest of it is not shuffled; what is accepted stays the same."""
    scoped = (select_scope(lines.select(*RAW_COLUMNS), components, snapshots)
              .where(F.col("id").isNotNull() & F.col("json").isNotNull()))
    if by_entity:
        scoped = scoped.repartition("component", "id")
    parsed = parsed_lines(scoped)
    if members is not None:
        parsed = parsed.withColumn("v", only_members(F.col("v"), members))
    return accept(parsed)


def raw_fingerprints(lines: DataFrame, snapshots: Iterable[int] | None = None) -> DataFrame:
    """The accepted entities as ``(component, snapshot_id, id, _f1, _f2)``: two
    hashes of the canonical payload.  Only keys and hashes are shuffled."""
    parsed = parsed_lines(select_scope(lines.select(*RAW_COLUMNS), None, snapshots)
                          .where(F.col("id").isNotNull() & F.col("json").isNotNull()))
    return (parsed.where(F.col("v").isNotNull()).groupBy(*ENTITY_KEY).agg(
                F.min("_h1").alias("_f1"), F.max("_h1").alias("_h1_hi"),
                F.min("_h2").alias("_f2"), F.max("_h2").alias("_h2_hi"))
            .where((F.col("_f1") == F.col("_h1_hi")) & (F.col("_f2") == F.col("_h2_hi")))
            .select(*ENTITY_KEY, "_f1", "_f2"))


def raw_texts(lines: DataFrame) -> DataFrame:
    """The accepted entities as ``(component, snapshot_id, id, json)``, each with its payload as
    it was staged."""
    parsed = parsed_lines(lines.select(*RAW_COLUMNS).where(F.col("id").isNotNull() & F.col("json").isNotNull()))
    same = (F.min("_h1") == F.max("_h1")) & (F.min("_h2") == F.max("_h2"))
    return (parsed.where(F.col("v").isNotNull()).groupBy(*ENTITY_KEY)
            .agg(F.min("json").alias("json"), same.alias("_same")).where(F.col("_same")).drop("_same"))


def raw_json(raw: DataFrame) -> DataFrame:
    """Raw rows with the payload as compact JSON text (members sorted by name)."""
    return raw.select(*ENTITY_KEY, to_text("v").alias("json"))


def load_raw(spark: SparkSession, base_dir: str,
             components: Iterable[str] | None = None,
             snapshots: Iterable[int] | None = None,
             members: Iterable[str] | None = None, by_entity: bool = False) -> DataFrame:
    """``raw_rows`` over the staged lines under ``base_dir``."""
    return raw_rows(staged_lines(spark, base_dir, *RAW_COLUMNS), components, snapshots, members, by_entity)
