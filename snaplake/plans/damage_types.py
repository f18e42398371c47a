"""The ``damage_type`` table: damage types with name, description, icon and colour.

Build: one row per raw damage type whose ``displayProperties.icon`` has a
value ("" counts; missing and JSON null do not).  The table is replaced whole.

Merge (the established refresh rule, kept as it is so that existing tables
stay comparable):

* a source row whose hash equals a row's ``damage_type_id`` replaces all eight
  columns, NULLs included, but only when that row's ``damage_type_url`` is not
  NULL - a row that once lost its icon is frozen;
* an unmatched source row is inserted when its icon is not NULL, with name and
  description swapped (``swap_on_insert``); the next merge that matches it
  puts them right;
* rows absent from the source stay; NULL hashes never match.

Sync builds the table when it does not exist and merges otherwise, one
snapshot after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.merge import merge, merge_sql
from snaplake.operators.project import Field, columns
from snaplake.operators.tables import (
    create_or_merge, current_tag, publish, read_if_exists, read_table, read_version,
    replace_table, tagged_versions, write_intermediate,
)
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import landed_snapshot, load_members
from snaplake.sources.staged import DAMAGE_TYPE, RAW_ROWS_SQL, load_raw

FIELDS = [
    Field("damage_type_id", "$.hash", "bigint"),
    Field("damage_type_name", "$.displayProperties.name"),
    Field("damage_type_description", "$.displayProperties.description"),
    Field("damage_type_url", "$.displayProperties.icon"),
    Field("red", "$.color.red", "int"),
    Field("green", "$.color.green", "int"),
    Field("blue", "$.color.blue", "int"),
    Field("alpha", "$.color.alpha", "int"),
]
COLUMNS = [f.name for f in FIELDS]
KEY = "damage_type_id"
SCHEMA = ", ".join(f"{f.name} {f.sql_type}" for f in FIELDS)


def typed_rows(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every payload (column ``v``) mapped to the eight columns, unfiltered."""
    return payloads.select(*keep, *columns(FIELDS, F.col("v")))


def build(source: DataFrame) -> DataFrame:
    """Rows of ``typed_rows`` that have an icon."""
    return source.where(F.col("damage_type_url").isNotNull()).select(*COLUMNS)


def _swapped(s: Column) -> Column:
    return F.struct(
        s["damage_type_id"].alias("damage_type_id"),
        s["damage_type_description"].alias("damage_type_name"),
        s["damage_type_name"].alias("damage_type_description"),
        *[s[c].alias(c) for c in COLUMNS[3:]])


def merge_into(target: DataFrame, source: DataFrame, swap_on_insert: bool = True) -> DataFrame:
    """The table after applying one snapshot's typed rows with the guarded merge."""
    return merge(target.select(*COLUMNS), source.select(*COLUMNS), KEY, COLUMNS,
                 update_if=lambda t: t["damage_type_url"].isNotNull(),
                 insert_if=lambda s: s["damage_type_url"].isNotNull(),
                 insert_map=_swapped if swap_on_insert else None)


def sync(spark: SparkSession, table: str, source: DataFrame,
         swap_on_insert: bool = True, current: DataFrame | None = None,
         tag: str | None = None) -> DataFrame:
    """Create the table from ``source`` when absent, otherwise merge into it.
    ``current`` may carry the table as just published by the caller; ``tag``
    is recorded with the new version."""
    return create_or_merge(spark, table, lambda: build(source),
                           lambda existing: merge_into(existing, source, swap_on_insert),
                           current, tag)


def staged_sources(spark: SparkSession, base_dir: str, snapshots: Sequence[int],
                   workspace: str) -> DataFrame:
    """Typed rows of the given snapshots, written once and partitioned by
    snapshot, so each merge step reads one partition instead of rescanning the
    staged lines."""
    rows = typed_rows(load_raw(spark, base_dir, [DAMAGE_TYPE], snapshots), keep=["snapshot_id"])
    return write_intermediate(rows, f"{workspace}/staging/damage_type_source", ["snapshot_id"])


def applied_snapshot(spark: SparkSession, table: str) -> int | None:
    """The last snapshot a sync applied to ``table`` (None when unknown)."""
    tag = current_tag(spark, table)
    return int(tag.split("=", 1)[1]) if tag and tag.startswith("snapshot=") else None


def _snapshot(source: DataFrame, snapshot: int) -> DataFrame:
    return source.where(F.col("snapshot_id") == snapshot)


def damage_type_build(spark: SparkSession, base_dir: str, snapshot: int = 1,
                      table: str | None = None) -> DataFrame:
    """Replace the damage_type table with the damage types of one snapshot."""
    prepare(spark)
    table = table or f"{new_workspace(spark, 'damage_type_build')}/bronze/damage_type"
    rows = typed_rows(load_raw(spark, base_dir, [DAMAGE_TYPE], [snapshot]))
    return replace_table(build(rows), table)


def damage_type_merge(spark: SparkSession, base_dir: str, base: int = 1, source: int = 2,
                      table: str | None = None) -> DataFrame:
    """Build damage_type from snapshot ``base``, then merge snapshot ``source``."""
    prepare(spark)
    workspace = new_workspace(spark, "damage_type_merge")
    table = table or f"{workspace}/bronze/damage_type"
    sources = staged_sources(spark, base_dir, [base, source], workspace)
    replace_table(build(_snapshot(sources, base)), table)
    return publish(merge_into(read_table(spark, table), _snapshot(sources, source)), table)


def sync_snapshots(spark: SparkSession, base_dir: str, snapshots: Sequence[int],
                   workspace: str, table: str) -> DataFrame:
    """Apply ``snapshots`` in order.  Each version records the snapshot it
    applied, so a rerun after a stop resumes after the last applied one
    instead of applying a snapshot twice."""
    current = read_if_exists(spark, table)
    done = applied_snapshot(spark, table) if current is not None else None
    todo = [s for s in snapshots if done is None or s > done]
    if not todo:
        return current
    sources = staged_sources(spark, base_dir, todo, workspace)
    for snapshot in todo:
        current = sync(spark, table, _snapshot(sources, snapshot), current=current,
                       tag=f"snapshot={snapshot}")
    return current


def damage_type_sync(spark: SparkSession, base_dir: str,
                     snapshots: Sequence[int] = (1, 2, 3, 4),
                     table: str | None = None) -> DataFrame:
    """Keep damage_type current: build from the first snapshot, merge the rest
    in order."""
    prepare(spark)
    workspace = new_workspace(spark, "damage_type_sync")
    table = table or f"{workspace}/bronze/damage_type"
    return sync_snapshots(spark, base_dir, snapshots, workspace, table)


def damage_type_merge_landed(spark: SparkSession, base_dir: str,
                             snapshots: Sequence[int] = (1, 2, 3, 4),
                             table: str | None = None) -> DataFrame:
    """Bring damage_type current through the staged snapshots, then merge the
    damage type entities of the landed (not yet staged) component files."""
    prepare(spark)
    workspace = new_workspace(spark, "damage_type_merge_landed")
    table = table or f"{workspace}/bronze/damage_type"
    current = sync_snapshots(spark, base_dir, snapshots, workspace, table)
    landing, done = landed_snapshot(spark, base_dir), applied_snapshot(spark, table)
    if landing is None or (done is not None and done >= landing):
        return current  # nothing newer than the table has landed
    landed = write_intermediate(
        typed_rows(load_members(spark, base_dir, [DAMAGE_TYPE], any_names=True)),
        f"{workspace}/staging/damage_type_landed")
    return sync(spark, table, landed, current=current, tag=f"snapshot={landing}")


def history(spark: SparkSession, table: str) -> DataFrame:
    """The table as it stood after each applied snapshot: ``snapshot_id`` plus
    the table's columns, one block of rows per synced version."""
    blocks = [read_version(spark, table, version).select(
                  F.lit(int(tag.split("=", 1)[1])).cast("bigint").alias("snapshot_id"), *COLUMNS)
              for tag, version in tagged_versions(spark, table) if tag.startswith("snapshot=")]
    out = blocks[0]
    for block in blocks[1:]:
        out = out.unionByName(block)
    return out


def damage_type_history(spark: SparkSession, base_dir: str,
                       snapshots: Sequence[int] = (1, 2, 3, 4),
                       table: str | None = None) -> DataFrame:
    """Sync damage_type over ``snapshots`` and return its state after each one, for
    auditing how rows changed (and which rows a merge froze or inserted)."""
    prepare(spark)
    workspace = new_workspace(spark, "damage_type_history")
    table = table or f"{workspace}/bronze/damage_type"
    sync_snapshots(spark, base_dir, snapshots, workspace, table)
    return history(spark, table)


# DuckDB SQL: typed damage type rows of every snapshot, from the raw rows.
_TYPED_SQL = RAW_ROWS_SQL + """,
typed AS (
  SELECT snapshot_id,
         CAST(json_extract_string(json, '$.hash') AS BIGINT) AS damage_type_id,
         json_extract_string(json, '$.displayProperties.name') AS damage_type_name,
         json_extract_string(json, '$.displayProperties.description') AS damage_type_description,
         json_extract_string(json, '$.displayProperties.icon') AS damage_type_url,
         CAST(json_extract_string(json, '$.color.red') AS INTEGER) AS red,
         CAST(json_extract_string(json, '$.color.green') AS INTEGER) AS green,
         CAST(json_extract_string(json, '$.color.blue') AS INTEGER) AS blue,
         CAST(json_extract_string(json, '$.color.alpha') AS INTEGER) AS alpha
  FROM raw WHERE component = 'DamageTypeDefinition')"""

_COLS = ", ".join(COLUMNS)
_BUILD = f"SELECT {_COLS} FROM typed WHERE snapshot_id = {{s}} AND damage_type_url IS NOT NULL"
_SWAP = ["s.damage_type_id", "s.damage_type_description", "s.damage_type_name",
         *[f"s.{c}" for c in COLUMNS[3:]]]


def _chain_sql(first: int, later: Sequence[int]) -> str:
    ctes = [f"t{first} AS ({_BUILD.format(s=first)})"]
    prev = first
    for s in later:
        ctes.append(f"s{s} AS (SELECT {_COLS} FROM typed WHERE snapshot_id = {s})")
        body = merge_sql(f"t{prev}", f"s{s}", KEY, COLUMNS, "t.damage_type_url IS NOT NULL",
                         "s.damage_type_url IS NOT NULL", _SWAP)
        ctes.append(f"t{s} AS ({body})")
        prev = s
    return _TYPED_SQL + ",\n" + ",\n".join(ctes) + f"\nSELECT * FROM t{prev}"


# DuckDB SQL: damage_type built from snapshot 1.
DAMAGE_TYPE_BUILD_SQL = _chain_sql(1, [])
# DuckDB SQL: damage_type built from snapshot 1 and merged with snapshot 2.
DAMAGE_TYPE_MERGE_SQL = _chain_sql(1, [2])
# DuckDB SQL: damage_type built from snapshot 1 and merged with 2, 3 and 4.
DAMAGE_TYPE_SYNC_SQL = _chain_sql(1, [2, 3, 4])


# DuckDB SQL: damage_type after each of snapshots 1 to 4, with the snapshot.
DAMAGE_TYPE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT {s} AS snapshot_id, * FROM ({_chain_sql(1, list(range(2, s + 1)))})"
    for s in (1, 2, 3, 4))
