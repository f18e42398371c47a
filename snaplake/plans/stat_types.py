"""The ``stat_type`` table: stat definitions with flags, category and icon.

Build: one row per raw stat whose ``displayProperties.name`` is neither NULL
nor "" (" " counts as a name).  Values are read as text and cast, so ``"8"``
gives 8 and ``"true"`` gives true; a value that does not cast fails the job.
A NULL icon falls back to the catalog's default stat icon ("" stays "").

Merge: a plain upsert keyed on the hash.  Every source stat, named or not, is
applied: matched rows are replaced whole (NULLs included), all others are
inserted - NULL-hash stats again on every merge, as their key never matches.
Nothing is deleted.

Sync builds the table when it does not exist and merges otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.merge import merge_sql, upsert
from snaplake.operators.project import Field, columns
from snaplake.operators.tables import (
    create_or_merge, current_tag, publish, read_if_exists, read_table, read_version,
    replace_table, tagged_versions, write_intermediate,
)
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import landed_snapshot, load_members
from snaplake.sources.staged import RAW_ROWS_SQL, STAT, load_raw

# Icon path used for a stat that has no icon of its own.
FALLBACK_ICON = "/common/destiny2_content/icons/435daeef2fc277af6476f2ffb9b18bcb.png"

FIELDS = [
    Field("stat_type_id", "$.hash", "bigint"),
    Field("stat_type_index", "$.index", "int"),
    Field("redacted", "$.redacted", "boolean"),
    Field("blacklisted", "$.blacklisted", "boolean"),
    Field("interpolate", "$.interpolate", "boolean"),
    Field("stat_category", "$.statCategory", "int"),
    Field("aggregation_type", "$.aggregationType", "int"),
    Field("has_computed_block", "$.hasComputedBlock", "boolean"),
    Field("stat_type_name", "$.displayProperties.name"),
    Field("has_icon", "$.displayProperties.hasIcon", "boolean"),
    Field("stat_type_icon_hash", "$.displayProperties.iconHash", "int"),
    Field("description", "$.displayProperties.description"),
    Field("stat_type_icon", "$.displayProperties.icon", default=FALLBACK_ICON),
]
COLUMNS = [f.name for f in FIELDS]
KEY = "stat_type_id"


def typed_rows(payloads: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every payload (column ``v``) mapped to the 13 columns, unfiltered."""
    return payloads.select(*keep, *columns(FIELDS, F.col("v")))


def build(source: DataFrame) -> DataFrame:
    """Named stats of ``typed_rows``."""
    return (source.where(F.coalesce(F.col("stat_type_name") != F.lit(""), F.lit(False)))
            .select(*COLUMNS))


def merge_into(target: DataFrame, source: DataFrame) -> DataFrame:
    return upsert(target.select(*COLUMNS), source.select(*COLUMNS), KEY, COLUMNS)


def sync(spark: SparkSession, table: str, source: DataFrame,
         current: DataFrame | None = None, tag: str | None = None) -> DataFrame:
    """Create the table from ``source`` when absent, otherwise upsert into it.
    ``current`` may carry the table as just published by the caller; ``tag``
    is recorded with the new version."""
    return create_or_merge(spark, table, lambda: build(source),
                           lambda existing: merge_into(existing, source), current, tag)


def staged_sources(spark: SparkSession, base_dir: str, snapshots: Sequence[int],
                   workspace: str) -> DataFrame:
    """Typed rows of the given snapshots, written once, partitioned by snapshot."""
    rows = typed_rows(load_raw(spark, base_dir, [STAT], snapshots), keep=["snapshot_id"])
    return write_intermediate(rows, f"{workspace}/staging/stat_type_source", ["snapshot_id"])


def applied_snapshot(spark: SparkSession, table: str) -> int | None:
    """The last snapshot a sync applied to ``table`` (None when unknown)."""
    tag = current_tag(spark, table)
    return int(tag.split("=", 1)[1]) if tag and tag.startswith("snapshot=") else None


def _snapshot(source: DataFrame, snapshot: int) -> DataFrame:
    return source.where(F.col("snapshot_id") == snapshot)


def stat_type_build(spark: SparkSession, base_dir: str, snapshot: int = 1,
                    table: str | None = None) -> DataFrame:
    """Replace the stat_type table with the named stats of one snapshot."""
    prepare(spark)
    table = table or f"{new_workspace(spark, 'stat_type_build')}/bronze/stat_type"
    return replace_table(build(typed_rows(load_raw(spark, base_dir, [STAT], [snapshot]))), table)


def stat_type_merge(spark: SparkSession, base_dir: str, base: int = 1, source: int = 2,
                    table: str | None = None) -> DataFrame:
    """Build stat_type from snapshot ``base``, then upsert every stat of ``source``."""
    prepare(spark)
    workspace = new_workspace(spark, "stat_type_merge")
    table = table or f"{workspace}/bronze/stat_type"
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


def stat_type_sync(spark: SparkSession, base_dir: str,
                   snapshots: Sequence[int] = (1, 2, 3, 4),
                   table: str | None = None) -> DataFrame:
    """Keep stat_type current: build from the first snapshot, upsert the rest."""
    prepare(spark)
    workspace = new_workspace(spark, "stat_type_sync")
    table = table or f"{workspace}/bronze/stat_type"
    return sync_snapshots(spark, base_dir, snapshots, workspace, table)


def stat_type_merge_landed(spark: SparkSession, base_dir: str,
                           snapshots: Sequence[int] = (1, 2, 3, 4),
                           table: str | None = None) -> DataFrame:
    """Bring stat_type current through the staged snapshots, then upsert the
    stats of the landed (not yet staged) component files."""
    prepare(spark)
    workspace = new_workspace(spark, "stat_type_merge_landed")
    table = table or f"{workspace}/bronze/stat_type"
    current = sync_snapshots(spark, base_dir, snapshots, workspace, table)
    landing, done = landed_snapshot(spark, base_dir), applied_snapshot(spark, table)
    if landing is None or (done is not None and done >= landing):
        return current  # nothing newer than the table has landed
    landed = write_intermediate(
        typed_rows(load_members(spark, base_dir, [STAT], any_names=True)),
        f"{workspace}/staging/stat_type_landed")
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


def stat_type_history(spark: SparkSession, base_dir: str,
                       snapshots: Sequence[int] = (1, 2, 3, 4),
                       table: str | None = None) -> DataFrame:
    """Sync stat_type over ``snapshots`` and return its state after each one, for
    auditing how rows changed (and which rows a merge froze or inserted)."""
    prepare(spark)
    workspace = new_workspace(spark, "stat_type_history")
    table = table or f"{workspace}/bronze/stat_type"
    sync_snapshots(spark, base_dir, snapshots, workspace, table)
    return history(spark, table)


# DuckDB SQL: typed stat rows of every snapshot, from the raw rows.
_TYPED_SQL = RAW_ROWS_SQL + """,
typed AS (
  SELECT snapshot_id,
         CAST(json_extract_string(json, '$.hash') AS BIGINT) AS stat_type_id,
         CAST(json_extract_string(json, '$.index') AS INTEGER) AS stat_type_index,
         CAST(json_extract_string(json, '$.redacted') AS BOOLEAN) AS redacted,
         CAST(json_extract_string(json, '$.blacklisted') AS BOOLEAN) AS blacklisted,
         CAST(json_extract_string(json, '$.interpolate') AS BOOLEAN) AS interpolate,
         CAST(json_extract_string(json, '$.statCategory') AS INTEGER) AS stat_category,
         CAST(json_extract_string(json, '$.aggregationType') AS INTEGER) AS aggregation_type,
         CAST(json_extract_string(json, '$.hasComputedBlock') AS BOOLEAN) AS has_computed_block,
         json_extract_string(json, '$.displayProperties.name') AS stat_type_name,
         CAST(json_extract_string(json, '$.displayProperties.hasIcon') AS BOOLEAN) AS has_icon,
         CAST(json_extract_string(json, '$.displayProperties.iconHash') AS INTEGER)
           AS stat_type_icon_hash,
         json_extract_string(json, '$.displayProperties.description') AS description,
         coalesce(json_extract_string(json, '$.displayProperties.icon'),
                  '/common/destiny2_content/icons/435daeef2fc277af6476f2ffb9b18bcb.png')
           AS stat_type_icon
  FROM raw WHERE component = 'StatDefinition')"""

_COLS = ", ".join(COLUMNS)


def _chain_sql(first: int, later: Sequence[int]) -> str:
    ctes = [f"t{first} AS (SELECT {_COLS} FROM typed WHERE snapshot_id = {first} "
            f"AND stat_type_name <> '')"]
    prev = first
    for s in later:
        ctes.append(f"s{s} AS (SELECT {_COLS} FROM typed WHERE snapshot_id = {s})")
        ctes.append(f"t{s} AS ({merge_sql(f't{prev}', f's{s}', KEY, COLUMNS)})")
        prev = s
    return _TYPED_SQL + ",\n" + ",\n".join(ctes) + f"\nSELECT * FROM t{prev}"


# DuckDB SQL: stat_type built from the named stats of snapshot 1.
STAT_TYPE_BUILD_SQL = _chain_sql(1, [])
# DuckDB SQL: stat_type built from snapshot 1 and upserted with snapshot 2.
STAT_TYPE_MERGE_SQL = _chain_sql(1, [2])
# DuckDB SQL: stat_type built from snapshot 1 and upserted with 2, 3 and 4.
STAT_TYPE_SYNC_SQL = _chain_sql(1, [2, 3, 4])


# DuckDB SQL: stat_type after each of snapshots 1 to 4, with the snapshot.
STAT_TYPE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT {s} AS snapshot_id, * FROM ({_chain_sql(1, list(range(2, s + 1)))})"
    for s in (1, 2, 3, 4))
