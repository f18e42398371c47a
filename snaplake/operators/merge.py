"""Upserts with the semantics of SQL ``MERGE``, as a join over DataFrames.

Parquet tables have no ``MERGE INTO``, so a merge computes the whole new table
from the current one and a source, and the caller publishes it as the next
version (see ``snaplake.operators.tables``).

Semantics, for a target and source that share the table's columns and a key:

* A target row with a matching source row (equal, non-NULL keys) is replaced
  by that source row - every column, NULLs included - when the update guard
  holds for the target row.  When the guard fails the target row stays as it
  is, once, however many source rows match it.  Two source rows replacing one
  target row is an error, as in SQL.
* A source row that matches no target row is inserted when the insert guard
  holds for it, mapped by ``insert_map``; otherwise it is dropped.  Unmatched
  source rows sharing a key are all inserted.
* Target rows without a match stay.  Nothing is deleted.
* NULL keys never match.  Rows with NULL keys bypass the join (so they cannot
  pile up in one shuffle partition): NULL-key target rows stay and NULL-key
  source rows go to the insert branch.

Plan, with no pairing of rows: the source is reduced to one row per key
(its count and one of its rows; partial aggregation, so a hot key costs one
row per task before the shuffle); the target is left-joined to that, giving
exactly one output row per target row; unmatched source rows come from an
anti-join against the target's keys.  A repeated key on either side therefore
never multiplies rows, and adaptive execution can split a skewed partition of
either join.  Rows are packed into one struct per side and chosen whole with
``when``, so a NULL in the source overwrites a value.  Target and source are
each read by more than one branch, so callers pass written tables (a published
version, an intermediate) rather than long plans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RowPredicate = Callable[[Column], Column]
RowMap = Callable[[Column], Column]


def _pack(df: DataFrame, columns: Sequence[str], key: str, name: str) -> DataFrame:
    return df.select(F.struct(*columns).alias(name), F.col(key).alias(f"{name}_key"))


def merge(target: DataFrame, source: DataFrame, key: str,
          columns: Sequence[str] | None = None,
          update_if: RowPredicate | None = None,
          insert_if: RowPredicate | None = None,
          insert_map: RowMap | None = None) -> DataFrame:
    """The table after merging ``source`` into ``target`` on ``key``.

    ``update_if`` receives the target row (a struct column) and decides whether
    a matched row is replaced; ``insert_if`` receives the source row and decides
    whether an unmatched row is inserted; ``insert_map`` turns a source row into
    the inserted row (a struct with the table's columns).  Missing guards are
    true; a NULL guard counts as false.
    """
    columns = list(columns or target.columns)
    update_if = update_if or (lambda t: F.lit(True))
    insert_if = insert_if or (lambda s: F.lit(True))
    insert_map = insert_map or (lambda s: s)

    t = _pack(target, columns, key, "_t")
    s = _pack(source, columns, key, "_s")
    t_keyed = t.where(F.col("_t_key").isNotNull())
    s_keyed = s.where(F.col("_s_key").isNotNull())

    per_key = s_keyed.groupBy("_s_key").agg(F.count(F.lit(1)).alias("_n"),
                                           F.any_value("_s").alias("_one"))
    joined = t_keyed.join(per_key, F.col("_t_key") == F.col("_s_key"), "left")
    t_row, matched = F.col("_t"), F.col("_n").isNotNull()
    guard = F.coalesce(update_if(t_row), F.lit(False))
    checked = joined.where(
        F.when(matched & guard & (F.col("_n") > 1), F.raise_error(F.format_string(
            "merge: %d source rows match the target row with key %s",
            F.col("_n"), F.col("_t_key").cast("string"))))
        .otherwise(F.lit(True)))
    updated = checked.select(F.when(matched & guard, F.col("_one")).otherwise(t_row).alias("_r"))

    target_keys = t_keyed.select(F.col("_t_key").alias("_s_key")).distinct()
    fresh = s_keyed.join(target_keys, "_s_key", "left_anti").unionByName(
        s.where(F.col("_s_key").isNull()))
    inserted = (fresh.where(F.coalesce(insert_if(F.col("_s")), F.lit(False)))
                .select(insert_map(F.col("_s")).alias("_r")))
    kept_null_keys = t.where(F.col("_t_key").isNull()).select(F.col("_t").alias("_r"))
    return updated.unionByName(kept_null_keys).unionByName(inserted).select("_r.*")


def upsert(target: DataFrame, source: DataFrame, key: str,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Plain upsert: matched rows are replaced, all other source rows inserted."""
    return merge(target, source, key, columns)


def merge_sql(target: str, source: str, key: str, columns: Sequence[str],
              update_guard: str = "TRUE", insert_guard: str = "TRUE",
              insert_exprs: Sequence[str] | None = None) -> str:
    """The same merge as ``merge`` written as one SQL query over two named
    relations ``t`` (target) and ``s`` (source), for checking results with
    another engine.  Guards and insert expressions are SQL over ``t``/``s``."""
    cols = ", ".join(f"t.{c}" for c in columns)
    src = ", ".join(f"s.{c}" for c in columns)
    ins = ", ".join(f"{e} AS {c}" for e, c in zip(insert_exprs or [f"s.{c}" for c in columns],
                                                  columns, strict=True))
    hit = f"EXISTS (SELECT 1 FROM {source} s WHERE s.{key} = t.{key})"
    return f"""
SELECT {src} FROM {target} t JOIN {source} s ON t.{key} = s.{key} WHERE ({update_guard})
UNION ALL
SELECT {cols} FROM {target} t WHERE {hit} AND NOT coalesce(({update_guard}), FALSE)
UNION ALL
SELECT {cols} FROM {target} t WHERE NOT {hit}
UNION ALL
SELECT {ins} FROM {source} s
WHERE coalesce(({insert_guard}), FALSE)
  AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = s.{key})
"""
