"""Load-quality reports over the staged lines.

These jobs explain why lines are left out of the raw tables (NULL or
duplicated ids, malformed json, hashes that disagree with ids, values that
would not cast), summarise each component snapshot, flag late staging and
compare manifests with what was staged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import is_valid_json
from snaplake.operators.validate import cast_failures, id_hash_problems
from snaplake.operators.validate import raw_violations as violations
from snaplake.session import prepare
from snaplake.sources.manifests import entries, manifest_docs
from snaplake.sources.staged import RAW_ROWS_SQL, STAT, load_raw, staged_lines

# Stat fields that a stat_type build casts, with their types.
STAT_CASTS = [
    ("hash", "$.hash", "bigint"),
    ("index", "$.index", "int"),
    ("statCategory", "$.statCategory", "int"),
    ("aggregationType", "$.aggregationType", "int"),
    ("displayProperties.iconHash", "$.displayProperties.iconHash", "int"),
    ("redacted", "$.redacted", "boolean"),
    ("blacklisted", "$.blacklisted", "boolean"),
    ("interpolate", "$.interpolate", "boolean"),
    ("hasComputedBlock", "$.hasComputedBlock", "boolean"),
    ("displayProperties.hasIcon", "$.displayProperties.hasIcon", "boolean"),
]

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def raw_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged line that would break the raw tables' rules, with the reason."""
    prepare(spark)
    return violations(staged_lines(spark, base_dir, "source_file", "line_no", "component",
                                   "snapshot_id", "id", "json"))


def id_hash_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose payload hash is missing, quoted, or differs from the line id."""
    prepare(spark)
    return id_hash_problems(staged_lines(spark, base_dir, "source_file", "line_no",
                                         "component", "snapshot_id", "id", "json"))


def stat_cast_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stat fields whose text would not cast to the stat_type column type."""
    prepare(spark)
    raw = load_raw(spark, base_dir, [STAT])
    return cast_failures(raw, STAT_CASTS, ["snapshot_id", "id"])


def _staging_delay(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Lines with ``_delay`` = microseconds from their manifest's fetch to
    staging (NULL when the snapshot has no manifest).  Manifests are few, so
    they are broadcast."""
    fetched = manifests.select(F.col("manifest_id").alias("_mid"), "fetched_at")
    joined = lines.join(F.broadcast(fetched), F.col("snapshot_id") == F.col("_mid"), "left")
    return joined.withColumn(
        "_delay", F.unix_micros("staged_at") - F.unix_micros("fetched_at")).drop("_mid")


def component_snapshot_counts(spark: SparkSession, base_dir: str,
                              late_days: int = 7) -> DataFrame:
    """Per component snapshot: lines, distinct lines, ids, NULL ids, NULL and
    bad json, duplicated ids and late lines.

    Exact repeats of a line (same file and line number) are collapsed first,
    map-side, keeping their count; the id statistics come from a second
    aggregation over the narrow key columns only.
    """
    prepare(spark)
    lines = staged_lines(spark, base_dir, "component", "snapshot_id", "id", "json",
                         "source_file", "line_no", "staged_at")
    timed = _staging_delay(lines, manifest_docs(spark, base_dir, "manifest_id", "fetched_at"))
    late = F.coalesce(F.col("_delay") > late_days * MICROS_PER_DAY, F.lit(False))
    per_line = (timed.select(
        "component", "snapshot_id", "source_file", "line_no",
        F.col("id").isNull().alias("_null_id"),
        F.col("json").isNull().alias("_null_json"),
        (F.col("json").isNotNull() & ~is_valid_json("json")).alias("_bad_json"),
        late.alias("_late"))
        .groupBy("component", "snapshot_id", "source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("_copies"),
             F.max("_null_id").alias("_null_id"), F.max("_null_json").alias("_null_json"),
             F.max("_bad_json").alias("_bad_json"), F.max("_late").alias("_late")))

    def copies_where(flag: str):
        return F.sum(F.when(F.col(flag), F.col("_copies")).otherwise(0))

    by_lines = per_line.groupBy("component", "snapshot_id").agg(
        F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"),
        copies_where("_null_id").alias("null_ids"), copies_where("_null_json").alias("null_json"),
        copies_where("_bad_json").alias("bad_json"), copies_where("_late").alias("late_lines"))
    by_ids = (lines.where(F.col("id").isNotNull())
              .groupBy("component", "snapshot_id", "id").count()
              .groupBy("component", "snapshot_id")
              .agg(F.count(F.lit(1)).alias("ids"),
                   F.count(F.when(F.col("count") > 1, 1)).alias("dup_ids")))
    joined = by_lines.join(by_ids, ["component", "snapshot_id"], "left")
    return joined.select(
        "component", "snapshot_id", "lines", "distinct_lines",
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
        F.col("null_ids").cast("bigint").alias("null_ids"),
        F.col("null_json").cast("bigint").alias("null_json"),
        F.col("bad_json").cast("bigint").alias("bad_json"),
        F.coalesce("dup_ids", F.lit(0)).cast("bigint").alias("dup_ids"),
        F.col("late_lines").cast("bigint").alias("late_lines"))


def late_lines(lines: DataFrame, manifests: DataFrame, late_days: int = 7) -> DataFrame:
    """Lines staged more than ``late_days`` after their snapshot's manifest was
    fetched, with the delay in hours.  Works on a stream of lines too (the
    manifests are a static side)."""
    fetched = manifests.select(F.col("manifest_id").alias("_mid"), "fetched_at")
    joined = lines.join(F.broadcast(fetched), F.col("snapshot_id") == F.col("_mid"), "inner")
    delay = F.unix_micros("staged_at") - F.unix_micros("fetched_at")
    return (joined.where(delay > late_days * MICROS_PER_DAY)
            .select("source_file", "line_no", "component", "snapshot_id", "id",
                    (delay / F.lit(MICROS_PER_HOUR)).cast("double").alias("delay_hours")))


def late_line_audit(spark: SparkSession, base_dir: str, late_days: int = 7) -> DataFrame:
    """Staged lines that arrived long after their snapshot's manifest was fetched."""
    prepare(spark)
    lines = staged_lines(spark, base_dir, "source_file", "line_no", "component",
                         "snapshot_id", "id", "staged_at")
    return late_lines(lines, manifest_docs(spark, base_dir, "manifest_id", "fetched_at"),
                      late_days)


def staging_coverage(spark: SparkSession, base_dir: str, locale: str = "en") -> DataFrame:
    """Per staged snapshot, components listed by its manifest but not staged,
    or staged without being listed."""
    prepare(spark)
    staged = (staged_lines(spark, base_dir, "snapshot_id", "component")
              .distinct().withColumn("staged", F.lit(True)))
    snapshots = staged.select("snapshot_id").distinct()
    listed = (entries(manifest_docs(spark, base_dir, "manifest_id", "body"), locale)
              .select(F.col("manifest_id").alias("snapshot_id"), "component")
              .distinct()
              .join(snapshots, "snapshot_id", "left_semi")
              .withColumn("listed", F.lit(True)))
    both = listed.join(staged, ["snapshot_id", "component"], "full_outer")
    return (both.select("snapshot_id", "component",
                        F.coalesce("listed", F.lit(False)).alias("listed"),
                        F.coalesce("staged", F.lit(False)).alias("staged"))
            .where(F.col("listed") != F.col("staged")))


# DuckDB SQL: lines breaking the raw rules, one row per line and reason.
RAW_VIOLATIONS_SQL = """
WITH d AS (SELECT component, snapshot_id, id FROM entity_rows WHERE id IS NOT NULL
           GROUP BY ALL HAVING count(*) > 1)
SELECT source_file, line_no, component, snapshot_id, id, 'null_id' AS reason
FROM entity_rows WHERE id IS NULL
UNION ALL
SELECT e.source_file, e.line_no, e.component, e.snapshot_id, e.id, 'duplicate_id'
FROM entity_rows e JOIN d USING (component, snapshot_id, id)
UNION ALL
SELECT source_file, line_no, component, snapshot_id, id, 'malformed_json'
FROM entity_rows WHERE json IS NOT NULL AND NOT json_valid(json)
"""

# DuckDB SQL: lines whose payload hash is missing, quoted or differs from the id.
ID_HASH_MISMATCH_SQL = """
WITH o AS (SELECT source_file, line_no, component, snapshot_id, id,
                  json_type(json, '$.hash') AS t,
                  TRY_CAST(json_extract_string(json, '$.hash') AS BIGINT) AS h
           FROM entity_rows
           WHERE json IS NOT NULL AND json_valid(json) AND json_type(json) = 'OBJECT')
SELECT source_file, line_no, component, snapshot_id, id, 'missing_hash' AS problem
FROM o WHERE t IS NULL OR t = 'NULL'
UNION ALL
SELECT source_file, line_no, component, snapshot_id, id, 'quoted_hash' FROM o WHERE t = 'VARCHAR'
UNION ALL
SELECT source_file, line_no, component, snapshot_id, id, 'mismatch'
FROM o WHERE t IS NOT NULL AND t <> 'NULL' AND h IS DISTINCT FROM id
"""

# DuckDB SQL: per component snapshot load-quality counts (late after 7 days).
COMPONENT_SNAPSHOT_COUNTS_SQL = """
WITH l AS (SELECT e.*, (epoch_us(e.staged_at) - epoch_us(m.fetched_at)) > 7 * 86400000000 AS late
           FROM entity_rows e LEFT JOIN manifest_docs m ON m.manifest_id = e.snapshot_id),
i AS (SELECT component, snapshot_id, count(*) AS ids, count(*) FILTER (WHERE c > 1) AS dup_ids
      FROM (SELECT component, snapshot_id, id, count(*) AS c FROM entity_rows
            WHERE id IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT l.component, l.snapshot_id, count(*) AS lines,
       count(DISTINCT (source_file, line_no)) AS distinct_lines,
       coalesce(any_value(i.ids), 0) AS ids,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE json IS NULL) AS null_json,
       count(*) FILTER (WHERE json IS NOT NULL AND NOT json_valid(json)) AS bad_json,
       coalesce(any_value(i.dup_ids), 0) AS dup_ids,
       count(*) FILTER (WHERE coalesce(late, FALSE)) AS late_lines
FROM l LEFT JOIN i USING (component, snapshot_id)
GROUP BY l.component, l.snapshot_id
"""

# DuckDB SQL: lines staged more than 7 days after their manifest was fetched.
LATE_LINE_AUDIT_SQL = """
SELECT e.source_file, e.line_no, e.component, e.snapshot_id, e.id,
       (epoch_us(e.staged_at) - epoch_us(m.fetched_at)) / 3600000000.0 AS delay_hours
FROM entity_rows e JOIN manifest_docs m ON m.manifest_id = e.snapshot_id
WHERE epoch_us(e.staged_at) - epoch_us(m.fetched_at) > 7 * 86400000000
"""

# DuckDB SQL: stat fields of raw stat rows whose text does not cast.
STAT_CAST_CHECK_SQL = RAW_ROWS_SQL + """,
f(field, path, typ) AS (VALUES
  ('hash', '$.hash', 'bigint'), ('index', '$.index', 'int'),
  ('statCategory', '$.statCategory', 'int'), ('aggregationType', '$.aggregationType', 'int'),
  ('displayProperties.iconHash', '$.displayProperties.iconHash', 'int'),
  ('redacted', '$.redacted', 'boolean'), ('blacklisted', '$.blacklisted', 'boolean'),
  ('interpolate', '$.interpolate', 'boolean'), ('hasComputedBlock', '$.hasComputedBlock', 'boolean'),
  ('displayProperties.hasIcon', '$.displayProperties.hasIcon', 'boolean')),
v AS (SELECT r.snapshot_id, r.id, f.field, f.typ, json_extract_string(r.json, f.path) AS value
      FROM raw r, f WHERE r.component = 'StatDefinition')
SELECT snapshot_id, id, field, value FROM v
WHERE value IS NOT NULL AND CASE typ
  WHEN 'bigint' THEN TRY_CAST(value AS BIGINT) IS NULL
  WHEN 'int' THEN TRY_CAST(value AS INTEGER) IS NULL
  ELSE TRY_CAST(value AS BOOLEAN) IS NULL END
"""

# DuckDB SQL: per staged snapshot, components listed (English locale) but not
# staged, or staged but not listed.
STAGING_COVERAGE_SQL = """
WITH listed AS (
  SELECT manifest_id AS snapshot_id,
         unnest(json_keys(body, '$.Response.jsonWorldComponentContentPaths.en')) AS component
  FROM manifest_docs
  WHERE CASE WHEN json_valid(body)
             THEN json_type(body, '$.Response.jsonWorldComponentContentPaths.en') = 'OBJECT'
             ELSE FALSE END),
staged AS (SELECT DISTINCT snapshot_id, component FROM entity_rows),
l AS (SELECT DISTINCT l.* FROM listed l WHERE l.snapshot_id IN (SELECT snapshot_id FROM staged))
SELECT coalesce(l.snapshot_id, s.snapshot_id) AS snapshot_id,
       coalesce(l.component, s.component) AS component,
       l.component IS NOT NULL AS listed, s.component IS NOT NULL AS staged
FROM l FULL JOIN staged s ON l.snapshot_id = s.snapshot_id AND l.component = s.component
WHERE l.component IS NULL OR s.component IS NULL
"""
