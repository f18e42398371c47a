"""Entity history across snapshots: diffs, churn, latest state, version runs
and quick size and overlap estimates.

Payloads are compared as parsed JSON (see ``snaplake.operators.compare``).
Snapshot pairs are "consecutive" by number: ``(s, s + 1)`` where both
snapshots have staged lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.json import to_text, utf8_length
from snaplake.operators.compare import (
    ADDED, CHANGED, REMOVED, UNCHANGED, pair_states, tag_pairs,
)
from snaplake.session import prepare
from snaplake.sources.staged import (
    RAW_COLUMNS, RAW_ROWS_SQL, load_raw, raw_fingerprints, staged_lines,
)


def consecutive_pairs(lines: DataFrame) -> DataFrame:
    """``(from_snapshot, to_snapshot)`` for every ``s`` and ``s + 1`` both present."""
    present = lines.select("snapshot_id").distinct()
    a = present.select(F.col("snapshot_id").alias("from_snapshot"))
    b = present.select(F.col("snapshot_id").alias("to_snapshot"))
    return a.join(b, F.col("to_snapshot") == F.col("from_snapshot") + 1)


def snapshot_diff(spark: SparkSession, base_dir: str, a: int = 3, b: int = 4) -> DataFrame:
    """Entities added, removed or changed between snapshots ``a`` and ``b``."""
    prepare(spark)
    prints = raw_fingerprints(staged_lines(spark, base_dir, *RAW_COLUMNS), [a, b])
    pairs = spark.createDataFrame([(a, b)], "from_snapshot bigint, to_snapshot bigint")
    return (pair_states(prints, pairs).where(F.col("change") != UNCHANGED)
            .select("component", "id", "change"))


def snapshot_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per component and consecutive snapshot pair: entities added, removed,
    changed and unchanged."""
    prepare(spark)
    pairs = consecutive_pairs(staged_lines(spark, base_dir, "snapshot_id"))
    states = pair_states(raw_fingerprints(staged_lines(spark, base_dir, *RAW_COLUMNS)), pairs)

    def count_of(state: str):
        return F.count(F.when(F.col("change") == state, 1)).alias(state)

    return (states.groupBy("component", "from_snapshot", "to_snapshot")
            .agg(count_of(ADDED), count_of(REMOVED), count_of(CHANGED), count_of(UNCHANGED)))


def entity_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest raw payload of every entity, with the snapshot it comes from."""
    prepare(spark)
    raw = load_raw(spark, base_dir, by_entity=True)
    return (raw.groupBy("component", "id")
            .agg(F.max("snapshot_id").alias("snapshot_id"),
                 F.max_by(to_text("v"), F.col("snapshot_id")).alias("json")))


def entity_history(spark: SparkSession, base_dir: str, first: int = 1, last: int = 4) -> DataFrame:
    """Runs of consecutive snapshots in which an entity's payload is unchanged.

    A window per entity ordered by snapshot starts a new run when the previous
    snapshot is missing or the payload changed; a running sum numbers the runs
    and an aggregation (on the window's partitioning, so without another
    shuffle) gives each run's bounds.
    """
    prepare(spark)
    lines = staged_lines(spark, base_dir, "snapshot_id")
    newest = lines.agg(F.max("snapshot_id")).first()[0]
    raw = load_raw(spark, base_dir, snapshots=range(first, last + 1), by_entity=True)
    canonical = raw.select("component", "snapshot_id", "id", to_text("v").alias("json"))
    fp = canonical.select("*", F.xxhash64("json").alias("_f1"), F.hash("json").alias("_f2"))
    w = Window.partitionBy("component", "id").orderBy("snapshot_id")
    starts = ((F.lag("snapshot_id").over(w) != F.col("snapshot_id") - 1)
              | (F.lag("_f1").over(w) != F.col("_f1"))
              | (F.lag("_f2").over(w) != F.col("_f2")))
    runs = fp.withColumn("_start", F.coalesce(starts, F.lit(True)).cast("int")) \
        .withColumn("_run", F.sum("_start").over(w))
    return (runs.groupBy("component", "id", "_run")
            .agg(F.min("snapshot_id").alias("valid_from"), F.max("snapshot_id").alias("valid_to"),
                 F.min("json").alias("json"))
            .select("component", "id", "valid_from", "valid_to", "json",
                    (F.col("valid_to") == F.lit(newest)).alias("is_current")))


def approx_distinct_entities(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ids per component snapshot.  The sketch
    counts small sets almost exactly; its relative error is about 0.8 % on large
    ones at the default size of ``2 ** lg_k`` registers."""
    prepare(spark)
    lines = staged_lines(spark, base_dir, "component", "snapshot_id", "id")
    return (lines.groupBy("component", "snapshot_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)), F.lit(0))
                 .alias("approx_ids")))


def approx_payload_size_quantiles(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Per component: line count, approximate p50/p90/p99 payload size in UTF-8
    bytes (rank error about 1/accuracy) and the exact maximum."""
    prepare(spark)
    lines = staged_lines(spark, base_dir, "component", "json").where(F.col("json").isNotNull())
    sized = lines.select("component", utf8_length("json").cast("bigint").alias("_size"))
    q = F.percentile_approx("_size", [0.5, 0.9, 0.99], accuracy)
    return (sized.groupBy("component")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"), F.max("_size").alias("max_bytes"))
            .select("component", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_bytes"))


def approx_snapshot_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jaccard overlap of the id sets of consecutive snapshots, per component.

    Computed exactly (which is within any error bound) with two hash
    aggregations: ids are reduced to distinct (component, snapshot, id) and
    each is tagged with the pairs it belongs to.
    """
    prepare(spark)
    lines = staged_lines(spark, base_dir, "component", "snapshot_id", "id")
    ids = lines.where(F.col("id").isNotNull()).distinct()
    tagged = tag_pairs(ids, consecutive_pairs(lines), ["component", "id"])
    per_id = (tagged.groupBy("component", "from_snapshot", "to_snapshot", "id")
              .agg(F.max(F.when(F.col("_side") == 0, 1)).alias("_a"),
                   F.max(F.when(F.col("_side") == 1, 1)).alias("_b")))
    return (per_id.groupBy("component", "from_snapshot", "to_snapshot")
            .agg(F.count(F.when((F.col("_a") == 1) & (F.col("_b") == 1), 1)).alias("_both"),
                 F.count(F.lit(1)).alias("_either"))
            .select("component", "from_snapshot", "to_snapshot",
                    (F.col("_both") / F.col("_either")).cast("double").alias("jaccard")))


# DuckDB SQL: entities added, removed or changed between snapshots 3 and 4.
SNAPSHOT_DIFF_SQL = RAW_ROWS_SQL + """,
a AS (SELECT component, id, json::JSON AS j FROM raw WHERE snapshot_id = 3),
b AS (SELECT component, id, json::JSON AS j FROM raw WHERE snapshot_id = 4)
SELECT coalesce(a.component, b.component) AS component, coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed' END
         AS change
FROM a FULL JOIN b ON a.component = b.component AND a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.j <> b.j
"""

# DuckDB SQL: newest snapshot of every entity (the payload is compared separately).
ENTITY_LATEST_SNAPSHOTS_SQL = RAW_ROWS_SQL + """
SELECT component, id, max(snapshot_id) AS snapshot_id FROM raw GROUP BY component, id
"""

# DuckDB SQL: per component and consecutive snapshot pair, entities added,
# removed, changed and unchanged (payloads compared as JSON values).
SNAPSHOT_CHURN_SQL = RAW_ROWS_SQL + """,
snaps AS (SELECT DISTINCT snapshot_id FROM entity_rows),
pairs AS (SELECT a.snapshot_id AS from_snapshot, b.snapshot_id AS to_snapshot
          FROM snaps a JOIN snaps b ON b.snapshot_id = a.snapshot_id + 1),
j AS (SELECT component, snapshot_id, id, json::JSON AS j FROM raw),
both_sides AS (
  SELECT a.component, p.from_snapshot, p.to_snapshot,
         a.id AS a_id, b.id AS b_id, a.j AS a_j, b.j AS b_j
  FROM pairs p
  JOIN j a ON a.snapshot_id = p.from_snapshot
  LEFT JOIN j b ON b.snapshot_id = p.to_snapshot AND b.component = a.component AND b.id = a.id
  UNION ALL
  SELECT b.component, p.from_snapshot, p.to_snapshot, NULL, b.id, NULL, b.j
  FROM pairs p JOIN j b ON b.snapshot_id = p.to_snapshot
  WHERE NOT EXISTS (SELECT 1 FROM j a WHERE a.snapshot_id = p.from_snapshot
                    AND a.component = b.component AND a.id = b.id))
SELECT component, from_snapshot, to_snapshot,
       count(*) FILTER (WHERE a_id IS NULL) AS added,
       count(*) FILTER (WHERE b_id IS NULL) AS removed,
       count(*) FILTER (WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND a_j <> b_j) AS changed,
       count(*) FILTER (WHERE a_id IS NOT NULL AND b_id IS NOT NULL AND a_j = b_j) AS unchanged
FROM both_sides
GROUP BY component, from_snapshot, to_snapshot
"""

# DuckDB SQL: Jaccard overlap of the id sets of consecutive snapshots.
APPROX_SNAPSHOT_OVERLAP_SQL = """
WITH ids AS (SELECT DISTINCT component, snapshot_id, id FROM entity_rows WHERE id IS NOT NULL),
snaps AS (SELECT DISTINCT snapshot_id FROM entity_rows),
pairs AS (SELECT a.snapshot_id AS f, b.snapshot_id AS t
          FROM snaps a JOIN snaps b ON b.snapshot_id = a.snapshot_id + 1),
tagged AS (SELECT component, p.f, p.t, id, max(snapshot_id = p.f) AS in_a,
                  max(snapshot_id = p.t) AS in_b
           FROM ids JOIN pairs p ON ids.snapshot_id IN (p.f, p.t)
           GROUP BY component, p.f, p.t, id)
SELECT component, f AS from_snapshot, t AS to_snapshot,
       count(*) FILTER (WHERE in_a AND in_b) / count(*) AS jaccard
FROM tagged GROUP BY component, f, t
"""
