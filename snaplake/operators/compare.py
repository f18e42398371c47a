"""Comparing entity payloads across snapshots.

Payloads are compared as parsed JSON, through two independent hashes of their
canonical text (members sorted, no white space, one number spelling).
Comparisons aggregate these fixed-width fingerprints keyed by entity, which Spark
runs as hash aggregation with map-side combine: no payload is shuffled and no
rows are paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED, UNCHANGED = "added", "removed", "changed", "unchanged"


def tag_pairs(rows: DataFrame, pairs: DataFrame, keep: list[str]) -> DataFrame:
    """Each row once per snapshot pair it belongs to, as the pair's ``from``
    side (``_side`` 0) or ``to`` side (``_side`` 1).

    A snapshot may be a side of several pairs, adjacent or not.  The list of
    sides holds snapshots, not entities, so the join reads the input once.
    """
    sides = pairs.select("from_snapshot", "to_snapshot", F.inline(F.array(
        F.struct(F.col("from_snapshot").alias("snapshot_id"), F.lit(0).alias("_side")),
        F.struct(F.col("to_snapshot").alias("snapshot_id"), F.lit(1).alias("_side")))))
    return rows.join(sides, "snapshot_id").select("from_snapshot", "to_snapshot", "_side", *keep)


def pair_states(prints: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each snapshot pair and entity present in either side: its change.

    ``prints`` comes from ``raw_fingerprints`` and ``pairs`` lists
    ``(from_snapshot, to_snapshot)``.  Every entity is tagged
    with the pairs it belongs to, then one aggregation per (component, pair,
    id) decides the state: added, removed, changed or unchanged.
    """
    tagged = tag_pairs(prints, pairs, ["component", "id", "_f1", "_f2"])
    side_a, side_b = F.col("_side") == 0, F.col("_side") == 1
    per = (tagged.groupBy("component", "from_snapshot", "to_snapshot", "id")
           .agg(F.max(F.when(side_a, F.col("_f1"))).alias("_a1"),
                F.max(F.when(side_a, F.col("_f2"))).alias("_a2"),
                F.max(F.when(side_b, F.col("_f1"))).alias("_b1"),
                F.max(F.when(side_b, F.col("_f2"))).alias("_b2")))
    in_a, in_b = F.col("_a1").isNotNull(), F.col("_b1").isNotNull()
    same = (F.col("_a1") == F.col("_b1")) & (F.col("_a2") == F.col("_b2"))
    state = (F.when(~in_a, F.lit(ADDED)).when(~in_b, F.lit(REMOVED))
             .when(same, F.lit(UNCHANGED)).otherwise(F.lit(CHANGED)))
    return per.select("component", "from_snapshot", "to_snapshot", "id", state.alias("change"))
