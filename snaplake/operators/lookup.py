"""Lookup joins that enrich entities with attributes of the entities they reference.

Keys are read from JSON, so a row whose key is missing or points nowhere drops
out of an inner join, and a key found twice in the lookup repeats the row.

No broadcast is forced: a lookup table of entity definitions grows with the
catalog, so its size is not known when the plan is built.  Adaptive query
execution measures the lookup side after its shuffle stage and turns the join
into a broadcast hash join when that measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; above it the sort-merge join
stays, so a large lookup never has to fit in one executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(df: DataFrame, lookup: DataFrame, left_keys: Sequence[str],
           right_keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``lookup`` onto ``df`` on equal keys; key columns of ``lookup`` are
    dropped from the result."""
    cond = None
    for lk, rk in zip(left_keys, right_keys, strict=True):
        term = df[lk] == lookup[rk]
        cond = term if cond is None else cond & term
    joined = df.join(lookup, cond, how)
    return joined.drop(*[lookup[rk] for rk in right_keys])


def count_matches(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str,
                  name: str = "matches") -> DataFrame:
    """For each row of ``lookup``, how many rows of ``df`` reference it (0 when
    none).  ``df`` is reduced to one count per key before it meets the lookup."""
    counts = (df.where(F.col(left_key).isNotNull())
              .groupBy(F.col(left_key).alias("_ref")).agg(F.count(F.lit(1)).alias(name)))
    joined = lookup.join(counts, lookup[right_key] == counts["_ref"], "left")
    return joined.drop("_ref").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
