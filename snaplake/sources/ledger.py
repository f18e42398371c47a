"""The fetch ledger: one row per component download attempt.

Rows may repeat and arrive out of time order; every summary here is an
aggregation keyed by URL, so neither matters.  A URL counts as fresh when a
successful (HTTP 200) fetch finished within the time-to-live before ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.sources.tables import FETCH_LEDGER, read

LEDGER_COLUMNS = ["url", "component", "ingested_at", "byte_size", "status_code"]
OK_STATUS = 200
FAILED_FROM = 400


def fetch_ledger(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read(spark, base_dir, FETCH_LEDGER, *columns)


def status_aggregates() -> list[Column]:
    """Per-URL aggregates: last success, fetch count and failure count."""
    ok = F.col("status_code") == OK_STATUS
    return [F.max(F.when(ok, F.col("ingested_at"))).alias("last_success_at"),
            F.count(F.lit(1)).alias("fetches"),
            F.count(F.when(F.col("status_code") >= FAILED_FROM, 1)).alias("failures")]


def fresh_urls(ledger: DataFrame, as_of: Column, ttl_seconds: int) -> DataFrame:
    """URLs fetched successfully in ``(as_of - ttl, as_of]``."""
    window_start = as_of - F.make_dt_interval(secs=F.lit(ttl_seconds))
    return (ledger.where((F.col("status_code") == OK_STATUS)
                         & (F.col("ingested_at") > window_start)
                         & (F.col("ingested_at") <= as_of))
            .select("url").distinct())


def pending(candidates: DataFrame, ledger: DataFrame, as_of: Column,
            ttl_seconds: int = 3600) -> DataFrame:
    """Candidates ``(component, url)`` without a fresh successful fetch."""
    return candidates.join(fresh_urls(ledger, as_of, ttl_seconds), "url", "left_anti")


def record_fetches(fetched: DataFrame, ledger_path: str) -> None:
    """Append one ledger row per URL whose load has succeeded.  Called only
    after the load commits, so a stop before it leaves the URL pending and a
    rerun redoes it."""
    fetched.select(*LEDGER_COLUMNS).write.mode("append").parquet(ledger_path)
