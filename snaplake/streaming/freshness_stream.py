"""Alerts for URLs that go an hour without a successful download, from the ledger's stream.

A URL is watched from its first row, and anew from each success.  An alert is due
once the newest row of any URL is an hour past such a start and no success came
sooner, so a silent URL is reported without waiting for its next row.

Each micro-batch appends, for every URL and hour in it, the first row and the first and
last success: two successes within one clock hour never have an hour between them, so
the others cannot matter.  These facts combine in any order.  The alerts are what they add up
to, so a late row withdraws an alert that it disproves, a replayed batch changes nothing,
and no alert is listed twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.session import new_workspace, prepare
from snaplake.sources.ledger import OK_STATUS
from snaplake.streaming.common import run_batches, stream_table, write_batch

QUIET_SECONDS = 3600
_FACTS = "url string, hour timestamp, first_row timestamp, last_row timestamp, first_ok timestamp, last_ok timestamp"
_LEAST_AND_MOST = [F.min, F.max, F.min, F.max]


class FreshnessWatch:
    def __init__(self, spark: SparkSession, workspace: str, quiet_seconds: int = QUIET_SECONDS):
        if not 3600 <= quiet_seconds:
            raise ValueError("facts are kept by the hour, so an alert needs an hour at least")
        self.spark, self.quiet = spark, F.make_dt_interval(secs=F.lit(quiet_seconds))
        self.facts = f"{workspace}/freshness/facts"
        self.checkpoint = f"{workspace}/checkpoints/freshness"

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        at = F.col("ingested_at")
        ok = F.when(F.col("status_code") == OK_STATUS, at)
        write_batch(rows.groupBy("url", F.date_trunc("hour", at).alias("hour")).agg(
            F.min(at).alias("first_row"), F.max(at).alias("last_row"), F.min(ok).alias("first_ok"),
            F.max(ok).alias("last_ok")), self.facts, batch_id)

    def run(self, ledger: DataFrame, available_now: bool = True) -> None:
        run_batches(ledger, self.handle, self.checkpoint, available_now)

    def alerts(self) -> DataFrame:
        """``(url, quiet_since, alert_at, recovered_at)`` of all alerts due by the newest row."""
        try:
            facts = self.spark.read.schema(_FACTS).parquet(self.facts)
        except AnalysisException:  # no row has arrived yet
            facts = self.spark.createDataFrame([], _FACTS)
        names = ["first_row", "last_row", "first_ok", "last_ok"]
        hours = facts.groupBy("url", "hour").agg(*[f(c).alias(c) for f, c in zip(_LEAST_AND_MOST, names, strict=True)])
        newest = facts.agg(F.max("last_row")).first()[0]
        by_time = Window.partitionBy("url").orderBy("at")
        points = (hours.select("url", F.inline(F.array(*[
            F.struct(F.col(c).alias("at"), F.lit(c != "first_row").alias("ok")) for c in ("first_row", "first_ok", "last_ok")])))
            .where(F.col("at").isNotNull()).groupBy("url", "at").agg(F.max("ok").alias("ok")))
        later = F.min(F.when(F.col("ok"), F.col("at"))).over(by_time.rowsBetween(1, Window.unboundedFollowing))
        starts = (points.withColumn("recovered_at", later).withColumn("place", F.row_number().over(by_time))
                  .where(F.col("ok") | (F.col("place") == 1)))
        alert_at = F.col("at") + self.quiet
        return (starts.where((alert_at <= F.lit(newest).cast("timestamp"))
                             & (F.col("recovered_at").isNull() | (F.col("recovered_at") >= alert_at)))
                .select("url", F.col("at").alias("quiet_since"), alert_at.alias("alert_at"), "recovered_at"))


def stream_freshness_alerts(spark: SparkSession, base_dir: str, workspace: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the fetch ledger and return the alerts that it gives."""
    prepare(spark)
    watch = FreshnessWatch(spark, workspace or new_workspace(spark, "stream_freshness_alerts"))
    watch.run(stream_table(spark, base_dir, "fetch_ledger", max_files_per_trigger))
    return watch.alerts()


# DuckDB SQL: URLs that went an hour without a successful download.
STREAM_FRESHNESS_ALERTS_SQL = """
WITH start AS (
  SELECT url, min(ingested_at) AS since FROM fetch_ledger GROUP BY url
  UNION SELECT url, ingested_at FROM fetch_ledger WHERE status_code = 200),
next AS (
  SELECT s.url, s.since, (SELECT min(l.ingested_at) FROM fetch_ledger l
                       WHERE l.url = s.url AND l.status_code = 200 AND l.ingested_at > s.since) AS recovered_at
  FROM start s)
SELECT url, since AS quiet_since, since + INTERVAL 3600 SECOND AS alert_at, recovered_at
FROM next
WHERE since + INTERVAL 3600 SECOND <= (SELECT max(ingested_at) FROM fetch_ledger)
  AND (recovered_at IS NULL OR recovered_at >= since + INTERVAL 3600 SECOND)
"""
