"""Download status per URL, maintained from the fetch ledger read as a stream.

A streaming aggregation keyed by URL keeps last success, fetch and failure
counts in the query's state store (checkpointed, so it survives restarts).
Order does not matter: a row that arrives after a later-timed one still
counts, because the aggregates are order-free.  Each micro-batch appends the
totals of the URLs it changed, and readers take the newest row of each URL, so a
batch costs what it brings and replaying one is harmless.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.session import new_workspace, prepare
from snaplake.sources.ledger import status_aggregates
from snaplake.streaming.common import stream_table, write_batch

COLUMNS = ["url", "last_success_at", "fetches", "failures"]
TOTALS_SCHEMA = "url string, last_success_at timestamp, fetches bigint, failures bigint, batch bigint"


class LedgerStatus:
    def __init__(self, spark: SparkSession, workspace: str):
        self.spark = spark
        self.table = f"{workspace}/status/url_status"
        self.checkpoint = f"{workspace}/checkpoints/ledger_status"

    def handle(self, changed: DataFrame, batch_id: int) -> None:
        write_batch(changed.select(*COLUMNS), self.table, batch_id)

    def run(self, ledger: DataFrame, available_now: bool = True) -> None:
        totals = ledger.groupBy("url").agg(*status_aggregates())
        writer = (totals.writeStream.outputMode("update").foreachBatch(self.handle)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer.trigger(availableNow=True).start().awaitTermination()
        else:
            writer.start()

    def status(self) -> DataFrame:
        """The newest totals of every URL; empty until the first ledger row has arrived."""
        try:
            totals = self.spark.read.schema(TOTALS_SCHEMA).parquet(self.table)
        except AnalysisException:
            totals = self.spark.createDataFrame([], TOTALS_SCHEMA)
        newest = F.max_by(F.struct(*COLUMNS[1:]), "batch").alias("newest")
        return totals.groupBy("url").agg(newest).select("url", "newest.*")


def stream_ledger_status(spark: SparkSession, base_dir: str, workspace: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the fetch ledger into the per-URL status table and return it."""
    prepare(spark)
    status = LedgerStatus(spark, workspace or new_workspace(spark, "stream_ledger_status"))
    status.run(stream_table(spark, base_dir, "fetch_ledger", max_files_per_trigger))
    return status.status()
