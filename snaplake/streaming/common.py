"""Shared pieces of the streaming jobs: sources, runs and idempotent batch writes.

Every job reads an input table as a file stream and processes it with
``foreachBatch``.  Progress lives in the query's checkpoint folder, so a job
that stops resumes after the last committed micro-batch.  A micro-batch that
was running when the job stopped is replayed with the same batch id; batch
outputs are therefore written to a folder named by the batch id and
overwritten, which makes a replay replace, not repeat, its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snaplake.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of its files.

    The path is given as a glob (its last character bracketed), which lets the
    file source take both a single-file table and a folder of files.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                checkpoint: str, available_now: bool = True) -> None:
    """Run ``handler`` over every micro-batch; with ``available_now`` process
    everything available and stop, otherwise keep running."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()


def write_batch(df: DataFrame, root: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to ``root/batch=<id>``, replacing a
    previous attempt of the same batch."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch={batch_id}")
