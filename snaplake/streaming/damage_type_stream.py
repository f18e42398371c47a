"""Keeping damage_type current from staged lines read as a stream.

Damage type lines land per micro-batch, in a folder for each snapshot.  The table's state after each
snapshot is kept as its own versioned table (``.../snapshot=<s>``).  When a
batch brings lines of snapshot ``s``, every snapshot from ``s`` up to the
newest landed one is (re)applied in order: the first landed snapshot builds
the table, each later one merges into the state of the one before.  A snapshot
therefore counts every line that has arrived for it - a late line re-applies
its snapshot and the ones after - and no snapshot is applied out of order.
After a restart the replayed batch recomputes the same states, so nothing is
applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.tables import publish, read_table, write_intermediate
from snaplake.plans import damage_types
from snaplake.session import new_workspace, prepare
from snaplake.sources.staged import DAMAGE_TYPE, ENTITY_ROWS_COLUMNS, raw_rows
from snaplake.streaming.common import run_batches, stream_table, write_batch

LANDED_SCHEMA = ("component string, snapshot_id bigint, id bigint, json string, "
                 "source_file string, line_no bigint, staged_at timestamp, batch bigint")


class DamageTypeStream:
    def __init__(self, spark: SparkSession, workspace: str, swap_on_insert: bool = True):
        self.spark = spark
        self.landing = f"{workspace}/landing/damage_type_lines"
        self.states = f"{workspace}/bronze/damage_type"
        self.checkpoint = f"{workspace}/checkpoints/damage_type_sync"
        self.sources = f"{workspace}/staging/damage_type_source"
        self.swap_on_insert = swap_on_insert

    def state_path(self, snapshot: int) -> str:
        return f"{self.states}/snapshot={snapshot}"

    def landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED_SCHEMA).parquet(self.landing)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("component") == DAMAGE_TYPE).select(*ENTITY_ROWS_COLUMNS)
        write_batch(lines, self.landing, batch_id, ("snapshot_id",))
        landed = self.landed()
        touched = [r[0] for r in landed.where(F.col("batch") == batch_id)
                   .select("snapshot_id").distinct().collect()]
        if not touched:
            return
        snapshots = sorted(r[0] for r in landed.select("snapshot_id").distinct().collect())
        start = min(touched)
        for position, snapshot in enumerate(snapshots):
            if snapshot < start:
                continue
            source = write_intermediate(
                damage_types.typed_rows(raw_rows(landed.where(F.col("snapshot_id") == snapshot))),
                f"{self.sources}/batch={batch_id}/snapshot={snapshot}-{uuid.uuid4().hex[:8]}")
            if position == 0:
                state = damage_types.build(source)
            else:
                previous = read_table(self.spark, self.state_path(snapshots[position - 1]))
                state = damage_types.merge_into(previous, source, self.swap_on_insert)
            publish(state, self.state_path(snapshot))

    def run(self, stream: DataFrame, available_now: bool = True) -> None:
        run_batches(stream, self.handle, self.checkpoint, available_now)

    def current(self) -> DataFrame:
        """damage_type after the newest landed snapshot; empty before any line."""
        try:
            newest = self.landed().agg(F.max("snapshot_id")).first()[0]
        except AnalysisException:
            newest = None
        if newest is None:
            return self.spark.createDataFrame([], damage_types.SCHEMA)
        return read_table(self.spark, self.state_path(newest))


def stream_damage_type_sync(spark: SparkSession, base_dir: str, workspace: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the staged damage type lines into damage_type, snapshot by snapshot."""
    prepare(spark)
    job = DamageTypeStream(spark, workspace or new_workspace(spark, "stream_damage_type_sync"))
    job.run(stream_table(spark, base_dir, "entity_rows", max_files_per_trigger))
    return job.current()


# DuckDB SQL: the table the stream converges to - built from snapshot 1 and
# merged with 2, 3 and 4.
STREAM_DAMAGE_TYPE_SYNC_SQL = damage_types.DAMAGE_TYPE_SYNC_SQL
