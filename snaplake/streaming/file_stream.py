"""Staging landed component files as they arrive.

Each micro-batch explodes its good files into entity lines and quarantines the
bad ones with a reason.  A log with one row for each staged file tells which
files earlier batches have staged, so every file is staged exactly once, also
when a file row arrives again or a batch is replayed after a restart.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import to_text
from snaplake.plans.lake import quarantine_reason
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import INVALID, explode_members, inspect
from snaplake.streaming.common import run_batches, stream_table, write_batch

STAGED_SCHEMA = "file_name string, component string, id bigint, json string, batch bigint"
QUARANTINE_SCHEMA = "file_name string, component string, snapshot_id bigint, reason string, batch bigint"


class FileStager:
    def __init__(self, spark: SparkSession, workspace: str):
        self.spark = spark
        self.staged = f"{workspace}/staging/entity_lines"
        self.log = f"{workspace}/staging/files"
        self.quarantine = f"{workspace}/quarantine/component_files"
        self.checkpoint = f"{workspace}/checkpoints/stage_files"

    def _read(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def staged_lines(self) -> DataFrame | None:
        return self._read(self.staged, STAGED_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.select("file_name", "component", "snapshot_id", "body")
        done = self._read(self.log, "file_name string, batch bigint")
        if done is not None:
            files = files.join(done.where(F.col("batch") != batch_id), "file_name", "left_anti")
        checked = inspect(files)
        write_batch(checked.where(F.col("status") == INVALID)
                    .select("file_name", "component", "snapshot_id", quarantine_reason().alias("reason")),
                    self.quarantine, batch_id)
        lines = explode_members(checked, keep=("file_name", "component")).select(
            "file_name", "component", "id", to_text("v").alias("json"))
        write_batch(lines, self.staged, batch_id)
        bad = self._read(self.quarantine, QUARANTINE_SCHEMA).where(F.col("batch") == batch_id)
        write_batch(files.select("file_name").join(bad, "file_name", "left_anti"), self.log, batch_id)

    def run(self, stream: DataFrame, available_now: bool = True) -> None:
        run_batches(stream, self.handle, self.checkpoint, available_now)


def stream_stage_files(spark: SparkSession, base_dir: str, workspace: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed component files into staged entity lines."""
    prepare(spark)
    stager = FileStager(spark, workspace or new_workspace(spark, "stream_stage_files"))
    stager.run(stream_table(spark, base_dir, "component_files", max_files_per_trigger))
    staged = stager.staged_lines()
    if staged is None:
        return spark.createDataFrame([], "file_name string, component string, id bigint, "
                                         "json string")
    return staged.select("file_name", "component", "id", "json")
