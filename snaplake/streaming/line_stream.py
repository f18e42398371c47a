"""Continuous raw ingest: staged lines arrive as a stream and land in the raw
lake without rebuilds.

The raw table is kept merge-on-read.  Each micro-batch appends, under its
batch id and partitioned by component and snapshot,

* its lines (the landing, kept for audit and for quarantining conflicts),
* one partial per entity key it carries - a valid payload and the range of
  payload hashes - and
* the lines it rejects on their own (NULL id, NULL json, malformed json).

Reading the raw table combines all partials of a key (minimum and maximum
combine exactly), so the result equals the raw-row rule over every line that
has arrived, in any order and batching.  A line arriving weeks late simply
adds a partial to its snapshot's partition; an id that later turns out to
carry two payloads drops out of the raw rows and its lines show up in the
quarantine.  Per-batch work is proportional to the batch, not to the size of
the partitions it touches; ``compact`` folds accumulated partials into one
version when reads start to pay for many small ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import is_valid_json, to_text
from snaplake.operators.tables import publish, read_if_exists
from snaplake.session import new_workspace, prepare
from snaplake.sources.staged import (
    ENTITY_KEY, ENTITY_ROWS_COLUMNS, PARTIAL_COLUMNS, combine_partials, conflicting_keys,
    finish_accept, parsed_lines, partial_accept,
)
from snaplake.streaming.common import run_batches, stream_table, write_batch

PARTITIONS = ("component", "snapshot_id")
LANDED_SCHEMA = ("source_file string, line_no bigint, id bigint, json string, "
                 "staged_at timestamp, batch bigint, component string, snapshot_id bigint")
PARTIAL_SCHEMA = ("id bigint, v variant, _h1_lo bigint, _h1_hi bigint, _h2_lo int, "
                  "_h2_hi int, batch bigint, component string, snapshot_id bigint")
REJECT_SCHEMA = ("source_file string, line_no bigint, id bigint, reason string, "
                 "batch bigint, component string, snapshot_id bigint")
LINE_KEEP = ["source_file", "line_no", "component", "snapshot_id", "id"]


class RawIngest:
    """One continuous ingest: where lines, partials and rejects are kept."""

    def __init__(self, spark: SparkSession, workspace: str):
        self.spark = spark
        self.landing = f"{workspace}/landing/entity_lines"
        self.partials = f"{workspace}/datalake/raw_partials"
        self.compacted = f"{workspace}/datalake/raw_compacted"
        self.rejects = f"{workspace}/quarantine/entity_lines"
        self.checkpoint = f"{workspace}/checkpoints/raw_ingest"

    def _read(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ENTITY_ROWS_COLUMNS), self.landing, batch_id, PARTITIONS)
        parsed = parsed_lines(self.spark.read.schema(LANDED_SCHEMA).option("basePath", self.landing)
                              .parquet(f"{self.landing}/batch={batch_id}"))
        write_batch(partial_accept(parsed), self.partials, batch_id, PARTITIONS)
        reason = (F.when(F.col("id").isNull(), F.lit("null_id"))
                  .when(F.col("json").isNull(), F.lit("null_json"))
                  .when(F.col("v").isNull(), F.lit("malformed_json")))
        write_batch(parsed.select(*LINE_KEEP, reason.alias("reason"))
                    .where(F.col("reason").isNotNull()), self.rejects, batch_id, PARTITIONS)

    def run(self, stream: DataFrame, available_now: bool = True) -> None:
        run_batches(stream, self.handle, self.checkpoint, available_now)

    def all_partials(self) -> DataFrame:
        """Every partial: the compacted version (if any) plus batches after it."""
        base = read_if_exists(self.spark, self.compacted)
        appended = self._read(self.partials, PARTIAL_SCHEMA)
        parts = []
        if base is not None:
            upto = base.agg(F.max("batch")).first()[0]
            parts.append(base.select(*ENTITY_KEY, *PARTIAL_COLUMNS))
            if appended is not None and upto is not None:
                appended = appended.where(F.col("batch") > upto)
        if appended is not None:
            parts.append(appended.select(*ENTITY_KEY, *PARTIAL_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], PARTIAL_SCHEMA).select(
                *ENTITY_KEY, *PARTIAL_COLUMNS)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def compact(self) -> None:
        """Fold all partials so far into one published version."""
        appended = self._read(self.partials, PARTIAL_SCHEMA)
        if appended is None:
            return
        upto = appended.agg(F.max("batch")).first()[0]
        folded = combine_partials(self.all_partials()).withColumn("batch", F.lit(upto))
        publish(folded, self.compacted, list(PARTITIONS))

    def raw_table(self) -> DataFrame:
        """The raw rows over everything landed so far."""
        raw = finish_accept(combine_partials(self.all_partials()))
        return raw.select("component", "snapshot_id", "id", to_text("v").alias("json"))

    def quarantine(self) -> DataFrame:
        """Rejected lines with their reason: the per-line rejects plus every
        valid line of an id that carries two payloads."""
        rejects = self._read(self.rejects, REJECT_SCHEMA)
        lines = self._read(self.landing, LANDED_SCHEMA)
        if lines is None:
            return self.spark.createDataFrame([], REJECT_SCHEMA).select(*LINE_KEEP, "reason")
        conflicts = conflicting_keys(combine_partials(self.all_partials()))
        conflicted = (lines.join(conflicts, ENTITY_KEY, "left_semi")
                      .where(F.col("json").isNotNull() & is_valid_json("json"))
                      .select(*LINE_KEEP, F.lit("conflicting_payload").alias("reason")))
        if rejects is None:
            return conflicted
        return rejects.select(*LINE_KEEP, "reason").unionByName(conflicted)


def stream_raw_ingest(spark: SparkSession, base_dir: str, workspace: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the staged lines into the raw lake and return the raw rows."""
    prepare(spark)
    ingest = RawIngest(spark, workspace or new_workspace(spark, "stream_raw_ingest"))
    ingest.run(stream_table(spark, base_dir, "entity_rows", max_files_per_trigger))
    return ingest.raw_table()
