"""The late-line audit over the staging stream.

Staged lines stream in; each is joined to its snapshot's manifest (a small
static side, broadcast) and lines staged more than ``late_days`` after the
manifest was fetched are appended to the audit table by a file sink, whose
checkpoint makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snaplake.plans.quality import late_lines
from snaplake.session import new_workspace, prepare
from snaplake.sources.manifests import manifest_docs
from snaplake.streaming.common import stream_table

AUDIT_SCHEMA = ("source_file string, line_no bigint, component string, snapshot_id bigint, "
                "id bigint, delay_hours double")


def stream_late_line_audit(spark: SparkSession, base_dir: str, late_days: int = 7,
                           workspace: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the audit over everything staged so far and return the audit table."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "late_line_audit")
    lines = stream_table(spark, base_dir, "entity_rows", max_files_per_trigger)
    manifests = manifest_docs(spark, base_dir, "manifest_id", "fetched_at")
    audit = late_lines(lines, manifests, late_days)
    query = (audit.writeStream.format("parquet").outputMode("append")
             .option("path", f"{workspace}/audit/late_lines")
             .option("checkpointLocation", f"{workspace}/checkpoints/late_lines")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{workspace}/audit/late_lines")
