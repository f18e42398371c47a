"""Input tables.

Each input is a Parquet table named ``<base_dir>/<name>.parquet`` (a file or a
folder of files) with the column layout in ``SCHEMAS``.  Readers select only
the columns a job needs, so the scan's read schema stays narrow and filters on
those columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTITY_ROWS = "entity_rows"
COMPONENT_FILES = "component_files"
MANIFEST_DOCS = "manifest_docs"
LOAD_LISTS = "load_lists"
FETCH_LEDGER = "fetch_ledger"

# Column layout of the inputs, in table order.
SCHEMAS = {
    ENTITY_ROWS: "component string, snapshot_id bigint, id bigint, json string, "
                 "source_file string, line_no bigint, staged_at timestamp",
    COMPONENT_FILES: "file_name string, component string, snapshot_id bigint, "
                     "landed_at timestamp, byte_size bigint, body string",
    MANIFEST_DOCS: "manifest_id bigint, fetched_at timestamp, "
                   "manifest_version string, body string",
    LOAD_LISTS: "list_id bigint, requested_at timestamp, components array<string>",
    FETCH_LEDGER: "url string, component string, ingested_at timestamp, "
                  "byte_size bigint, status_code int",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one input table, keeping only ``columns`` (all when none given).

    The table's declared layout is given to the reader, so no file footer is
    read to infer it when the plan is built.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
