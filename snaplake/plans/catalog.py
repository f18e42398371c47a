"""Rebuild the whole catalog from a folder of landed JSON files.

The files are staged, loaded into one raw table per component, and turned into the
three typed tables.  Each refresh writes to its own folder.  Only when everything is
written does a small published table, the catalog, name the new tables, so readers
see all of a refresh or nothing, and the tables of the refresh before stay readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.names import snake_case
from snaplake.operators.tables import publish, read_table
from snaplake.plans import damage_types, stat_types, weapons
from snaplake.plans.lake import publish_lake, raw_from_lake, raw_table, stage_files
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import landed_files, scan_documents, write_documents
from snaplake.sources.staged import DAMAGE_TYPE, EQUIPMENT_SLOT, ITEM, STAT


def refresh_catalog(spark: SparkSession, folder: str, workspace: str) -> DataFrame:
    """Rebuild the catalog under ``workspace`` from the files in ``folder``.

    Returns ``(table_name, rows)`` of every table.  Files that are not one JSON object
    with integer member names, and entities with several payloads, are left out and
    listed with a reason in the quarantine of the refresh.
    """
    prepare(spark)
    run = f"{workspace}/refreshes/{uuid.uuid4().hex}"
    files = scan_documents(spark, folder)
    staged = stage_files(files, run)
    raw = publish_lake(staged.select(
        F.col("file_name").alias("source_file"), F.col("id").alias("line_no"), "component",
        F.lit(0).cast("bigint").alias("snapshot_id"), "id", "json"), run)

    typed = {
        "damage_type": damage_types.build(damage_types.typed_rows(raw_from_lake(raw, [DAMAGE_TYPE]))),
        "stat_type": stat_types.build(stat_types.typed_rows(raw_from_lake(raw, [STAT]))),
        "weapon": weapons.catalog_from_raw(raw_from_lake(raw, [ITEM, DAMAGE_TYPE, EQUIPMENT_SLOT]))
        .select(*weapons.WEAPON_COLUMNS),
    }
    counts = [(name, f"{run}/typed/{name}", publish(table, f"{run}/typed/{name}").count())
              for name, table in typed.items()]
    unusable = read_table(spark, f"{run}/quarantine/component_files")  # known from staging, so no file is parsed again
    usable = (files.select("file_name", "component").join(unusable, "file_name", "left_anti")
              .select(snake_case(F.col("component")).alias("table_name")).distinct())
    loaded = raw.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    raw_entries = usable.join(loaded, "table_name", "left").select(
        "table_name", F.lit(f"{run}/datalake/raw").alias("location"),
        F.coalesce("rows", F.lit(0)).alias("rows"))
    entries = spark.createDataFrame(counts, "table_name string, location string, rows bigint")
    return publish(raw_entries.unionByName(entries), f"{workspace}/catalog").select("table_name", "rows")


def catalog_refresh(spark: SparkSession, base_dir: str, workspace: str | None = None) -> DataFrame:
    """Write the landed files of ``base_dir`` out as one folder, and rebuild the catalog from it."""
    workspace = workspace or new_workspace(spark, "catalog_refresh")
    folder = f"{workspace}/files/{uuid.uuid4().hex}"
    write_documents(landed_files(spark, base_dir, "file_name", "body"), folder)
    return refresh_catalog(spark, folder, workspace)


def catalog_table(spark: SparkSession, workspace: str, table_name: str) -> DataFrame:
    """A table of the newest complete refresh, by name."""
    entry = read_table(spark, f"{workspace}/catalog").where(F.col("table_name") == table_name).first()
    if entry is None:
        raise ValueError(f"the catalog has no table {table_name}")
    table = read_table(spark, entry["location"])
    return raw_table(table, table_name) if "table_name" in table.columns else table
