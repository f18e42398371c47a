"""Path-based tables that are replaced atomically.

Plain Parquet has no transactions: ``mode("overwrite")`` deletes the old files
before the new ones exist, so a failed refresh loses the table, and a table
cannot be overwritten from a plan that reads it.  A table here is therefore a
folder of immutable versions plus a small version log:

    <path>/<version>/...     one complete Parquet dataset per refresh
    <path>/_versions/        one row (version, schema) per published version

A refresh writes a new version folder first and appends its log row only after
that write has committed.  Readers take the newest logged version, so the old
table stays readable during and after a failed refresh, and a merge can read
the current version while it writes the next one.  A single writer per table
is assumed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "_versions"
LOG_SCHEMA = "version string, schema string, format string, tag string"


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/{LOG}"


def _current_entry(spark: SparkSession, path: str):
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(path))
    except AnalysisException:
        return None
    return log.orderBy(F.col("version").desc()).first()


def _current(spark: SparkSession, path: str) -> tuple[str, StructType, str] | None:
    row = _current_entry(spark, path)
    if row is None:
        return None
    return (row["version"], StructType.fromJson(json.loads(row["schema"])),
            row["format"] or "parquet")


def tagged_versions(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(tag, version)`` of every tagged Parquet version, oldest first.  The
    log holds one row per refresh, so it is small."""
    log = spark.read.schema(LOG_SCHEMA).parquet(_log_path(path))
    rows = log.where(F.col("tag").isNotNull()).orderBy("version").select("tag", "version")
    return [(r["tag"], r["version"]) for r in rows.collect()]


def read_version(spark: SparkSession, path: str, version: str) -> DataFrame:
    """One published Parquet version of the table at ``path``."""
    return spark.read.parquet(f"{path.rstrip('/')}/{version}")


def current_tag(spark: SparkSession, path: str) -> str | None:
    """The tag the current version was published with (None if none)."""
    row = _current_entry(spark, path)
    return row["tag"] if row is not None else None


def exists(spark: SparkSession, path: str) -> bool:
    """True when the table has a published version."""
    return _current(spark, path) is not None


def current_version(spark: SparkSession, path: str) -> str | None:
    found = _current(spark, path)
    return found[0] if found else None


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest published version of the table at ``path``, or None."""
    found = _current(spark, path)
    if found is None:
        return None
    version, schema, fmt = found
    if fmt != "parquet":
        raise ValueError(f"table at {path} is {fmt}; read its current version with its reader")
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/{version}")


def current_location(spark: SparkSession, path: str) -> str | None:
    """Folder of the table's current version (any format), or None."""
    found = _current(spark, path)
    return f"{path.rstrip('/')}/{found[0]}" if found else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest published version of the table at ``path``."""
    table = read_if_exists(spark, path)
    if table is None:
        raise FileNotFoundError(f"no published table at {path}")
    return table


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (),
            fmt: str = "parquet", options: dict[str, str] | None = None,
            tag: str | None = None) -> DataFrame | None:
    """Write ``df`` as the table's next version and make it current.

    For Parquet, returns the published data read back from storage, so later
    steps start from the written table rather than from the plan that produced
    it.  Other formats (``fmt``, with writer ``options``) are published the same
    way and return None; ``current_location`` finds their current folder.
    ``tag`` records what the version reflects (for instance the last snapshot
    applied), so an interrupted multi-step refresh can resume.
    """
    spark = df.sparkSession
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    target = f"{path.rstrip('/')}/{version}"
    if partition_by:  # a few files for each partition value, more where it is large
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(target)
    entry = spark.createDataFrame([(version, df.schema.json(), fmt, tag)], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_log_path(path))
    return spark.read.schema(df.schema).parquet(target) if fmt == "parquet" else None


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Full refresh: the table becomes exactly ``df``."""
    return publish(df, path, partition_by)


def create_if_absent(df: DataFrame, path: str,
                     partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialise ``df`` only when the table does not exist yet; otherwise
    return the existing table unchanged."""
    existing = read_if_exists(df.sparkSession, path)
    return existing if existing is not None else publish(df, path, partition_by)


def create_or_merge(spark: SparkSession, path: str,
                    build: Callable[[], DataFrame],
                    merge: Callable[[DataFrame], DataFrame],
                    current: DataFrame | None = None, tag: str | None = None) -> DataFrame:
    """First run: publish ``build()``.  Later runs: publish ``merge(current)``.

    The two branches may filter differently; ``merge`` receives the current
    table and returns the whole new table.  A caller that has just published
    the table may pass it as ``current`` to skip reading the version log.
    """
    if current is None:
        current = read_if_exists(spark, path)
    return publish(build() if current is None else merge(current), path, tag=tag)


def write_intermediate(df: DataFrame, path: str,
                       partition_by: Sequence[str] = ()) -> DataFrame:
    """Write an intermediate result of one run to a fresh ``path`` and return
    it read back, cutting the lineage; no version log, as nothing else reads
    it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
