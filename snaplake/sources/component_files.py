"""Landed component files: one JSON object per file, integer-string key -> entity.

A body is split into its members by ``from_json`` into ``map<string,variant>``:
the parser streams over the body and builds one VARIANT per member, so a file
is bounded by its largest entity, not by the whole body (a single VARIANT
holds at most 128 MiB, and parsing a larger body whole fails silently).  A
file's status is

* ``invalid`` - not valid JSON, not an object, or a member name that is not a
  decimal integer fitting 64 bits,
* ``empty``   - an object with no members,
* ``ok``      - otherwise.

Exploding a good body gives one row per member: the name read as a 64-bit
integer (``"0123"`` gives 123) and the member's value.  When a name repeats
inside one object its last value counts: members are exploded with their
position and reduced per (file, name) to the last one.  That aggregation is a
shuffle keyed by member, which also spreads the members of one large file over
many tasks for the steps after it; each body is parsed once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import exact_numbers
from snaplake.sources.tables import COMPONENT_FILES, read

FILE_COLUMNS = ["file_name", "component", "snapshot_id", "landed_at", "byte_size", "body"]

# A member name must be a decimal integer.
INTEGER_NAME = r"^-?[0-9]+\z"

OK, EMPTY, INVALID = "ok", "empty", "invalid"


def landed_files(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read(spark, base_dir, COMPONENT_FILES, *(columns or FILE_COLUMNS))


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of landed component files, one JSON document per file, as
    ``(file_name, component, body)``.  The component is the file name up to
    its first dot (``InventoryItemDefinition.p000-00.json``).  Files are read
    whole, never inferred as JSON rows (which would make every id a column)."""
    docs = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))
    return docs.select("file_name", F.substring_index("file_name", ".", 1).alias("component"),
                       "body")


def write_documents(files: DataFrame, folder: str) -> None:
    """Write each ``body`` as the file ``file_name`` of ``folder``, a path or URI that all
    executors share.  A repeated task writes the same files again."""
    def write(rows: Iterator[Row]) -> None:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root)
        for row in rows:
            with system.open_output_stream(f"{root}/{row['file_name']}", compression=None) as out:
                out.write((row["body"] or "").encode())

    files.select("file_name", "body").foreachPartition(write)


def member_map(body) -> F.Column:
    """Name -> VARIANT value of every member (repeats kept); NULL unless the
    body is one valid JSON object.

    As in ``functions.json.parse``, the body stands in an array before a mark made
    of its own hash, so text after the object is noticed."""
    mark = F.xxhash64(body).cast("string")
    pair = F.from_json(F.concat(F.lit("["), exact_numbers(body), F.lit(',{"'), mark, F.lit('":0}]')),
                       "array<map<string,variant>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(pair) == 2) & F.map_keys(F.get(pair, F.lit(1))).eqNullSafe(F.array(mark)),
                  F.get(pair, F.lit(0)))


def inspect(files: DataFrame) -> DataFrame:
    """Add ``_members`` (see ``member_map``), ``is_object``, ``names_ok`` and
    ``status``."""
    checked = files.withColumn("_members", member_map(F.col("body")))
    m = F.col("_members")
    names = F.map_keys(m)
    names_ok = F.forall(names, lambda k: k.rlike(INTEGER_NAME) & k.try_cast("bigint").isNotNull())
    status = (F.when(m.isNull(), F.lit(INVALID))
              .when(~names_ok, F.lit(INVALID))
              .when(F.size(m) == 0, F.lit(EMPTY))
              .otherwise(F.lit(OK)))
    return (checked.withColumn("is_object", m.isNotNull())
            .withColumn("names_ok", F.coalesce(names_ok, F.lit(False)))
            .withColumn("status", status))


def members(files: DataFrame, keep: Sequence[str] = ("file_name", "component", "snapshot_id"),
            any_names: bool = False) -> DataFrame:
    """One row per member of each good body: ``keep`` columns, ``name``, ``id``
    (the name as a 64-bit integer) and ``v`` (the member's value, VARIANT).

    With ``any_names`` every object body is exploded, whatever its member
    names (``id`` is then NULL for a name that is not an integer).
    """
    return explode_members(inspect(files), keep, any_names)


def explode_members(checked: DataFrame,
                    keep: Sequence[str] = ("file_name", "component", "snapshot_id"),
                    any_names: bool = False) -> DataFrame:
    """``members`` over files already passed through ``inspect``."""
    keep = list(keep)
    good = (checked.where(F.col("is_object")) if any_names
            else checked.where(F.col("status").isin(OK, EMPTY)))
    exploded = good.select(*dict.fromkeys(["file_name", *keep]),
                           F.posexplode("_members").alias("_pos", "name", "v"))
    last = (exploded.groupBy(*dict.fromkeys(["file_name", *keep, "name"]))
            .agg(F.max_by("v", "_pos").alias("v")))
    return last.select(*keep, "name", F.col("name").try_cast("bigint").alias("id"), "v")


def landed_snapshot(spark: SparkSession, base_dir: str) -> int | None:
    """The newest snapshot that has landed files."""
    return landed_files(spark, base_dir, "snapshot_id").agg(F.max("snapshot_id")).first()[0]


def load_members(spark: SparkSession, base_dir: str, components: Sequence[str] | None = None,
                 any_names: bool = False) -> DataFrame:
    """Members of the landed files (optionally of some components only)."""
    files = landed_files(spark, base_dir, "file_name", "component", "snapshot_id", "body")
    if components is not None:
        files = files.where(F.col("component").isin(list(components)))
    return members(files, any_names=any_names)
