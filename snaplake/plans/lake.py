"""Raw lake jobs: staging landed files, the staging CSV round trip, canonical
JSON, raw table names, and the raw lake with its load report and differences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import canonical, is_valid_json, to_text, utf8_length
from snaplake.functions.names import snake_case
from snaplake.operators.compare import UNCHANGED, pair_states
from snaplake.operators.tables import publish, read_if_exists, read_table, write_intermediate
from snaplake.operators.validate import flag_keys
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import explode_members, inspect, landed_files
from snaplake.sources.staged import ENTITY_KEY, accept, parsed_lines, staged_lines
from snaplake.sources.staging_csv import publish_staging_csv, read_staging_csv, write_staging_csv
from snaplake.sources.tables import LOAD_LISTS, read


LOAD_COLUMNS = ["source_file", "line_no", "component", "snapshot_id", "id", "json"]
RAW_LAKE_COLUMNS = ["component", "snapshot_id", "id", "v"]
LINE_KEY = ["source_file", "line_no", *ENTITY_KEY]


def raw_table_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staged component name with its raw table name."""
    prepare(spark)
    components = staged_lines(spark, base_dir, "component").distinct()
    return components.select("component", snake_case(F.col("component")).alias("table_name"))


def json_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with valid json, its payload rewritten as canonical compact JSON."""
    prepare(spark)
    lines = staged_lines(spark, base_dir, "source_file", "line_no", "json")
    return (lines.select("source_file", "line_no", canonical("json").alias("json_norm"))
            .where(F.col("json_norm").isNotNull()))


def file_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: parse status, distinct member names, repeated names and
    whether ``byte_size`` agrees with the body's UTF-8 length.

    Names are counted by exploding them and aggregating per (file, name), so
    a file with many members is counted in parallel, not in one array scan.
    """
    prepare(spark)
    files = inspect(landed_files(spark, base_dir))
    valid = F.col("status") != "invalid"
    name_counts = (files.where(valid)
                   .select("file_name", F.explode(F.map_keys("_members")).alias("name"))
                   .groupBy("file_name", "name").count()
                   .groupBy("file_name")
                   .agg(F.count(F.lit(1)).alias("_entries"),
                        F.count(F.when(F.col("count") > 1, 1)).alias("_repeated")))
    size_ok = F.when(F.col("byte_size").isNotNull(), F.col("byte_size") == utf8_length("body"))
    report = files.select("file_name", "component", "status", size_ok.alias("size_ok")).join(
        name_counts, "file_name", "left")
    return report.select(
        "file_name", "component", "status",
        F.when(F.col("status") != "invalid", F.coalesce("_entries", F.lit(0)))
        .cast("bigint").alias("entries"),
        F.when(F.col("status") != "invalid", F.coalesce("_repeated", F.lit(0)))
        .cast("bigint").alias("repeated_names"),
        "size_ok")


def quarantine_reason():
    """Why an inspected file is invalid.  Telling bad JSON from a non-object
    needs a parse, done only for the (few) files already found invalid."""
    return (F.when(F.col("is_object"), F.lit("member_name_not_integer"))
            .when(F.json_object_keys("body").isNull() & ~is_valid_json("body"),
                  F.lit("invalid_json"))
            .otherwise(F.lit("not_an_object")))


def stage_files(files: DataFrame, workspace: str, components: list[str] | None = None) -> DataFrame:
    """Stage landed files into entity lines.

    With ``components``, only the files of these are staged (bad files of others
    are still quarantined), and what was staged before of all others stays.

    Publishes the staged lines (``file_name, component, id, json``) as a table,
    the staging CSV (one folder per component) and a quarantine table of bad
    files with a reason, each as a new version: a rerun replaces what readers
    see and never appends.  Returns the staged lines as written.
    """
    checked = inspect(files)
    bad = checked.where(F.col("status") == "invalid")
    publish(bad.select("file_name", "component", quarantine_reason().alias("reason")),
            f"{workspace}/quarantine/component_files")
    staged = explode_members(checked, keep=("file_name", "component")).select(
        "file_name", "component", "id", to_text("v").alias("json"))
    before = read_if_exists(files.sparkSession, f"{workspace}/staging/entity_lines")
    if components is not None:
        staged = staged.where(F.col("component").isin(components))
        if before is not None:
            staged = staged.unionByName(before.where(~F.col("component").isin(components)))
    lines = publish(staged, f"{workspace}/staging/entity_lines")
    publish_staging_csv(lines, f"{workspace}/staging/csv")
    return lines


def stage_component_files(spark: SparkSession, base_dir: str,
                          workspace: str | None = None) -> DataFrame:
    """Turn every landed component file into staged (id, json) entity lines."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "stage_component_files")
    return stage_files(landed_files(spark, base_dir), workspace)


def staging_csv_roundtrip(spark: SparkSession, base_dir: str, snapshot: int = 4,
                          workspace: str | None = None) -> DataFrame:
    """Write one snapshot's staged lines as staging CSV and read them back."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "staging_csv_roundtrip")
    lines = (staged_lines(spark, base_dir, "component", "snapshot_id", "id", "json")
             .where((F.col("snapshot_id") == snapshot) & F.col("id").isNotNull()
                    & F.col("json").isNotNull() & (F.col("json") != "")))
    path = f"{workspace}/staging/csv"
    write_staging_csv(lines, path)
    return read_staging_csv(spark, path)


def listed_components(spark: SparkSession, base_dir: str, list_id: int) -> DataFrame:
    """Component names of one load list (a short list, not catalog data)."""
    lists = read(spark, base_dir, LOAD_LISTS, "list_id", "components")
    return (lists.where(F.col("list_id") == list_id)
            .select(F.explode("components").alias("component")).distinct())


def checked_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines without their payload: position, key, payload hashes and what is
    wrong with the line by itself (``_problem``, NULL when nothing is)."""
    problem = (F.when(F.col("id").isNull(), F.lit("null_id"))
               .when(F.col("json").isNull(), F.lit("null_json"))
               .when(F.col("v").isNull(), F.lit("malformed_json")))
    return parsed.select(*LINE_KEY, problem.alias("_problem"), "_h1", "_h2")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines kept out of the raw tables, with the reason and how many copies of the
    line it holds for.  Of lines with one id and equal payloads one is loaded and the
    others are ``repeated``.  Only keys, flags and hashes are shuffled.

    ``lines`` are parsed lines, or what ``checked_lines`` made of them.  They are read
    twice, so a caller with many lines gives the checked ones, written to a table."""
    keep = LINE_KEY
    here = F.struct("source_file", "line_no")
    slim = lines if "_problem" in lines.columns else checked_lines(lines)
    differ = (F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))
    shared = (slim.where(F.col("_problem").isNull()).groupBy(*ENTITY_KEY)
              .agg(F.count(F.lit(1)).alias("_n"), differ.alias("_conflict"), F.min(here).alias("_kept"))
              .where(F.col("_n") > 1).drop("_n"))
    lines = flag_keys(slim.groupBy(*keep, "_problem").agg(F.count(F.lit(1)).alias("_copies")), shared)
    reason = F.coalesce("_problem", F.when(F.col("_conflict"), F.lit("conflicting_payload"))
                        .when(F.col("_conflict").isNotNull(), F.lit("repeated")))
    loaded = (F.col("reason") == "repeated") & here.eqNullSafe(F.col("_kept"))
    return (lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*keep, "reason", (F.col("_copies") - loaded.cast("bigint")).alias("lines"))
            .where(F.col("lines") > 0))


def publish_lake(lines: DataFrame, workspace: str) -> DataFrame:
    """Publish the raw tables of staged lines, then the lines that they leave out
    and a report that accounts for every line.

    All raw tables are one table partitioned by ``table_name``, published with one
    version-log entry: readers see all the new raw tables at once, or none of them.
    Payloads are stored parsed (VARIANT), so jobs on the lake don't parse again.
    The lines are read and parsed once for the tables and once for the quarantine,
    which is cheaper than keeping all parsed payloads on the executors.  The quarantine
    and the report start from the checked lines, written without payloads.
    """
    parsed = parsed_lines(lines)
    named = snake_case(F.col("component")).alias("table_name")
    published = publish(accept(parsed).select(named, *RAW_LAKE_COLUMNS), f"{workspace}/datalake/raw",
                        ["table_name"])
    checked = write_intermediate(checked_lines(parsed), f"{workspace}/staging/checked/{uuid.uuid4().hex}")
    rejected = publish(rejected_lines(checked), f"{workspace}/quarantine/raw")
    publish(load_report(checked, published, rejected), f"{workspace}/reports/raw")
    return published


def load_report(lines: DataFrame, published: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per raw table: its staged lines, the rows loaded, and the lines left out by reason."""
    named = snake_case(F.col("component")).alias("table_name")
    counts = (lines.groupBy(named).agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("lines"))
              .unionByName(published.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
                           .withColumn("kind", F.lit("loaded")))
              .unionByName(rejected.select(named, F.col("lines").alias("n"), F.col("reason").alias("kind"))))

    def total(name: str, *kinds: str):
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("n")).otherwise(0)).alias(name)

    return counts.groupBy("table_name").agg(
        total("lines", "lines"), total("loaded", "loaded"), total("null_id", "null_id"),
        total("bad_json", "null_json", "malformed_json"), total("conflicting", "conflicting_payload"),
        total("repeated", "repeated"))


def rebuild_lake(lines: DataFrame, components: DataFrame, snapshot: int, workspace: str) -> DataFrame:
    """Publish the raw lake of one snapshot for the listed components, all or nothing.

    An empty list of components publishes nothing: the lake stays as it is.
    Fails before writing anything when a listed component has no staged lines
    in the snapshot, so the previous lake stays current.
    """
    if components.isEmpty():
        current = read_if_exists(lines.sparkSession, f"{workspace}/datalake/raw")
        if current is not None:
            return current
        return accept(parsed_lines(lines.where(F.lit(False)))).select(
            snake_case(F.col("component")).alias("table_name"), *RAW_LAKE_COLUMNS)
    scoped = lines.where(F.col("snapshot_id") == snapshot).join(components, "component", "left_semi")
    staged = scoped.select("component").distinct()
    missing = [r["component"] for r in
               components.join(staged, "component", "left_anti").collect()]
    if missing:
        raise ValueError(f"snapshot {snapshot} has no staged lines for: {sorted(missing)}")
    return publish_lake(scoped, workspace)


def raw_table(lake: DataFrame, table_name: str) -> DataFrame:
    """One raw table of a published lake; only its own files are read."""
    return lake.where(F.col("table_name") == table_name).drop("table_name")


def raw_from_lake(lake: DataFrame, components=None) -> DataFrame:
    """Raw rows ``(component, snapshot_id, id, v)`` from a published lake, for
    the typed-table jobs.  Only the files of the chosen components are read."""
    if components is not None:
        lake = lake.where(F.col("table_name").isin([snake_case(F.lit(c)) for c in components])
                          & F.col("component").isin(list(components)))
    return lake.select(*RAW_LAKE_COLUMNS)


def load_raw_lake(spark: SparkSession, base_dir: str, list_id: int = 1, snapshot: int = 4,
                  workspace: str | None = None) -> DataFrame:
    """Rebuild the raw lake of one snapshot for one load list; a list that does
    not exist leaves the lake as it is."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "load_raw_lake")
    published = rebuild_lake(staged_lines(spark, base_dir, *LOAD_COLUMNS),
                             listed_components(spark, base_dir, list_id), snapshot, workspace)
    return published.select("table_name", "id", to_text("v").alias("json"))


def raw_lake_load_report(spark: SparkSession, base_dir: str, snapshot: int = 4,
                         workspace: str | None = None) -> DataFrame:
    """Load all staged lines of a snapshot into the raw lake and account for each of
    them: loaded, or left out for a reason."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "raw_lake_load_report")
    publish_lake(staged_lines(spark, base_dir, *LOAD_COLUMNS)
                 .where(F.col("snapshot_id") == snapshot), workspace)
    return read_table(spark, f"{workspace}/reports/raw")


def raw_lake_diff(spark: SparkSession, base_dir: str, a: int = 3, b: int = 4,
                  workspace: str | None = None) -> DataFrame:
    """Publish the raw lake from snapshot ``a``, then from ``b``, and list the ids
    that were added, removed or changed between the two published versions."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "raw_lake_diff")
    lines = staged_lines(spark, base_dir, *LOAD_COLUMNS)
    versions = [publish_lake(lines.where(F.col("snapshot_id") == s), workspace) for s in (a, b)]
    payload = to_text("v")
    before, after = (version.select(
        F.col("table_name").alias("component"), F.lit(i).cast("bigint").alias("snapshot_id"), "id",
        F.xxhash64(payload).alias("_f1"), F.hash(payload).alias("_f2"))
        for i, version in enumerate(versions))
    pairs = F.broadcast(spark.createDataFrame([(0, 1)], "from_snapshot bigint, to_snapshot bigint"))
    return (pair_states(before.unionByName(after), pairs).where(F.col("change") != UNCHANGED)
            .select(F.col("component").alias("table_name"), "id", "change"))


# DuckDB SQL: component names and their raw table names.
RAW_TABLE_NAMES_SQL = """
SELECT DISTINCT component,
       lower(regexp_replace(component, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')) AS table_name
FROM entity_rows
"""

# DuckDB SQL: file status, entry counts and size agreement of landed files.
FILE_INTEGRITY_REPORT_SQL = """
WITH f AS (SELECT file_name, component, byte_size, body,
                  CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE FALSE END
                    AS is_obj
           FROM component_files),
k AS (SELECT file_name, unnest(json_keys(CASE WHEN is_obj THEN body END)) AS name FROM f),
c AS (SELECT file_name, count(DISTINCT name) AS entries,
             count(DISTINCT name) FILTER (WHERE n > 1) AS repeated,
             bool_and(regexp_matches(name, '^-?[0-9]+$')) AS names_ok
      FROM (SELECT file_name, name, count(*) OVER (PARTITION BY file_name, name) AS n FROM k)
      GROUP BY file_name)
SELECT f.file_name, f.component,
       CASE WHEN NOT f.is_obj OR NOT coalesce(c.names_ok, TRUE) THEN 'invalid'
            WHEN coalesce(c.entries, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN f.is_obj AND coalesce(c.names_ok, TRUE) THEN coalesce(c.entries, 0) END AS entries,
       CASE WHEN f.is_obj AND coalesce(c.names_ok, TRUE) THEN coalesce(c.repeated, 0) END
         AS repeated_names,
       CASE WHEN f.byte_size IS NOT NULL THEN f.byte_size = octet_length(encode(f.body)) END
         AS size_ok
FROM f LEFT JOIN c USING (file_name)
"""
