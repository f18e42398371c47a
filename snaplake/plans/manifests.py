"""Manifest and download-ledger jobs: what a manifest publishes, how manifests
change, what is still to be fetched, and per-URL download status."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snaplake.functions.json import to_text
from snaplake.operators.tables import publish, read_if_exists, read_table, write_intermediate
from snaplake.plans.lake import quarantine_reason, stage_files
from snaplake.session import new_workspace, prepare
from snaplake.sources.component_files import INVALID, explode_members, inspect, landed_files
from snaplake.sources.ledger import (
    LEDGER_COLUMNS, OK_STATUS, fetch_ledger, pending, record_fetches, status_aggregates,
)
from snaplake.sources.manifests import entries, locale_paths, manifest_docs
from snaplake.sources.staged import accept, hashed, load_raw

RAW_SCHEMA = "component string, snapshot_id bigint, id bigint, v variant"


def components_of(docs: DataFrame, manifest_id: int, locale: str = "en") -> DataFrame:
    """``(manifest_id, component, url)`` of one manifest.  The job fails when
    that manifest is not valid JSON or lacks the locale; an unknown manifest id
    gives no rows."""
    chosen = docs.where(F.col("manifest_id") == manifest_id).select(
        "manifest_id", locale_paths(F.col("body"), locale).alias("_paths"))
    checked = chosen.where(F.when(F.col("_paths").isNull(), F.raise_error(F.format_string(
        "manifest %s has no usable %s locale", F.col("manifest_id").cast("string"),
        F.lit(locale)))).otherwise(F.lit(True)))
    return checked.select("manifest_id", F.explode("_paths").alias("component", "url"))


def manifest_components(spark: SparkSession, base_dir: str, manifest_id: int = 5,
                        locale: str = "en") -> DataFrame:
    """The components and URLs one manifest publishes for a locale."""
    prepare(spark)
    return components_of(manifest_docs(spark, base_dir, "manifest_id", "body"),
                         manifest_id, locale)


def manifest_url_changes(spark: SparkSession, base_dir: str, locale: str = "en") -> DataFrame:
    """Components added, removed or moved (new URL) between consecutive usable
    manifests, ordered by fetch time then id.

    Manifests are one per fetch and do not grow with the catalog, so ordering
    them in a single window partition is bounded work.
    """
    prepare(spark)
    docs = manifest_docs(spark, base_dir, "manifest_id", "fetched_at", "body")
    usable = docs.where(locale_paths(F.col("body"), locale).isNotNull())
    order = Window.orderBy("fetched_at", "manifest_id")
    pairs = (usable.select(F.lag("manifest_id").over(order).alias("from_manifest_id"),
                           F.col("manifest_id").alias("to_manifest_id"))
             .where(F.col("from_manifest_id").isNotNull()))
    listed = entries(usable, locale)
    before = pairs.join(listed.withColumnRenamed("url", "_old"),
                        F.col("from_manifest_id") == F.col("manifest_id")).drop("manifest_id")
    after = pairs.join(listed.withColumnRenamed("url", "_new"),
                       F.col("to_manifest_id") == F.col("manifest_id")).drop("manifest_id")
    both = before.join(after, ["from_manifest_id", "to_manifest_id", "component"], "full_outer")
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
              .when(F.col("_new").isNull(), F.lit("removed"))
              .when(F.col("_old") != F.col("_new"), F.lit("moved")))
    return (both.select("from_manifest_id", "to_manifest_id", "component", change.alias("change"))
            .where(F.col("change").isNotNull()))


def ledger_last_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per URL: its component, last successful ingest, fetches, failures and
    bytes received by successful fetches."""
    prepare(spark)
    ledger = fetch_ledger(spark, base_dir, "url", "component", "ingested_at", "byte_size",
                          "status_code")
    ok = F.col("status_code") == 200
    return (ledger.groupBy("url")
            .agg(F.min("component").alias("component"), *status_aggregates(),
                 F.sum(F.when(ok, F.col("byte_size"))).alias("bytes"))
            .select("url", "component", "last_success_at", "fetches", "failures",
                    F.col("bytes").cast("bigint").alias("bytes")))


def download_spells(moments: DataFrame, ttl: int) -> DataFrame:
    """Add ``spell`` to the downloads of a URL: a new one begins after a gap of ``ttl`` or more.

    The first download of a spell is needed whatever came before, so spells can be judged
    apart.  Such a gap never lies within a span of ``ttl``, so only the first and last
    download of each span decide."""
    spanned = moments.withColumn("span", F.floor(F.col("at") / ttl))
    spans = spanned.groupBy("url", "span").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("url").orderBy("span")
    fresh = F.coalesce(F.col("first") - F.lag("last").over(order) >= ttl, F.lit(True))
    spells = (spans.withColumn("fresh", fresh.cast("int")).withColumn("spell", F.sum("fresh").over(order))
              .select("url", "span", "spell"))
    return spanned.join(spells, ["url", "span"]).drop("span")


def redundant_downloads(spark: SparkSession, base_dir: str, ttl_seconds: int = 3600) -> DataFrame:
    """Per URL: its successful downloads, and how many of them (with their bytes)
    came while an earlier one was still fresh.

    A download is needed when the last needed one is ``ttl_seconds`` old, so each
    decision depends on the one before.  Downloads are first reduced to one row per
    URL and moment; a pass over the sorted rows of each spell then keeps a single time as
    its state.  A download without a time counts, but never as redundant.
    """
    prepare(spark)
    moments = (fetch_ledger(spark, base_dir, *LEDGER_COLUMNS).where(F.col("status_code") == OK_STATUS)
               .distinct().groupBy("url", F.unix_micros("ingested_at").alias("at"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("byte_size", F.lit(0))).alias("total"),
                    F.coalesce(F.max("byte_size"), F.lit(0)).alias("largest")))
    timed = moments.where(F.col("at").isNotNull())
    ttl = ttl_seconds * 1_000_000

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spell, needed_at = None, None
        for batch in batches:
            needed = []
            for *row_spell, at in zip(batch["url"], batch["spell"], batch["at"], strict=True):
                first = row_spell != spell or at - needed_at >= ttl
                if first:
                    spell, needed_at = row_spell, at
                needed.append(first)
            yield pd.DataFrame({
                "url": batch["url"], "downloads": batch["n"], "redundant": batch["n"] - needed,
                "redundant_bytes": batch["total"] - batch["largest"].where(needed, 0)})

    judged = (download_spells(timed, ttl).repartition("url", "spell").sortWithinPartitions("url", "spell", "at").mapInPandas(
        judge, "url string, downloads bigint, redundant bigint, redundant_bytes bigint"))
    untimed = moments.where(F.col("at").isNull()).select(
        "url", F.col("n").alias("downloads"), F.lit(0).cast("bigint").alias("redundant"),
        F.lit(0).cast("bigint").alias("redundant_bytes"))
    return judged.unionByName(untimed).groupBy("url").agg(
        *[F.sum(c).alias(c) for c in ("downloads", "redundant", "redundant_bytes")])


def outdated_downloads(spark: SparkSession, base_dir: str, locale: str = "en") -> DataFrame:
    """Successful downloads of a URL that the manifest in force had replaced by another,
    with their bytes, per URL and manifest.

    A usable manifest is in force until the next one is fetched.  Manifests are few and
    do not grow with the ledger, so they go to every task and the ledger stays where it
    is until its rows are counted.
    """
    prepare(spark)
    docs = (manifest_docs(spark, base_dir, "manifest_id", "fetched_at", "body")
            .where(locale_paths(F.col("body"), locale).isNotNull()))
    latest = docs.groupBy("fetched_at").agg(F.max_by("body", "manifest_id").alias("body"),
                                            F.max("manifest_id").alias("manifest_id"))
    periods = latest.select("manifest_id", "fetched_at", F.lead("fetched_at").over(
        Window.orderBy("fetched_at")).alias("replaced_at"))
    listed = entries(latest, locale).withColumnsRenamed({"url": "current_url", "component": "listed"})
    fetches = fetch_ledger(spark, base_dir, *LEDGER_COLUMNS).where(F.col("status_code") == OK_STATUS).distinct()
    at = F.col("ingested_at")
    return (fetches.join(F.broadcast(listed.join(periods, "manifest_id")),
                         (F.col("component") == F.col("listed")) & (F.col("url") != F.col("current_url"))
                         & (at >= F.col("fetched_at"))
                         & (F.col("replaced_at").isNull() | (at < F.col("replaced_at"))))
            .groupBy("component", "url", "manifest_id", "current_url")
            .agg(F.count(F.lit(1)).alias("downloads"), F.sum(F.coalesce("byte_size", F.lit(0))).alias("bytes")))


def known_ledger(spark: SparkSession, base_dir: str, ledger_path: str) -> DataFrame:
    """The input fetch ledger plus the rows this workspace has appended."""
    ledger = fetch_ledger(spark, base_dir, *LEDGER_COLUMNS)
    try:
        appended = spark.read.schema(ledger.schema).parquet(ledger_path)
    except AnalysisException:
        return ledger
    return ledger.unionByName(appended)


class PendingLoad:
    """The components of a manifest that have no fresh download, and their files.

    A component is pending when its URL has no successful fetch in the
    ``ttl_seconds`` before ``as_of`` (default: the newest time in the ledger).  It can
    be loaded when it has landed files of the manifest's snapshot and all are good.
    """

    def __init__(self, spark: SparkSession, base_dir: str, manifest_id: int, workspace: str,
                 as_of=None, ttl_seconds: int = 3600, locale: str = "en"):
        self.ledger_path = f"{workspace}/ledger/fetches"
        ledger = known_ledger(spark, base_dir, self.ledger_path)
        self.as_of = F.lit(as_of or ledger.agg(F.max("ingested_at")).first()[0]).cast("timestamp")
        listed = components_of(manifest_docs(spark, base_dir, "manifest_id", "body"),
                               manifest_id, locale).select("component", "url").collect()
        self.is_listed = bool(listed)
        candidates = spark.createDataFrame(listed, "component string, url string")
        # One row per component of the manifest: fixed here, so it cannot change
        # while the ledger grows.
        rows = (pending(candidates, ledger, self.as_of, ttl_seconds)
                .select("component", "url").collect())
        self.components = spark.createDataFrame(rows, "component string, url string")
        self.files = landed_files(spark, base_dir).where(
            (F.col("snapshot_id") == manifest_id)
            & F.col("component").isin([r["component"] for r in rows]))
        self.sizes = (inspect(self.files).groupBy("component")
                      .agg(F.bool_and(F.col("status") != INVALID).alias("good"),
                           F.sum("byte_size").alias("byte_size")).collect())
        self.loadable = [r["component"] for r in self.sizes if r["good"]]

    def record(self) -> None:
        """Append one ledger row per loaded URL.  Called after the load has committed,
        so a rerun after a stop redoes only what is unfinished."""
        if self.loadable:
            sizes = self.components.sparkSession.createDataFrame(
                [(r["component"], r["byte_size"]) for r in self.sizes if r["good"]],
                "component string, byte_size bigint")
            record_fetches(self.components.join(sizes, "component").select(
                "url", "component", self.as_of.alias("ingested_at"), "byte_size",
                F.lit(OK_STATUS).alias("status_code")), self.ledger_path)


def incremental_ingest(spark: SparkSession, base_dir: str, manifest_id: int = 5,
                       workspace: str | None = None, as_of=None,
                       ttl_seconds: int = 3600, locale: str = "en") -> DataFrame:
    """Stage the pending components of a manifest (see ``PendingLoad``); return them.

    What was staged before of all others stays.  Components without files or with
    bad ones stay pending.
    """
    prepare(spark)
    workspace = workspace or new_workspace(spark, "incremental_ingest")
    load = PendingLoad(spark, base_dir, manifest_id, workspace, as_of, ttl_seconds, locale)
    if load.sizes:
        stage_files(load.files, workspace, load.loadable)
    load.record()
    return load.components


def incremental_load(spark: SparkSession, base_dir: str, manifest_id: int = 5,
                     workspace: str | None = None, as_of=None,
                     ttl_seconds: int = 3600, locale: str = "en") -> DataFrame:
    """Bring the raw lake up to a manifest: replace its pending components by their
    landed files and keep all others.  Returns the lake's rows.

    A new workspace starts from the staged lines of the snapshot before the
    manifest's.  Each load writes only the components it replaces; a small published
    table then names the folder that holds each component, so readers see all of a
    load or nothing.  A manifest that does not exist or lists no component fails the
    job before anything is written.
    """
    prepare(spark)
    workspace = workspace or new_workspace(spark, "incremental_load")
    load = PendingLoad(spark, base_dir, manifest_id, workspace, as_of, ttl_seconds, locale)
    if not load.is_listed:
        raise ValueError(f"manifest {manifest_id} lists no component for locale {locale}")
    homes = f"{workspace}/datalake/components"
    if read_if_exists(spark, homes) is None:
        _settle(load_raw(spark, base_dir, snapshots=[manifest_id - 1]), workspace)
    if load.sizes:
        checked = inspect(load.files)
        publish(checked.where(F.col("status") == INVALID)
                .select("file_name", "component", quarantine_reason().alias("reason")),
                f"{workspace}/quarantine/component_files")
    if load.loadable:
        members = explode_members(checked.where(F.col("component").isin(load.loadable)))
        _settle(accept(hashed(members)), workspace, load.loadable)
    load.record()
    rows = [spark.read.schema(RAW_SCHEMA).parquet(home).where(F.col("component").isin(components))
            for home, components in read_table(spark, homes).groupBy("home")
            .agg(F.collect_list("component")).collect()]
    rows = rows or [load_raw(spark, base_dir, snapshots=[])]
    return reduce(DataFrame.unionByName, rows).select(
        "component", "id", "snapshot_id", to_text("v").alias("json"))


def _settle(raw: DataFrame, workspace: str, components: list[str] | None = None) -> None:
    """Write raw rows to a new folder and make it the home of their components."""
    spark, homes = raw.sparkSession, f"{workspace}/datalake/components"
    home = f"{workspace}/datalake/loads/{uuid.uuid4().hex}"
    written = write_intermediate(raw.hint("rebalance", "component"), home, ["component"])
    moved = (written.select("component").distinct() if components is None
             else spark.createDataFrame([(c,) for c in components], "component string"))
    moved = moved.select("component", F.lit(home).alias("home"))
    before = read_if_exists(spark, homes)
    if before is not None:
        moved = before.join(moved, "component", "left_anti").unionByName(moved)
    publish(moved, homes)


# DuckDB SQL: per-URL download status from the fetch ledger.
LEDGER_LAST_SUCCESS_SQL = """
SELECT url, min(component) AS component,
       max(ingested_at) FILTER (WHERE status_code = 200) AS last_success_at,
       count(*) AS fetches, count(*) FILTER (WHERE status_code >= 400) AS failures,
       sum(byte_size) FILTER (WHERE status_code = 200) AS bytes
FROM fetch_ledger GROUP BY url
"""

# DuckDB SQL: the English-locale entries of every usable manifest.
_ENTRIES_SQL = """
WITH usable AS (
  SELECT manifest_id, fetched_at, body FROM manifest_docs
  WHERE CASE WHEN json_valid(body)
             THEN json_type(body, '$.Response.jsonWorldComponentContentPaths.en') = 'OBJECT'
             ELSE FALSE END),
entries AS (
  SELECT manifest_id, fetched_at, k AS component,
         json_extract_string(body, '$.Response.jsonWorldComponentContentPaths.en."' || k || '"')
           AS url
  FROM (SELECT *, unnest(json_keys(body, '$.Response.jsonWorldComponentContentPaths.en')) AS k
        FROM usable))"""

# DuckDB SQL: components and URLs that manifest 5 publishes for English.
MANIFEST_COMPONENTS_SQL = _ENTRIES_SQL + """
SELECT manifest_id, component, url FROM entries WHERE manifest_id = 5
"""

# DuckDB SQL: components added, removed or moved between consecutive usable
# manifests (ordered by fetch time, then id).
MANIFEST_URL_CHANGES_SQL = _ENTRIES_SQL + """,
ordered AS (SELECT manifest_id,
                   lag(manifest_id) OVER (ORDER BY fetched_at, manifest_id) AS prev
            FROM usable),
pairs AS (SELECT prev AS f, manifest_id AS t FROM ordered WHERE prev IS NOT NULL)
SELECT p.f AS from_manifest_id, p.t AS to_manifest_id,
       coalesce(a.component, b.component) AS component,
       CASE WHEN a.component IS NULL THEN 'added' WHEN b.component IS NULL THEN 'removed'
            ELSE 'moved' END AS change
FROM pairs p
JOIN (SELECT * FROM entries) a ON a.manifest_id = p.f
FULL JOIN (SELECT * FROM entries) b ON b.manifest_id = p.t AND b.component = a.component
WHERE p.f IS NOT NULL AND (a.url IS DISTINCT FROM b.url)
UNION ALL
SELECT p.f, p.t, b.component, 'added'
FROM pairs p JOIN entries b ON b.manifest_id = p.t
WHERE NOT EXISTS (SELECT 1 FROM entries a WHERE a.manifest_id = p.f AND a.component = b.component)
"""

# DuckDB SQL: components of manifest 5 without a successful fetch in the hour
# before the newest ledger time.
INCREMENTAL_INGEST_SQL = _ENTRIES_SQL + """,
cutoff AS (SELECT max(ingested_at) AS t FROM fetch_ledger)
SELECT e.component, e.url FROM entries e
WHERE e.manifest_id = 5 AND NOT EXISTS (
  SELECT 1 FROM fetch_ledger l, cutoff
  WHERE l.url = e.url AND l.status_code = 200
    AND l.ingested_at > cutoff.t - INTERVAL 3600 SECOND AND l.ingested_at <= cutoff.t)
"""

# DuckDB SQL: successful downloads of URLs that the manifest in force had replaced.
OUTDATED_DOWNLOADS_SQL = _ENTRIES_SQL + """,
period AS (
  SELECT manifest_id, fetched_at, lead(fetched_at) OVER (ORDER BY fetched_at) AS replaced_at
  FROM (SELECT max(manifest_id) AS manifest_id, fetched_at FROM usable GROUP BY fetched_at))
SELECT l.component, l.url, p.manifest_id, e.url AS current_url, count(*) AS downloads,
       CAST(sum(coalesce(l.byte_size, 0)) AS BIGINT) AS bytes
FROM (SELECT DISTINCT * FROM fetch_ledger WHERE status_code = 200) l
JOIN period p ON l.ingested_at >= p.fetched_at AND (p.replaced_at IS NULL OR l.ingested_at < p.replaced_at)
JOIN entries e ON e.manifest_id = p.manifest_id AND e.component = l.component AND e.url <> l.url
GROUP BY ALL
"""
