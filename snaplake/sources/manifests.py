"""Manifests: per locale, the URL of every component of one catalog snapshot.

A manifest body is JSON with ``Response.jsonWorldComponentContentPaths.
<locale>.<Component>`` = URL path.  Manifests are few (one per fetch) and do
not grow with the catalog, which is what allows the small joins against them
to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.json import parse
from snaplake.sources.tables import MANIFEST_DOCS, read

PATHS = "$.Response.jsonWorldComponentContentPaths"


def manifest_docs(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read(spark, base_dir, MANIFEST_DOCS, *columns)


def locale_paths(body: Column, locale: str = "en") -> Column:
    """Component -> URL map of one locale; NULL when the body is not valid
    JSON or has no such locale."""
    return F.try_variant_get(parse(body), f"{PATHS}.{locale}", "map<string,string>")


def entries(docs: DataFrame, locale: str = "en",
            keep: tuple[str, ...] = ("manifest_id",)) -> DataFrame:
    """One row per component listed by each usable manifest: ``keep`` columns,
    ``component`` and ``url``.  Manifests without the locale give no rows."""
    return docs.select(*keep, F.explode(locale_paths(F.col("body"), locale))
                       .alias("component", "url"))
