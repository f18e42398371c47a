"""The staging CSV format: per component, header ``id,json``, UTF-8, fields
quoted with doubled quotes when needed, CRLF line ends.

Spark writes a CSV table as a folder of part files, each with the header; a
component's CSV is the folder ``<path>/component=<name>/``.  Splitting a
component over part files keeps every write task bounded however large the
component grows.  Readers take a fixed schema, skip the header, accept quoted
newlines and fail on any malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.operators.tables import current_location, publish

CSV_SCHEMA = "id bigint, json string"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\r\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_staging_csv(lines: DataFrame, path: str) -> None:
    """Write ``(component, id, json)`` as one CSV folder per component into a
    new folder ``path``."""
    (lines.select("component", "id", "json").write.mode("errorifexists")
     .partitionBy("component").options(**WRITE_OPTIONS).csv(path))


def publish_staging_csv(lines: DataFrame, path: str) -> None:
    """Publish ``(component, id, json)`` as the next version of the staging CSV
    at ``path``: a rerun replaces what readers see without deleting the
    previous files."""
    publish(lines.select("component", "id", "json"), path, ["component"], "csv", WRITE_OPTIONS)


def read_current_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """The current published version of the staging CSV at ``path``."""
    location = current_location(spark, path)
    if location is None:
        raise FileNotFoundError(f"no published staging CSV at {path}")
    return read_staging_csv(spark, location)


def require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Fail when a file under ``path`` has a quoted field that never closes.

    A reader takes everything after such a quote as one field, so rows would go
    missing without an error.  Fields double the quotes inside them: a whole file
    has an even number of quotes."""
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    cut = text.groupBy("file").agg(F.sum("quotes").alias("quotes")).where("quotes % 2 = 1").select("file").first()
    if cut is not None:
        raise ValueError(f"a quoted field is not closed in {cut['file']}")


def read_component_csvs(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat folder of ``<Component>.csv`` staging files (one file per
    component) as ``(component, id, json)``; the component is the file name up
    to its first dot."""
    require_closed_quotes(spark, path)
    df = spark.read.schema(CSV_SCHEMA).options(**READ_OPTIONS).csv(path)
    return df.select(F.substring_index(F.col("_metadata.file_name"), ".", 1).alias("component"),
                     "id", "json")


def read_staging_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staging CSV back as ``(component, id, json)``; the component comes
    from the folder name."""
    require_closed_quotes(spark, path)
    df = (spark.read.schema(CSV_SCHEMA + ", component string")
          .options(**READ_OPTIONS).csv(path))
    return df.select("component", "id", "json")
