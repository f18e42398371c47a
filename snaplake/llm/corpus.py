"""What the corpus operators share: input tables, held-out folds, written intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.session import new_workspace
from snaplake.sources.tables import table_path

#: A word, as Java and Python patterns write it.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def in_fold(folds: int, fold: int, column: str = "doc_id") -> Column:
    """True for rows whose id falls in the fold (a null id falls in none)."""
    text = F.col(column).cast("string").cast("binary")
    return F.coalesce(F.crc32(text) % folds == fold, F.lit(False))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the session's shared folder and read back.

    Later steps start from the written files, so a lost executor costs only the
    step at hand.
    """
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
