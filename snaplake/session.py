"""Session settings the library relies on, and where it writes tables.

Two settings change query results and are therefore set by every job:

* ``spark.sql.ansi.enabled`` - casts from text are strict, so a value such as
  ``"1.5"`` read as an integer fails the job instead of turning into NULL.
* ``spark.sql.variant.allowDuplicateKeys`` - a JSON object that repeats a member
  name parses, and its last value wins.

Tables are written under a shared folder.  The folder comes from the caller or
from the session's checkpoint directory (``spark.checkpoint.dir``), which on a
cluster names storage that every executor can reach.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

RESULT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that decide query results; returns ``spark``."""
    for key, value in RESULT_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, used as the root for written tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir or pass a table location")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/snaplake/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
