"""Line-level validation against the raw tables' rules.

Each check flags lines in one pass and explodes the flags, so a line with two
problems gives two rows and exact repeated lines give repeated rows.  Key
duplicates are found with an aggregation keyed by the entity key (map-side
combined, so a large group of repeats costs one row per task before the
shuffle); the small list of duplicated keys is then joined back and AQE
broadcasts it when its measured size allows, or splits skewed partitions when
it does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.json import is_valid_json, json_type, lenient, child, parse, text

KEY = ["component", "snapshot_id", "id"]

NULL_ID, DUPLICATE_ID, MALFORMED_JSON = "null_id", "duplicate_id", "malformed_json"
MISSING_HASH, QUOTED_HASH, MISMATCH = "missing_hash", "quoted_hash", "mismatch"


def duplicated_keys(lines: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Non-NULL keys carried by more than one line (repeats included)."""
    return (lines.where(F.col(key[-1]).isNotNull()).groupBy(*key).count()
            .where(F.col("count") > 1).select(*key, F.lit(True).alias("_dup")))


def flag_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Left-join ``keys`` (one row per flagged entity key) onto lines.

    A line without an id matches nothing, and its part of the join key is a hash
    of its position, so such lines spread over all partitions."""
    spread = F.when(F.col("id").isNull(), F.xxhash64("source_file", "line_no")).otherwise(F.lit(0))
    return (lines.withColumn("_spread", spread)
            .join(keys.withColumn("_spread", F.lit(0).cast("bigint")), [*KEY, "_spread"], "left")
            .drop("_spread"))


def explode_reasons(df: DataFrame, keep: Sequence[str], reasons: Sequence[Column],
                    name: str = "reason") -> DataFrame:
    """One row per non-NULL entry of ``reasons`` (each a label or NULL)."""
    return df.select(*keep, F.explode(F.array_compact(F.array(*reasons))).alias(name))


def raw_violations(lines: DataFrame) -> DataFrame:
    """Lines that break the raw rules: NULL id, a key shared with another line
    of the same component snapshot, or json that is present but not valid."""
    keep = ["source_file", "line_no", "component", "snapshot_id", "id"]
    malformed = F.col("json").isNotNull() & ~is_valid_json("json")
    flagged = flag_keys(lines.select(*keep, malformed.alias("_malformed")),
                        duplicated_keys(lines.select(*KEY)))
    reasons = [
        F.when(F.col("id").isNull(), F.lit(NULL_ID)),
        F.when(F.coalesce(F.col("_dup"), F.lit(False)), F.lit(DUPLICATE_ID)),
        F.when(F.col("_malformed"), F.lit(MALFORMED_JSON)),
    ]
    return explode_reasons(flagged, keep, reasons)


def is_json_object_text(json_text: Column) -> Column:
    """For valid JSON text: whether the value is an object (first token is ``{``)."""
    return json_text.rlike(r"^[ \t\r\n]*\{")


def id_hash_problems(lines: DataFrame) -> DataFrame:
    """Lines whose payload ``hash`` is missing or quoted, or differs from the
    line id.  Only lines whose json is a valid JSON object are checked."""
    keep = ["source_file", "line_no", "component", "snapshot_id", "id"]
    parsed = (lines.select(*keep, "json")
              .where(is_json_object_text(F.col("json")))
              .select(*keep, parse("json").alias("v"))
              .where(F.col("v").isNotNull()))
    v = F.col("v")
    kind = json_type(child(v, "$.hash"))
    missing = kind.isNull() | (kind == "null")
    value = lenient(v, "$.hash", "bigint")
    reasons = [
        F.when(missing, F.lit(MISSING_HASH)),
        F.when(kind == "string", F.lit(QUOTED_HASH)),
        F.when(~missing & (F.col("id").isNull() | ~value.eqNullSafe(F.col("id"))), F.lit(MISMATCH)),
    ]
    return explode_reasons(parsed, keep, reasons, "problem")


def cast_failures(payloads: DataFrame, fields: Sequence[tuple[str, str, str]],
                  keep: Sequence[str]) -> DataFrame:
    """One row per field whose text does not cast to its type.

    ``fields`` are ``(name, path, sql_type)``; a value fails when it is
    present, not JSON null, and its text form does not cast strictly.
    """
    v = F.col("v")
    checks = [F.struct(F.lit(name).alias("field"), text(v, path).alias("value"),
                       text(v, path).try_cast(sql_type).isNull().alias("_bad"))
              for name, path, sql_type in fields]
    exploded = payloads.select(*keep, F.explode(F.array(*checks)).alias("_c"))
    return (exploded.where(F.col("_c.value").isNotNull() & F.col("_c._bad"))
            .select(*keep, "_c.field", "_c.value"))
