"""A typed, flat table for every component, with columns found in the payloads.

A payload is flattened once into a map from path to text.  Spark counts the
different texts at each path, which gives the column types, and casts the maps to
columns, one table for each component.  Quoted values count like unquoted ones,
so ``"8"`` and ``8`` share a ``bigint`` column.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from decimal import Context, Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.functions.names import snake_case
from snaplake.functions.values import Number, dump, load
from snaplake.operators.tables import publish, read_table, write_intermediate
from snaplake.session import new_workspace, prepare
from snaplake.sources.staged import RAW_COLUMNS, raw_texts, staged_lines

_INTEGER = r"^-?(0|[1-9][0-9]*)\z"
_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_EXACT = Context(prec=100_000)


def _one_spelling(value):
    """The value with equal numbers written alike."""
    if isinstance(value, Number):
        return Number(Decimal(value).normalize(_EXACT))
    if isinstance(value, dict):
        return {name: _one_spelling(member) for name, member in value.items()}
    return [_one_spelling(item) for item in value] if isinstance(value, list) else value


def flat_values(document) -> dict[str, str]:
    """Path to text of all values below the top object but nulls and objects.

    Member names are joined by dots.  Arrays are not entered; their text is compact JSON."""
    found, stack = {}, [("", document)] if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}" if path else name, member) for name, member in value.items())
        elif isinstance(value, list):
            found[path] = dump(_one_spelling(value))
        elif value is not None:
            found[path] = value if isinstance(value, str) else dump(value)
    return found


def _flatten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"component": batch["component"], "id": batch["id"],
                            "found": [flat_values(load(text)) for text in batch["json"]]})


def column_report(flat: DataFrame) -> DataFrame:
    """``column_type``, ``filled`` and ``distinct_values`` of each component's paths."""
    text = F.col("value")
    texts = (flat.select("component", F.explode("found").alias("path", "value"))
             .groupBy("component", "path", "value").agg(F.count(F.lit(1)).alias("n")))
    types = texts.groupBy("component", "path").agg(
        F.when(F.bool_and(text.isin("true", "false")), F.lit("boolean"))
        .when(F.bool_and(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull()), F.lit("bigint"))
        .when(F.bool_and(text.rlike(_NUMBER)), F.lit("double")).otherwise(F.lit("string")).alias("column_type"),
        F.sum("n").alias("filled"))
    typed = (F.when(F.col("column_type") == "bigint", text.try_cast("bigint").cast("string"))
             .when(F.col("column_type") == "double", text.try_cast("double").cast("string")).otherwise(text))
    values = (texts.join(types, ["component", "path"])
              .select("component", "path", "column_type", "filled", typed.alias("value")).distinct())
    return (values.groupBy("component", "path", "column_type", "filled")
            .agg(F.count(F.lit(1)).alias("distinct_values")))


def column_names(paths: Iterable[str]) -> dict[str, str]:
    """A column name for each path: the path itself, with underscores after it where a name
    that differs only in case, or ``id``, is taken."""
    names, taken = {}, {"id"}
    for path in sorted(paths):
        name = path or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[path] = name
    return names


def typed_lake(spark: SparkSession, base_dir: str, snapshot: int = 4, workspace: str | None = None) -> DataFrame:
    """Write one typed table for each component of a snapshot, and report their columns.

    All tables are written before the list that names them is published, so readers see
    all or none of them.  Components are entity types, about a hundred at most."""
    prepare(spark)
    workspace = workspace or new_workspace(spark, "typed_lake")
    run = f"{workspace}/typed/{uuid.uuid4().hex}"
    lines = staged_lines(spark, base_dir, *RAW_COLUMNS).where(F.col("snapshot_id") == snapshot)
    flat = write_intermediate(
        raw_texts(lines).select("component", "id", "json")
        .mapInPandas(_flatten, "component string, id bigint, found map<string,string>")
        .hint("rebalance", "component"), f"{run}/flat", ["component"])
    report = write_intermediate(column_report(flat), f"{run}/columns")
    columns: dict[str, dict[str, str]] = {r["component"]: {} for r in flat.select("component").distinct().collect()}
    for row in report.select("component", "path", "column_type").collect():
        columns[row["component"]][row["path"]] = row["column_type"]
    for component, types in columns.items():
        names = column_names(types)
        (flat.where(F.col("component") == component)
         .select("id", *[F.col("found")[F.lit(path)].cast(types[path]).alias(names[path]) for path in sorted(types)])
         .write.parquet(f"{run}/tables/{component}"))
    publish(spark.createDataFrame([(c, f"{run}/tables/{c}") for c in columns], "component string, location string")
            .select(snake_case(F.col("component")).alias("table_name"), "location"), f"{workspace}/typed_tables")
    return report


def typed_table(spark: SparkSession, workspace: str, table_name: str) -> DataFrame:
    """A table of the newest complete typed lake, by name."""
    entry = read_table(spark, f"{workspace}/typed_tables").where(F.col("table_name") == table_name).first()
    if entry is None:
        raise ValueError(f"there is no typed table {table_name}")
    return spark.read.parquet(entry["location"])
