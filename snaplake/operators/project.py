"""Flatten JSON payloads into typed columns.

A typed table is described by a list of ``Field``: output name, JSON path,
SQL type and an optional default for NULL.  ``project`` turns the list into a
single ``select`` of Column expressions over the parsed payload, so Catalyst
evaluates every field in one pass over each row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.functions.json import lenient, strict, text


@dataclass(frozen=True)
class Field:
    """One typed column read from a JSON path.

    ``strict`` casts fail the job on a value that does not fit the type;
    lenient ones give NULL.  ``default`` replaces NULL (not "").
    """

    name: str
    path: str
    sql_type: str = "string"
    default: object | None = None
    strict: bool = True

    def column(self, v: Column) -> Column:
        value = (strict if self.strict else lenient)(v, self.path, self.sql_type)
        if self.default is not None:
            value = F.coalesce(value, F.lit(self.default).cast(self.sql_type))
        return value.alias(self.name)


def columns(fields: Sequence[Field], v: Column) -> list[Column]:
    return [f.column(v) for f in fields]


def project(df: DataFrame, fields: Sequence[Field], payload: str = "v",
            keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` columns plus one typed column per field."""
    return df.select(*keep, *columns(fields, F.col(payload)))


def present(v: Column, path: str) -> Column:
    """Predicate: the member has a value (missing and JSON null fail; "" passes)."""
    return text(v, path).isNotNull()


def non_empty(v: Column, path: str) -> Column:
    """Predicate: the member's text is not "" (NULL fails too; " " passes)."""
    return F.coalesce(text(v, path) != F.lit(""), F.lit(False))


def equals_int(v: Column, path: str, value: int) -> Column:
    """Predicate: the member read as an integer equals ``value`` ("3" matches 3)."""
    return F.coalesce(lenient(v, path, "int") == F.lit(value), F.lit(False))
