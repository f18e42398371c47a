"""Counting facts about schemaless payloads: field paths, JSON types, references.

Walking a JSON value of unknown depth is per-row logic with no built-in
expression, so it is a small Python helper run by ``mapInPandas``.  Each Arrow
batch is reduced to counts before anything is shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER = re.compile(r"-?[0-9]+")
JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number",
              bool: "boolean", type(None): "null"}


def json_type_name(value) -> str:
    """JSON type of a value that ``json.loads`` made."""
    return JSON_TYPES[type(value)]


def members(doc) -> Iterator[tuple[str, object]]:
    """``(path, value)`` of every value below the top object; array elements
    share the step ``[]``.  A document that is not an object has none."""
    stack = list(doc.items()) if isinstance(doc, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, value
        if isinstance(value, dict):
            stack.extend([(f"{path}.{name}", child) for name, child in value.items()])
        elif isinstance(value, list):
            stack.extend(zip(repeat(f"{path}[]"), value))


def path_types(doc) -> set[tuple[str, str]]:
    """Distinct ``(path, json_type)`` of a document."""
    return {(path, json_type_name(value)) for path, value in members(doc)}


def references(doc) -> Iterator[tuple[str, str]]:
    """``(path, integer)`` of every reference to an entity: the value of a member
    named ``...Hash``, or an element of an array named ``...Hashes``."""
    for path, value in members(doc):
        if path.endswith(("Hash", "Hashes[]")) and not isinstance(value, (bool, float)):
            if isinstance(value, int) or isinstance(value, str) and INTEGER.fullmatch(value):
                yield path, str(value)


def count_facts(docs: DataFrame, keys: Sequence[str],
                facts: Callable[[object], Iterable[tuple[str, str]]],
                names: Sequence[str], count: str) -> DataFrame:
    """How often each fact occurs, per ``keys``.

    ``docs`` has the key columns and ``json``: valid JSON text, or NULL, which counts
    nothing (a filter before this step would parse every document a second time).
    ``facts`` gives the pairs found in one document, which become the columns ``names``.
    """
    columns = [*keys, *names, count]
    types = [docs.schema[k].dataType.simpleString() for k in keys] + ["string", "string", "bigint"]

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: defaultdict[tuple, Counter] = defaultdict(Counter)
            for *key, text in batch.itertuples(index=False, name=None):
                if text is not None:
                    found[tuple(key)].update(facts(json.loads(text)))
            yield pd.DataFrame([(*key, *fact, n) for key, counts in found.items()
                                for fact, n in counts.items()], columns=columns)

    partial = docs.select(*keys, "json").mapInPandas(
        count_batches, ", ".join(f"{c} {t}" for c, t in zip(columns, types, strict=True)))
    return partial.groupBy(*keys, *names).agg(F.sum(count).alias(count))
