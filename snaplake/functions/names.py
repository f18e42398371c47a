"""Column expressions over names and codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaplake.functions.json import col_of

# An underscore goes between a lower-case letter or digit and the upper-case
# letter after it.
_WORD_BREAK = r"(?<=[\p{Ll}\p{Nd}])(?=\p{Lu})"


def snake_case(name: Column | str) -> Column:
    """Component name to raw table name: ``InventoryItemDefinition`` gives
    ``inventory_item_definition``.  Other characters are unchanged."""
    return F.lower(F.regexp_replace(col_of(name), _WORD_BREAK, "_"))


def decode(code: Column, labels: Mapping[int, str]) -> Column:
    """Map a code to its label; unlisted codes and NULL give NULL."""
    out = None
    for value, label in labels.items():
        out = (F.when(code == value, F.lit(label)) if out is None
               else out.when(code == value, F.lit(label)))
    return out if out is not None else F.lit(None).cast("string")
