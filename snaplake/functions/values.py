"""JSON values as Python objects that keep every digit of their numbers."""

from __future__ import annotations

import json


class Number(str):
    """A JSON number as it is written, so that no digit is lost."""


def load(text: str):
    return json.loads(text, parse_int=Number, parse_float=Number)


def dump(value) -> str:
    """Compact JSON text with members in order of name."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{dump(v)}" for k, v in sorted(value.items())) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return json.dumps(value, ensure_ascii=False)
