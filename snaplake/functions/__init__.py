"""Column expressions: JSON access, strict casts, names and codes."""

from snaplake.functions.json import (
    array_length,
    canonical,
    child,
    dotted_part,
    is_json_null,
    is_present,
    is_valid_json,
    json_type,
    last_element,
    lenient,
    parse,
    strict,
    string_array,
    text,
    utf8_length,
)
from snaplake.functions.names import decode, snake_case

__all__ = [
    "array_length", "canonical", "child", "decode", "dotted_part", "is_json_null", "is_present",
    "is_valid_json", "json_type", "last_element", "lenient", "parse",
    "snake_case", "strict", "string_array", "text", "utf8_length",
]
