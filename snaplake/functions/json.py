"""Column expressions over JSON payloads.

Payloads are parsed once into Spark's VARIANT type and read by path.  Scalar
fields are read as text and then cast, so a quoted number (``"8"``) and a bare
one (``8``) read the same, and a value that does not fit its type fails the job
under ANSI casts.  Paths use the ``$.a.b`` form of ``variant_get``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# VARIANT holds numbers of up to 38 digits exactly, unless they have an exponent, and
# rounds all others.  Those that it would round are kept as strings after this mark.
_MARK = "\ue000number:"
_HELD_DIGITS = 38
#: Whole numbers up to so many digits are written out; larger ones have an exponent.
_PLAIN_DIGITS = 4000
_ROUNDED = (r"(?=-?[0-9.]*+[eE]|-?[0-9.]{39})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
            r"(?=[\s,\]}]|\z)")
# Finds every such number in valid JSON after a space, and little else.  Every payload is
# searched, so it is tried only where a number can begin.
_MAY_BE_ROUNDED = r"[ \t\r\n,:\[]-?[0-9][0-9.]*+(?:[eE]|(?<=[0-9.]{39}))"
# What stands before the next such number: anything outside quotes, whole strings, other numbers.
_UP_TO_ROUNDED = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!' + _ROUNDED + r")[0-9.eE+-]++)*+)(" + _ROUNDED + ")")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that the expression holds once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _one_spelling(number: Column) -> Column:
    """A JSON number as VARIANT holds it exactly, or as a marked string."""
    exponent = F.regexp_extract(number, r"[eE]\+?(-?[0-9]+)", 1)
    fraction = F.regexp_extract(number, r"\.([0-9]+)", 1)
    read = F.struct(
        F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit("")).alias("sign"),
        F.ltrim(F.concat(F.regexp_extract(number, r"^-?([0-9]+)", 1), fraction), F.lit("0")).alias("digits"),
        (F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("bigint")) - F.length(fraction)).alias("power"))
    return _let(read, lambda r: _let(
        F.struct(r["sign"].alias("sign"), F.rtrim(r["digits"], F.lit("0")).alias("digits"),
                 (r["power"] + F.length(r["digits"]) - F.length(F.rtrim(r["digits"], F.lit("0")))).alias("power")),
        lambda n: _spelled(number, n["sign"], n["digits"], n["power"])))


def _spelled(number: Column, sign: Column, digits: Column, power: Column) -> Column:
    """``digits`` times ten to the ``power``, as a number or as a marked string."""
    count = F.length(digits)
    whole = F.concat(digits, F.repeat(F.lit("0"), power.cast("int")))
    padded = F.lpad(digits, F.greatest(count, 1 - power).cast("int"), "0")
    decimal = F.regexp_replace(padded, F.concat(F.lit("(?=.{"), -power, F.lit("}$)")), F.lit("."))

    def marked(value: Column) -> Column:
        return F.concat(F.lit(f'"{_MARK}'), sign, value, F.lit('"'))

    return (F.when(digits == "", F.lit("0"))
            .when(power.isNull(), F.concat(F.lit(f'"{_MARK}'), number, F.lit('"')))
            .when((power >= 0) & (count + power <= _HELD_DIGITS), F.concat(sign, whole))
            .when((power < 0) & (power >= -_HELD_DIGITS) & (count <= _HELD_DIGITS), F.concat(sign, decimal))
            .when((power >= 0) & (count + power <= _PLAIN_DIGITS), marked(whole))
            .otherwise(marked(F.concat(digits, F.lit("e"), power.cast("string")))))


def exact_numbers(json_text: Column) -> Column:
    """JSON text whose numbers ``parse_json`` does not round.  Equal numbers that it
    would round come out alike.  Text that is not valid JSON stays invalid."""
    token = f'"{_MARK}([^"]*)"'

    def respelled(marked: Column) -> Column:
        numbers = F.transform(F.regexp_extract_all(marked, F.lit(token), F.lit(1)), _one_spelling)
        return F.array_join(F.flatten(F.zip_with(
            F.split(marked, token), numbers, lambda rest, number: F.array(rest, F.coalesce(number, F.lit(""))))), "")

    marked = F.regexp_replace(json_text, _UP_TO_ROUNDED, f'$1"{_MARK}$2"')
    return F.when(F.concat(F.lit(" "), json_text).rlike(_MAY_BE_ROUNDED), _let(marked, respelled)).otherwise(json_text)


def to_text(v: Column | str) -> Column:
    """Compact JSON text of a VARIANT from ``parse``: members sorted by name, every number
    exact and in one spelling."""
    return F.regexp_replace(F.to_json(v), f'"{_MARK}([^"]*)"', "$1")


def parse(json_text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; invalid or NULL text gives NULL.

    Spark's parser stops after the first value and accepts whatever follows.
    The text is therefore parsed as the first element of an array whose second
    element is the text's own hash: both come out only if the text is exactly
    one JSON value.
    """
    json_text = col_of(json_text)
    mark = F.xxhash64(json_text)
    pair = F.try_parse_json(F.concat(F.lit("["), exact_numbers(json_text), F.lit(","), mark.cast("string"), F.lit("]")))
    return _let(pair, lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == mark,
                                       F.try_variant_get(p, "$[0]", "variant")))


def is_valid_json(json_text: Column | str) -> Column:
    """True when the text is one valid JSON value (scalars included)."""
    return parse(json_text).isNotNull()


def child(v: Column, path: str) -> Column:
    """The member at ``path`` as a VARIANT (JSON null stays a variant null)."""
    return F.try_variant_get(v, path, "variant")


def only_members(v: Column, names: Iterable[str]) -> Column:
    """An object with only the named top-level members of ``v``.  A member that is
    missing stays missing; a value that is not an object gives an empty object."""
    pairs = [part for name in names for part in (F.lit(name), child(v, f"$.{name}"))]
    found = F.map_filter(F.create_map(*pairs), lambda _, value: value.isNotNull())
    return F.when(v.isNotNull(), F.to_variant_object(found))


def text(v: Column, path: str) -> Column:
    """The member at ``path`` as unquoted text.

    Strings come back without quotes, numbers and booleans in their JSON
    spelling, objects and arrays as compact JSON.  A missing member, JSON null
    or a non-object parent gives NULL.
    """
    return F.replace(F.try_variant_get(v, path, "string"), F.lit(_MARK), F.lit(""))


def strict(v: Column, path: str, sql_type: str) -> Column:
    """The member's text cast to ``sql_type``; a bad value fails the job."""
    if sql_type == "string":
        return text(v, path)
    return text(v, path).cast(sql_type)


def lenient(v: Column, path: str, sql_type: str) -> Column:
    """The member's text cast to ``sql_type``; a bad value gives NULL."""
    if sql_type == "string":
        return text(v, path)
    return text(v, path).try_cast(sql_type)


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT value: object, array, string, number,
    boolean or null (NULL when the value itself is missing)."""
    t = F.lower(F.schema_of_variant(v))
    return (F.when(v.isNull(), F.lit(None))
            .when(t.startswith("object"), "object")
            .when(t.startswith("array"), "array")
            .when((t == "string") & ~F.startswith(v.cast("string"), F.lit(_MARK)), "string")
            .when(t == "boolean", "boolean")
            .when(t == "void", "null")
            .otherwise("number"))


def string_array(v: Column, path: str) -> Column:
    """The member as ``array<string>``; NULL when missing or not an array."""
    return F.try_variant_get(v, path, "array<string>")


def array_length(v: Column, path: str) -> Column:
    """Element count of the member; NULL when it is missing or not an array."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.when(arr.isNotNull(), F.size(arr))


def is_present(v: Column, path: str) -> Column:
    """True when the member exists, JSON null included."""
    return child(v, path).isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    """True when the member exists and is JSON null."""
    return F.coalesce(F.is_variant_null(child(v, path)), F.lit(False))


def last_element(arr: Column) -> Column:
    """Last element of an array; NULL for an empty or NULL array."""
    return F.try_element_at(arr, F.lit(-1))


def dotted_part(s: Column, n: int) -> Column:
    """The ``n``-th (1-based) dot-separated part; "" past the end, NULL for NULL."""
    return F.split_part(s, F.lit("."), F.lit(n))


def canonical(json_text: Column | str) -> Column:
    """Compact canonical JSON text: members sorted by name, no white space,
    numbers in one spelling.  Equal JSON values give equal text."""
    return to_text(parse(json_text))


def utf8_length(s: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(col_of(s))
