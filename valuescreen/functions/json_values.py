"""Strictly typed accessors for JSON stored as ``variant``.

``from_json`` is lenient: it coerces the number 5 to the string "5" and ignores text after the
closing brace. Provider payloads must be validated as received, so these helpers do neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuescreen.functions.numbers import finite_or_null


def parse_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one complete JSON object.

    Spark's parser stops at the end of the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel second element: trailing content either
    makes the array malformed or displaces the sentinel.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    valid_arrays = F.filter(
        F.array(as_array(F.try_parse_json(wrapped_json))),
        lambda elements: (F.size(elements) == 2)
        & (as_integer(F.get(elements, 1)) == sentinel),
    )
    return F.when(text.rlike(r"\A[ \t\r\n]*\{"), F.get(F.get(valid_arrays, 0), 0))


def get_json_field(value: Column | str, key: str) -> Column:
    """Return the field with this exact top-level key; null if absent or ``value`` is not an object."""
    return F.try_variant_get(value, f'$["{key}"]', "variant")


def as_string(value: Column) -> Column:
    """Return a JSON string, unescaped, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a finite double, or null on overflow or for any other type."""
    is_coercible = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~is_coercible, finite_or_null(value.try_cast("double")))


def as_integer(value: Column) -> Column:
    """Return a JSON integer literal that fits in 64 bits, or null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def to_nested_map(value: Column) -> Column:
    """Convert a nested JSON object to a map of maps. Non-object members map to null."""
    return value.try_cast("map<string, map<string, variant>>")
