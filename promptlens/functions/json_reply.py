"""Strict JSON checks and typed field access for model-judge replies, on Spark's VARIANT.

Spark's JSON readers are lenient where a browser's ``JSON.parse`` is not: ``parse_json``
accepts text after the value and ``json_array_length`` accepts single quotes. A value is
strict JSON here when ``try_parse_json`` accepts it (no single quotes, NaN or truncation)
and wrapping it as ``[value]`` and ``[value,0]`` gives arrays of one and two elements (no
trailing text or second value). Field access checks the VARIANT type, so a number sent as
a string counts as missing, not as a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse(col: Column) -> Column:
    """VARIANT of a JSON text, or null when it does not parse."""
    return F.try_parse_json(col)


def is_strict_json(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON value."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return parsed.isNotNull() & (F.coalesce(one, F.lit(-1)) == 1) & (F.coalesce(two, F.lit(-1)) == 2)


def type_of(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. ``OBJECT<...>``, ``BIGINT``), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(type_of(v, path).startswith("OBJECT"), F.lit(False))


def is_array(v: Column, path: str) -> Column:
    return F.coalesce(type_of(v, path).startswith("ARRAY"), F.lit(False))


def is_number(v: Column, path: str) -> Column:
    return F.coalesce(type_of(v, path).rlike(NUMERIC_TYPES), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(type_of(v, path) == "STRING", F.lit(False))


def number(v: Column, path: str) -> Column:
    """The number at ``path`` as double, null when absent or not a number."""
    return F.when(is_number(v, path), F.try_variant_get(v, path, "double"))


def string(v: Column, path: str) -> Column:
    """The string at ``path``, null when absent or not a string."""
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def as_int(x: Column) -> Column:
    return x.try_cast("int")


def as_long(x: Column) -> Column:
    return x.try_cast("long")
