"""JSON typing rules on top of Spark's VARIANT: strict types as JavaScript's === sees them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse(col: Column) -> Column:
    """VARIANT of a JSON text, NULL when it is not exactly one JSON value.

    The parser stops after the first value.  Wrapped as the one element of an array and as the one
    field of an object, a text with anything after its value fails in one of the two.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return F.when(in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(col))


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT value: 'OBJECT<..>', 'STRING', 'BIGINT', 'VOID' (JSON null), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT<"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).rlike(NUMERIC_SCHEMA), F.lit(False))


def as_text(v: Column) -> Column:
    """The value as text: strings as they are, numbers and booleans in their JSON spelling."""
    return F.when(kind(v) != "VOID", F.try_variant_get(v, "$", "string"))


def is_number_zero(v: Column) -> Column:
    """value === 0 in JavaScript: a JSON number equal to zero (not the string "0")."""
    return is_number(v) & F.coalesce(F.try_variant_get(v, "$", "double") == 0, F.lit(False))


def is_string_zero(v: Column) -> Column:
    """value === "0" in JavaScript."""
    return is_string(v) & F.coalesce(F.try_variant_get(v, "$", "string") == "0", F.lit(False))


def js_truthy(v: Column) -> Column:
    """JavaScript truthiness of a JSON value: false, 0, '' and null (or missing) are falsy."""
    k = kind(v)
    return (
        F.when(v.isNull() | (k == "VOID"), F.lit(False))
        .when(k == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(k.rlike(NUMERIC_SCHEMA), F.coalesce(F.try_variant_get(v, "$", "double") != 0, F.lit(True)))
        .when(k == "STRING", F.try_variant_get(v, "$", "string") != "")
        .otherwise(F.lit(True))
    )


def number_or_numeric_text(v: Column, dtype: str) -> Column:
    """A JSON number, or a string holding a base-10 number, cast to ``dtype``; else NULL."""
    text = F.trim(as_text(v))
    numeric = is_number(v) | (is_string(v) & text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"))
    return F.when(numeric, text.try_cast("decimal(38,10)").try_cast(dtype))


def blank(v: Column) -> Column:
    """Missing, null or the empty string."""
    return v.isNull() | (kind(v) == "VOID") | (is_string(v) & (F.try_variant_get(v, "$", "string") == ""))
