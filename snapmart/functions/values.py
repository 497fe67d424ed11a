"""Typed reads of JSON values held as VARIANT.

A loader takes eight fields from each record. A field is good when it is absent,
JSON null, or a value its column type can take; anything else is a bad value that
makes the whole file unloadable. These expressions return the typed value and a
flag telling a bad value from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,18)"

# A string holds a plain number when it is a JSON-style number: optional sign,
# digits with an optional fraction, optional exponent, and nothing else.
PLAIN_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Closes the array that a document is wrapped in, to tell one document from several.
END_MARKER = "~end-of-document~"
# Python's json module also reads bare NaN and infinities, but no single quotes.
LENIENT = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def one_document(text: Column) -> Column:
    """The one JSON value of a text as a VARIANT, or NULL when the text is not exactly one value."""
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]'))
    parsed = F.coalesce(F.try_parse_json(wrapped), F.from_json(wrapped, "variant", LENIENT))
    last = F.try_variant_get(parsed, "$[1]", "string") == F.lit(END_MARKER)
    exactly_one = last & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(exactly_one, F.variant_get(parsed, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """JSON type of a variant value: string, number, boolean, null, object or array.

    SQL NULL (an absent field) gives NULL.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def field(record: Column, name: str) -> Column:
    """A record's field as a variant; NULL when the key is absent (keys are case-sensitive)."""
    return F.variant_get(record, f"$.{name}", "variant")


def text_value(v: Column, kind: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind == "string", F.try_variant_get(v, "$", "string"))


def text_is_bad(v: Column, kind: Column) -> Column:
    return kind.isNotNull() & ~kind.isin("null", "string")


def decimal_value(v: Column, kind: Column) -> Column:
    """JSON numbers, or strings holding a plain number, as DECIMAL(38,18) rounded half up.

    NaN, infinities, other text, booleans, containers and numbers with more than
    20 integer digits give NULL.
    """
    return (
        F.when(kind == "number", F.try_variant_get(v, "$", DECIMAL_TYPE))
        .when(
            (kind == "string") & F.try_variant_get(v, "$", "string").rlike(PLAIN_NUMBER_PATTERN),
            F.try_variant_get(v, "$", "string").try_cast(DECIMAL_TYPE),
        )
    )


def rank_value(v: Column, kind: Column) -> Column:
    """A number rounded to the nearest integer, halves away from zero (2.5 gives 3)."""
    return F.round(decimal_value(v, kind), 0).try_cast("int")


def value_is_bad(v: Column, kind: Column, typed: Column) -> Column:
    """True for a present, non-null value that did not take its type."""
    return kind.isNotNull() & (kind != "null") & typed.isNull()


def json_text(v: Column, kind: Column) -> Column:
    """A value as JSON text; non-finite numbers print bare (NaN, Infinity)."""
    j = F.to_json(v)
    return F.when((kind == "number") & j.startswith('"'), F.regexp_replace(j, '^"|"$', "")).otherwise(j)
