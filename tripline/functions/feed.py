"""Column expressions for reading feed payloads.

A payload is one JSON object whose keys are line ids and whose values are flat
records.  Parsing it as ``map<string, variant>`` keeps every top-level
occurrence in body order (a repeated key stays repeated) while each value keeps
its exact JSON type, so objects, strings, numbers and nulls can be told apart
on the JVM with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.specs import ALLOWED_TRANSPORT_TYPES

PAYLOAD_SCHEMA = "map<string, variant>"

_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DECIMAL", "DOUBLE", "FLOAT")


#: Stands after the body in an array; found in second place only if the body is one whole JSON value.
_AFTER_BODY = "end of the response body"


def parse_payload(body: Column) -> Column:
    """The body as a map of entries; NULL unless it is exactly one JSON object.

    A JSON reader stops after the first value and would let other text follow.
    Read as the first element of an array, the body must end where its object ends.
    """
    framed = F.from_json(
        F.concat(F.lit("["), body, F.lit(f',{{"{_AFTER_BODY}":0}}]')),
        f"array<{PAYLOAD_SCHEMA}>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    whole = (F.size(framed) == 2) & F.array_contains(F.map_keys(F.get(framed, 1)), F.lit(_AFTER_BODY))
    return F.when(whole, F.get(framed, 0))


def payload_entries(body: Column) -> Column:
    """``array<struct<pos int, key string, value variant>>`` in body order."""
    return F.transform(
        F.map_entries(parse_payload(body)),
        lambda e, i: F.struct(i.alias("pos"), e["key"].alias("key"), e["value"].alias("value")),
    )


def _kind_startswith(kind: Column, prefixes) -> Column:
    out = F.lit(False)
    for prefix in prefixes:
        out = out | kind.startswith(prefix)
    return out


def json_kind(value: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(_kind_startswith(kind, _NUMBER_KINDS), "number")
        .otherwise(F.lower(kind))
    )


def field_kind(entry: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(entry, f"$.{name}", "variant"))


def string_field(entry: Column, name: str) -> Column:
    """A JSON string member as written; absent, null or non-string gives NULL."""
    return F.when(field_kind(entry, name) == "STRING", F.variant_get(entry, f"$.{name}", "string"))


def integer_field(entry: Column, name: str) -> Column:
    """A JSON integer member, or a string of ASCII digits; anything else is NULL."""
    kind = field_kind(entry, name)
    as_text = F.variant_get(entry, f"$.{name}", "string")
    return F.when(
        _kind_startswith(kind, _INTEGER_KINDS), F.try_variant_get(entry, f"$.{name}", "bigint")
    ).when((kind == "STRING") & as_text.rlike(r"\A[0-9]+\z"), as_text.try_cast("bigint"))


def clean_transport_type(raw: Column) -> Column:
    """Keep an allowed transport type exactly as written; anything else becomes NULL."""
    return F.when(raw.isin(*ALLOWED_TRANSPORT_TYPES), raw)


def entry_has_required(entry: Column) -> Column:
    """True when an object entry carries owner code, planning number and an integer direction."""
    return (
        string_field(entry, "DataOwnerCode").isNotNull()
        & string_field(entry, "LinePlanningNumber").isNotNull()
        & integer_field(entry, "LineDirection").isNotNull()
    )
