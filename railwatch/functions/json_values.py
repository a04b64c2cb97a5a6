"""Strict parsing and serialization of JSON message payloads."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StructField, StructType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random field name, so producers cannot forge the sentinel.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_json_object(value: Column, schema: StructType | MapType) -> Column:
    """Parse bytes containing exactly one UTF-8 JSON object; return null for any other input.

    A field of the wrong type becomes null and leaves the other fields intact.

    On its own, ``from_json`` ignores trailing content and returns the same empty struct for ``{}``
    as for malformed input. Parsing the text as the first of two array elements fixes both: only a
    well-formed value lets the parser reach the second element. That element is a random sentinel,
    so a payload that closes the array early cannot forge it.
    """
    text = value.cast("string")
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema.fields, StructField(_SENTINEL, LongType())])
        if is_struct
        else schema
    )
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":1}}]')),
        ArrayType(element_schema),
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(elements: Column) -> Column:
        has_sentinel = (F.size(elements) == 2) & F.get(elements, 1)[
            _SENTINEL
        ].isNotNull()
        return F.when(
            has_sentinel,
            elements[0].dropFields(_SENTINEL) if is_struct else elements[0],
        )

    payload = F.transform(F.array(parsed_array), extract_payload)[0]
    return F.when(F.is_valid_utf8(text), payload)


def serialize_json_object(
    fields: Sequence[Column | str], timestamp_format: str
) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": timestamp_format}
    return F.to_json(F.struct(*fields), options).cast("binary")


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    spark_to_json_type = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = F.create_map(
        *(F.lit(item) for pair in spark_to_json_type.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup, spark_type), F.lit("number"))


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its value.

    Catalyst pushes a filter below a projection by inlining the expression, which would parse every
    message once per filter. It cannot push a filter below the generator that produces its column.
    """
    return F.explode(F.array(expression))
