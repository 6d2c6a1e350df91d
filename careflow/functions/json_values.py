"""Strictly typed access to JSON stored in VARIANT columns.

Spark coerces between JSON types, so the string ``"35"`` would be read as the number 35.
These functions return null when a value does not have the requested type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Maps each target column type to the ``schema_of_variant`` types it accepts.
_ACCEPTED_JSON_TYPES = {
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
    "bigint": ["BIGINT"],
    "double": ["DECIMAL", "BIGINT", "DOUBLE"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}


def json_object_to_map(value: Column) -> Column:
    """Convert a JSON object to a map, returning null for non-objects."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def is_json_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, integer, number, boolean or null."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BIGINT", "integer")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.isNotNull(), "number")
    )


def json_at_path(value: Column, keys: Sequence[str]) -> Column:
    """Extract the value at a nested key path. Keys may contain any character."""
    if all(re.fullmatch(r"\w+", key) for key in keys):
        return F.try_variant_get(value, ".".join(["$", *keys]), "variant")
    for key in keys:
        value = F.try_element_at(json_object_to_map(value), F.lit(key))
    return value


def json_field(record: Column, name: str, data_type: DataType) -> Column:
    """Extract field ``name`` from a record as ``data_type``, recursing into structs."""
    value = F.try_variant_get(record, f"$.{name}", "variant")
    if isinstance(data_type, StructType):
        return F.struct(*json_fields(value, data_type))
    return cast_json_value(value, data_type)


def cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a value to ``data_type``, returning null if its JSON type does not match."""
    actual_type = F.schema_of_variant(value)
    accepted_types = _ACCEPTED_JSON_TYPES[data_type.simpleString()]
    if "DECIMAL" in accepted_types:
        actual_type = F.substring_index(actual_type, "(", 1)
    return F.when(actual_type.isin(accepted_types), value.try_cast(data_type))


def json_fields(record: Column, schema: StructType) -> list[Column]:
    """Extract each field in ``schema`` from a record as a column of the same name."""
    return [
        json_field(record, field.name, field.dataType).alias(field.name)
        for field in schema
    ]
