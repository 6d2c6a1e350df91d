"""Flatten nested records into columns, using a declared or inferred schema."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from careflow.functions.json_values import (
    is_json_object,
    json_at_path,
    json_fields,
    json_object_to_map,
    json_type,
    cast_json_value,
)
from careflow.session import checkpoint, run_with_metrics

_LEVELS_PER_PASS = 3

# Maps each column type to the JSON types it holds losslessly. Any other mix becomes a variant.
_LOSSLESS_TYPES = {
    "string": {"STRING"},
    "bigint": {"BIGINT"},
    "double": {"BIGINT", "DOUBLE"},
    "boolean": {"BOOLEAN"},
    "array<string>": {"ARRAY<STRING>", "ARRAY<VOID>"},
    "array<bigint>": {"ARRAY<BIGINT>", "ARRAY<VOID>"},
    "array<double>": {"ARRAY<BIGINT>", "ARRAY<DOUBLE>", "ARRAY<VOID>"},
    "array<boolean>": {"ARRAY<BOOLEAN>", "ARRAY<VOID>"},
}


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def _iter_leaf_columns(
    value: Column, name: str, data_type: DataType, separator: str
) -> Iterator[Column]:
    if isinstance(data_type, StructType):
        for field in data_type:
            child_name = f"{name}{separator}{field.name}"
            yield from _iter_leaf_columns(
                value[field.name], child_name, field.dataType, separator
            )
    else:
        yield value.alias(name)


def flatten_records(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten struct columns into their fields. Arrays are not exploded."""
    leaves_by_column = (
        _iter_leaf_columns(column(f.name), f.name, f.dataType, separator)
        for f in df.schema
    )
    return df.select(*[leaf for leaves in leaves_by_column for leaf in leaves])


@cache
def _build_typed_columns(schema: StructType) -> tuple[Column, ...]:
    return tuple(json_fields(F.col("record"), schema))


def parse_json_records(
    records: DataFrame, keep: Sequence[str], schema: StructType
) -> DataFrame:
    """Select the ``keep`` columns, then the ``schema`` fields of the JSON column ``record``."""
    return records.select(*keep, *_build_typed_columns(schema))


def group_by_record_schema(records: DataFrame, *keys: str) -> DataFrame:
    """Group JSON records by ``shape``, a hash of their schema.

    Each group has its row count in ``copies`` and one sample record in ``example``.
    """
    schema_hash = F.md5(F.schema_of_variant("record")).alias("shape")
    return records.groupBy(*keys, schema_hash).agg(
        F.count("*").alias("copies"), F.first("record").alias("example")
    )


def extract_schema_fields(schemas_df: DataFrame) -> DataFrame:
    """For each ``shape``, list every non-object ``value`` with its path (``keys``) and JSON type.

    Records with the same schema have the same fields, so only one is expanded, level by level.
    """
    value, path = F.col("value"), F.col("keys")
    examples_df = schemas_df.groupBy("shape").agg(F.first("example").alias("value"))
    fields_df = examples_df.withColumn("keys", F.array().cast("array<string>"))
    has_objects = True
    while has_objects:
        for _ in range(_LEVELS_PER_PASS):
            exploded_df = fields_df.select(
                "*", F.explode_outer(json_object_to_map(value)).alias("key", "inner")
            )
            fields_df = exploded_df.filter(
                F.isnotnull("key") | ~is_json_object(value)
            ).select(
                "shape",
                F.array_compact(F.array_append(path, F.col("key"))).alias("keys"),
                F.coalesce("inner", value).alias("value"),
            )
        fields_df, (has_objects,) = run_with_metrics(
            checkpoint, fields_df, F.bool_or(is_json_object(value))
        )
    return fields_df.withColumn("json_type", json_type(value))


def _iter_declared_types(
    schema: StructType, *parent_path: str
) -> Iterator[tuple[tuple[str, ...], str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_declared_types(field.dataType, *parent_path, field.name)
        else:
            yield (*parent_path, field.name), field.dataType.simpleString()


def flatten_json(
    records: DataFrame, keep: Sequence[str], declared: StructType
) -> DataFrame:
    """Flatten the JSON column ``record`` into one column per field, with dotted names if nested.

    Flattening is lossless: each column gets a type that fits all of its values, or falls back to
    variant. Declared fields are always present, with their declared type if the values fit it; read
    them with :func:`select_declared_fields`.
    """
    # Treat decimals as doubles. Integers beyond 64 bits keep their type, and so become variants.
    decimal_pattern = r"DECIMAL\((\d+,[1-9]\d*|(\d|1[0-8]),0)\)"
    value_type = F.regexp_replace(
        F.schema_of_variant("value"), decimal_pattern, "DOUBLE"
    )
    field_types_df = (
        extract_schema_fields(group_by_record_schema(records))
        .groupBy("keys")
        .agg(F.collect_set(value_type))
    )
    observed_types = {
        tuple(path): set(types) - {"VOID"} for path, types in field_types_df.collect()
    }
    declared_types = dict(_iter_declared_types(declared))

    used_names = {name.lower() for name in keep}
    columns = []
    for path in [
        *declared_types,
        *sorted(observed_types.keys() - declared_types.keys()),
    ]:
        name = ".".join(path)
        # Avoid name collisions: JSON keys may differ only in case, or match a `keep` column.
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        candidate_types = (
            [declared_types[path]] if path in declared_types else _LOSSLESS_TYPES
        )
        compatible_types = (
            dtype
            for dtype in candidate_types
            if observed_types.get(path, set()) <= _LOSSLESS_TYPES[dtype]
        )
        value = json_at_path(F.col("record"), path)
        leaf = F.when(
            ~is_json_object(value), value.try_cast(next(compatible_types, "variant"))
        )
        columns.append(leaf.alias(name))
    return records.select(*keep, *columns)


def select_declared_fields(
    flat_df: DataFrame, keep: Sequence[str], declared: StructType
) -> DataFrame:
    """Select the ``keep`` columns, then the typed non-struct ``declared`` fields.

    ``flat_df`` is the output of :func:`flatten_json`.
    """

    def cast_if_variant(name: str, data_type: DataType) -> Column:
        is_variant = isinstance(flat_df.schema[name].dataType, VariantType)
        return (
            cast_json_value(F.col(name), data_type).alias(name)
            if is_variant
            else F.col(name)
        )

    non_struct_fields = [
        field for field in declared if not isinstance(field.dataType, StructType)
    ]
    return flat_df.select(
        *keep,
        *[cast_if_variant(field.name, field.dataType) for field in non_struct_fields],
    )
