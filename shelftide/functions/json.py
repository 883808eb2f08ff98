"""Strict JSON decoding against a declared schema, and the matching encoding.

A record is valid if it is a single JSON object whose declared fields, at any depth, are missing, null or
of the declared type. One type mismatch invalidates the whole record, since a partially parsed price
is worse than none. Missing and null fields are filled with their type's default value.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelftide.functions.times import to_utc_ntz

# Field metadata marking null as meaningful, so that it is not replaced with a default.
PRESERVE_NULL = {"keeps_null": True}

_CORRUPT_RECORD_COLUMN = "_unreadable"
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}
_RFC_3339 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_DEFAULT_LITERALS = {
    "string": "''",
    "boolean": "false",
    "int": "0",
    "bigint": "0L",
    "double": "0D",
}


def decode(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the JSON in ``column``, adding one column per schema field and a ``decodes`` validity flag."""
    parsed_df = _with_column_evaluated_once(
        df, "_parsed", _parse_json(F.col(column), schema)
    )
    return parsed_df.select(
        *df.columns,
        _is_valid("_parsed", schema).alias("decodes"),
        *_fields("_parsed", schema),
    )


def decode_by_kind(
    df: DataFrame, column: str, kind_col: str, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Parse mixed JSON records in a single pass, selecting each row's schema by the value of ``kind_col``.

    Adds ``decodes`` and one struct column per kind, named after it, that holds the fields for rows of that kind.
    """
    parsed_cols = [
        F.when(F.col(kind_col) == name, _parse_json(F.col(column), schema)).alias(name)
        for name, schema in schemas.items()
    ]
    paths = {name: f"_parsed.`{name}`" for name in schemas}
    return _with_column_evaluated_once(df, "_parsed", F.struct(*parsed_cols)).select(
        *df.columns,
        reduce(
            or_, (_is_valid(paths[name], schema) for name, schema in schemas.items())
        ).alias("decodes"),
        *(
            F.struct(*_fields(paths[name], schema)).alias(name)
            for name, schema in schemas.items()
        ),
    )


def encode(*columns: str | Column) -> Column:
    """Serialize the given columns as a JSON object, with timestamps in RFC 3339 format."""
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    # Predicate pushdown inlines a regular column's expression into every filter on it, but stops at a generator.
    return df.withColumn(name, F.explode(F.array(expr)))


def _parse_json(text: Column, schema: StructType) -> Column:
    raw_fields = [
        StructField(field.name, StringType()) if _is_timestamp_field(field) else field
        for field in schema
    ]
    return F.from_json(
        text,
        StructType([*raw_fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        _READ_OPTIONS,
    )


def _is_valid(struct_path: str, schema: StructType) -> Column:
    is_valid = F.expr(
        f"{struct_path} IS NOT NULL AND {struct_path}.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    for field in filter(_is_timestamp_field, schema):
        raw_timestamp = F.col(struct_path)[field.name]
        is_valid &= raw_timestamp.isNull() | _parse_timestamp(raw_timestamp).isNotNull()
    return is_valid


def _fields(struct_path: str, schema: StructType) -> list[Column]:
    def extract_field(field: StructField) -> Column:
        return (
            _parse_timestamp(F.col(struct_path)[field.name])
            if _is_timestamp_field(field)
            else F.expr(_fill_field_nulls_sql(struct_path, field, 0))
        )

    return [extract_field(field).alias(field.name) for field in schema]


def _is_timestamp_field(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampNTZType)


def _parse_timestamp(text: Column) -> Column:
    return F.when(text.rlike(_RFC_3339), to_utc_ntz(text.try_cast("timestamp")))


def _fill_field_nulls_sql(parent_path: str, field: StructField, depth: int) -> str:
    path = f"{parent_path}.`{field.name}`"
    return (
        path
        if field.metadata == PRESERVE_NULL
        else _fill_nulls_sql(path, field.dataType, depth)
    )


def _fill_nulls_sql(path: str, data_type: DataType, depth: int) -> str:
    if isinstance(data_type, StructType):
        field_exprs = (
            f"'{field.name}', {_fill_field_nulls_sql(path, field, depth)}"
            for field in data_type
        )
        return f"named_struct({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        return f"coalesce(transform({path}, {item} -> {_fill_nulls_sql(item, data_type.elementType, depth + 1)}), array())"
    return f"coalesce({path}, {_DEFAULT_LITERALS[data_type.simpleString()]})"
