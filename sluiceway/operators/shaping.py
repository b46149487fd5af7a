"""Reshaping operators: flatten nested data, unpivot columns, and conform to a target schema."""

import json
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from sluiceway.functions.quoting import quote_name, quote_literal, type_to_sql

# Field metadata key that holds the original source name of a renamed field.
SOURCE_KEY = "source_key"


def explode_records(
    df: DataFrame, array_column: str, keep: Sequence[str], position: str
) -> DataFrame:
    """Explode an array of structs into the `keep` columns, a 1-based position and struct fields.

    A null element produces a row of null fields; a null or empty array produces no rows. Struct
    fields whose names collide with another output column are dropped.
    """
    field_names = df.schema[array_column].dataType.elementType.names
    reserved_names = {name.lower() for name in (*keep, position)}
    exploded_df = df.select(*keep, posexplode(array_column).alias("_index", "_element"))
    return exploded_df.select(
        *keep,
        (col("_index") + 1).alias(position),
        *(
            f"_element.{quote_name(name)}"
            for name in field_names
            if name.lower() not in reserved_names
        ),
    )


def with_columns_no_pushdown(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once, even if downstream steps filter on them.

    Spark pushes predicates below a projection by inlining its expressions, so a string would be
    parsed once for the filter and again for the output. A generator blocks that pushdown.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `row_count` per `column_name` and `raw_value`, including nulls, in a single pass."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("row_count")
    )


def create_string_df(
    spark: SparkSession, rows: Iterable[Sequence[str | None]], columns: Sequence[str]
) -> DataFrame:
    """Create a small string DataFrame without the Python workers that `createDataFrame` needs."""
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    schema = ArrayType(
        StructType([StructField(name, StringType()) for name in columns])
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), schema))
    )


def source_key(field: StructField) -> str:
    """Return the field's name in the source files."""
    return field.metadata.get(SOURCE_KEY, field.name)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Conform a DataFrame to `schema`, recursively matching fields by their `source_key`.

    Missing fields and values that cannot be cast to the target type become null. Nested values
    cast to string are serialized as JSON.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    conformed_df = df.selectExpr(*build_conform_exprs(df.schema, target_schema))
    if SOURCE_KEY not in target_schema.json():
        return conformed_df
    casts = (
        (col(quote_name(field.name)).cast(field.dataType), field)
        for field in target_schema
    )
    return conformed_df.select(
        *(column.alias(f.name, metadata=f.metadata) for column, f in casts)
    )


def build_conform_exprs(source: StructType, target: StructType) -> list[str]:
    """Build the SQL select expressions used by `conform_to_schema`."""
    return [
        f"{expr} AS {quote_name(name)}"
        for name, expr in _conform_fields("", source, target)
    ]


def _conform_fields(
    prefix: str, source: StructType, target: StructType
) -> Iterator[tuple[str, str]]:
    source_fields = {source_key(field): field for field in source}
    for field in target:
        if source_field := source_fields.get(source_key(field)):
            expr = _conform_value(
                prefix + quote_name(source_field.name),
                source_field.dataType,
                field.dataType,
            )
        else:
            expr = f"cast(NULL AS {type_to_sql(field.dataType)})"
        yield field.name, expr


def _conform_value(expr: str, source: DataType, target: DataType) -> str:
    match source, target:
        case _ if source == target:
            return expr
        case StructType(), StructType():
            fields = _conform_fields(f"{expr}.", source, target)
            struct_args = ", ".join(
                f"{quote_literal(name)}, {field_expr}" for name, field_expr in fields
            )
            return f"CASE WHEN {expr} IS NOT NULL THEN named_struct({struct_args}) END"
        case ArrayType(elementType=source_element), ArrayType(
            elementType=target_element
        ):
            return f"transform({expr}, _element -> {_conform_value('_element', source_element, target_element)})"
        case StructType() | ArrayType(), StringType():
            return f"to_json({expr})"
        case (StructType() | ArrayType(), _) | (_, StructType() | ArrayType()):
            return f"cast(NULL AS {type_to_sql(target)})"
        case _:
            return f"try_cast({expr} AS {type_to_sql(target)})"
