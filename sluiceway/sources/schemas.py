"""JSON schema inference and schema evolution across landing runs."""

import itertools
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, schema_of_variant_agg
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sluiceway.operators.shaping import SOURCE_KEY, source_key

# Maps variant type names to the types used in table schemas.
_TABLE_TYPES = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE"}
_FIELD_NAME_OR_TYPE = re.compile(
    r"(?:`(?:[^`]|``)*`|\w+):|(OBJECT|DECIMAL)(?:\([\d,]+\))?"
)

_AS_OBJECT = "try_cast(value AS map<string, variant>)"
_AS_ARRAY = "try_cast(value AS array<variant>)"


class InferredSchema(NamedTuple):
    """An inferred JSON schema and whether all values are compatible with the declared types."""

    schema: StructType
    all_fit: bool


def infer_json_schema(
    objects_df: DataFrame,
    declared: StructType | None = None,
    into_mixed_arrays: bool = False,
) -> InferredSchema:
    """Infer a merged schema from a column of parsed JSON objects, without sampling.

    All-null fields are typed as void so that a later run can resolve them, and mixed-type fields
    fall back to string. However, a `declared` struct or array is inferred only from values of that
    container type, so one mistyped page does not hide fields found in the others. With
    `into_mixed_arrays`, the same applies to the objects in any array.
    """
    values_df = objects_df.toDF("value")
    merged_type = _infer_merged_type(values_df)

    def resolve_type(
        dtype: DataType,
        values_df: DataFrame,
        declared_type: DataType | None,
        extract_objects: bool,
    ) -> DataType:
        if not _has_mixed_types(dtype):
            return dtype
        if isinstance(dtype, StructType):
            fields = StructType()
            for key, field_type in _field_types(dtype).items():
                nested_df = values_df.select(expr(_AS_OBJECT)[key].alias("value"))
                fields.add(
                    key,
                    resolve_type(
                        field_type,
                        nested_df,
                        _field_types(declared_type).get(key),
                        extract_objects=False,
                    ),
                )
            return fields
        if isinstance(dtype, ArrayType):
            nested_df = values_df.selectExpr(f"explode({_AS_ARRAY}) AS value")
            return ArrayType(
                resolve_type(
                    dtype.elementType,
                    nested_df,
                    _element(declared_type),
                    into_mixed_arrays,
                )
            )

        if isinstance(declared_type, StructType | ArrayType):
            cast_expr = (
                _AS_OBJECT if isinstance(declared_type, StructType) else _AS_ARRAY
            )
            values_df = values_df.where(f"{cast_expr} IS NOT NULL")
        elif extract_objects:
            objects_expr = f"if({_AS_OBJECT} IS NULL, {_AS_ARRAY}, array(value))"
            values_df = values_df.selectExpr(f"explode({objects_expr}) AS value")
        else:
            return StringType()
        return resolve_type(
            _infer_merged_type(values_df), values_df, declared_type, extract_objects
        )

    schema = resolve_type(merged_type, values_df, declared, extract_objects=False)
    return InferredSchema(
        StructType(list(_struct_fields(schema))), _is_compatible(merged_type, declared)
    )


def widen_type(
    existing: DataType, inferred: DataType, declared: DataType | None = None
) -> DataType:
    """Return the narrowest common type of `existing` and `inferred`, keeping all existing fields.

    Integers widen to doubles, and incompatible types fall back to string. Fields in `declared` are
    always present and keep their type regardless of the input, as downstream steps rely on them.

    Column names are case-insensitive, so if two keys differ only in case, the later one gets a
    numeric suffix (e.g. `terms_2`) and its original key is stored in the field metadata.
    """
    if isinstance(declared, StructType) or (
        declared is None and _same_type_family(StructType, existing, inferred)
    ):
        return _widen_fields(existing, inferred, declared)
    if isinstance(declared, ArrayType) or (
        declared is None and _same_type_family(ArrayType, existing, inferred)
    ):
        element_types = (_element(dtype, NullType()) for dtype in (existing, inferred))
        return ArrayType(widen_type(*element_types, _element(declared)))
    if declared is not None:
        return declared
    if isinstance(existing, NullType) or existing == inferred:
        return inferred
    if isinstance(inferred, NullType):
        return existing
    return (
        DoubleType()
        if _same_type_family(NumericType, existing, inferred)
        else StringType()
    )


def to_storable_type(kind: DataType) -> DataType:
    """Replace types that Parquet cannot store (void and empty structs) with string."""
    return _rebuild_type(
        kind, lambda field, dtype: StructField(field.name, dtype, True, field.metadata)
    )


def to_source_type(kind: DataType) -> DataType:
    """Return the same type as `to_storable_type`, with fields named by their source keys."""
    return _rebuild_type(
        kind, lambda field, dtype: StructField(source_key(field), dtype)
    )


def field_paths(kind: DataType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Recursively yield the key path and type of every field. Arrays add no path segment."""
    while isinstance(kind, ArrayType):
        kind = kind.elementType
    for key, field_type in _field_types(kind).items():
        yield (key,), field_type
        for path, nested_type in field_paths(field_type):
            yield (key, *path), nested_type


def type_name(kind: DataType) -> str:
    """Return the type name, omitting struct fields and array element types."""
    return (
        kind.typeName()
        if isinstance(kind, StructType | ArrayType)
        else kind.simpleString()
    )


def _infer_merged_type(values_df: DataFrame) -> DataType:
    """Infer the merged type of all values, using variant wherever their types conflict."""
    (variant_ddl,) = values_df.agg(schema_of_variant_agg("value")).first()
    return DataType.fromDDL(
        _FIELD_NAME_OR_TYPE.sub(
            lambda match: _TABLE_TYPES.get(match[1], match[0]), variant_ddl
        )
    )


def _has_mixed_types(kind: DataType) -> bool:
    if isinstance(kind, ArrayType):
        return _has_mixed_types(kind.elementType)
    return isinstance(kind, VariantType) or any(
        map(_has_mixed_types, _field_types(kind).values())
    )


def _is_compatible(inferred: DataType, declared: DataType | None) -> bool:
    match inferred, declared:
        case (NullType(), _) | (_, None | StringType()) | (LongType(), DoubleType()):
            return True
        case StructType(), StructType():
            return all(
                _is_compatible(f.dataType, _field_types(declared).get(f.name))
                for f in inferred
            )
        case ArrayType(), ArrayType():
            return _is_compatible(inferred.elementType, declared.elementType)
        case _:
            return inferred == declared


def _widen_fields(
    existing: DataType, inferred: DataType, declared: StructType | None
) -> StructType:
    existing_types, inferred_types, declared_types = map(
        _field_types, (existing, inferred, declared)
    )
    names_by_key = {
        source_key(field): field.name
        for field in (*_struct_fields(inferred), *_struct_fields(existing))
    }
    fields = StructType()
    used_names = {key.lower() for key in declared_types}
    for key in existing_types | declared_types | inferred_types:
        name = key
        if key not in declared_types:
            suffixed_names = (f"{key}_{suffix}" for suffix in itertools.count(2))
            candidates = itertools.chain([names_by_key[key]], suffixed_names)
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        dtype = widen_type(
            existing_types.get(key, NullType()),
            inferred_types.get(key, NullType()),
            declared_types.get(key),
        )
        fields.add(name, dtype, metadata={} if name == key else {SOURCE_KEY: key})
    return fields


def _rebuild_type(
    kind: DataType, build_field: Callable[[StructField, DataType], StructField]
) -> DataType:
    match kind:
        case StructType(fields=[]) | NullType():
            return StringType()
        case StructType():
            return StructType(
                [build_field(f, _rebuild_type(f.dataType, build_field)) for f in kind]
            )
        case ArrayType():
            return ArrayType(_rebuild_type(kind.elementType, build_field))
        case _:
            return kind


def _same_type_family(family: type, *dtypes: DataType) -> bool:
    """Return whether there is at least one non-void type and all such types belong to `family`."""
    non_null_types = [dtype for dtype in dtypes if not isinstance(dtype, NullType)]
    return bool(non_null_types) and all(
        isinstance(dtype, family) for dtype in non_null_types
    )


def _struct_fields(kind: DataType | None) -> list[StructField]:
    return kind.fields if isinstance(kind, StructType) else []


def _field_types(kind: DataType | None) -> dict[str, DataType]:
    return {source_key(field): field.dataType for field in _struct_fields(kind)}


def _element(kind: DataType | None, default: DataType | None = None) -> DataType | None:
    return kind.elementType if isinstance(kind, ArrayType) else default
