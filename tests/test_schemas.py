"""Tests for schema inference and schema evolution, using synthetic ERP pages."""

import json

import pytest
from pyspark.sql.types import DataType

from sluiceway.plans.landing.queries import erp_schema_inference
from sluiceway.sources.schemas import to_source_type, widen_type
from tests import awkward_data

_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "bigint",
    float: "double",
}


def _parse_json_objects(files):
    for file in files:
        try:
            page = json.loads(file["file_text"])
        except ValueError:
            continue
        if isinstance(page, dict):
            yield page


def _infer_field_types(objects, prefix=""):
    """Yield each field path with the type inferred from all of its values."""
    for key in {key for obj in objects for key in obj}:
        values = [obj[key] for obj in objects if obj.get(key) is not None]
        types = set(map(type, values))
        field_type = (
            float if types == {int, float} else types.pop() if len(types) == 1 else str
        )
        yield prefix + key, _TYPE_NAMES.get(field_type, "string")
        while values and all(isinstance(value, list) for value in values):
            values = [
                element for value in values for element in value if element is not None
            ]
        if all(isinstance(value, dict) for value in values):
            yield from _infer_field_types(values, f"{prefix}{key}.")


def test_inferred_schema_covers_all_values_in_parseable_pages(spark, awkward, tmp_path):
    payloads = [
        '{"whole": 1, "part": 1, "power": 1e2, "mixed": {"a": 1}, "Case": 1, "odd: `key`": true}',
        '{"whole": -9000000000, "part": 1.0, "mixed": [1], "case": "x", "deep": [[{"OBJECT": 1}]]}',
        '{"never": null, "flag": true, "day": "2024-01-05", "none": []}',
        '{"flag": 1}',
    ]
    files = awkward["erp_files"] + [
        {
            "file_path": f"land_erp/odd-{n}",
            "arrived_at": awkward_data.TIMES[0],
            "file_text": text,
        }
        for n, text in enumerate(payloads)
    ]
    inferred_df = erp_schema_inference(
        spark, awkward_data.write(tmp_path, {"erp_files": files})
    )
    assert inferred_df.columns == ["field_path", "data_type"]
    assert dict(inferred_df.collect()) == dict(
        _infer_field_types([*_parse_json_objects(files)])
    )


def test_empty_input_infers_no_fields(spark, empty_dir):
    assert erp_schema_inference(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("known", "seen", "declared", "widened"),
    [
        ("a bigint", "b string", None, "a bigint, b string"),
        ("a bigint, b bigint", "a double, b boolean", None, "a double, b string"),
        ("a void, b boolean", "a boolean, b void", None, "a boolean, b boolean"),
        ("a struct<x int>", "a array<int>", None, "a string"),
        (
            "a array<struct<x int>>",
            "a array<struct<y int>>",
            None,
            "a array<struct<x int, y int>>",
        ),
        ("a bigint", "a string", "a bigint", "a bigint"),
        ("b bigint", "a string", "a struct<x int>", "b bigint, a struct<x int>"),
    ],
)
def test_schema_evolution_only_adds_fields_or_widens_types(
    spark, known, seen, declared, widened
):
    schemas = [ddl and DataType.fromDDL(ddl) for ddl in (known, seen, declared)]
    assert widen_type(*schemas) == DataType.fromDDL(widened)


def test_declared_field_keeps_name_and_colliding_fields_get_suffix(spark):
    known, seen, declared = map(
        DataType.fromDDL, ("A boolean", "a string, a_2 int", "a bigint")
    )
    widened = widen_type(known, seen, declared)
    assert widened.names == ["A_2", "a", "a_2_2"]
    assert to_source_type(widened) == DataType.fromDDL("A boolean, a bigint, a_2 int")
