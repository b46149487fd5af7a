"""Checks for malformed files and schema drift that ingestion would otherwise accept silently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    nullifzero,
    size,
    substring_index,
)
from pyspark.sql.types import StructType

from sluiceway.functions import csv_text, json_text
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.quality import route_by_rules
from sluiceway.operators.shaping import with_columns_no_pushdown
from sluiceway.operators.totals import summarize
from sluiceway.session import checkpoint, overriding
from sluiceway.sources.schemas import (
    field_paths,
    infer_json_schema,
    to_storable_type,
    type_name,
)
from sluiceway.storage.warehouse import SILVER, Table, text_columns

REJECT_DELIVERY = Table(
    "reject_delivery",
    SILVER,
    "Delivered files that are empty, unreadable, without data or ragged. Holds none of their text.",
    text_columns("source_table", "file_path", "_dq_reason")
    | {"bad_records": "bigint", "_rejected_at": "timestamp"},
)


def damaged_csv_files(files: DataFrame) -> DataFrame:
    """Return files that are empty or have `bad_records` with more or fewer fields than the header."""

    def is_ragged(line: Column) -> Column:
        field_count = csv_text.field_count(csv_text.strip_carriage_return(line))
        return (field_count != col("header_width")) & ~csv_text.is_blank(line)

    text = col("file_text")
    header_width = csv_text.field_count(csv_text.header_line(text))
    ragged_count = size(F.filter(csv_text.split_body_lines(text), is_ragged))
    with_width_df = with_columns_no_pushdown(files, header_width=header_width)
    checked_df = with_columns_no_pushdown(
        with_width_df, is_empty=csv_text.is_empty_file(text), ragged=ragged_count
    )
    rules = {"empty_file": col("is_empty"), "ragged_records": col("ragged") > 0}
    return route_by_rules(checked_df, rules).rejected.withColumn(
        "bad_records", nullifzero("ragged")
    )


def damaged_pages(files: DataFrame) -> DataFrame:
    """Return files that are empty, are not a single JSON object, or lack a `data` array."""
    text = json_text.strip_bom(col("file_text"))
    rules = {
        "empty_file": csv_text.is_empty_file(text),
        "unparseable_page": ~json_text.is_json_object(text),
        "missing_data": ~json_text.has_array_field(text, "data"),
    }
    return route_by_rules(files, rules).rejected


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report file counts, first and last arrival, and position count per folder and column."""
    headers_df = files.select(
        substring_index("file_path", "/", 1).alias("folder"),
        csv_text.header_line(col("file_text")).alias("header"),
        "arrived_at",
    )
    header_stats_df = summarize(
        headers_df,
        ["folder", "header"],
        files=count("*"),
        first=F.min("arrived_at"),
        last=F.max("arrived_at"),
    )
    header_stats_df = checkpoint(header_stats_df).where(
        ~csv_text.is_blank(col("header"))
    )
    parsed_df = header_stats_df.withColumn(
        "names", csv_text.parse_header_names("header")
    )
    column_stats_df = summarize(
        parsed_df.withColumn(
            "column_name", explode(array_distinct(array_compact("names")))
        ),
        ["folder", "column_name"],
        files_with=F.sum("files"),
        first_arrived_at=F.min("first"),
        last_arrived_at=F.max("last"),
        position_count=count_distinct(array_position("names", col("column_name"))),
    )
    folder_counts_df = summarize(header_stats_df, ["folder"], files=F.sum("files"))
    return join_null_safe(column_stats_df, folder_counts_df, ["folder"]).selectExpr(
        "folder",
        "column_name",
        "files_with",
        "files - files_with AS files_without",
        "first_arrived_at",
        "last_arrived_at",
        "position_count",
    )


def infer_page_schema(files: DataFrame) -> StructType:
    """Infer a merged schema across files, ignoring any that are not a single JSON object."""
    text = json_text.strip_bom(col("file_text"))
    with overriding(files.sparkSession, json_text.JSON_KEY_CONF):
        objects_df = files.select(json_text.parse_object(text))
        return infer_json_schema(objects_df, into_mixed_arrays=True).schema


def describe_fields(schema: StructType) -> dict[str, str]:
    """Map each field's dotted path to its type name."""
    return {
        ".".join(path): type_name(dtype)
        for path, dtype in field_paths(to_storable_type(schema))
    }
