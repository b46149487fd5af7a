"""Feeds map a landing folder to a raw table and parse its files into rows.

Data that does not fit a raw table column is preserved as text in `_rescued_text`, so malformed
input never causes data loss or fails ingestion.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    isnull,
    lit,
    posexplode_outer,
    size,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from sluiceway.functions.csv_text import (
    unquote_field,
    parse_header_names,
    is_blank,
    split_fields,
)
from sluiceway.functions.json_text import STRICT_JSON, parse_object, strip_bom
from sluiceway.functions.quoting import quote_name, type_to_sql
from sluiceway.operators.shaping import with_columns_no_pushdown
from sluiceway.operators.totals import summarize
from sluiceway.settings import FILE_BYTES_PER_TASK
from sluiceway.sources.inboxes import Inbox
from sluiceway.sources.schemas import (
    to_source_type,
    infer_json_schema,
    to_storable_type,
    widen_type,
)
from sluiceway.storage.raw_tables import RUN_ID
from sluiceway.storage.warehouse import INCREMENT, PROVENANCE_COLUMNS, Table, ddl

RESCUED_COLUMN = "_rescued_text"

# Metadata columns added during ingestion.
RESERVED_COLUMNS = (*PROVENANCE_COLUMNS, RESCUED_COLUMN, RUN_ID, INCREMENT)


class ParsedBatch(NamedTuple):
    """Parsed rows for a raw table and the schema to persist, with unresolved types left as void."""

    rows: DataFrame
    schema: StructType


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed that ingests any number of fields as strings under lowercased header names.

    `renames` maps header names to raw table column names, and `constants` adds literal columns
    that the files lack.

    If a file's first line contains none of the table's declared columns, the file is treated as
    headerless. It adds no columns, and each record is rescued together with that first line.
    """

    folder: str
    table: Table
    renames: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, inbox: Inbox) -> DataFrame:
        return inbox.csv_stream(spark, self.folder, self.table.name)

    def files(self, batch_df: DataFrame, inbox: Inbox) -> DataFrame:
        """Return one row per non-empty file. `parse` evaluates these rows more than once."""
        return inbox.csv_files(batch_df).withColumn("names", self._names())

    def parse(
        self,
        files_df: DataFrame,
        batch_df: DataFrame,
        inbox: Inbox,
        existing_schema: StructType,
    ) -> ParsedBatch | None:
        """Parse files into records, keeping all existing columns. Return None if there are no files."""
        header_stats = self._find_names(files_df)
        if not header_stats:
            return None

        names = dict.fromkeys(
            [*existing_schema.names, *(row.name for row in header_stats)]
        )
        columns = [name for name in names if self._is_usable(name)]
        records_df = inbox.csv_records(batch_df, self._bind(files_df, columns))
        max_bytes = FILE_BYTES_PER_TASK.of(batch_df.sparkSession)
        if any(row.unsplit_bytes > max_bytes for row in header_stats):
            is_large = col("unsplit_bytes") > max_bytes
            records_df = records_df.where(~is_large).union(
                records_df.where(is_large).hint("rebalance")
            )

        values = {
            name: unquote_field(f"get(fields, places[{i}])")
            for i, name in enumerate(columns)
        }
        parsed_df = records_df.withColumn("fields", split_fields("line")).select(
            *(value.alias(name) for name, value in values.items()),
            *(lit(value).alias(name) for name, value in self.constants.items()),
            concat("header", lit("\n"), "line").alias(RESCUED_COLUMN),
            *PROVENANCE_COLUMNS,
        )
        return ParsedBatch(parsed_df, parsed_df.schema)

    def _is_usable(self, name: str | None) -> bool:
        return name not in (None, *RESERVED_COLUMNS, *self.constants)

    def _names(self) -> Column:
        names = parse_header_names("header")
        if not self.renames:
            return names
        rename_map = create_map(
            *(lit(name) for pair in self.renames.items() for name in pair)
        )
        return transform(names, lambda name: coalesce(rename_map[name], name))

    def _real_names(self) -> Column:
        """Return a file's `names` if its first line is a header, otherwise an empty array."""
        declared = [name for name in self.table.columns if self._is_usable(name)]
        is_header = arrays_overlap("names", lit(declared)) if declared else lit(True)
        return when(is_header, col("names")).otherwise(array())

    def _find_names(self, files_df: DataFrame) -> list[Row]:
        """Collect distinct header names in position order, each with the size of its largest file."""
        exploded_names = posexplode_outer(self._real_names()).alias("place", "name")
        names_df = summarize(
            files_df.select(exploded_names, "unsplit_bytes"),
            ["name"],
            place=F.min("place"),
            unsplit_bytes=F.max("unsplit_bytes"),
        )
        return sorted(
            names_df.collect(), key=lambda row: (row.place or 0, row.name or "")
        )

    def _bind(self, files_df: DataFrame, columns: list[str]) -> DataFrame:
        """Add `places`, the zero-based index of each column in the file's header, or -1 if absent.

        `header` is kept only for files with unmapped header names, so their records can be rescued.
        """
        target_names = from_json(lit(json.dumps(columns)), "array<string>")
        header_names = self._real_names()
        positions = transform(
            target_names,
            lambda name: array_position(header_names, name).cast("int") - 1,
        )
        unmapped = array_except(
            array_compact("names"), array_intersect(header_names, target_names)
        )
        header = when(size(unmapped) > 0, col("header"))
        return files_df.withColumns({"places": positions, "header": header}).drop(
            "names"
        )


@dataclass(frozen=True)
class JsonFeed:
    """A JSON feed that ingests each single-object file as one nested row with inferred types.

    Declared fields keep their declared type, so one bad page does not affect the others. A file
    that is unparseable or has type mismatches still produces a row, with its full text rescued.
    """

    folder: str
    table: Table

    def stream(self, spark: SparkSession, inbox: Inbox) -> DataFrame:
        return inbox.text_stream(spark, self.folder, self.table.name)

    def files(self, batch_df: DataFrame, inbox: Inbox) -> DataFrame:
        """Return one row per non-empty file, parsed once for schema inference and extraction."""
        text = col("text")
        files_df = batch_df.where(~is_blank(text)).withColumn("text", strip_bom(text))
        return files_df.withColumn("object", parse_object(text))

    def parse(
        self,
        files_df: DataFrame,
        batch_df: DataFrame,
        inbox: Inbox,
        existing_schema: StructType,
    ) -> ParsedBatch:
        """Parse each file into one row, keeping all fields of `existing_schema`."""
        declared = StructType.fromDDL(ddl(self.table.columns))
        inferred, is_compatible = infer_json_schema(files_df.select("object"), declared)
        page_schema = widen_type(
            *(
                _drop_reserved_fields(schema)
                for schema in (existing_schema, inferred, declared)
            )
        )
        values = try_variant_get(
            "object", "$", type_to_sql(to_source_type(page_schema))
        )
        files_df = with_columns_no_pushdown(
            files_df, page=values.cast(to_storable_type(page_schema))
        )

        text = col("text")
        rescued_field = StructField(RESCUED_COLUMN, StringType())
        needs_rescue = isnull("object")
        for key in set(inferred.names) - set(_drop_reserved_fields(inferred).names):
            needs_rescue |= text.contains(json.dumps(key))
        if not is_compatible:
            options = {**STRICT_JSON, "columnNameOfCorruptRecord": RESCUED_COLUMN}
            strict_parsed = from_json(
                text, StructType([*declared, rescued_field]), options
            )
            needs_rescue |= strict_parsed[RESCUED_COLUMN].isNotNull()
        parsed_df = files_df.select(
            *(f"page.{quote_name(name)}" for name in page_schema.names),
            when(needs_rescue, text).alias(RESCUED_COLUMN),
            *PROVENANCE_COLUMNS,
        )
        return ParsedBatch(
            parsed_df,
            StructType(
                [
                    *page_schema,
                    rescued_field,
                    *(declared[name] for name in PROVENANCE_COLUMNS),
                ]
            ),
        )


Feed = CsvFeed | JsonFeed


def _drop_reserved_fields(schema: StructType) -> StructType:
    return StructType(
        [field for field in schema if field.name.lower() not in RESERVED_COLUMNS]
    )
