"""Inboxes for files awaiting ingestion: filesystem folders, or tables with one row per file.

Both add `_source_file` (the file's folder and name) and `_ingest_ts` (its arrival time).
Corrections are ordered by arrival time rather than processing time, so results do not depend on
how files are split across runs.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    mode,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
)

from sluiceway.functions.csv_text import (
    split_body_lines,
    header_line,
    is_blank,
    strip_carriage_return,
)
from sluiceway.operators.joins import broadcast_if_small
from sluiceway.operators.shaping import with_columns_no_pushdown
from sluiceway.operators.totals import summarize
from sluiceway.settings import LANDING_BYTES, LANDING_FILES
from sluiceway.sources.streams import file_stream
from sluiceway.storage.files import Folder

DELIVERY_COLUMNS = "file_path string, arrived_at timestamp, file_text string"

_FILE_METADATA = (
    "_metadata.file_path AS uri",
    "_metadata.file_modification_time AS _ingest_ts",
)
_SCHEME_AND_HOST = r"\A[^/]*(?://[^/]*)?"


class Inbox(Protocol):
    """Interface for reading files that are awaiting ingestion."""

    def text_stream(
        self, spark: SparkSession, folder: str, raw_table: str
    ) -> DataFrame:
        """Stream one row per pending file for a raw table, with its full contents in `text`."""

    def csv_stream(self, spark: SparkSession, folder: str, raw_table: str) -> DataFrame:
        """Return a stream whose micro-batches are parsed by `csv_files` and `csv_records`."""

    def csv_paths(self, batch_df: DataFrame) -> DataFrame:
        """Return the `_source_file` of each file, whether or not it has a header."""

    def csv_files(self, batch_df: DataFrame) -> DataFrame:
        """Return one row per file with a `header`, including the `unsplit_bytes` one task reads."""

    def csv_records(self, batch_df: DataFrame, files_df: DataFrame) -> DataFrame:
        """Expand `files_df` to one row per non-blank `line` after each file's header."""


@dataclass(frozen=True)
class TableInbox:
    """An inbox of Parquet tables (`file_path`, `arrived_at`, `file_text`), keyed by raw table name.

    This suits many small files, which cost more to list and open than to read. Raw tables may
    share a delivery table, each filtering on its own folder. Those in `catch_all` skip the filter.
    """

    tables: Mapping[str, str]
    catch_all: Collection[str] = ()

    def text_stream(
        self, spark: SparkSession, folder: str, raw_table: str
    ) -> DataFrame:
        reader = file_stream(spark, bytes_per_increment=LANDING_BYTES.of(spark))
        files_df = reader.schema(DELIVERY_COLUMNS).parquet(self.tables[raw_table])
        if raw_table not in self.catch_all:
            path = col("file_path")
            files_df = files_df.where(path.startswith(f"{folder}/") | (path == folder))
        return files_df.toDF("_source_file", "_ingest_ts", "text")

    csv_stream = text_stream

    def csv_paths(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select("_source_file")

    def csv_files(self, batch_df: DataFrame) -> DataFrame:
        files_df = with_columns_no_pushdown(
            batch_df,
            header=header_line(col("text")),
            unsplit_bytes=octet_length("text"),
        )
        return files_df.where(~is_blank(col("header")))

    def csv_records(self, batch_df: DataFrame, files_df: DataFrame) -> DataFrame:
        lines_df = files_df.withColumn("line", explode(split_body_lines(col("text"))))
        line = col("line")
        return lines_df.where(~is_blank(line)).withColumn(
            "line", strip_carriage_return(line)
        )


@dataclass(frozen=True)
class FolderInbox:
    """An inbox of landing folders under one root, using file modification time as arrival time.

    CSV files are read line by line, so large files are split across tasks. The number of files per
    micro-batch is capped so that headers can be broadcast, which avoids shuffling the lines.

    Spark skips zero-byte files and names that start with `_` or `.`, so producers can upload
    under such a name and rename when done.
    """

    root: str

    def text_stream(
        self, spark: SparkSession, folder: str, raw_table: str
    ) -> DataFrame:
        files_df = self._read(spark, folder, wholetext=True)
        return self._with_provenance(
            files_df.selectExpr("value AS text", *_FILE_METADATA)
        ).drop("uri")

    def csv_stream(self, spark: SparkSession, folder: str, raw_table: str) -> DataFrame:
        lines_df = self._read(spark, folder, lineSep="\n")
        return lines_df.selectExpr(
            "value", "_metadata.file_block_start", *_FILE_METADATA
        )

    def csv_paths(self, batch_df: DataFrame) -> DataFrame:
        return self._with_provenance(batch_df.select("uri").distinct()).drop("uri")

    def csv_files(self, batch_df: DataFrame) -> DataFrame:
        # All lines of a file share one timestamp. Using `mode` for it makes Spark find the first
        # lines with a hash aggregate; `min` over strings alone would sort all lines instead.
        first_line = F.min(struct("position", "line"))
        arrival_ts = mode("_ingest_ts")
        files_df = summarize(
            _read_numbered_lines(batch_df),
            ["uri"],
            first=first_line,
            _ingest_ts=arrival_ts,
        )
        files_df = files_df.selectExpr(
            "*", "first.position AS header_position", "first.line AS header"
        )
        return self._with_provenance(files_df.drop("first")).withColumn(
            "unsplit_bytes", lit(0)
        )

    def csv_records(self, batch_df: DataFrame, files_df: DataFrame) -> DataFrame:
        lines_df = _read_numbered_lines(batch_df).drop("_ingest_ts")
        return lines_df.join(broadcast_if_small(files_df), "uri").where(
            "position > header_position"
        )

    def _read(self, spark: SparkSession, folder_name: str, **options) -> DataFrame:
        """Stream a folder as text, converting the byte limit to a file count.

        Spark can limit a micro-batch by files or by bytes, but not both.
        """
        folder = (Folder(spark, self.root) / folder_name).create()
        max_files_by_size = LANDING_BYTES.of(spark) // max(folder.mean_file_bytes(), 1)
        max_files = max(min(LANDING_FILES.of(spark), max_files_by_size), 1)
        return file_stream(spark, files_per_increment=max_files).text(
            folder.path, **options
        )

    def _with_provenance(self, files_df: DataFrame) -> DataFrame:
        root = Folder(files_df.sparkSession, self.root).absolute_path().rstrip("/")
        encoded_path = regexp_replace("uri", _SCHEME_AND_HOST, "")
        path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        return files_df.withColumn(
            "_source_file", substr(path, lit(len(f"{root}/") + 1))
        )


def _read_numbered_lines(batch_df: DataFrame) -> DataFrame:
    """Return non-blank lines with a `position` that increases monotonically within each file."""
    position = struct("file_block_start", monotonically_increasing_id().alias("serial"))
    lines_df = batch_df.select(
        "uri",
        "_ingest_ts",
        position.alias("position"),
        strip_carriage_return(col("value")).alias("line"),
    )
    return lines_df.where(~is_blank(col("line")))
