"""Append-only raw tables with schema evolution and a ledger of ingested source files."""

import logging
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StringType, StructField, StructType

from sluiceway.functions.quoting import quote_name
from sluiceway.operators.joins import union_all
from sluiceway.operators.shaping import conform_to_schema
from sluiceway.operators.totals import summarize
from sluiceway.session import materialize
from sluiceway.sources.schemas import to_storable_type, widen_type
from sluiceway.sources.streams import file_stream
from sluiceway.storage.files import Folder, Journal
from sluiceway.storage.warehouse import (
    INCREMENT,
    PROVENANCE_COLUMNS,
    Table,
    Warehouse,
    ddl,
    overwrite,
)

log = logging.getLogger(__name__)

RUN_ID = "_run_id"

_LEDGER_SCHEMA = "_source_file string, row_count bigint"
_INITIAL_STATE = {
    "increments": 0,
    "schemas": [],
    "revision": 0,
    "outdated": [],
    "copied": None,
}


class Part(NamedTuple):
    """A set of increments, or an entire folder, written with a single schema."""

    folder: Folder
    schema: StructType
    increments: Sequence[int] = ()

    def read(self) -> DataFrame:
        paths = [
            (self.folder / f"{INCREMENT}={number}").path for number in self.increments
        ]
        return self.folder.spark.read.schema(self.schema).parquet(
            *paths or [self.folder.path]
        )


class RawTable:
    """A table combining the warehouse's historical data with rows appended by ingestion runs.

    Each append writes its own partition and is committed once the journal records it. A run that
    is interrupted before the commit leaves a partition that the next append overwrites.

    The journal also records the increments at which the schema changed. Earlier increments are
    not rewritten; they are conformed to the latest schema on read.
    """

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._table = table
        self._folder = warehouse.folder(table)
        self.state = warehouse.state / table.name
        self._journal = Journal(self.state / "journal")

    @property
    def history(self) -> Folder | None:
        """The historical data folder, or None if absent or already copied in by a revision."""
        folder = self._given_history()
        return folder if folder and folder.uri() != self._progress()["copied"] else None

    @property
    def revision(self) -> int:
        """The number of revisions to ingested rows. Streams cannot resume across a revision."""
        return self._progress()["revision"]

    def schema(self) -> StructType:
        """Return the latest committed schema, with every field seen during ingestion so far."""
        versions = self._progress()["schemas"]
        return StructType.fromJson(versions[-1]["schema"]) if versions else StructType()

    def parts(self, history: bool = True) -> list[Part]:
        """Return committed increments grouped by schema version, and optionally the history."""
        state = self._progress()
        parts, end = [], state["increments"]
        for version in reversed(state["schemas"]):
            schema = to_storable_type(StructType.fromJson(version["schema"]))
            committed = range(version["since"], end)
            if active := [
                number for number in committed if number not in state["outdated"]
            ]:
                parts.append(Part(self._folder, schema, active))
            end = version["since"]
        if folder := history and self.history:
            parts.append(Part(folder, self._spark.read.parquet(folder.path).schema))
        return parts

    def common_schema(self, parts: Sequence[Part]) -> StructType:
        """Merge the declared schema with the ingested and historical schemas."""
        declared_schema = StructType.fromDDL(
            ddl({**self._table.columns, RUN_ID: "string"})
        )
        schema = widen_type(declared_schema, self.schema(), declared_schema)
        for history_part in (part for part in parts if not part.increments):
            schema = widen_type(schema, history_part.schema, declared_schema)
        return to_storable_type(schema)

    def read(self, history: bool = True) -> DataFrame:
        """Read all rows, conformed to the merged schema."""
        parts = self.parts(history)
        dfs = [part.read() for part in parts] or [self._spark.range(0)]
        schema = self.common_schema(parts)
        return union_all(conform_to_schema(df, schema) for df in dfs)

    def stream(self) -> DataFrame:
        """Read the table's declared columns as a streaming DataFrame."""
        reader = file_stream(self._spark).schema(ddl(self._table.columns))
        return union_all(map(reader.parquet, self.paths()))

    def paths(self) -> list[str]:
        """Return the table's data paths, raising if any increment is outdated or uncommitted."""
        state = self._progress()
        if state["outdated"] or self._increment(state["increments"]).exists():
            raise RuntimeError(
                f"A write to {self._table.name} is unfinished; await or rerun it."
            )
        return [
            folder.path for folder in (self.history, self._folder.create()) if folder
        ]

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Return the files whose `_source_file` has not yet contributed rows to this table."""
        ledger = self._read_ledger()
        return (
            files_df.join(ledger, "_source_file", "left_anti") if ledger else files_df
        )

    def seen(self, files_df: DataFrame) -> DataFrame:
        """Return the files already recorded in the ledger; the complement of `unseen`."""
        ledger = self._read_ledger()
        return (
            files_df.join(ledger, "_source_file", "left_semi")
            if ledger
            else files_df.limit(0)
        )

    def append(self, rows: DataFrame, schema: StructType, run_id: str) -> None:
        """Append rows from new files. Their `schema` must include every field of `schema()`."""
        schema_with_run_id = StructType([*schema, StructField(RUN_ID, StringType())])
        self._add(rows.withColumn(RUN_ID, lit(run_id)), schema_with_run_id)

    def extend_schema(self, schema: StructType) -> None:
        """Commit new fields before their data arrives; later runs start from the merged schema."""
        self._commit(widen_type(self.schema(), schema))

    def revise(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        by_file: bool = False,
    ) -> None:
        """Update or delete ingested rows. This is the only exception to append-only writes.

        Increments with rows matching `filter_affected` are replaced by one new increment, built by
        applying `transform` to all their rows. Affected history is replaced too, but its files are
        only excluded from reads, never modified. After an interruption, `settle` completes or
        rolls back the revision.

        With `by_file`, `filter_affected` runs on the ledger and must need only `_source_file`.
        """
        parts = self.parts()
        schema = self.common_schema(parts)
        partitions = [
            part._replace(increments=increments)
            for part in parts
            for increments in [[number] for number in part.increments] or [()]
        ]
        dfs = [conform_to_schema(part.read(), schema) for part in partitions]
        empty_df = conform_to_schema(self._spark.range(0), schema)
        search_dfs = map(self._listed_files, partitions) if by_file else dfs
        tagged = (df.withColumn(INCREMENT, lit(i)) for i, df in enumerate(search_dfs))
        matched_df = filter_affected(
            union_all([empty_df.withColumn(INCREMENT, lit(0)), *tagged])
        )
        affected_indices = [
            i for (i,) in matched_df.select(INCREMENT).distinct().collect()
        ]

        state_updates = {
            "revision": self.revision + 1,
            "outdated": [
                number for i in affected_indices for number in partitions[i].increments
            ],
        }
        if any(not partitions[i].increments for i in affected_indices):
            state_updates["copied"] = self.history.uri()
        revised_df = transform(
            union_all([empty_df, *(dfs[i] for i in affected_indices)])
        )
        self._add(revised_df, revised_df.schema, **state_updates)
        self.settle()

    def replace_files(self, paths_df: DataFrame, rows: DataFrame, run_id: str) -> None:
        """Replace the data from the given `_source_file`s with `rows`, skipping unchanged files."""
        # Materialize for accurate size statistics. Otherwise Spark estimates the paths to be as
        # large as their files, and the join shuffles every row.
        paths_df = materialize(paths_df, "paths")
        old_df = self.read().join(paths_df, "_source_file", "left_semi").drop(RUN_ID)
        union_df = union_all(
            [old_df.withColumn(RUN_ID, lit(-1)), rows.withColumn(RUN_ID, lit(1))]
        )
        columns = [quote_name(name) for name in union_df.columns if name != RUN_ID]
        diff_df = summarize(union_df, columns, **{RUN_ID: F.sum(RUN_ID)}).where(
            f"{RUN_ID} <> 0"
        )
        changed_files = materialize(
            diff_df.select("_source_file").distinct(), "changed-files"
        )
        if changed_files.isEmpty():
            return
        new_df = rows.join(changed_files, "_source_file", "left_semi").withColumn(
            RUN_ID, lit(run_id)
        )
        self.revise(
            lambda df: df.join(changed_files, "_source_file", "left_semi"),
            lambda df: union_all(
                [df.join(changed_files, "_source_file", "left_anti"), new_df]
            ),
            by_file=True,
        )

    def settle(self) -> None:
        """Truncate any outdated or uncommitted increments."""
        state = self._progress()
        has_uncommitted = self._increment(state["increments"]).exists()
        if not (has_uncommitted or state["outdated"]):
            return
        empty_df = conform_to_schema(self._spark.range(0), ddl(PROVENANCE_COLUMNS))
        for number in state["outdated"]:
            overwrite(empty_df, self._increment(number).path)
        if has_uncommitted:
            self._add(empty_df, self.schema() or empty_df.schema)
        self._commit(self.schema(), outdated=[])

    def _add(self, rows: DataFrame, schema: StructType, **state_updates) -> None:
        number = self._progress()["increments"]
        path = self._increment(number).path
        overwrite(rows, path)
        self._list_files(path, str(number))
        self._commit(schema, increments=number + 1, **state_updates)

    def _commit(self, schema: StructType, **state_updates) -> None:
        state = self._progress()
        versions = state["schemas"]
        if not versions or versions[-1]["schema"] != schema.jsonValue():
            log.info(
                "%s has a new schema, of %d columns", self._table.name, len(schema)
            )
            versions = [
                *versions,
                {"since": state["increments"], "schema": schema.jsonValue()},
            ]
        self._journal.append(state | state_updates | {"schemas": versions})

    def _given_history(self) -> Folder | None:
        if self._warehouse.history is None:
            return None
        folder = (
            Folder(self._spark, self._warehouse.history) / f"{self._table.name}.parquet"
        )
        return folder if folder.exists() else None

    def _read_ledger(self) -> DataFrame | None:
        segments = [str(number) for number in range(self._progress()["increments"])]
        if history := self._given_history():
            segments.append(self._list_history(history))
        paths = [self._ledger(segment) for segment in segments]
        return (
            self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths) if paths else None
        )

    def _listed_files(self, part: Part) -> DataFrame:
        """Read the ledger entries for a single increment or for the historical data."""
        segment = (
            str(part.increments[0])
            if part.increments
            else self._list_history(part.folder)
        )
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger(segment))

    def _list_history(self, history: Folder) -> str:
        """Return the name of the history's ledger segment, writing the segment on first use."""
        segment = f"history-{uuid.uuid5(uuid.NAMESPACE_URL, history.uri())}"
        if not self.state.read_note(segment):
            self._list_files(history.path, segment)
            self.state.commit_note(segment, history.uri())
        return segment

    def _list_files(self, path: str, segment: str) -> None:
        df = self._spark.read.schema(ddl(PROVENANCE_COLUMNS)).parquet(path)
        row_counts_df = df.groupBy("_source_file").agg(count("*").alias("row_count"))
        overwrite(row_counts_df, self._ledger(segment))

    def _progress(self) -> dict:
        return _INITIAL_STATE | self._journal.latest({})

    def _increment(self, number: int) -> Folder:
        return self._folder / f"{INCREMENT}={number}"

    def _ledger(self, segment: str) -> str:
        return (self.state / "ledger" / segment).path
