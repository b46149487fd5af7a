"""Flows: streams that update tables, applying each increment (micro-batch) exactly once.

Each increment adds its own partition to a table, so only changed data is written. For an upserted
table, that partition holds new row versions, and readers select the latest version of each key. An
increment's output depends only on its input and on earlier partitions, so it can safely be replayed
after an interruption.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from sluiceway.operators.joins import join_null_safe, union_all
from sluiceway.operators.quality import REASON_COLUMN, RoutedRows, accepted, rejected
from sluiceway.operators.shaping import conform_to_schema
from sluiceway.session import materialize, overriding
from sluiceway.storage.catalog import publish
from sluiceway.storage.files import Folder, Journal
from sluiceway.storage.warehouse import (
    CHANGE,
    CHANGE_COLUMNS,
    INCREMENT,
    MONTH,
    REMOVED,
    Table,
    Warehouse,
    ddl,
    overwrite,
)
from sluiceway.streaming.triggered import TriggeredStream, run_until_caught_up

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# A table copy task writes a few partitions in sequence, so it can skip sorting by partition.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class Increment:
    """A micro-batch of new `rows`, with methods for applying it to a flow's tables.

    The first increment overwrites each table, so it never reads previously stored data.
    """

    def __init__(self, rows: DataFrame, number: int, warehouse: Warehouse):
        self.rows = rows
        self.is_first = number == 0
        self._number = number
        self._warehouse = warehouse
        self._routed: dict[Callable, RoutedRows] = {}

    def routed(self, validate: Callable[["Increment"], DataFrame]) -> RoutedRows:
        """Split `validate` output into passed and failed rows, materialized once for all steps."""
        if validate not in self._routed:
            flagged_df = validate(self).withColumn(
                "_failed", isnotnull(REASON_COLUMN).cast("int")
            )
            df = materialize(flagged_df, "routed", partition_by="_failed")
            passed, failed = (
                df.where(f"_failed = {flag}").drop("_failed") for flag in (0, 1)
            )
            self._routed[validate] = RoutedRows(accepted(passed), rejected(failed))
        return self._routed[validate]

    def keys(self, *columns: str) -> DataFrame:
        """Return the distinct values of the given columns in this increment."""
        keys_df = self.rows.select(*columns).distinct()
        return keys_df if self.is_first else materialize(keys_df, "keys")

    def append(self, table: Table, rows: DataFrame) -> None:
        """Write this increment's entire output for a table. Upserts require one row per key.

        For tables partitioned by month, rows are rebalanced by month unless they already have a
        `_month` column. In that case they are written without a shuffle, one file per task and
        month.
        """
        folder = self._warehouse.folder(table)
        partition_columns = [MONTH] if table.month else []
        if partition_columns and MONTH in rows.columns:
            rows = rows.select(*table.stored_columns, MONTH)
        else:
            rows = table.prepare(rows, bookkeeping=True)
            if partition_columns:
                rows = rows.withColumn(MONTH, table.month_folder()).hint(
                    "rebalance", MONTH
                )
        if self.is_first and folder.exists():
            # Write the same partition as below, but also delete the increments of earlier builds.
            overwrite(
                rows.withColumn(INCREMENT, lit(0)),
                folder.path,
                [INCREMENT, *partition_columns],
            )
        else:
            overwrite(
                rows, (folder / f"{INCREMENT}={self._number}").path, partition_columns
            )

    def replace_groups(self, table: Table, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `rows`, in a table ordered by `_change`."""
        columns = [name for name in table.stored_columns if name not in CHANGE_COLUMNS]
        changes_df = rows.select(*columns, lit(False).alias(REMOVED))
        if not self.is_first:
            changes_df = materialize(changes_df, "changes")
            existing_keys = self.before(table, keys_df).select(*table.key)
            deleted_keys = join_null_safe(
                existing_keys, changes_df, table.key, "left_anti"
            )
            changes_df = union_all(
                [changes_df, deleted_keys.withColumn(REMOVED, lit(True))]
            )
        self.append(
            table, changes_df.withColumn(CHANGE, lit(self._number).cast("bigint"))
        )

    def before(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching full or partial keys, as they were before this increment."""
        if self.is_first:
            return conform_to_schema(
                self.rows.sparkSession.range(0), ddl(table.stored_columns)
            )
        return self._matching(table, keys_df, self._number - 1)

    def after(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows for this increment's keys, once an earlier step has updated the table."""
        if self.is_first:
            return self._warehouse.read(table, bookkeeping=True)
        return self._matching(table, keys_df, self._number)

    def _matching(
        self, table: Table, keys_df: DataFrame, max_increment: int
    ) -> DataFrame:
        partition_columns = {INCREMENT: "bigint"} | (
            {MONTH: "string"} if table.month else {}
        )
        reader = self.rows.sparkSession.read.schema(
            ddl(table.stored_columns | partition_columns)
        )
        df = reader.parquet(self._warehouse.folder(table).path).where(
            col(INCREMENT) <= max_increment
        )
        if table.month:
            months = [
                month
                for (month,) in keys_df.select(table.month_folder())
                .distinct()
                .collect()
            ]
            df = df.where(col(MONTH).isin(months))
        return table.current(
            join_null_safe(
                df.drop(*partition_columns), keys_df, keys_df.columns, "left_semi"
            )
        )


Step = Callable[[Increment, Table], None]


@dataclass(frozen=True)
class Flow:
    """A streaming source and ordered steps, each updating a table that only this flow writes.

    `inputs` identifies the sources if they can change. If the inputs, tables, columns or keys
    differ from the last run with the same name, the flow cannot resume and rebuilds its tables.
    """

    name: str
    source: DataFrame
    steps: Mapping[Table, Step]
    inputs: Sequence[str] = ()


def append_step(transform: Transform = lambda rows: rows) -> Step:
    """Return a step that applies `transform` to the new rows and appends the result."""
    return lambda increment, table: increment.append(table, transform(increment.rows))


def upsert_step(transform: Transform = lambda rows: rows) -> Step:
    """Return a step that upserts the latest transformed row per key without reading the target."""

    def step(increment: Increment, table: Table) -> None:
        increment.append(
            table,
            table.current(transform(increment.rows).select(*table.stored_columns)),
        )

    return step


def run_flows(
    warehouse: Warehouse, flows: Sequence[Flow], from_scratch: bool = False
) -> None:
    """Process each flow's pending rows, then stop.

    `from_scratch` forces a full refresh: flows ignore their checkpoints and rebuild their tables.
    """
    run_until_caught_up(
        _Progress(warehouse, flow).resume(from_scratch) for flow in flows
    )
    publish(warehouse, [table for flow in flows for table in flow.steps])


def compact(warehouse: Warehouse, flows: Sequence[Flow]) -> None:
    """Bring the flows up to date, then rewrite their upserted tables without outdated versions."""
    run_flows(warehouse, flows)
    for flow in flows:
        progress = _Progress(warehouse, flow)
        tables = [t for t in flow.steps if t.order and len(warehouse.increments(t)) > 1]
        for table in tables:
            compacted_df = materialize(
                warehouse.read(table, bookkeeping=True), "compacted"
            )
            with progress.changing():
                Increment(compacted_df, 0, warehouse).append(table, compacted_df)
        publish(warehouse, tables)


def skip_ahead(warehouse: Warehouse, flows: Sequence[Flow]) -> None:
    """Mark all source rows as processed, after a change to columns that these flows do not read."""
    for flow in flows:
        _Progress(warehouse, flow).skip_ahead()


def bootstrap_flows(
    warehouse: Warehouse, flows: Sequence[Flow], source: Warehouse
) -> None:
    """Initialize flows by copying the tables they built in `source` from the same input data.

    Flows that have already run in `warehouse`, or have not finished in `source`, are skipped and
    must process the raw data instead. `source` is not modified.
    """

    def copy_table(table: Table) -> None:
        partition_columns = {MONTH: "string"} if table.month else {}
        for partition in (
            f"{INCREMENT}={number}" for number in source.increments(table)
        ):
            reader = warehouse.spark.read.schema(
                ddl(table.stored_columns | partition_columns)
            )
            df = reader.parquet((source.folder(table) / partition).path)
            overwrite(
                df, (warehouse.folder(table) / partition).path, [*partition_columns]
            )

    eligible_flows = [
        f for f in flows if _Progress(warehouse, f).can_follow(_Progress(source, f))
    ]
    tables = [table for flow in eligible_flows for table in flow.steps]
    with overriding(
        warehouse.spark, _CONCURRENT_WRITER_CONF
    ), ThreadPoolExecutor() as pool:
        list(pool.map(copy_table, tables))
    publish(warehouse, tables)
    skip_ahead(warehouse, eligible_flows)


class _Progress:
    """Tracks a flow's current build: its checkpoint and "shape" (inputs and output definitions).

    A build with no shape never matches a flow, which forces a full refresh on the next run.
    """

    def __init__(self, warehouse: Warehouse, flow: Flow):
        self._warehouse, self._flow = warehouse, flow
        self._home = warehouse.state / "flows" / flow.name
        self._builds = Journal(self._home / "builds")
        self._build = self._builds.latest({"number": 0, "shape": None})
        tables = {
            table.name: [table.stored_columns, [*table.key]] for table in flow.steps
        }
        self._shape = {
            "history": warehouse.history,
            "inputs": [*flow.inputs],
            "tables": tables,
        }

    def resume(self, from_scratch: bool) -> TriggeredStream:
        if from_scratch or self._build["shape"] != self._shape:
            log.info("Building %s from all raw rows", ", ".join(self._shape["tables"]))
            self._start_build(first_increment=0)
            self._builds.append(self._build)
        return self._stream(self._apply)

    def skip_ahead(self) -> None:
        increments = (
            n for table in self._flow.steps for n in self._warehouse.increments(table)
        )
        self._start_build(first_increment=max(increments, default=0) + 1)
        with self.changing():
            run_until_caught_up([self._stream(lambda _df, _batch_id: None)])

    def can_follow(self, other: "_Progress") -> bool:
        """Return whether this flow has never run and `other` has completed a matching build."""
        offsets, commits = (
            set((other._checkpoint / name).names()) for name in ("offsets", "commits")
        )
        is_compatible = other._build["shape"] == self._shape
        return (
            self._build["number"] == 0
            and is_compatible
            and bool(commits)
            and offsets == commits
        )

    @contextmanager
    def changing(self) -> Iterator[None]:
        """Guard a non-resumable operation. If interrupted, the next run does a full refresh."""
        self._builds.append(self._build | {"shape": None})
        yield
        self._builds.append(self._build)

    def _start_build(self, first_increment: int) -> None:
        number = self._build["number"] + 1
        self._build = {"number": number, "shape": self._shape, "first": first_increment}

    @property
    def _checkpoint(self) -> Folder:
        return self._home / f"build-{self._build['number']}"

    def _stream(
        self, process_batch: Callable[[DataFrame, int], None]
    ) -> TriggeredStream:
        return TriggeredStream(self._flow.source, self._checkpoint.path, process_batch)

    def _apply(self, rows: DataFrame, number: int) -> None:
        increment = Increment(rows, self._build["first"] + number, self._warehouse)
        for table, step in self._flow.steps.items():
            log.info("Applying increment %d to %s", number, table.name)
            step(increment, table)
