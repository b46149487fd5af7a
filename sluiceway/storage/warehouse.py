"""Table definitions and their Parquet storage for a single environment."""

import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from sluiceway.functions.dates import parse_month
from sluiceway.functions.quoting import quote_name
from sluiceway.operators.keyed import latest_per_key
from sluiceway.operators.quality import REJECTED_AT_COLUMN
from sluiceway.session import scratch_path
from sluiceway.storage.files import Folder, Journal

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
ENVIRONMENTS = ("dev", "prod")

_METADATA_FILE = "_table.json"
_EXPECTATIONS_FILE = "_expectations.json"

# Audit columns that record a row's source, and why and when it was quarantined.
PROVENANCE_COLUMNS = {"_source_file": "string", "_ingest_ts": "timestamp"}
REJECTION_COLUMNS = {
    "_dq_reason": "string",
    **PROVENANCE_COLUMNS,
    REJECTED_AT_COLUMN: "timestamp",
}

# Partition columns for tables written by streams.
INCREMENT, MONTH = "_increment", "_month"

# Change tracking for tables with deletes: the increment that wrote a row, and a tombstone flag.
CHANGE, REMOVED = "_change", "_removed"
CHANGE_COLUMNS = {CHANGE: "bigint", REMOVED: "boolean"}


def text_columns(*names: str) -> dict[str, str]:
    """Return string-typed columns for a table definition."""
    return dict.fromkeys(names, "string")


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{quote_name(name)} {dtype}" for name, dtype in columns.items())


def overwrite(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite an entire Parquet folder, regardless of the session's partition overwrite mode."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=[*partition_by] or None)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, layer, description and schema.

    Only declared columns are written, which keeps personal data out of tables that do not declare
    it. Streams also store the internal `bookkeeping` columns, which are hidden from readers.

    `key` is an optional unique key. If `order` is set, the table is upserted: streams append
    versions of each key, and the latest by `order` is the current row. `month` names a key column
    used to partition versions by month, which enables partition pruning.
    """

    name: str
    layer: str
    description: str
    columns: Mapping[str, str]
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    month: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.bookkeeping}

    @property
    def data_columns(self) -> list[str]:
        """The columns determined by the input, which excludes the rejection timestamp."""
        return [name for name in self.columns if name != REJECTED_AT_COLUMN]

    @property
    def is_present(self) -> str:
        """A SQL predicate that checks that a key's latest version is not a tombstone."""
        return f"{REMOVED} IS NOT TRUE" if REMOVED in self.bookkeeping else "true"

    def current(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version per key and drop tombstones. No-op without `order`."""
        if not self.order:
            return versions_df
        return latest_per_key(versions_df, self.key, self.order).where(self.is_present)

    def month_folder(self) -> Column:
        """Return the month partition value. Malformed months share one to bound cardinality."""
        return coalesce(parse_month(col(self.month)), lit("other"))

    def prepare(self, rows: DataFrame, bookkeeping: bool = False) -> DataFrame:
        """Select the table's columns for writing.

        Quarantine tables receive a few rows from every task that reads the source, so they are
        rebalanced to avoid writing one small file per task.
        """
        rows = rows.select(*(self.stored_columns if bookkeeping else self.columns))
        return rows.hint("rebalance") if REJECTED_AT_COLUMN in self.columns else rows


@dataclass(frozen=True)
class Warehouse:
    """The tables of one environment, stored under `<root>/<environment>/<layer>/<table>`.

    `history` is an optional folder of raw tables, each named `<table>.parquet`, ingested before
    this warehouse existed. They are read in place and never copied or modified. `name` is the
    prefix for the environment's catalog databases.
    """

    spark: SparkSession
    root: str
    environment: str = "dev"
    history: str | None = None
    name: str = "sluiceway"

    def __post_init__(self):
        if self.environment not in ENVIRONMENTS:
            raise ValueError(
                f"The environment must be one of {ENVIRONMENTS}: {self.environment!r}"
            )
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"The name must be letters, digits and underscores: {self.name!r}"
            )
        if self.history is not None:
            contents = Folder(self.spark, self.history).names()
            if not any(name.endswith(".parquet") for name in contents):
                raise ValueError(
                    f"The history holds no <table>.parquet: {self.history!r}"
                )

    @classmethod
    def scratch(
        cls, spark: SparkSession, environment: str = "dev", history: str | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        name = f"scratch_{uuid.uuid4().hex[:12]}"
        return cls(spark, scratch_path(spark, "warehouse"), environment, history, name)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Warehouse | None":
        """Load the warehouse at a `<root>/<environment>` path, or return None if there is none."""
        root, environment = posixpath.split(path.rstrip("/"))
        if environment not in ENVIRONMENTS:
            return None
        warehouse = cls(spark, root or ".", environment)
        return warehouse.remembering_history() if warehouse.state.exists() else None

    def remembering_history(self) -> "Warehouse":
        """Persist the history path, if set, and return a warehouse using the last persisted path.

        Otherwise, a run that omitted the path would rebuild every table from the newer rows alone.
        """
        journal = Journal(self.state / "history")
        if (
            self.history
            and (uri := Folder(self.spark, self.history).uri()) != journal.latest()
        ):
            journal.append(uri)
        return Warehouse(
            self.spark, self.root, self.environment, journal.latest(), self.name
        )

    @property
    def home(self) -> Folder:
        return Folder(self.spark, self.root) / self.environment

    @property
    def state(self) -> Folder:
        """The folder of checkpoints and ledgers needed to resume. It is never published."""
        return self.home / "state"

    def folder(self, table: Table) -> Folder:
        return self.home / table.layer / table.name

    def database(self, suffix: str) -> str:
        """Return the environment's catalog database name for a layer or an audience."""
        return f"{self.name}_{self.environment}_{suffix}"

    def read(self, table: Table, bookkeeping: bool = False) -> DataFrame:
        """Read a table's current rows. A single increment has unique keys, so needs no shuffle."""
        columns = table.stored_columns if bookkeeping else table.columns
        reader = self.spark.read.option("recursiveFileLookup", "true")
        path = self.folder(table).path
        if table.order and len(self.increments(table)) > 1:
            versions_df = reader.schema(ddl(table.stored_columns)).parquet(path)
            return table.current(versions_df).select(*columns)
        return reader.schema(ddl(columns)).parquet(path)

    def versions(self, table: Table) -> DataFrame:
        """Read all stored row versions, including superseded ones, with their partition columns."""
        partition_columns = {INCREMENT: "bigint"} | (
            {MONTH: "string"} if table.month else {}
        )
        reader = self.spark.read.schema(ddl(table.stored_columns | partition_columns))
        return reader.parquet(self.folder(table).path)

    def increments(self, table: Table) -> list[int]:
        """List the increment numbers of a table's partitions."""
        partition_specs = (name.partition("=") for name in self.folder(table).names())
        return [
            int(number) for column, _, number in partition_specs if column == INCREMENT
        ]

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows`, update its metadata, and return the stored data."""
        overwrite(table.prepare(rows), self.folder(table).path)
        self.describe(table)
        return self.read(table)

    def describe(self, table: Table) -> None:
        """Finalize a write by saving the table's description, quality tag and columns.

        This creates an empty table if no rows were written. If the table is registered in the
        catalog, the session's cached file listing is invalidated.
        """
        metadata = {
            "description": table.description,
            "quality": table.layer,
            "columns": table.columns,
        }
        self.folder(table).write_note(_METADATA_FILE, metadata)
        qualified_name = f"{self.database(table.layer)}.{table.name}"
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.refreshTable(qualified_name)

    def remember(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Persist the result of `compute` on a job's first attempt and reuse it on retries."""
        folder = self.state / name
        if not folder.read_note("kept"):
            overwrite(compute(), (folder / "rows").path)
            folder.commit_note("kept", True)
        return self.spark.read.parquet((folder / "rows").path)

    def about(self, table: Table) -> dict | None:
        """Return the table metadata written by `describe`, if any."""
        return self.folder(table).read_note(_METADATA_FILE)

    def report(self, table: Table, report_df: DataFrame) -> DataFrame:
        """Log the results of warning-only data quality checks and save them with the table."""
        results = [row.asDict() for row in report_df.collect()]
        for result in results:
            level = logging.WARNING if result["failed_rows"] else logging.INFO
            log.log(level, "%s: %s", table.name, result)
        self.folder(table).write_note(_EXPECTATIONS_FILE, results)
        return report_df
