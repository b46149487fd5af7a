"""Register warehouse tables in the catalog so that SQL users can discover and query them.

Tables are named `<name>_<environment>_<layer>.<table>`. Raw and upserted tables cannot be read
directly from their files, so they are exposed as views over backing tables in the environment's
`files` database. All registered tables are external: the catalog does not own their data.
"""

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.types import StructType

from sluiceway.functions.quoting import quote_name, quote_literal, type_to_sql
from sluiceway.operators.keyed import latest_per_key_sql
from sluiceway.operators.shaping import build_conform_exprs
from sluiceway.storage.files import Folder
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import BRONZE, INCREMENT, Table, Warehouse, ddl

FILES = "files"

_RECURSIVE_LOOKUP_OPTIONS = "OPTIONS (recursiveFileLookup true)"


def publish(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Write each table's metadata and register it in the catalog at the end of a job."""

    def publish_table(table: Table) -> None:
        warehouse.describe(table)
        register_table(warehouse, table)

    with ThreadPoolExecutor() as pool:
        list(pool.map(publish_table, tables))


def create_database(warehouse: Warehouse, suffix: str) -> str:
    """Create the environment's database for a layer or an audience if missing; return its name."""
    database = warehouse.database(suffix)
    if not warehouse.spark.catalog.databaseExists(database):
        location = quote_literal((warehouse.state / "catalog" / suffix).uri())
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
        )
    return database


def register_table(warehouse: Warehouse, table: Table) -> str | None:
    """Register a table with its description and quality tag, without scanning its data.

    Returns the qualified table name, or None if the table does not exist yet.
    """
    spark = warehouse.spark
    folder = warehouse.folder(table)
    raw = RawTable(warehouse, table) if table.layer == BRONZE else None
    if not (folder.exists() or (raw and raw.history)):
        return None
    name = f"{create_database(warehouse, table.layer)}.{table.name}"
    if not (raw or table.order):
        _register_external_table(name, table, folder)
        return name

    query = (
        _landed_rows_sql(warehouse, table, raw)
        if raw
        else _current_versions_sql(warehouse, table)
    )
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} {_metadata_clauses(table)} AS {query}")
    return name


def _metadata_clauses(table: Table) -> str:
    quality = f"'quality' = {quote_literal(table.layer)}"
    return f"COMMENT {quote_literal(table.description)} TBLPROPERTIES ({quality})"


def _register_external_table(name: str, table: Table, folder: Folder) -> None:
    spark = folder.spark
    location = quote_literal(folder.uri())
    if not spark.catalog.tableExists(name):
        spark.sql(
            f"CREATE TABLE {name} ({ddl(table.columns)}) USING parquet "
            f"{_RECURSIVE_LOOKUP_OPTIONS} LOCATION {location} {_metadata_clauses(table)}"
        )
        return
    properties = f"'comment' = {quote_literal(table.description)}, 'quality' = {quote_literal(table.layer)}"
    spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({properties})")
    existing = spark.table(name).columns
    if new_columns := {
        col: dtype for col, dtype in table.columns.items() if col not in existing
    }:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({ddl(new_columns)})")


def _landed_rows_sql(warehouse: Warehouse, table: Table, raw: RawTable) -> str:
    """Register each part of a raw table and return SQL that unions them in the merged schema."""
    parts = raw.parts()
    schema, selects = raw.common_schema(parts), []
    for part in parts:
        columns = {field.name: type_to_sql(field.dataType) for field in part.schema}
        source = _register_files(
            warehouse, table, part.folder, ddl(columns), part.increments
        )
        selects.append(
            f"SELECT {', '.join(build_conform_exprs(part.schema, schema))} FROM {source}"
        )
    empty_query = (
        f"SELECT {', '.join(build_conform_exprs(StructType(), schema))} WHERE false"
    )
    return " UNION ALL ".join(selects) or empty_query


def _current_versions_sql(warehouse: Warehouse, table: Table) -> str:
    source = _register_files(
        warehouse, table, warehouse.folder(table), ddl(table.stored_columns)
    )
    latest_query = latest_per_key_sql(
        source, table.stored_columns, table.key, table.order
    )
    select_list = ", ".join(map(quote_name, table.columns))
    return f"SELECT {select_list} FROM ({latest_query}) WHERE {table.is_present}"


def _register_files(
    warehouse: Warehouse,
    table: Table,
    folder: Folder,
    schema: str,
    increments: Sequence[int] = (),
) -> str:
    """Register an external table over a folder, or selected increments, and return its name.

    The name includes a hash of the definition, so an existing table never needs redefining.
    """
    spark = warehouse.spark
    layout = (
        f"PARTITIONED BY ({INCREMENT} int)" if increments else _RECURSIVE_LOOKUP_OPTIONS
    )
    definition = (
        f"({schema}) USING parquet {layout} LOCATION {quote_literal(folder.uri())}"
    )
    definition_hash = uuid.uuid5(uuid.NAMESPACE_OID, definition).hex[:12]
    name = f"{create_database(warehouse, FILES)}.{table.name}_{definition_hash}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    if increments:
        partition_specs = " ".join(
            f"PARTITION ({INCREMENT} = {number})" for number in increments
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
    else:
        spark.catalog.refreshTable(name)
    return name
