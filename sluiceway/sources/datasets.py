"""Input readers for standalone queries, over a directory of `<name>.parquet` datasets.

For raw tables, the directory may also be a warehouse environment such as `<root>/prod`.
"""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.operators.joins import union_all
from sluiceway.sources.inboxes import DELIVERY_COLUMNS
from sluiceway.sources.streams import file_stream
from sluiceway.storage.raw_tables import RawTable
from sluiceway.storage.warehouse import INCREMENT, Table, Warehouse, ddl


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a dataset, which may be a Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the declared columns of a raw table."""
    reader = spark.read.schema(ddl(table.columns))
    return union_all(map(reader.parquet, _raw_paths(spark, data_dir, table))).drop(
        INCREMENT
    )


def stream_raw(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Stream the declared columns of a raw table as files are added to it."""
    reader = file_stream(spark).schema(ddl(table.columns))
    return union_all(map(reader.parquet, _raw_paths(spark, data_dir, table)))


def read_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a delivery table with the columns `file_path`, `arrived_at` and `file_text`."""
    return spark.read.schema(DELIVERY_COLUMNS).parquet(dataset_path(data_dir, name))


def _raw_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    if warehouse := Warehouse.at(spark, data_dir):
        return RawTable(warehouse, table).paths()
    return [dataset_path(data_dir, table.name)]
