"""Helpers for running NumPy and Arrow code in Spark tasks and staging intermediate results."""

import io
import posixpath
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from sluiceway.session import materialize, overriding, scratch_path
from sluiceway.storage.files import Folder

Columns = Mapping[str, Any]

# Spark sizes batches by row count, so they are split into slices of at most this many bytes before
# processing. A row that exceeds the limit gets its own slice.
_SLICE_BYTES = 4 << 20

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to a shared scratch table and clean up its upstream shuffle files."""
    with overriding(df.sparkSession, _STAGING_CONF):
        return materialize(df, label)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition, passed as an iterator of non-empty record batch slices."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def wrapper(batches):
        for columns in func(
            batch_slice for batch in batches for batch_slice in _iter_slices(batch)
        ):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(wrapper, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty record batch slice of `df`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def repartition_evenly(
    df: DataFrame, group_id_column: str, num_groups: int
) -> DataFrame:
    """Distribute numbered groups evenly across partitions, adding the partition id as `lane`.

    With few groups per partition, hash partitioning would give some tasks several times the average
    load. A subsequent grouping by `lane` and `group_id_column` needs no additional shuffle.
    """
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    with_partition_id = df.withColumn(
        "lane", (col(group_id_column) % num_partitions).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "lane")


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must bound the group size."""
    return df.groupBy(*keys).applyInArrow(
        _wrap_table_function(df.sparkSession, func, schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by `keys`."""
    wrapper = _wrap_table_function(
        left.sparkSession, lambda tables: func(*tables), schema
    )
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_table, right_table: wrapper((left_table, right_table)), schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies `func` to one slice at a time."""
    _ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(values: pa.Array) -> pa.Array:
        chunks = [
            _to_arrow_array(func(array_slice), arrow_type)
            for array_slice in _iter_slices(values)
        ]
        _release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(apply, return_type)


def _wrap_table_function(
    spark: SparkSession, func: Callable[[Any], Columns], schema: str
) -> Callable:
    _ship_package(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def wrapper(table):
        result = pa.Table.from_batches([_to_record_batch(func(table), arrow_schema)])
        _release_memory()
        return result

    return wrapper


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise hold while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_slices(values: pa.RecordBatch | pa.Array) -> Iterator:
    if len(values) > 1 and values.nbytes > _SLICE_BYTES:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [_to_arrow_array(columns[field.name], field.type) for field in schema]
    return pa.record_batch(arrays, schema=schema)


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("sluiceway"), "sluiceway"):
            archive.writestr(name, source)
    parent, name = posixpath.split(f"{scratch_path(spark, 'code')}.zip")
    Folder(spark, parent).write_bytes(name, buffer.getvalue())
    context.addPyFile((Folder(spark, parent) / name).uri())
    _contexts_with_package.add(context)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
