"""Store token ids as Arrow IPC stream files of fixed-length sequences, ready for a data loader.

An output folder contains one file per range of documents and a Parquet table, `manifest`, that
lists the files in order. Each row of a file is one sequence:

- `input_ids`: a fixed-size list of uint16 if the vocabulary fits, otherwise uint32;
- `attention_mask`: a fixed-size list that is false for padding, found only at the end of a file;
- `doc_ids` and `doc_offsets`: the ids and offsets of the documents that start in the sequence.

Files are uncompressed, so `SequenceFile` can memory-map them for zero-copy random access.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit
from tokenizers import Tokenizer

from sluiceway.llm.arrays import flatten_lists, list_column, lengths_to_run_ids
from sluiceway.llm.documents import document_key, select_id_and_text
from sluiceway.llm.tasks import Columns, map_partitions
from sluiceway.llm.tokenizing import (
    broadcast_vocabulary,
    tokenize_documents,
    build_token_ids_column,
    token_ids_type,
)
from sluiceway.storage.files import Folder

_MANIFEST_SCHEMA = "part int, file string, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 512,
    pad_id: int = 0,
) -> None:
    """Tokenize each text, append `end_id`, and write the tokens to a new folder in `doc_id` order.

    Documents are packed across sequence boundaries, so none is truncated. Null or empty text
    produces only `end_id`. Null ids sort last, rows with the same id are ordered by text hash, and
    duplicate rows are all written. Other columns are ignored. Empty input produces no token files.

    Texts are range-partitioned in a single shuffle, and each task writes one file for its range.
    Every task attempt uses a unique file name and the manifest lists only those that Spark
    committed, so failed or retried tasks are safe.
    """
    broadcast_tokenizer = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    max_token_id = max(
        end_id, pad_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    schema = _build_file_schema(
        pa.uint16() if max_token_id < 1 << 16 else pa.uint32(), sequence_length
    )
    uri = Folder(docs.sparkSession, folder).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if (batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
        filesystem, path = _resolve_filesystem(f"{uri}/{file_name}")
        with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
            sink, schema
        ) as stream:
            writer = _SequenceWriter(stream, schema, batch_sequences, pad_id)
            while batch is not None:
                writer.add(
                    batch["doc_id"],
                    *tokenize_documents(
                        broadcast_tokenizer.value, batch["text"], end_id
                    ),
                )
                batch = next(batches, None)
            writer.finish()
        yield {
            "part": [partition_id],
            "file": [file_name],
            "n_tokens": [writer.n_tokens],
        }

    Folder(docs.sparkSession, folder).create()
    sort_keys = ("id", "version")
    partitioned_docs = (
        select_id_and_text(docs)
        .select("*", inline(array(document_key())))
        .repartitionByRange(*sort_keys)
    )
    manifest = map_partitions(
        partitioned_docs.sortWithinPartitions(*sort_keys),
        write_partition,
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{uri}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `part` number, `file` name, `n_tokens` and global token offset `start`."""
    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn(
        "start", coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each stored document's `doc_id`, global token offset `start` and token `ids`."""
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            start = entry["start"]
            for doc_ids, token_ids, offsets in _read_stored_documents(
                f"{uri}/{entry['file']}"
            ):
                ids_column = build_token_ids_column(token_ids, offsets, packed)
                yield {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "ids": ids_column,
                }
                start += len(token_ids)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = read_manifest(spark, folder).repartition(num_partitions)
    return map_partitions(
        manifest,
        read_partition,
        f"doc_id long, start long, ids {token_ids_type(packed)}",
    )


class SequenceFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped."""

    def __init__(self, path: str):
        with _open_input_file(path) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._length = sum(map(len, self._batches))

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views."""
        batch_index, row_index = divmod(
            range(self._length)[index], len(self._batches[0])
        )
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )


class _SequenceWriter:
    """Packs documents into batches with a fixed number of sequences. The last may have fewer."""

    def __init__(
        self,
        stream: pa.RecordBatchStreamWriter,
        schema: pa.Schema,
        batch_sequences: int,
        pad_id: int,
    ):
        self.n_tokens = 0
        self._stream = stream
        self._schema = schema
        self._pad_id = pad_id
        sequence_type = schema.field("input_ids").type
        self._length = sequence_type.list_size
        self._batch_tokens = batch_sequences * self._length
        self._ids = np.empty(0, sequence_type.value_type.to_pandas_dtype())
        self._doc_ids = pa.array([], pa.int64())
        self._doc_starts = np.empty(0, np.int64)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.n_tokens += len(token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._doc_starts = np.append(self._doc_starts, len(self._ids) + offsets[:-1])
        self._ids = np.append(self._ids, token_ids.astype(self._ids.dtype))
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def finish(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))

    def _write(self, num_tokens: int) -> None:
        padded_ids = np.pad(
            self._ids[:num_tokens],
            (0, -num_tokens % self._length),
            constant_values=self._pad_id,
        )
        attention_mask = np.arange(len(padded_ids)) < num_tokens
        list_offsets = np.searchsorted(
            self._doc_starts, np.arange(0, len(padded_ids) + 1, self._length)
        )
        num_docs = list_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(padded_ids), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(attention_mask), self._length),
            list_column(self._doc_ids[:num_docs], list_offsets),
            list_column(
                (self._doc_starts[:num_docs] % self._length).astype(np.int32),
                list_offsets,
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._doc_ids = self._ids[num_tokens:], self._doc_ids[num_docs:]
        self._doc_starts = self._doc_starts[num_docs:] - num_tokens


def _build_file_schema(id_type: pa.DataType, sequence_length: int) -> pa.Schema:
    return pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_offsets": pa.list_(pa.int32()),
        }
    )


def _read_stored_documents(
    path: str,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a file's documents in batches of (document ids, token ids, token offsets)."""
    pending_doc_id = pa.array([], pa.int64())
    pending_chunks = []
    with _open_input_file(path) as source:
        for batch in pa.ipc.open_stream(source):
            sequences = batch["input_ids"]
            num_pending_tokens = sum(map(len, pending_chunks))
            unpadded_ids = sequences.flatten().filter(batch["attention_mask"].flatten())
            pending_chunks.append(unpadded_ids.to_numpy())
            doc_offsets, list_offsets = flatten_lists(batch["doc_offsets"])
            if not len(doc_offsets):
                continue
            starts = (
                num_pending_tokens
                + lengths_to_run_ids(np.diff(list_offsets)) * sequences.type.list_size
                + doc_offsets
            )
            offsets = np.append(np.zeros(len(pending_doc_id), np.int64), starts)
            doc_ids = pa.concat_arrays([pending_doc_id, batch["doc_ids"].flatten()])
            token_ids = np.concatenate(pending_chunks)
            yield doc_ids[:-1], token_ids[: offsets[-1]], offsets
            pending_doc_id, pending_chunks = doc_ids[-1:], [token_ids[offsets[-1] :]]
    token_ids = np.concatenate(pending_chunks)
    yield pending_doc_id, token_ids, np.array([0, len(token_ids)])


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local path or an unescaped Hadoop-style URI to an Arrow filesystem and path."""
    if ":/" not in path:
        return LocalFileSystem(), path
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _open_input_file(path: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_stream(path)
