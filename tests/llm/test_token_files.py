import itertools

import pyarrow as pa
import pytest

from sluiceway.llm import queries
from sluiceway.llm.queries import WORD_BPE_FILE
from sluiceway.llm.token_files import (
    SequenceFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from sluiceway.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    checksum,
    documents,
    sorted_tuples,
    reference_token_ids,
    edge_case_rows,
    sample_rows,
)


def round_trip_token_files(spark, output_dir, rows, end_id=1):
    docs = documents(spark, rows)
    tokenizer_path = resolve_vocabulary_path(WORD_BPE_FILE)
    write_token_files(
        docs,
        str(output_dir),
        tokenizer_path,
        end_id,
        sequence_length=16,
        batch_sequences=4,
    )
    return sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "odd rows"
    return output_dir, round_trip_token_files(spark, output_dir, edge_case_rows())


def test_round_trip_preserves_edge_case_rows_and_order(stored):
    _, rows = stored
    expected = [
        (doc_id, [*reference_token_ids(WORD_BPE_FILE, text), 1])
        for doc_id, text in edge_case_rows()
    ]
    assert sorted_tuples((row.doc_id, row.ids) for row in rows) == sorted_tuples(
        expected
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    end_offsets = itertools.accumulate(len(row.ids) for row in rows[:-1])
    assert [row.start for row in rows] == [0, *end_offsets]


def test_sequences_support_zero_copy_random_access(spark, stored):
    output_dir, rows = stored
    file_names = [
        row.file for row in sorted(read_manifest(spark, str(output_dir)).collect())
    ]
    allocated_before = pa.total_allocated_bytes()
    files = [SequenceFile(str(output_dir / name)) for name in file_names]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 16 and not ids.flags.owndata for ids, mask in sequences
    )
    unpadded = (
        itertools.compress(ids.tolist(), mask.to_pylist()) for ids, mask in sequences
    )
    assert list(itertools.chain(*unpadded)) == [
        token for row in rows for token in row.ids
    ]
    with pytest.raises(IndexError):
        files[0][len(files[0])]


def test_ignores_files_from_failed_task_attempts(spark, stored):
    output_dir, rows = stored
    # Simulate a corrupt file left behind by a lost executor.
    (output_dir / "tokens-000000-lost.arrows").write_bytes(b"\xff\xff")
    assert read_token_files(spark, str(output_dir)).count() == len(rows)


def test_preserves_token_ids_wider_than_16_bits(spark, tmp_path):
    assert sorted_tuples(
        round_trip_token_files(spark, tmp_path / "wide", [(1, None)], 70_000)
    ) == [(1, 0, (70_000,))]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip_token_files(spark, tmp_path / "empty", []) == []


def test_query_offsets_are_contiguous_across_files(spark, sample_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows(sample_dir)):
        ids = [*reference_token_ids(WORD_BPE_FILE, text), 1]
        expected.append((doc_id, start, len(ids), checksum(ids)))
        start += len(ids)
    assert sorted_tuples(
        queries.token_file_round_trip(spark, sample_dir)
    ) == sorted_tuples(expected)
