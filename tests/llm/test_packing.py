import itertools
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import queries
from sluiceway.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    chunk_documents,
    pack_documents,
    assign_chunks,
    plan_splits,
    plan_packing_patterns,
)
from sluiceway.llm.queries import BYTE_BPE_FILE
from sluiceway.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    checksum,
    documents,
    sorted_tuples,
    reference_token_ids,
    edge_case_rows,
    random_text,
    sample_rows,
)

PROPERTY_TEST_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def checked_sequence_lengths(chunks, capacity):
    """Return each sequence's token count, asserting that its chunks are contiguous from offset 0."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sequence_lengths


def cut(rows, capacity):
    for doc_id, text in rows:
        ids = [*reference_token_ids(BYTE_BPE_FILE, text), 0]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk


@PROPERTY_TEST_SETTINGS
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    candidates = itertools.product(
        *(range(count + 1) for count in length_counts.values())
    )
    best_total = max(
        total
        for counts in candidates
        if (total := math.sumprod(length_counts, counts)) <= capacity
    )
    solution = solve_subset_sum(length_counts, capacity)
    assert sum(solution.elements()) == best_total and solution <= Counter(length_counts)


@PROPERTY_TEST_SETTINGS
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_bounded_number_of_patterns_covers_all_chunks(length_counts):
    patterns = list(plan_packing_patterns(length_counts, 64))
    used_counts = Counter()
    for chunk_counts, num_sequences in patterns:
        assert math.sumprod(chunk_counts, chunk_counts.values()) <= 64
        used_counts.update(
            {length: count * num_sequences for length, count in chunk_counts.items()}
        )
    assert used_counts == length_counts and len(patterns) <= 8 * len(length_counts)


def test_finds_perfect_packing_missed_by_first_fit():
    assert (
        sum(pattern.windows for pattern in plan_packing_patterns({4: 2, 3: 4}, 10)) == 2
    )


@PROPERTY_TEST_SETTINGS
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)), st.integers(0, 8))
def test_splits_use_existing_chunks_and_do_not_exceed_sequence_count(
    length_counts, max_slack
):
    splits = plan_splits(length_counts, 64, max_slack)
    used_counts = Counter()
    for parts, count in splits.items():
        assert min(parts) > 0
        used_counts[sum(parts)] += count
    assert used_counts <= Counter(length_counts)
    num_splits = sum((len(parts) - 1) * count for parts, count in splits.items())
    assert 64 * num_splits <= math.sumprod(length_counts, length_counts.values())


def test_remainders_are_split_until_they_fit():
    assert plan_splits({600: 1200}, 1024, 10) == {(424, 176): 500, (424, 144, 32): 100}
    assert plan_splits({600: 1200, 420: 1200}, 1024, 10) == {}


@pytest.mark.parametrize("packed", [False, True])
def test_splits_poorly_fitting_duplicates_to_fill_sequences(spark, packed):
    duplicate_text = random_text("copy", 50)
    capacity = len(reference_token_ids(BYTE_BPE_FILE, duplicate_text)) * 5 // 3
    rows = [
        *edge_case_rows(),
        *((doc_id, duplicate_text) for doc_id in range(100, 2100)),
    ]
    docs_df = documents(spark, rows)
    tokenizer_path = resolve_vocabulary_path(BYTE_BPE_FILE)
    assigned_chunks = pack_documents(
        docs_df, tokenizer_path, capacity, 0, packed
    ).collect()

    def count_tokens(chunks):
        return Counter(
            (doc_id, total, *token)
            for doc_id, start, length, total, ids in chunks
            for token in zip(range(start, start + length), ids, strict=True)
        )

    actual_chunks = [
        (*row[:4], np.frombuffer(row.ids, "<u4") if packed else row.ids)
        for row in assigned_chunks
    ]
    assert count_tokens(actual_chunks) == count_tokens(cut(rows, capacity))
    sequence_lengths = checked_sequence_lengths(assigned_chunks, capacity)
    assert sequence_lengths.total() > 0.99 * capacity * len(sequence_lengths)


def test_assigns_chunks_with_skewed_lengths_deterministically(spark):
    chunks_df = spark.range(12_000).selectExpr(
        "id", "if(id % 3 = 0, 1 + id % 16, 5) AS length"
    )
    assigned_chunks = assign_chunks(chunks_df, 16).collect()
    assert sorted(chunk.id for chunk in assigned_chunks) == list(range(12_000))
    assert checked_sequence_lengths(assigned_chunks, 16)
    assert sorted_tuples(assign_chunks(chunks_df.repartition(5), 16)) == sorted_tuples(
        assigned_chunks
    )


def test_packs_edge_case_rows_into_padded_sequences_without_loss(spark):
    chunks_df = chunk_documents(
        documents(spark, edge_case_rows()),
        resolve_vocabulary_path(BYTE_BPE_FILE),
        128,
        end_id=0,
    )
    assigned_df = assign_chunks(chunks_df, 128)
    rows = assigned_df.collect()
    assert sorted_tuples(row[:5] for row in rows) == sorted_tuples(
        cut(edge_case_rows(), 128)
    )
    sequences = {
        row[0]: row.input_ids
        for row in assemble_sequences(assigned_df, 128, -1).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in rows
    )
    assert all(
        sequences[sequence_id][end:] == [-1] * (128 - end)
        for sequence_id, end in checked_sequence_lengths(rows, 128).items()
    )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = chunk_documents(
        documents(spark, []), resolve_vocabulary_path(BYTE_BPE_FILE), 16, end_id=0
    )
    assert sorted_tuples(assign_chunks(chunks_df, 16)) == []


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        assign_chunks(spark.range(1).selectExpr("17 AS length"), 16)


def test_query_packs_sample_with_little_padding(spark, sample_dir):
    chunks = queries.sequence_packing(spark, sample_dir).collect()
    expected = [
        (*row[:3], checksum(row[4]), row[3])
        for row in cut(sample_rows(sample_dir), 1024)
    ]
    assert sorted_tuples(chunk[:5] for chunk in chunks) == sorted_tuples(expected)
    sequence_lengths = checked_sequence_lengths(chunks, 1024)
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)
