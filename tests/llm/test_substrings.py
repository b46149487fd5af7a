import hashlib
import itertools
import re
from collections import Counter
from os.path import commonprefix
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluiceway.llm import bwt, queries
from sluiceway.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sorted_tuples,
    edge_case_rows,
    random_text,
    sample_rows,
)

STRINGS = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"aaaaa", b"ab\0ab"]), max_size=14
)
SHARDS = st.lists(
    st.lists(STRINGS.map(b"".join), min_size=1, max_size=3), min_size=1, max_size=3
)


def brute_force_dedup_substrings(rows, length):
    contents = [(text or "").encode() for _, text in rows]

    def iter_windows(content):
        return (content[i : i + length] for i in range(len(content) - length + 1))

    counts = Counter(itertools.chain(*map(iter_windows, contents)))
    for (doc_id, _), content in zip(rows, contents, strict=True):
        keep_mask = bytearray(b"\1" * len(content))
        for offset, window in enumerate(iter_windows(content)):
            if counts[window] > 1:
                keep_mask[offset : offset + length] = bytes(length)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, len(content), spans, bytes(itertools.compress(content, keep_mask))


def make_repetitive_documents():
    passage = random_text("passage", 60)
    base = random_text("base", 400)
    texts = [
        *(
            f"{random_text(seed, seed)} {passage} {random_text(-seed - 0.5, 30)}"
            for seed in range(20)
        ),
        *(replace_random_words(base, seed, 4) for seed in range(4)),
        *(f"{boundary}{random_text('edge', 80)[:200]}{boundary}" for boundary in "12"),
        *(f"{boundary}{random_text('short', 80)[:199]}{boundary}" for boundary in "12"),
        f"{random_text('own', 50)} between {random_text('own', 50)}",
        *[
            "z" * 201,
            "y" * 200,
            "xw" * 101,
            "é" + "ü" * 99 + "öx",
            "©" + "ü" * 99 + "öy",
        ],
        *[
            random_text("halves", 50),
            random_text("halves", 50)[:150],
            random_text("halves", 50)[150:],
        ],
        random_text("long", 60_000)[130_900:131_300],
    ]
    return list(enumerate(texts, 100))


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(SHARDS, st.integers(1, 16))
def test_bwt_merge_finds_exactly_the_repeated_positions(shards, length):
    windows, offset = [], 0
    for string in itertools.chain(*shards):
        starts = range(len(string) - length + 1)
        windows += [
            (offset + start, string[start : start + length]) for start in starts
        ]
        offset += len(string) + 1
    counts = Counter(window for _, window in windows)
    actual = bwt.find_repeated_positions(
        [bwt.transform(shard, length) for shard in shards], length
    )
    assert set(actual.tolist()) == {
        position for position, window in windows if counts[window] > 1
    }


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(SHARDS)
def test_bwt_merge_computes_common_prefix_lengths(shards):
    suffixes = [
        (shard_id, string[start : start + 9])
        for shard_id, shard in enumerate(shards)
        for string in shard
        for start in range(len(string) + 1)
    ]

    def compute_cross_shard_lcp(shard_id, suffix):
        other_suffixes = {
            other for other_shard_id, other in suffixes if other_shard_id != shard_id
        }
        return max(
            (len(commonprefix([suffix, other])) for other in other_suffixes), default=0
        )

    actual = bwt.compute_common_prefix_lengths(
        [bwt.transform(shard, 9) for shard in shards], 9
    )
    assert actual.tolist() == list(itertools.starmap(compute_cross_shard_lcp, suffixes))


def test_bwt_of_known_word():
    assert bwt.transform([b"banana"], 3).symbol.tobytes() == b"annb\0aa"


@pytest.mark.parametrize(
    ("length", "max_variants"), [(200, 4096), (200, 3), (25, 4096)]
)
def test_substring_dedup_matches_brute_force(spark, length, max_variants):
    rows = edge_case_rows() + make_repetitive_documents()
    actual = remove_repeated_substrings(documents(spark, rows), length, max_variants)
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_dedup_substrings(rows, length)
    )


def test_empty_input_returns_no_rows(spark):
    assert sorted_tuples(remove_repeated_substrings(documents(spark, []))) == []


def test_query_reports_removed_spans_and_hash_of_remaining_bytes(spark, sample_dir):
    small_sample_dir = str(Path(sample_dir).with_name("sf0.001"))
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
            spans,
        )
        for doc_id, size, spans, deduped in brute_force_dedup_substrings(
            sample_rows(small_sample_dir), 200
        )
    ]
    assert any(row[2] for row in expected)
    assert sorted_tuples(
        queries.substring_dedup(spark, small_sample_dir)
    ) == sorted_tuples(expected)
