import itertools
import random
import re

import pytest

from sluiceway.llm import queries
from sluiceway.llm.lines import remove_repeated_lines, deduplicate_lines
from tests.llm.corpus import documents, sorted_tuples, edge_case_rows, sample_rows


def brute_force_dedup_lines(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = [] if text is None else text.split("\n")
        keep_mask = bytearray(b"\1" * len(lines))
        for start in range(len(lines) - window + 1):
            window_text = "\n".join(lines[start : start + window])
            if window_text in seen and window_text.strip():
                keep_mask[start : start + window] = bytes(window)
            seen.add(window_text)
        deduped_text = text and "\n".join(itertools.compress(lines, keep_mask))
        removed_spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            keep_mask.count(0),
            removed_spans,
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_brute_force(spark, window):
    rng = random.Random(4)
    lines = [*"abcdefg", "", " ", "a\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(15))) for _ in range(150)]
    texts += ["hot\nshared\nlines"] * 80 + [
        "\n".join(str(i % 7000) for i in range(20_000))
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(texts, 100),
        (100, texts[0]),
        (None, texts[1]),
    ]
    result_df = deduplicate_lines(documents(spark, rows), window)
    assert sorted_tuples(result_df) == sorted_tuples(
        brute_force_dedup_lines(rows, window)
    )


def test_drops_documents_emptied_by_dedup_and_preserves_columns(spark):
    unchanged_rows = [
        (1, "a\nb\nc\nd"),
        (4, "a\nb"),
        (5, None),
        (6, ""),
        (7, "a\nb\nx\nc\nd"),
    ]
    docs_df = documents(
        spark, [*unchanged_rows, (2, "new\na\nb\nc\nd\nend"), (3, "b\nc\nd\n")]
    )
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted_tuples(result_df) == sorted_tuples(
        documents(spark, [*unchanged_rows, (2, "new\nend")])
    )


def test_empty_input_returns_no_rows(spark):
    assert sorted_tuples(deduplicate_lines(documents(spark, []))) == []


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force_dedup_lines(sample_rows(sample_dir), 3)
    assert any(row[3] for row in expected)
    assert sorted_tuples(queries.line_dedup(spark, sample_dir)) == sorted_tuples(
        expected
    )
