"""Tests for secret detection and redaction. All credentials and digests are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

import pytest

from sluiceway.llm import queries
from sluiceway.llm.secrets import TokenEfficiencyTest, find_secrets, redact_secrets
from sluiceway.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    documents,
    sorted_tuples,
    edge_case_rows,
    random_text,
    sample_rows,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def random_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_secrets_by_pattern(text):
    rules = {
        "assign": (ASSIGNMENT_PATTERN, 12),
        "access": ("AKIA[A-Z0-9]+", 18),
        "hex": ("[0-9a-f]+", 16),
    }
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex or 0]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@pytest.fixture
def test():
    return TokenEfficiencyTest(
        resolve_vocabulary_path(queries.BYTE_BPE_RANKS_FILE),
        known={random_key("known")},
    )


def test_query_reports_pattern_matches_with_code_point_offsets(
    spark, sample_dir, tmp_path
):
    fragments = [
        *["token", "PassWord", "api_key", "APIKEY", "\u017fecret", "to\u212aen"],
        *["=", ": ", '"', " ", "\n"],
        *[
            "🙂é",
            "short",
            "made-up.value/1",
            "AKIA",
            "0123456789ABCD",
            "0123456789abcdef",
            "f",
        ],
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=60)) for seed in range(300)
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 100), *sample_rows(sample_dir)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = queries.secret_scan(spark, str(tmp_path)).collect()

    def build_expected_row(doc_id, spans):
        kinds = [span.partition(":")[0] for span in spans]
        counts = map(kinds.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            spans,
        )

    actual = [
        (*row[:5], re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
        for row in results
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        build_expected_row(i, find_secrets_by_pattern(text or "")) for i, text in rows
    )
    assert all(sum(row[column] for row in results) > 10 for column in (1, 2, 3))


def test_reports_full_assignment_but_redacts_only_its_value(spark, test):
    docs = documents(
        spark, [(1, "🙂 Token = '0123456789abcdef' and password=too.short")]
    )
    assert sorted_tuples(find_secrets(docs, test)) == [
        (1, (("assign", 2, 27), ("hex", 11, 27)))
    ]
    redacted_df = redact_secrets(docs, test, mark="#")
    assert redacted_df.first().text == "🙂 Token = '#' and password=too.short"


def test_detects_random_strings_by_token_efficiency(spark, test):
    rows = [(seed, f"é {random_key(seed, 24 + seed)} then") for seed in range(100)]
    rows.append((100, f"{random_text('long', 50_000)} {random_key(100)}"))
    spans_by_doc = dict(sorted_tuples(find_secrets(documents(spark, rows), test)))
    assert all(spans_by_doc[seed] == (("random", 2, 26 + seed),) for seed in range(100))
    assert spans_by_doc[100] == (("random", len(rows[-1][1]) - 32, len(rows[-1][1])),)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_uppercase + "234567",
        string.ascii_lowercase + string.digits,
    ],
)
def test_single_case_keys_are_not_classified_as_words(spark, test, alphabet):
    rows = [
        (seed, "".join(random.Random(seed).choices(alphabet, k=32)))
        for seed in range(500)
    ]
    flagged_df = find_secrets(documents(spark, rows), test).where("size(spans) > 0")
    assert flagged_df.count() >= 0.95 * len(rows)


def test_digests_identifiers_and_words_are_not_flagged(spark, test):
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.org")),
        "AbstractSingletonProxyFactoryBean MAX_RETRY_COUNT_PER_HOST_2 2024-01-02T030405-0600",
        "usr/local/lib/python3/site-packages Donaudampfschifffahrtsgesellschaft",
        "VARIANT_SIZE_LIMIT_EXCEEDED dtype_to_arrow_c_fmt humuhumunukunukuapuaa",
        f"{'z' * 41} {''.join(random.Random(0).choices('ACGT', k=200))}",
        "-" * 60,
        random_key("known"),
    ]
    rows = [*edge_case_rows()[:-7], *enumerate(non_secrets, 100)]
    actual = find_secrets(documents(spark, rows), test)
    assert sorted_tuples(actual) == sorted_tuples((doc_id, []) for doc_id, _ in rows)


def test_sample_prose_has_no_random_string_matches(spark, sample_dir):
    assert queries.secret_scan(spark, sample_dir).where("n_random > 0").isEmpty()


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, test):
    clean = [(1, None), (2, ""), (None, "plain"), (3, "same"), (3, "same")]
    secret_row = (4, f"🙂 token = \"{'a1' * 20}\" and {random_key(1)}.")
    redacted_df = redact_secrets(documents(spark, [*clean, secret_row]), test, mark="#")
    assert sorted_tuples(redacted_df) == sorted_tuples(
        documents(spark, [*clean, (4, '🙂 token = "#" and #.')])
    )


def test_empty_input_returns_no_rows(spark, test):
    assert sorted_tuples(find_secrets(documents(spark, []), test)) == []
