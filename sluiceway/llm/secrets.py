"""Detect credentials in text using regex patterns and token efficiency.

A vocabulary trained on real text encodes words and identifiers in few tokens, but needs a token for
every one or two characters of a random string. A long run of key-like characters with a low
characters-per-token ratio is therefore reported, unless it is a non-secret digest or identifier.
"""

import base64
import bisect
import functools
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from sluiceway.llm.documents import select_id_and_text, text_or_empty
from sluiceway.llm.tasks import make_arrow_udf
from sluiceway.llm.tokenizing import broadcast_vocabulary

ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

# (pattern, minimum value length) per kind. The value is the last capture group, and a match is
# always reported if its value is long enough.
_SECRET_PATTERNS = {
    ASSIGN: (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    ACCESS: (r"(AKIA[A-Z0-9]{14,})", 18),
    HEX: (r"([0-9a-f]{16,})", 16),
}

# Strings that look random but are public by design.
_ALLOWLIST_PATTERN = re.compile(
    r"""
      (?i: (?:0x|(?:md5|sha\d+)[-_])? (?:[0-9a-f]{8}){4,16} )              # MD5 to SHA-512
    | sha(?:1|256|384|512)- [A-Za-z0-9+/]{27,86} ={0,2}                    # subresource integrity
    | (?i: (?:[a-z]+[-_/])* [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )  # UUID
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                         # ULID
    | Qm [1-9A-HJ-NP-Za-km-z]{44}                                          # IPFS content id
    | [0-9TZ+/_-]+                                                         # numbers and times
    """,
    re.VERBOSE,
)

# Splits a snake, kebab or camel case identifier into words and numbers. The parts of a random
# mixed-case string average two characters.
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MEAN_PART_LENGTH_THRESHOLD = 3.5
_CONSONANT_RUN_PATTERN = re.compile(r"[^aeiouy ]{4}")
# Long words with fewer distinct letters are elongated words, filler or gene sequences.
_MIN_ALPHABET_SIZE = 8

# Splits text before the BPE ranks of a `.tiktoken` file are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHARS_PER_CHUNK = 1024


class Span(NamedTuple):
    """A finding as a half-open range of code points. The secret value begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class TokenEfficiencyTest:
    """Criteria for classifying a run of letters, digits and `+/_-` as a random string.

    A run qualifies if it has at least `min_length` characters, averages fewer than `max_ratio`
    characters per token under the `.tiktoken` vocabulary at `ranks_path`, and is not in `known`.
    """

    ranks_path: str
    min_length: int = 20
    max_ratio: float = 2.0
    known: Collection[str] = frozenset()


def find_secrets(docs: DataFrame, criteria: TokenEfficiencyTest) -> DataFrame:
    """Scan each text in full and return its `doc_id` and the `spans` of detected secrets.

    Spans are sorted by start, then in `KINDS` order. An assignment's span extends from its keyword
    to the end of its value. Spans of the same kind never overlap; spans of different kinds may.
    Null or empty text has no spans. Returns one row per input row, including null ids and
    duplicates, and drops other columns. Requires no shuffle.
    """

    def to_span_tuples(_: str, spans: list[Span]) -> list[tuple[str, int, int]]:
        return [(span.kind, span.start, span.end) for span in spans]

    return_type = "array<struct<kind: string, start: long, end: long>>"
    spans = _make_findings_udf(
        docs.sparkSession, criteria, to_span_tuples, return_type
    )(col("text"))
    return select_id_and_text(docs).select(
        "doc_id", coalesce(spans, array().cast(return_type)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, criteria: TokenEfficiencyTest, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace each finding, or group of overlapping findings, with `mark`.

    Only the value of an assignment is redacted. All rows and columns are preserved, and texts
    without findings, including nulls, are unchanged.
    """

    def redact(text: str, spans: list[Span]) -> str:
        segments, cursor = [], 0
        for start, end in sorted((span.value_start, span.end) for span in spans):
            if start >= cursor:
                segments.append(text[cursor:start])
            cursor = max(cursor, end)
        return mark.join([*segments, text[cursor:]])

    redacted_text = _make_findings_udf(docs.sparkSession, criteria, redact, "string")(
        text_or_empty()
    )
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def _make_findings_udf(
    spark: SparkSession,
    criteria: TokenEfficiencyTest,
    build_result: Callable,
    return_type: str,
) -> Callable[[Column], Column]:
    """Create a text UDF that returns `build_result(text, spans)`, or null if nothing is found."""
    broadcast_ranks = broadcast_vocabulary(spark, criteria.ranks_path)

    def scan_batch(texts: pa.Array) -> list:
        results = [None] * len(texts)
        for row_index, text, spans in _scan_for_secrets(
            texts, criteria, _load_encoding(broadcast_ranks.value)
        ):
            results[row_index] = build_result(text, spans)
        return results

    return make_arrow_udf(spark, scan_batch, return_type)


def _scan_for_secrets(
    texts: pa.Array, criteria: TokenEfficiencyTest, encoding: tiktoken.Encoding
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the index, text and spans of each row with findings.

    A vectorized Arrow prefilter determines which patterns to run on each text.
    """
    patterns = _SECRET_PATTERNS | {
        RANDOM: (f"([A-Za-z0-9+/_-]{{{criteria.min_length},}}={{0,2}})", 0)
    }
    match_mask = np.column_stack(
        [pc.match_substring_regex(texts, pattern) for pattern, _ in patterns.values()]
    )
    for row_index in np.flatnonzero(match_mask.any(axis=1)):
        text = texts[row_index].as_py()
        matches_by_kind = {
            kind: _find_matches(text, kind, *patterns[kind])
            for kind, has_match in zip(patterns, match_mask[row_index], strict=True)
            if has_match
        }
        spans = [
            candidate
            for candidate in matches_by_kind.pop(RANDOM, [])
            if not any(
                _is_covered(candidate, matches) for matches in matches_by_kind.values()
            )
            and _is_random(text[candidate.start : candidate.end], criteria, encoding)
        ]
        spans += (span for matches in matches_by_kind.values() for span in matches)
        if spans:
            yield row_index, text, sorted(
                spans, key=lambda span: (span.start, KINDS.index(span.kind))
            )


def _find_matches(
    text: str, kind: str, pattern: str, min_value_length: int
) -> list[Span]:
    matches = re.finditer(pattern, text, re.ASCII)
    spans = (
        Span(kind, *match.span(), match.start(match.lastindex)) for match in matches
    )
    return [span for span in spans if span.end - span.value_start >= min_value_length]


def _is_covered(candidate: Span, sorted_spans: list[Span]) -> bool:
    index = bisect.bisect_right(
        sorted_spans, candidate.start, key=lambda span: span.start
    )
    return index > 0 and sorted_spans[index - 1].end >= candidate.end


def _is_random(
    candidate: str, criteria: TokenEfficiencyTest, encoding: tiktoken.Encoding
) -> bool:
    if (
        candidate in criteria.known
        or _ALLOWLIST_PATTERN.fullmatch(candidate)
        or _is_identifier(candidate, criteria, encoding)
    ):
        return False
    return len(candidate) < criteria.max_ratio * _count_tokens(candidate, encoding)


def _is_identifier(
    candidate: str, criteria: TokenEfficiencyTest, encoding: tiktoken.Encoding
) -> bool:
    """Return whether the candidate is made up of words.

    Single-case keys, such as base32, also split into long parts. Unlike words, those parts are
    unpronounceable and tokenize poorly even when separated by spaces.
    """
    parts = _IDENTIFIER_PART_PATTERN.findall(candidate)
    if len(candidate) < _MEAN_PART_LENGTH_THRESHOLD * len(parts):
        return False
    words = [part.lower() for part in parts if part.isalpha()]
    letters = "".join(words)
    spaced_words = " ".join(["", *words])
    return (
        len(set(letters)) < _MIN_ALPHABET_SIZE
        or not _CONSONANT_RUN_PATTERN.search(spaced_words)
        or len(letters) >= criteria.max_ratio * _count_tokens(spaced_words, encoding)
    )


def _count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    starts = range(0, len(text), _CHARS_PER_CHUNK)
    return sum(
        len(encoding.encode_ordinary(text[start : start + _CHARS_PER_CHUNK]))
        for start in starts
    )


@functools.lru_cache(maxsize=1)
def _load_encoding(ranks_text: str) -> tiktoken.Encoding:
    entries = (line.split() for line in ranks_text.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
