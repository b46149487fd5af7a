"""Deduplicate sequences of consecutive lines across a corpus. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sluiceway.llm.documents import document_key, with_document_key, text_or_empty
from sluiceway.llm.tasks import stage
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize

_NON_BLANK_PATTERN = r"\S"
_LINE_RANGES_TYPE = "array<struct<start: int, end: int>>"


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each sequence of `window` consecutive lines.

    Lines are split on line feeds and compared exactly, using a 128-bit hash of each sliding window.
    Occurrences are ordered by `doc_id` (nulls last), then by line number. Every line covered by a
    later occurrence is removed, even within the same document. Duplicates are detected on the
    original input, and windows containing only blank lines are ignored.

    Each output row has `doc_id`, the remaining `text`, `n_lines`, `n_removed` and `removed`: the
    merged ranges of removed lines, zero-based and end-exclusive. Null text stays null and has no
    lines. Texts that share an id are ordered by their hash. Rows with the same id and text count as
    one document and each gets the same result. Other columns are dropped.
    """
    return _remove_duplicate_windows(docs.select("doc_id", "text"), window).select(
        "row.doc_id",
        "text",
        "n_lines",
        aggregate(
            "removed", lit(0), lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        "removed",
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Replace `text` with its `deduplicate_lines` result, preserving all other columns.

    A document is dropped if it had lines removed and only whitespace remains.
    """
    deduplicated = _remove_duplicate_windows(docs, window)
    filtered = deduplicated.where(
        (size("removed") == 0) | col("text").rlike(_NON_BLANK_PATTERN)
    )
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_windows(docs: DataFrame, window: int) -> DataFrame:
    joined = join_null_safe(
        with_document_key(docs), _find_duplicate_ranges(docs, window), ["doc"], "left"
    )
    # Use a generator so the split is not inlined into later filters and recomputed per segment.
    split_docs = joined.select(
        "row",
        explode(array(split("row.text", "\n"))).alias("lines"),
        coalesce("removed", array().cast(_LINE_RANGES_TYPE)).alias("removed"),
    )
    retained_segments = zip_with(
        array_prepend(col("removed.end"), 0),
        array_append(col("removed.start"), size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    text = when(size("removed") > 0, array_join(flatten(retained_segments), "\n"))
    return split_docs.select(
        "row",
        coalesce(text, "row.text").alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        "removed",
    )


def _find_duplicate_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Return the line ranges to remove, as `removed`, for each `doc` that has duplicates.

    Only hashes are shuffled. Partial aggregation reduces each window to one row per task before the
    first occurrence is selected, and Spark can split the join back when a frequent window skews it.
    """
    windows = stage(_hash_line_windows(docs, window), "line-windows")
    hash_columns = ["digest", "check"]
    location = struct("doc", "line")
    window_stats = summarize(
        windows, hash_columns, first=F.min(location), occurrences=count("*")
    )
    repeated_windows = join_null_safe(
        windows, window_stats.where("occurrences > 1"), hash_columns
    )
    duplicates = repeated_windows.where(location != col("first"))
    starts = summarize(duplicates, ["doc"], starts=array_sort(collect_set("line")))
    return starts.select("doc", _merged(col("starts"), window).alias("removed"))


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's `doc`, start `line`, and two independent hashes of its line hashes."""

    def hash_line(line: Column) -> Column:
        return struct(
            xxhash64(line).alias("digest"),
            xxhash64(lit(1), line).alias("check"),
            line.rlike(_NON_BLANK_PATTERN).alias("has_text"),
        )

    def hash_window(start: Column) -> Column:
        lines = F.slice("lines", start + 1, window)
        return struct(
            start.alias("line"),
            xxhash64(lines["digest"]).alias("digest"),
            xxhash64(lines["check"]).alias("check"),
            array_contains(lines["has_text"], True).alias("has_text"),
        )

    hashed = docs.select(
        document_key().alias("doc"),
        transform(split(text_or_empty(), "\n"), hash_line).alias("lines"),
    )
    starts = when(size("lines") >= window, sequence(lit(0), size("lines") - window))
    windows = hashed.select("doc", inline(transform(starts, hash_window)))
    return windows.where("has_text").drop("has_text")


def _merged(starts: Column, window: int) -> Column:
    """Merge overlapping or adjacent windows at the sorted `starts` into line ranges."""

    def is_range_boundary(line: Column, neighbour_index: Column) -> Column:
        return coalesce(F.abs(get(starts, neighbour_index) - line) > window, lit(True))

    return zip_with(
        F.filter(starts, lambda line, i: is_range_boundary(line, i - 1)),
        F.filter(starts, lambda line, i: is_range_boundary(line, i + 1)),
        lambda first, last: struct(first.alias("start"), (last + window).alias("end")),
    )
