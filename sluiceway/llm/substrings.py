"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single corpus-wide merge cannot be distributed, and is unnecessary. Each window of the target
length has an *anchor* (a minimizer): the minimum hash among its substrings of half that length.
Equal windows have equal anchors, so texts are split into *fragments*, runs of windows with the
same anchor, and suffixes only need to be sorted among fragments that share an anchor:

1. Filter out fragments whose anchor occurs only once in the corpus, as they contain no repeats.
2. Deduplicate identical fragments, keeping their counts.
3. In each task, compute the BWT of each shard of its anchors' fragments and merge the results.
4. Join the repeated ranges back to every occurrence and remove them from the texts.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    struct,
)

from sluiceway.llm import bwt
from sluiceway.llm.arrays import (
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    mark_run_starts,
    mix_hashes,
    compute_rolling_hashes,
)
from sluiceway.llm.documents import document_key, select_id_and_text
from sluiceway.llm.tasks import Columns, map_batches, map_partitions, stage
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize, with_group_totals

_POSITION_BITS = 18
_WINDOW_BATCH_SIZE = 1 << (_POSITION_BITS - 1)
_BYTE_HASHES = mix_hashes(np.arange(1, 257, dtype=np.uint64))
_MERGE_BYTES = 1 << 17
_SHARDS_PER_MERGE = 4

_FRAGMENT_SCHEMA = (
    "doc struct<id: long, version: long>, start long, windows int, anchor long, digest long,"
    " anchors int"
)
_REPEATED_RANGE_SCHEMA = "anchor long, digest long, first int, last int"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 200, max_variants: int = 4096
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Repeats
    are detected on the original input and never cross document boundaries. Each output row has
    `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, end-exclusive) and `kept` (the
    remaining text). `kept` is binary because a span boundary can split a multi-byte character.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Duplicate rows
    count as repeats of each other. Null and duplicate ids have no effect. Other columns are dropped.

    An anchor with more than `max_variants` distinct fragments is too skewed for a single task. Its
    windows are counted with a distributed aggregation instead, which gives the same result.
    """
    if not 1 <= min_bytes <= _WINDOW_BATCH_SIZE:
        raise ValueError(f"min_bytes must be from 1 to {_WINDOW_BATCH_SIZE}.")
    keyed_docs = select_id_and_text(docs).withColumn("doc", document_key())
    candidates = stage(
        _find_candidate_fragments(keyed_docs.drop("doc_id"), min_bytes), "candidates"
    )
    variants = stage(
        _count_fragment_variants(candidates, keyed_docs.drop("doc_id"), min_bytes),
        "variants",
    )

    def find_partition_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _find_repeats_by_merge(group, min_bytes)
            for group in _batch_by_anchor(batches)
        )

    is_skewed = col("variants") > max_variants
    by_anchor = (
        variants.where(~is_skewed).repartition("anchor").sortWithinPartitions("anchor")
    )
    repeated_ranges = map_partitions(
        by_anchor, find_partition_repeats, _REPEATED_RANGE_SCHEMA
    ).unionByName(_find_repeats_by_count(variants.where(is_skewed), min_bytes))
    span = expr(f"struct(start + first AS start, start + last + {min_bytes} AS end)")
    occurrences = join_null_safe(candidates, repeated_ranges, ["anchor", "digest"])
    spans = stage(summarize(occurrences, ["doc"], spans=collect_set(span)), "spans")
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        join_null_safe(keyed_docs, spans, ["doc"], "left").drop("doc"),
        _remove_spans,
        schema,
    )


def _find_candidate_fragments(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the locations and hashes of fragments whose anchor occurs more than once."""

    def split_into_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
                chunk = data[start : start + _WINDOW_BATCH_SIZE + window_size - 1]
                yield _extract_fragments(
                    chunk, offsets - start, batch["doc"], window_size
                )

    fragments = stage(
        map_partitions(docs, split_into_fragments, _FRAGMENT_SCHEMA), "fragments"
    )
    repeated_anchors = summarize(fragments, ["anchor"], total=F.sum("anchors")).where(
        "total > 1"
    )
    return join_null_safe(
        fragments.drop("anchors"), repeated_anchors, ["anchor"], "left_semi"
    )


def _extract_fragments(
    data: np.ndarray, offsets: np.ndarray, doc_keys: pa.Array, window_size: int
) -> Columns:
    """Extract the fragments from a chunk of bytes in which documents start at `offsets`.

    A fragment has at most `window_size` windows, so any two of its windows overlap. `anchors` is 2
    if the anchor recurs within the fragment, as in periodic text.
    """
    anchor_size = (window_size + 1) // 2
    hashes = compute_rolling_hashes(_BYTE_HASHES[data], anchor_size)
    indexed_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    anchor_positions = (
        _sliding_minimum(indexed_hashes, window_size - anchor_size + 1)
        & (1 << _POSITION_BITS) - 1
    ).view(np.int64)
    anchor_hashes = hashes[anchor_positions]

    boundaries = np.append(offsets, offsets - window_size + 1)
    boundaries = boundaries[(boundaries > 0) & (boundaries < len(anchor_hashes))]
    run_starts = distinct(
        np.append(np.flatnonzero(mark_run_starts(anchor_hashes)), boundaries)
    )
    run_lengths = np.diff(run_starts, append=len(anchor_hashes))
    long_runs = zip(
        run_starts[run_lengths > window_size],
        run_lengths[run_lengths > window_size],
        strict=True,
    )
    starts = distinct(
        np.concatenate(
            [
                run_starts,
                *(np.arange(start, start + n, window_size) for start, n in long_runs),
            ]
        )
    )
    window_counts = np.diff(starts, append=len(anchor_hashes))
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_within_doc = starts + window_size <= offsets[doc_indices + 1]
    starts = starts[is_within_doc]
    window_counts = window_counts[is_within_doc]
    doc_indices = doc_indices[is_within_doc]

    content = data.tobytes()
    bounds = zip(
        starts.tolist(),
        (starts + window_counts + window_size - 1).tolist(),
        strict=True,
    )
    digests = [xxhash.xxh3_64_intdigest(content[start:end]) for start, end in bounds]
    return {
        "doc": doc_keys.take(doc_indices),
        "start": starts - offsets[doc_indices],
        "windows": window_counts,
        "anchor": anchor_hashes[starts].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "anchors": 1
        + (anchor_positions[starts] != anchor_positions[starts + window_counts - 1]),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _count_fragment_variants(
    candidates: DataFrame, docs: DataFrame, window_size: int
) -> DataFrame:
    """Return each distinct fragment's `content`, `copies` count and per-anchor `variants` count."""
    first_location = F.min(struct("doc", "start", "windows"))
    distinct_fragments = summarize(
        candidates, ["anchor", "digest"], copies=count("*"), place=first_location
    )
    fragment_counts = with_group_totals(
        distinct_fragments, ["anchor"], variants=count("*")
    )
    passthrough_columns = ("anchor", "digest", "copies", "variants")
    fragment_list = collect_list(struct(*passthrough_columns, "start", "windows"))
    fragments_by_doc = stage(
        summarize(
            fragment_counts.select(*passthrough_columns, "place.*"),
            ["doc"],
            wanted=fragment_list,
        ),
        "wanted",
    )

    def extract_content(batch: pa.RecordBatch) -> Columns:
        data, offsets = flatten_bytes(batch["text"])
        fragments = batch["wanted"].flatten()
        content = data.tobytes()
        starts = offsets[batch["wanted"].value_parent_indices()] + fragments.field(
            "start"
        )
        bounds = zip(
            starts.tolist(),
            (starts + fragments.field("windows") + window_size - 1).tolist(),
        )
        fragment_contents = [content[start:end] for start, end in bounds]
        return {name: fragments.field(name) for name in passthrough_columns} | {
            "content": fragment_contents
        }

    source_docs = docs.dropDuplicates(["doc"]).join(fragments_by_doc, "doc").drop("doc")
    schema = "anchor long, digest long, copies long, variants long, content binary"
    return map_batches(source_docs, extract_content, schema)


def _batch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Batch anchor-sorted fragments into groups sized for the CPU cache, never splitting an anchor."""
    names = ("anchor", "digest", "copies", "content")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in names))
    )
    group, group_bytes = [], 0
    for _, anchor_rows in itertools.groupby(rows, key=lambda row: row[0]):
        for row in anchor_rows:
            group.append(row)
            group_bytes += len(row[-1])
        if group_bytes >= _MERGE_BYTES:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def _find_repeats_by_merge(fragments: list[tuple], window_size: int) -> Columns:
    """Return the `first` and `last` repeated window of each fragment that contains a repeat.

    A suffix represents all copies of its fragment, so with two or more copies it forms a repeat
    interval on its own.
    """
    shards = [
        fragments[i::_SHARDS_PER_MERGE]
        for i in range(min(_SHARDS_PER_MERGE, len(fragments)))
    ]
    anchors, digests, copies, contents = zip(*itertools.chain(*shards), strict=True)
    transforms = [
        bwt.transform([row[-1] for row in shard], window_size) for shard in shards
    ]
    repeated_positions = bwt.find_repeated_positions(transforms, window_size)

    sizes = np.array([len(content) for content in contents])
    starts = lengths_to_offsets(sizes + 1)
    fragment_indices = np.searchsorted(starts, repeated_positions, side="right") - 1
    has_duplicates = np.array(copies) > 1
    first = np.where(has_duplicates, 0, sizes)
    last = np.where(has_duplicates, sizes - window_size, -1)
    np.minimum.at(
        first, fragment_indices, repeated_positions - starts[fragment_indices]
    )
    np.maximum.at(last, fragment_indices, repeated_positions - starts[fragment_indices])
    columns = {"anchor": anchors, "digest": digests, "first": first, "last": last}
    return {name: np.asarray(values)[last >= 0] for name, values in columns.items()}


def _find_repeats_by_count(variants: DataFrame, window_size: int) -> DataFrame:
    """Compute the same result as `_find_repeats_by_merge` by counting window hashes.

    Spark partially aggregates the counts within each task.
    """
    starts = sequence(lit(0), length("content") - window_size)
    windows = variants.select("*", explode(starts).alias("at")).selectExpr(
        "anchor",
        "digest",
        "copies",
        "at",
        f"xxhash64(substr(content, at + 1, {window_size})) AS window",
    )
    repeated_windows = summarize(
        windows, ["anchor", "window"], total=F.sum("copies")
    ).where("total > 1")
    occurrences = join_null_safe(
        windows, repeated_windows, ["anchor", "window"], "left_semi"
    )
    return summarize(
        occurrences, ["anchor", "digest"], first=F.min("at"), last=F.max("at")
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    contents = batch["text"].cast(pa.binary()).to_pylist()
    merged_spans = []
    remaining_contents = []
    for content, raw_spans in zip(contents, batch["spans"], strict=True):
        spans = _merge_spans(raw_spans.values) if raw_spans.is_valid else []
        boundaries = [0, *itertools.chain(*spans), len(content)]
        merged_spans.append(spans)
        remaining_contents.append(
            b"".join(
                content[start:end] for start, end in itertools.batched(boundaries, 2)
            )
        )
    sizes = [len(content) for content in contents]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": sizes,
        "spans": merged_spans,
        "kept": remaining_contents,
    }


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    starts = np.sort(spans.field("start"))
    ends = np.sort(spans.field("end"))
    is_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, is_gap)]
    ends = ends[np.append(is_gap, True)]
    return list(zip(starts.tolist(), ends.tolist(), strict=True))
