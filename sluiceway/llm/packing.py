"""Pack documents into training sequences with little padding, using minimum bin slack.

Which chunks fit together depends only on their lengths, so sequences are planned from a length
histogram whose size is bounded by the capacity regardless of corpus size. Each chunk is then
assigned by its index among the chunks of the same length. When the lengths pack poorly, as with
many duplicates of one document, the histogram also determines which chunks to split further.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from sluiceway.llm.arrays import lengths_to_run_ids, concat_ranges
from sluiceway.llm.documents import select_id_and_text
from sluiceway.llm.tasks import Columns, map_batches, stage
from sluiceway.llm.tokenizing import (
    broadcast_vocabulary,
    tokenize_documents,
    build_token_ids_column,
    token_ids_type,
)
from sluiceway.operators.totals import summarize

_CHUNKS_PER_BUCKET = 128
_MAX_SALT_BUCKETS = 1 << 16


class PackingPattern(NamedTuple):
    """One sequence's chunk counts by length (`pieces`) and how many sequences use them (`windows`)."""

    pieces: Mapping[int, int]
    windows: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    packed: bool = False,
    tolerance: float = 0.01,
    shape: Callable[[DataFrame], DataFrame] = lambda chunks: chunks,
) -> DataFrame:
    """Chunk documents and assign the chunks to sequences.

    Edge cases are handled as in `chunk_documents` and `assign_chunks`.

    If the plan exceeds the minimum number of sequences by more than the fraction `tolerance`, the
    texts are read again and some chunks are split further: about one per sequence whose padding
    would have exceeded that fraction. `shape` projects the chunks before they are staged or
    shuffled, and must preserve `length`.
    """
    unsplit_chunks = chunk_documents(docs, tokenizer_path, capacity, end_id, packed)
    chunks, counts = _stage_and_count_chunks(shape(unsplit_chunks), capacity)
    patterns = list(plan_packing_patterns(counts, capacity))
    min_sequences = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    if sum(pattern.windows for pattern in patterns) <= min_sequences * (1 + tolerance):
        return _apply_packing_plan(chunks, counts, patterns, capacity)
    splits = plan_splits(counts, capacity, int(capacity * tolerance))
    return assign_chunks(
        shape(_apply_splits(unsplit_chunks, counts, splits, packed)), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the result only if it exceeds `capacity`.

    Each chunk has `doc_id`, its `start` offset in the document, its `length`, the document's total
    `doc_tokens` and its token `ids`. A null or empty text yields one chunk containing only
    `end_id`. Null ids and duplicate rows are chunked normally, and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenize_documents(vocabulary.value, batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        counts = -(-doc_lengths // capacity)
        doc_indices = lengths_to_run_ids(counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * capacity
        chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": build_token_ids_column(ids, chunk_offsets, packed),
        }

    schema = f"doc_id long, start long, length long, doc_tokens long, ids {token_ids_type(packed)}"
    return map_batches(select_id_and_text(docs), chunk_batch, schema)


def assign_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and an `offset` within that sequence.

    Chunks must have a `length` from 1 to `capacity`. Other columns are preserved and break ties,
    so the result does not depend on partitioning; duplicate chunks each get their own slot.
    Existing `sequence_id` and `offset` columns are replaced. Empty input yields no sequences.
    """
    chunks, counts = _stage_and_count_chunks(chunks, capacity)
    return _apply_packing_plan(
        chunks, counts, plan_packing_patterns(counts, capacity), capacity
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Build one row per `sequence_id`, with `input_ids` padded to `capacity` and `piece_lengths`.

    The chunks' `ids` must be arrays. `piece_lengths` gives the boundaries for attention masking.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = flatten("pieces.ids")
    return summarize(assigned_chunks, ["sequence_id"], pieces=sorted_chunks).select(
        "sequence_id",
        concat(ids, array_repeat(lit(pad_id), capacity - size(ids))).alias("input_ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def plan_packing_patterns(
    counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield packing patterns that together cover every chunk in the length histogram `counts`.

    Each pattern combines the longest remaining chunk with the multiset of others that minimizes
    slack (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). It is
    repeated as often as possible, which at least halves the remaining count of some length and
    reduces it below the capacity, giving at most about `capacity * log2(capacity)` patterns.
    """
    available = Counter(counts)
    while available := +available:
        pattern = _fill_sequence(available, capacity)
        yield PackingPattern(pattern, _consume_chunks(available, pattern))


def plan_splits(counts: Mapping[int, int], capacity: int, max_slack: int) -> Counter:
    """Plan splits that fill sequences, returning chunk counts keyed by the tuple of part lengths.

    A sequence whose best fit leaves more than `max_slack` is filled with the head of another
    chunk. The tails are the input to the next pass. Each pass has at most half as many chunks as
    the previous one, so the number of passes is logarithmic.
    """
    splits = Counter({(length,): count for length, count in counts.items()})
    available, depth = Counter(counts), 1
    while available:
        tails = Counter()
        splits_by_last_length = defaultdict(list)
        for parts in sorted(parts for parts in +splits if len(parts) == depth):
            splits_by_last_length[parts[-1]].append(parts)
        for head, tail, num_needed in _find_gap_fillers(available, capacity, max_slack):
            tails[tail] += num_needed
            for parts in splits_by_last_length[head + tail]:
                num_split = min(splits[parts], num_needed)
                splits.update({parts: -num_split, (*parts[:-1], head, tail): num_split})
                num_needed -= num_split
        available, depth = tails, depth + 1
    return +Counter({parts: count for parts, count in splits.items() if len(parts) > 1})


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter:
    """Return the multiset from `available` with the largest sum that does not exceed `target`.

    Uses a bitset in which bit s is set if the sum s is reachable with the lengths tried so far.
    Long chunks are tried first and short ones used sparingly, since those are easiest to fit later.
    """
    mask = (2 << target) - 1
    reachable = 1
    history = []
    for length in sorted(
        (length for length in available if length <= target), reverse=True
    ):
        history.append((length, reachable))
        for _ in range(min(available[length], target // length)):
            reachable |= (reachable << length) & mask
        if reachable >> target:
            break

    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _fill_sequence(available: Counter, capacity: int) -> Counter:
    longest = Counter([max(available)])
    return longest + solve_subset_sum(available - longest, capacity - max(longest))


def _consume_chunks(available: Counter, pattern: Counter) -> int:
    """Subtract `pattern` from `available` in place as often as possible; return the repeat count."""
    repeats = min(available[length] // count for length, count in pattern.items())
    available.subtract({length: count * repeats for length, count in pattern.items()})
    return repeats


def _find_gap_fillers(
    available: Counter, capacity: int, max_slack: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (head length, tail length, count) for the split that fills each underfilled pattern."""
    while available := +available:
        pattern = _fill_sequence(available, capacity)
        slack = capacity - sum(pattern.elements())
        if slack > max_slack and (unused := available - pattern):
            yield slack, max(unused) - slack, _consume_chunks(
                available, pattern + Counter([max(unused)])
            )
        else:
            _consume_chunks(available, pattern)


def _stage_and_count_chunks(
    chunks: DataFrame, capacity: int
) -> tuple[DataFrame, dict[int, int]]:
    """Stage the chunks, validate their lengths and return them with their length histogram."""
    chunks = stage(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    return chunks, counts


def _apply_splits(
    chunks: DataFrame, counts: Mapping[int, int], splits: Counter, packed: bool
) -> DataFrame:
    """Apply the split plan. Chunks are picked by hash to avoid a shuffle, so counts are approximate."""
    rows, allocated = [], Counter()
    for parts, count in sorted(splits.items()):
        length = sum(parts)
        bucket_range = (
            length,
            counts[length],
            allocated[length],
            allocated[length] + count - 1,
        )
        rows += [
            (*bucket_range, *part)
            for part in zip(itertools.accumulate(parts, initial=0), parts)
        ]
        allocated[length] += count
    plan = _build_plan_table(
        chunks.sparkSession, rows, "whole lots first last skipped kept"
    )
    join_condition = "length = whole AND pmod(xxhash64(doc_id, start, ids), lots) BETWEEN first AND last"
    slice_expr = (
        "substr(ids, 4 * skipped + 1, 4 * kept)"
        if packed
        else "slice(ids, skipped + 1, kept)"
    )
    return chunks.join(plan, expr(join_condition), "left").selectExpr(
        "doc_id",
        "start + coalesce(skipped, 0) AS start",
        "coalesce(kept, length) AS length",
        "doc_tokens",
        f"coalesce({slice_expr}, ids) AS ids",
    )


def _apply_packing_plan(
    chunks: DataFrame,
    counts: Mapping[int, int],
    patterns: Iterable[PackingPattern],
    capacity: int,
) -> DataFrame:
    columns = "length first last per_window first_sequence first_offset"
    slot_index = col("number") - col("first")
    return (
        _number_chunks_by_length(chunks, counts, capacity)
        .join(
            _build_plan_table(
                chunks.sparkSession, _iter_pattern_slots(patterns), columns
            ),
            "length",
        )
        .where("number BETWEEN first AND last")
        .select(
            "piece.*",
            expr("first_sequence + (number - first) DIV per_window").alias(
                "sequence_id"
            ),
            (
                col("first_offset") + slot_index % col("per_window") * col("length")
            ).alias("offset"),
        )
    )


def _build_plan_table(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], columns: str
) -> DataFrame:
    """Build a broadcast plan table. It derives from the histogram, so the capacity bounds its size."""
    names = columns.split()
    table = np.array(list(rows), np.int64).reshape(-1, len(names))
    return broadcast(
        spark.createDataFrame(pa.table(dict(zip(names, table.T, strict=True))))
    )


def _iter_pattern_slots(
    patterns: Iterable[PackingPattern],
) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk numbers and their placement for each length in each pattern."""
    allocated, sequence_id = Counter(), 0
    for chunk_counts, num_sequences in patterns:
        offset = 0
        for length, per_sequence in sorted(chunk_counts.items(), reverse=True):
            first = allocated[length]
            allocated[length] += per_sequence * num_sequences
            yield length, first, allocated[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += num_sequences


def _number_chunks_by_length(
    chunks: DataFrame, counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign each chunk (`piece`) a zero-based `number` among the chunks of the same `length`.

    Lengths can be heavily skewed, especially towards the full capacity. Each length is therefore
    salted into buckets (`lane`) in proportion to its count. Buckets are numbered independently and
    offset by the total size of the preceding buckets.
    """
    bucket_counts = (
        min(counts.get(n, 0) // _CHUNKS_PER_BUCKET + 1, _MAX_SALT_BUCKETS)
        for n in range(capacity + 1)
    )
    num_buckets = expr(f"array({', '.join(map(str, bucket_counts))})[int(length)]")
    salted_df = chunks.select(
        "length",
        pmod(xxhash64("*"), num_buckets).alias("lane"),
        struct("*").alias("piece"),
    )
    running_total = F.sum("size").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = summarize(salted_df, ["length", "lane"], size=F.count("*"))
    bucket_offsets = bucket_sizes.select(
        "length", "lane", (running_total - col("size")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece")
    )
    ranked_df = salted_df.withColumn("within", row_number - 1).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked_df.select(
        "piece", "length", (col("before") + col("within")).alias("number")
    )
