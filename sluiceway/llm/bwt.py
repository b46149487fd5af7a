"""Build Burrows-Wheeler transforms (BWTs) of string shards and merge them to find repeats.

The merge is the interleave refinement of Holt and McMillan, "Merging of multi-string BWTs with
applications" (2014). As in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017), the pass that separates adjacent suffixes gives their longest common prefix, and
resolved blocks are skipped. Suffixes of different shards are never compared or sorted together.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sluiceway.llm.arrays import lengths_to_offsets, mark_run_starts

_INITIAL_SORT_DEPTH = 7
_MAX_STRIDE = 4


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of a shard, with one row per sorted suffix and a terminator after every string.

    Positions are offsets into the concatenated strings, including their terminators.
    """

    position: np.ndarray
    """Start position of each suffix (the suffix array)."""
    symbol: np.ndarray
    """Byte preceding each suffix (the transform itself)."""
    behind: np.ndarray
    """Byte offset of each suffix within its own string."""
    previous: np.ndarray
    """Row of the suffix that starts one byte earlier (the last-to-first mapping)."""
    repeats: np.ndarray
    """Start positions of substrings of the requested length that repeat within the shard."""


def transform(strings: Sequence[bytes], length: int) -> BurrowsWheelerTransform:
    """Build the BWT of one shard and find its repeated substrings of `length` bytes."""
    sizes = np.array([len(string) + 1 for string in strings])
    starts = lengths_to_offsets(sizes)
    data = b"\0".join(strings) + bytes(9)
    ends = np.repeat(starts[1:] - 1, sizes)
    suffix_array, repeats = _sort_suffixes(data, ends, starts[1:] - 1, length)

    symbols = np.frombuffer(data, np.uint8)[suffix_array - 1]
    suffix_offsets = suffix_array - np.repeat(starts[:-1], sizes)[suffix_array]
    non_start_rows = np.flatnonzero(suffix_offsets)
    lf_mapping = np.zeros(len(suffix_array), np.int64)
    lf_mapping[non_start_rows[np.argsort(symbols[non_start_rows], kind="stable")]] = (
        np.arange(len(sizes), len(suffix_array))
    )
    return BurrowsWheelerTransform(
        suffix_array, symbols, suffix_offsets, lf_mapping, repeats
    )


def find_repeated_positions(
    shards: Sequence[BurrowsWheelerTransform], length: int
) -> np.ndarray:
    """Return the offsets of repeated `length`-byte substrings in the concatenated shards."""
    offsets = lengths_to_offsets([len(shard.position) for shard in shards])
    intra_shard_repeats = [
        shard.repeats + offset for shard, offset in zip(shards, offsets)
    ]
    return np.concatenate(
        [
            np.flatnonzero(compute_common_prefix_lengths(shards, length) == length),
            *intra_shard_repeats,
        ]
    )


def compute_common_prefix_lengths(
    shards: Sequence[BurrowsWheelerTransform], length: int
) -> np.ndarray:
    """Return each position's longest common prefix length with another shard, capped at `length`.

    The interleave lists rows of all shards in merged order, in blocks whose suffixes share a prefix
    of the current length. Each pass stably buckets the rows by their preceding symbols and follows
    the last-to-first mapping, which extends that prefix. A block with rows from only one shard is
    in its final order and is dropped. The blocks that reach `length` are the repeated intervals.

    Each pass advances two or four bytes if `length` is a multiple of that stride, in which case the
    result is rounded down to a multiple of the stride.
    """
    sizes = [len(shard.position) for shard in shards]
    shard_offsets = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    suffix_array, symbols, suffix_offsets, lf_mapping, _ = map(
        np.concatenate, zip(*shards, strict=True)
    )
    stride = math.gcd(length, _MAX_STRIDE)
    symbols, lf_mapping = _widen_stride(
        symbols.astype(np.uint64), lf_mapping + shard_offsets, stride
    )
    symbols <<= 32
    can_extend = suffix_offsets >= stride

    interleave = np.arange(len(suffix_array))
    block_ids, lcp_by_row, lcp_by_position = np.zeros((3, len(suffix_array)), np.int32)
    for prefix_length in range(stride, length + 1, stride):
        indices = np.flatnonzero(can_extend[interleave])
        bucketed = np.sort(symbols[interleave[indices]] | indices.view(np.uint64))
        indices = (bucketed & 0xFFFFFFFF).view(np.int64)
        interleave = lf_mapping[interleave[indices]]
        if not len(interleave):
            break
        block_starts = np.flatnonzero(
            mark_run_starts(bucketed >> 32) | mark_run_starts(block_ids[indices])
        )
        block_sizes = np.diff(block_starts, append=len(interleave))
        spans_shards = (
            shard_offsets[interleave[block_starts]]
            != shard_offsets[interleave[block_starts + block_sizes - 1]]
        )
        interleave = interleave[np.repeat(spans_shards, block_sizes)]
        block_ids = np.repeat(block_starts[spans_shards], block_sizes[spans_shards])
        lcp_by_row[interleave] = prefix_length
    lcp_by_position[suffix_array + shard_offsets] = lcp_by_row
    return lcp_by_position


def _widen_stride(
    symbols: np.ndarray, lf_mapping: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend the symbols and last-to-first mapping so each pass advances `stride` bytes."""
    width = 1
    while width < stride:
        symbols = symbols[lf_mapping] << 8 * width | symbols
        lf_mapping = lf_mapping[lf_mapping]
        width *= 2
    return symbols, lf_mapping


def _sort_suffixes(
    data: bytes, ends: np.ndarray, terminators: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the suffixes tied at `length` bytes.

    Terminators sort before all bytes, in the order of their strings.
    """
    count = len(ends)
    depth = min(_INITIAL_SORT_DEPTH, length)
    prefix_lengths = np.minimum(ends - np.arange(count), depth).view(np.uint64)
    padding_bits = (8 - prefix_lengths) * 8
    keys = (
        np.ndarray(count, ">u8", data, strides=1) >> padding_bits << padding_bits
        | prefix_lengths
    )
    suffix_array = np.argsort(keys)
    suffix_array[: len(terminators)] = terminators

    rank = np.empty(count, np.int64)
    rank[terminators] = np.arange(len(terminators))
    tied_rows = np.arange(len(terminators), count)
    suffixes = suffix_array[len(terminators) :]
    keys, repeats = keys[suffixes], tied_rows[:0]
    while len(tied_rows):
        is_run_start = mark_run_starts(keys)
        rank[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = suffix_array[tied_rows]
        if depth == length:
            repeats = suffixes[ends[suffixes] - suffixes >= length]
        step = min(depth, length - depth) if depth < length else depth
        keys = (
            rank[suffixes] * count + rank[np.minimum(suffixes + step, ends[suffixes])]
        )
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[tied_rows] = suffixes = suffixes[sort_order]
        keys, depth = keys[sort_order], depth + step
    return suffix_array, repeats
