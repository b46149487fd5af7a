"""Build each document's word shingles, sorted by ascending document frequency across the corpus.

Documents are hash-partitioned into shards and shingles into the same number of buckets, each of
bounded size. Per-shard counts are summed by bucket and the global frequencies are shuffled back to
the shards. This avoids shuffling a row per occurrence: a shingle that appears in every document
costs one entry per shard.

A shingle is a 56-bit hash. Its *rank* is that hash prefixed with a frequency byte, so the rarest
sort first. Shingles unique to one document cannot match anything and only count toward set size.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from sluiceway.llm.arrays import (
    binary_column,
    distinct,
    flatten_bytes,
    lengths_to_offsets,
    mark_run_starts,
    mix_hashes,
    compute_rolling_hashes,
)
from sluiceway.llm.documents import document_key, select_id_and_text
from sluiceway.llm.tasks import Columns, repartition_evenly, map_cogroups, map_groups

_SHARD_BYTES = 6 << 20
_ROW_BYTES = 64
_HASH_BITS = 56
_SHINGLE_SET_SCHEMA = (
    "doc_id long, doc struct<id: long, version: long>, node binary, size long,"
    " prefix array<long>, shared binary"
)


def prefix_length(size, threshold: Fraction):
    """Return the prefix length that guarantees overlap with any set meeting the similarity threshold."""
    return size + (-size * threshold.numerator // threshold.denominator) + 1


def build_ranked_sets(
    docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per document with its `doc_id`, key `doc` and shingle set `size`.

    `node` is a 128-bit hash of the set, or null if the set is empty. If the set's prefix contains
    shingles shared with other documents, `prefix` lists their ranks and `shared` packs the sorted
    ranks of all the set's shared shingles. Among duplicate sets in a shard, only one row has these
    two columns populated.
    """
    keyed_docs = select_id_and_text(docs).withColumn("doc", document_key())
    total_bytes = docs.agg(
        F.sum(octet_length(coalesce("text", lit(""))) + _ROW_BYTES)
    ).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil((total_bytes or 0) / _SHARD_BYTES), parallelism)
    docs_with_shard = keyed_docs.withColumn(
        "shard", pmod(xxhash64("doc"), lit(num_shards))
    )
    sharded_docs = repartition_evenly(docs_with_shard, "shard", num_shards)

    shard_counts = map_groups(
        sharded_docs,
        ["lane", "shard"],
        lambda shard: _count_shard_shingles(shard, shingle_size, num_shards),
        "shard long, bucket long, slots binary, counts binary",
    )
    global_frequencies = map_groups(
        repartition_evenly(shard_counts, "bucket", num_shards),
        ["lane", "bucket"],
        _merge_shard_counts,
        "shard long, bucket long, levels binary",
    )
    return map_cogroups(
        sharded_docs,
        repartition_evenly(global_frequencies, "shard", num_shards),
        ["lane", "shard"],
        lambda shard, frequencies: _rank_shard_shingles(
            shard, frequencies, shingle_size, num_shards, threshold
        ),
        _SHINGLE_SET_SCHEMA,
    )


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles. A text with too few words forms one shingle."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.combine_chunks()))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()[is_word]]
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    shingles = compute_rolling_hashes(hashes, shingle_size)

    def get_doc_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_size:
            return shingles[start : end - shingle_size + 1]
        return compute_rolling_hashes(hashes[start:end], end - start)

    bounds = zip(offsets, offsets[1:])
    return [
        distinct(get_doc_shingles(start, end) >> (64 - _HASH_BITS))
        for start, end in bounds
    ]


def _compute_counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket, followed by a 32-bit slot in that bucket.

    About one shingle in 4,000 has a slot collision, which inflates its frequency equally in every
    document. This is harmless because any consistent ordering produces the same similar pairs.
    """
    mixed = mix_hashes(shingles)
    return ((mixed >> 32) * np.uint64(num_buckets) >> 32 << 32) | (mixed & 0xFFFFFFFF)


def _count_shard_shingles(
    shard: pa.Table, shingle_size: int, num_buckets: int
) -> Columns:
    counter_keys = np.sort(
        _compute_counter_keys(
            np.concatenate(_build_shingle_sets(shard["text"], shingle_size)),
            num_buckets,
        )
    )
    run_starts = np.flatnonzero(mark_run_starts(counter_keys))
    counts = np.diff(run_starts, append=len(counter_keys))
    counter_keys = counter_keys[run_starts]
    bucket_starts = np.flatnonzero(mark_run_starts(counter_keys >> 32))
    offsets = np.append(bucket_starts, len(counter_keys))
    return {
        "shard": np.full(len(bucket_starts), shard["shard"][0].as_py()),
        "bucket": counter_keys[bucket_starts] >> 32,
        "slots": binary_column(counter_keys.astype(np.uint32), offsets),
        "counts": binary_column((counts - 1).astype(np.uint32), offsets),
    }


def _merge_shard_counts(bucket: pa.Table) -> Columns:
    """Sum counts across shards and return a frequency byte per slot, in each shard's slot order.

    The byte is `6 * log2(count)`, which is 0 only for a count of one document.
    """
    slots, offsets = flatten_bytes(bucket["slots"])
    _, slot_indices = np.unique(slots.view(np.uint32), return_inverse=True)
    totals = np.bincount(
        slot_indices, flatten_bytes(bucket["counts"])[0].view(np.uint32) + 1
    )
    levels = np.minimum(6 * np.log2(totals), 255).astype(np.uint8)
    shard_levels = binary_column(levels[slot_indices], offsets // 4)
    return {
        "shard": bucket["shard"],
        "bucket": bucket["bucket"],
        "levels": shard_levels,
    }


def _rank_shard_shingles(
    shard: pa.Table,
    frequencies: pa.Table,
    shingle_size: int,
    num_buckets: int,
    threshold: Fraction,
) -> Columns:
    shingle_sets = _build_shingle_sets(shard["text"], shingle_size)
    sizes = [len(shingles) for shingles in shingle_sets]
    _, counter_indices = np.unique(
        _compute_counter_keys(np.concatenate(shingle_sets), num_buckets),
        return_inverse=True,
    )
    levels = flatten_bytes(frequencies.sort_by("bucket")["levels"])[0][counter_indices]

    nodes = []
    prefixes = []
    shared_ranks = []
    seen_nodes = {None}
    for shingles, doc_levels in zip(
        shingle_sets, np.split(levels, lengths_to_offsets(sizes)[1:-1]), strict=True
    ):
        node = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        shared_prefix_length = prefix_length(len(shingles), threshold) - (
            len(shingles) - np.count_nonzero(doc_levels)
        )
        ranks = None
        if shared_prefix_length > 0 and node not in seen_nodes:
            ranks = np.sort(
                (shingles | doc_levels.astype(np.uint64) << _HASH_BITS)[doc_levels > 0]
            )
            seen_nodes.add(node)
        nodes.append(node)
        prefixes.append(
            None if ranks is None else ranks[:shared_prefix_length].view(np.int64)
        )
        shared_ranks.append(None if ranks is None else ranks.tobytes())
    key_columns = {"doc_id": shard["doc_id"], "doc": shard["doc"]}
    return key_columns | {
        "node": nodes,
        "size": sizes,
        "prefix": prefixes,
        "shared": shared_ranks,
    }
