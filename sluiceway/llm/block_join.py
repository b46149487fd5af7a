"""Similarity self-join of shingle sets, computed over pairs of bounded-size blocks.

Identical sets are deduplicated before comparison. The distinct sets are grouped into blocks of
likely matches, and blocks are joined on their prefix shingles. Each pair of sets occurs in only
one block pair, so it is verified once, and a large cluster of near-duplicates is distributed
across tasks without materializing a row per pair.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from sluiceway.llm.classes import EDGE_SCHEMA, build_spanning_edges
from sluiceway.llm.pair_filters import RankedSets
from sluiceway.llm.tasks import Columns, map_partitions, stage
from sluiceway.operators.components import label_components
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize, with_group_totals

# Minimum weight, in shingles, that a set contributes to the size of its block.
_MIN_LOAD = 1024
_NO_CLUSTER = 0


class BlockJoin:
    """Self-join of `build_ranked_sets` output, in blocks of about `block_sets` distinct sets."""

    def __init__(self, members: DataFrame, threshold: Fraction, block_sets: int):
        self._threshold = threshold
        self._block_sets = block_sets
        set_aggs = {
            name: any_value(name, True) for name in ("size", "prefix", "shared")
        }
        sets = summarize(members, ["node"], copies=count("*"), **set_aggs)
        sets = sets.where("shared IS NOT NULL").withColumn("holder", xxhash64("node"))
        self._sets = stage(sets, "distinct-sets")
        self._postings = stage(_build_shared_postings(self._sets), "postings")

    def all_links(self) -> DataFrame:
        """Return `EDGE_SCHEMA` rows covering all similar pairs. Cost is quadratic in cluster size."""
        assignments = self._places(_compute_anchors(self._postings))
        index = self._index(assignments)
        candidates = join_null_safe(
            index, _prefix_right_columns(index), ["shingle"]
        ).where("block <= their_block")
        return self._compare(assignments, self._pairs(candidates))

    def connecting_links(self) -> DataFrame:
        """Return `EDGE_SCHEMA` rows with the connected components of `all_links`, but not its counts.

        When an anchor spans several blocks, one acts as a probe (`is_scout`) and is compared with
        all of its candidate blocks. Any resulting component larger than a block becomes a cluster
        (`clan`). The remaining sets are then compared with each other, skipping pairs in the same
        cluster because they are already connected. This keeps the cost linear in the size of a
        dense group of near-duplicates.
        """
        assignments = self._places(_compute_anchors(self._postings))
        probe_edges = stage(self._links_of_scouts(assignments), "scouted")
        remaining = join_null_safe(
            assignments.where("NOT is_scout"),
            self._clans(probe_edges),
            ["holder"],
            "left",
        )
        remaining = remaining.fillna(_NO_CLUSTER, "clan").withColumn(
            "anchor", xxhash64("anchor", "clan")
        )
        return probe_edges.unionByName(
            self._links_outside_clans(self._places(remaining))
        )

    def _links_of_scouts(self, assignments: DataFrame) -> DataFrame:
        index = self._index(assignments, "is_scout")
        candidates = join_null_safe(
            index.where("is_scout"), _prefix_right_columns(index), ["shingle"]
        )
        deduped_candidates = candidates.where(
            "NOT their_is_scout OR block <= their_block"
        )
        block_pairs = stage(self._pairs(deduped_candidates), "scouting-pairs")
        paired_blocks = block_pairs.select(
            explode(array("block", "their_block")).alias("block")
        )
        return self._compare(
            assignments.join(paired_blocks.distinct(), "block", "left_semi"),
            block_pairs,
        )

    def _clans(self, probe_edges: DataFrame) -> DataFrame:
        labels = label_components(probe_edges)
        clusters = labels.selectExpr(
            "xxhash64(node) AS holder", "xxhash64(label) AS clan"
        )
        clusters_with_size = with_group_totals(clusters, ["clan"], members=count("*"))
        return clusters_with_size.where(col("members") > self._block_sets).drop(
            "members"
        )

    def _links_outside_clans(self, assignments: DataFrame) -> DataFrame:
        """Find the remaining edges, joining to clusters first to avoid intra-cluster block pairs."""
        index = stage(self._index(assignments, "clan"), "block-index")
        shingle_clusters = _prefix_right_columns(
            index.select("shingle", "clan").distinct()
        )
        candidate_clusters = join_null_safe(index, shingle_clusters, ["shingle"]).where(
            f"clan < their_clan OR (clan = {_NO_CLUSTER} AND their_clan = {_NO_CLUSTER})"
        )
        candidates = join_null_safe(
            candidate_clusters, _prefix_right_columns(index), ["shingle", "their_clan"]
        )
        deduped_candidates = candidates.where(
            "clan <> their_clan OR block <= their_block"
        )
        return self._compare(assignments, self._pairs(deduped_candidates))

    def _places(self, anchors: DataFrame) -> DataFrame:
        """Assign each set to a `block` by anchor, hash-partitioning oversized anchor groups."""
        num_buckets = ceil(F.sum("load") / (self._block_sets * _MIN_LOAD))
        bucket = pmod("holder", "parts")
        assignments = with_group_totals(
            anchors, ["anchor"], parts=num_buckets
        ).withColumns(
            {
                "block": xxhash64("anchor", bucket),
                "is_scout": (col("parts") > 1) & (bucket == 0),
            }
        )
        return stage(assignments.drop("parts"), "blocks")

    def _index(self, assignments: DataFrame, *block_cols: str) -> DataFrame:
        """Aggregate set size and suffix length bounds by prefix shingle, block and `block_cols`."""
        bound_aggs = {
            "least": F.min("size"),
            "most": F.max("size"),
            "rest": F.max("rest"),
        }
        block_postings = join_null_safe(self._postings, assignments, ["holder"])
        return summarize(
            block_postings, ["shingle", "block", *block_cols], **bound_aggs
        )

    def _pairs(self, candidates: DataFrame) -> DataFrame:
        """Return block pairs that share a prefix shingle and pass the length and positional filters."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            candidates.where(
                f"{denominator} * least(most, their_most) >= {numerator} * greatest(least, their_least)"
            )
            .where(
                f"{numerator + denominator} * least(rest, their_rest) >= {numerator} * (least + their_least)"
            )
            .select("block", "their_block")
            .distinct()
        )

    def _compare(self, assignments: DataFrame, block_pairs: DataFrame) -> DataFrame:
        threshold = self._threshold

        def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tiles = (tile for batch in batches for tile in batch.to_pylist())
            return (
                _find_tile_edges(tile["left"], tile["right"], threshold)
                for tile in tiles
            )

        members = collect_list(struct("node", "size", "copies", "shared"))
        blocks = summarize(
            self._sets.join(assignments, "holder"), ["block"], left=members
        )
        pairs_with_left = join_null_safe(block_pairs, blocks, ["block"])
        tiles = join_null_safe(
            pairs_with_left, blocks.toDF("their_block", "right"), ["their_block"]
        )
        right = when(expr("block <> their_block"), col("right"))
        return map_partitions(
            tiles.select("left", right.alias("right")), compare_tiles, EDGE_SCHEMA
        )


def _build_shared_postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index of the prefix shingles shared by two or more sets.

    `holder` is the set id and `anchor` is the lowest set id for the shingle. `rest` is the suffix
    length: the number of elements from that shingle to the end of the set.
    """
    prefixes = sets.select(
        "holder", "size", (length("shared") / 8).alias("length"), "prefix"
    )
    postings = prefixes.select(
        "*", posexplode("prefix").alias("at", "shingle")
    ).selectExpr("holder", "size", "shingle", "bigint(length - at) AS rest")
    shingle_stats = summarize(
        postings, ["shingle"], anchor=F.min("holder"), holders=count("*")
    )
    return join_null_safe(
        postings, shingle_stats.where("holders > 1").drop("holders"), ["shingle"]
    )


def _compute_anchors(postings: DataFrame) -> DataFrame:
    load = greatest(F.max("size"), lit(_MIN_LOAD))
    return summarize(postings, ["holder"], anchor=F.min("anchor"), load=load)


def _prefix_right_columns(index: DataFrame) -> DataFrame:
    return index.toDF(
        *(name if name == "shingle" else f"their_{name}" for name in index.columns)
    )


def _find_tile_edges(
    left: list[dict], right: list[dict] | None, threshold: Fraction
) -> Columns:
    """Find the similarity edges between two blocks, or within `left` if there is no `right`."""
    members = left + (right or [])
    sizes, duplicate_counts = (
        np.array([member[name] for member in members]) for name in ("size", "copies")
    )
    shared_shingles = [np.frombuffer(member["shared"], np.uint64) for member in members]
    candidate_indices = np.arange(len(left) if right else 0, len(members))
    similar_pairs = RankedSets(sizes, shared_shingles, threshold).similar(
        np.arange(len(left)), candidate_indices
    )
    return build_spanning_edges(
        [member["node"] for member in members], duplicate_counts, [similar_pairs]
    )
