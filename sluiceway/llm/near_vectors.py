"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated before comparison. The distinct vectors of each label are sorted
for locality and split into blocks. Each block gets a cover tree, and adjacent trees form a forest
(the `grove` column) with one bounding ball. Spark self-joins the balls to prune pairs of forests
that are too far apart, and tasks traverse the trees of the remaining pairs. A task holds at most
two forests at a time, regardless of label skew.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    md5,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from sluiceway.llm.arrays import lengths_to_offsets
from sluiceway.llm.classes import EDGE_SCHEMA, resolve_components, build_spanning_edges
from sluiceway.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    CoverTree,
    build_levels,
    cosine_to_distance,
)
from sluiceway.llm.tasks import Columns, map_groups, map_partitions, stage
from sluiceway.operators.joins import join_null_safe
from sluiceway.operators.totals import summarize

_NUM_SIGN_BITS = 32
_COMPONENTS_PER_FOREST = 1 << 21
_TREE_SCHEMA = (
    "space binary, grove binary, centre array<double>, radius double,"
    " nodes array<binary>, copies binary, points binary, levels binary"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    group_col: str | None = "label",
    rows_per_block: int = 1024,
    trees_per_forest: int = 16,
) -> DataFrame:
    """Cluster near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if their `embedding`s have the same dimension and a cosine similarity of at
    least `min_cosine` in double precision, and `group_col`, if given, is equal and non-null.
    `component_id` is the minimum id in the connected component, and rows with that id are `kept`.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links.
    Duplicate rows are linked to each other. Rows with a null id are included, but `component_id`
    is null only if the component has no other id. Other columns are dropped. `rows_per_block` and
    `trees_per_forest` only affect task size.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    members = stage(_assign_nodes(embeddings, group_col), "vectors")
    aggregations = {name: any_value(name) for name in ("space", "vector")}
    nodes = summarize(
        members.where("node IS NOT NULL"), ["node"], copies=count("*"), **aggregations
    )
    trees = stage(_build_trees(nodes, rows_per_block, trees_per_forest), "cover-trees")
    tiles = _build_candidate_tiles(trees, min_cosine)
    edges = map_groups(
        tiles,
        ["left", "right"],
        lambda tile: _find_tile_edges(tile, min_cosine),
        EDGE_SCHEMA,
    )
    return resolve_components(
        members.select("vec_id", "node"), edges, "vec_id"
    ).selectExpr(
        "vec_id", "n_links", "first AS component_id", "vec_id <=> first AS kept"
    )


def _assign_nodes(embeddings: DataFrame, group_col: str | None) -> DataFrame:
    """Assign each row a blocking key (`space`) and a `node` id, which is null for invalid rows."""

    def fingerprint(*cols: Column) -> Column:
        return unhex(md5(to_json(struct(*cols))))

    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        (col(group_col) if group_col else lit(0)).alias("label"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = (
        col("label").isNotNull()
        & forall("vector", lambda x: F.abs(x) < float("inf"))
        & exists("vector", lambda x: x != 0)
    )
    node = fingerprint(col("label"), xxhash64("vector"), xxhash64(lit(1), "vector"))
    return vectors_df.select(
        "vec_id",
        "vector",
        fingerprint(col("label"), size("vector")).alias("space"),
        when(is_valid, node).alias("node"),
    )


def _build_trees(
    nodes: DataFrame, rows_per_block: int, trees_per_forest: int
) -> DataFrame:
    def build_partition_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        names = ("space", "node", "copies", "vector")
        columns = ([batch[name].to_numpy(False) for name in names] for batch in batches)
        rows = itertools.chain.from_iterable(
            zip(*batch, strict=True) for batch in columns
        )
        for (_, dimensions), space_rows in itertools.groupby(
            rows, lambda row: (row[0], len(row[-1]))
        ):
            num_trees = (
                min(
                    trees_per_forest,
                    _COMPONENTS_PER_FOREST // (rows_per_block * dimensions),
                )
                or 1
            )
            for forest_rows in itertools.batched(
                space_rows, num_trees * rows_per_block
            ):
                yield _build_forest(forest_rows, rows_per_block)

    signs = transform(F.slice("vector", 1, _NUM_SIGN_BITS), lambda x: x > 0)
    sort_keys = ("space", "signs", "node")
    partitioned_df = nodes.withColumn("signs", signs).repartitionByRange(*sort_keys)
    return map_partitions(
        partitioned_df.sortWithinPartitions(*sort_keys).drop("signs"),
        build_partition_forests,
        _TREE_SCHEMA,
    )


def _build_forest(rows: tuple[tuple, ...], rows_per_block: int) -> Columns:
    """Build one row per tree, each with the `centre` and `radius` of the forest's bounding ball."""
    spaces, nodes, copies, vectors = zip(*rows, strict=True)
    points = np.stack(vectors)
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    radius = np.linalg.norm(points - points[0], axis=1).max()
    bounding_ball = {
        "space": spaces[0],
        "grove": nodes[0],
        "centre": points[0],
        "radius": radius,
    }
    blocks = [
        slice(start, start + rows_per_block)
        for start in range(0, len(rows), rows_per_block)
    ]
    return {name: [value] * len(blocks) for name, value in bounding_ball.items()} | {
        "nodes": [list(nodes[block]) for block in blocks],
        "copies": [np.array(copies[block]).tobytes() for block in blocks],
        "points": [points[block].tobytes() for block in blocks],
        "levels": [build_levels(points[block]).tobytes() for block in blocks],
    }


def _build_candidate_tiles(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return the trees of each (`left`, `right`) forest pair whose bounding balls allow a match."""
    balls = trees.select("space", "grove", "centre", "radius").distinct()
    right_balls = balls.toDF("space", "right", "their_centre", "their_radius")
    squared_diffs = zip_with("centre", "their_centre", lambda x, y: (x - y) * (x - y))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    max_distance = (
        col("radius")
        + col("their_radius")
        + float(cosine_to_distance(min_cosine) + ROUNDING_TOLERANCE)
    )
    joined_df = join_null_safe(
        balls.withColumnRenamed("grove", "left"), right_balls, ["space"]
    )
    pairs = joined_df.where((col("left") <= col("right")) & (distance <= max_distance))

    forest_id = explode(array_distinct(array("left", "right"))).alias("grove")
    tree_data = trees.drop("space", "centre", "radius")
    return join_null_safe(
        tree_data, pairs.select("left", "right", forest_id), ["grove"]
    )


def _find_tile_edges(tile: pa.Table, min_cosine: float) -> Columns:
    """Find the edges between two forests, or within one.

    Matches are held in memory for only one pair of trees at a time.
    """

    def deserialize_tree(row: dict) -> CoverTree:
        num_nodes = len(row["nodes"])
        points = np.frombuffer(row["points"]).reshape(num_nodes, -1)
        return CoverTree(
            points, np.frombuffer(row["levels"], np.int32).reshape(-1, num_nodes)
        )

    rows = tile.to_pylist()
    trees = list(map(deserialize_tree, rows))
    offsets = lengths_to_offsets([len(row["nodes"]) for row in rows])
    is_same_forest = rows[0]["left"] == rows[0]["right"]

    def iter_close_pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i, j in itertools.combinations_with_replacement(range(len(trees)), 2):
            if is_same_forest or rows[i]["grove"] != rows[j]["grove"]:
                left_indices, right_indices = trees[i].close_pairs(trees[j], min_cosine)
                yield left_indices + offsets[i], right_indices + offsets[j]

    nodes = [node for row in rows for node in row["nodes"]]
    copies = np.concatenate([np.frombuffer(row["copies"], np.int64) for row in rows])
    return build_spanning_edges(nodes, copies, iter_close_pairs())
