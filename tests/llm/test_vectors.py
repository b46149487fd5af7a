import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sluiceway.llm.classes import build_spanning_edges
from sluiceway.llm.cover_tree import CoverTree, build_levels
from sluiceway.llm.near_vectors import find_near_duplicate_vectors
from sluiceway.llm.search import ApproximationFile, TopKHits, quantize, top_k
from tests.llm.corpus import sorted_tuples
from tests.llm.graphs import connected_components

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 1.0, 0.0],
    [-math.inf, 1.0, 0.0],
]


def random_unit_vectors(seed, count, dimensions):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    points = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 1e-9, 0.1, 0.4], (count, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_edge_case_vectors():
    """Return 3D clusters plus invalid vectors, duplicates, other dimensions and null keys."""
    rng = np.random.default_rng(5)
    points = enumerate(random_unit_vectors(5, 90, 3))
    rows = [
        (vec_id, vec_id % 2, (point * (1 + vec_id)).tolist())
        for vec_id, point in points
    ]
    edge_cases = [
        *INVALID_VECTORS,
        [0.0, -0.0, 0.0],
        [1.0, 0.0],
        [1e-200, 0.0],
        rng.normal(size=900).tolist(),
    ]
    rows += [
        (vec_id, 0, vector)
        for vec_id, vector in enumerate(edge_cases + edge_cases, 100)
    ]
    rows += [(vec_id, 1, [0.5, 0.5, 0.25]) for vec_id in range(200, 230)]
    return [
        *rows,
        rows[0],
        (3, 1, [0.0, 1.0, 2.0]),
        (None, 0, rows[2][2]),
        (300, None, rows[2][2]),
    ]


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["node", "space", "page", "score", "kept"], lit("x"))
    )


def is_finite(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def test_cover_tree_levels_satisfy_nesting_covering_and_separation():
    points = random_unit_vectors(1, 200, 4)
    levels = build_levels(points)
    for depth, (parents, centres) in enumerate(itertools.pairwise(levels[:12]), 1):
        radius = 2 * 0.5**depth
        assert set(parents) <= set(centres)
        assert (np.linalg.norm(points - points[centres], axis=1) <= radius + 1e-9).all()
        for x, y in itertools.combinations(set(centres), 2):
            assert (
                parents[x] != parents[y]
                or np.linalg.norm(points[x] - points[y]) > radius
            )


@pytest.mark.parametrize("min_cosine", [0.2, 0.93, 0.9999])
@pytest.mark.parametrize(("dimensions", "split"), [(2, 1), (3, 120), (64, 150)])
def test_cover_tree_close_pairs_match_brute_force(dimensions, split, min_cosine):
    subsets = np.split(random_unit_vectors(dimensions, 300, dimensions), [split])
    left, right = (CoverTree(points, build_levels(points)) for points in subsets)
    for tree, select_pairs in (
        (right, np.asarray),
        (left, lambda is_close: np.triu(is_close, 1)),
    ):
        expected = np.argwhere(
            select_pairs(left.points @ tree.points.T >= min_cosine)
        ).tolist()
        assert (
            sorted(np.column_stack(left.close_pairs(tree, min_cosine)).tolist())
            == expected
        )


@pytest.mark.parametrize("seed", range(20))
def test_spanning_edges_merge_components_across_batches(seed):
    rng = np.random.default_rng(seed)
    nodes = [bytes([node_id]) for node_id in rng.permutation(60)]
    pairs = rng.permutation(list(itertools.combinations(range(60), 2)))[:45]
    edges = set(map(frozenset, pairs.tolist()))
    components = connected_components(nodes, lambda x, y: frozenset((x, y)) in edges)
    expected = [(node, root, n) for node, (root, n) in zip(nodes, components) if n]
    batches = (batch.T for batch in np.split(pairs, [0, 1, 10, 30]))
    actual = build_spanning_edges(nodes, np.ones(60, np.int64), batches)
    assert list(zip(*actual.values(), strict=True)) == expected


@pytest.mark.parametrize(
    ("block_rows", "grove_trees", "within"),
    [(7, 1, "label"), (4, 3, "label"), (1, 16, None), (1024, 16, None)],
)
def test_near_duplicates_match_brute_force(spark, block_rows, grove_trees, within):
    rows = make_edge_case_vectors()
    normalized = [
        np.divide(v, math.hypot(*v)) if is_finite(v) and any(v) else ()
        for *_, v in rows
    ]

    def is_near_duplicate(x, y):
        same_group = not within or rows[x][1] == rows[y][1] is not None
        return (
            same_group
            and len(normalized[x]) == len(normalized[y]) > 0
            and normalized[x] @ normalized[y] >= 0.93
        )

    ids = [row[0] for row in rows]
    expected = [
        (i, n, root, i == root)
        for i, (root, n) in zip(ids, connected_components(ids, is_near_duplicate))
    ]
    actual = find_near_duplicate_vectors(
        embeddings(spark, rows), 0.93, within, block_rows, grove_trees
    )
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_score_bounds_hold_and_prune_most_exact_vector_reads():
    class ReadCounter:
        reads = 0

        def __getitem__(self, indices):
            self.reads += len(indices)
            return vectors[indices]

    vectors = np.random.default_rng(3).normal(0, 128, (4000, 64)).astype(np.int64)
    approx_file = ApproximationFile.build(np.arange(4000), vectors)._replace(
        exact=ReadCounter()
    )
    lower, upper = next(approx_file.score_bounds(vectors[:1]))
    scores = vectors @ vectors[0]
    assert ((lower <= scores) & (scores <= upper)).all()
    ids, _ = approx_file.best(0, vectors[0], lower, upper, 10)
    assert ids.tolist() == np.argsort(-scores, kind="stable")[1:11].tolist()
    assert approx_file.exact.reads < 200


@pytest.mark.parametrize("largest", [1, 127, 128, 32_768, 1 << 30])
def test_top_k_hits_merge_across_pages_and_break_ties_by_id(largest):
    rng = np.random.default_rng(largest)
    ids = rng.permutation(300)
    vectors = rng.choice([-largest, 0, largest], (300, 4))
    hits = TopKHits()
    for page in np.split(np.arange(300), [3, 7, 150]):
        approx_file = ApproximationFile.build(ids[page], vectors[page])
        serialized = {
            name: array.tobytes() for name, array in approx_file._asdict().items()
        }
        loaded = ApproximationFile.load(serialized | {"dimensions": 4})
        hits = loaded.best(
            ids[0], vectors[0], *next(loaded.score_bounds(vectors[:1])), 10, hits
        )
    expected = sorted(zip(-(vectors[1:] @ vectors[0]), ids[1:], strict=True))[:10]
    assert list(zip(-hits.scores, hits.ids, strict=True)) == expected


@pytest.mark.parametrize(("page_rows", "block_queries"), [(16, 10), (8192, 4096)])
def test_top_k_search_matches_brute_force(spark, page_rows, block_queries):
    rows = make_edge_case_vectors()
    valid_rows = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, _, vector in rows
        if vec_id is not None and is_finite(vector)
    ]
    expected = []
    for query_id, query in {row for row in valid_rows if row[0] % 3 == 0}:
        candidates = [
            row
            for row in valid_rows
            if row[0] != query_id and len(row[1]) == len(query)
        ]
        hits = sorted(
            (-math.sumprod(query, vector), vec_id) for vec_id, vector in candidates
        )[:10]
        expected += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(hits, 1)
        ]

    df = embeddings(spark, [*rows, (600, 0, [1e30, 1.0, 1.0])])
    df = df.withColumn("vector", quantize(col("embedding"), 1024))
    actual = top_k(df.where("vec_id % 3 = 0"), df, 10, page_rows, block_queries)
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    df = embeddings(spark, []).withColumn("vector", quantize(col("embedding"), 1024))
    assert (
        sorted_tuples(find_near_duplicate_vectors(df, 0.93))
        == sorted_tuples(top_k(df, df, 10))
        == []
    )
