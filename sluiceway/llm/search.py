"""Exact top-k inner product search using vector-approximation files (VA-files).

Follows Weber, Schek and Blott, "A quantitative analysis and performance study for
similarity-search methods in high-dimensional spaces" (1998), with the negated inner product as the
distance. Vectors are partitioned into pages, pages into shards (the `shelf` column) and queries
into blocks, all of bounded size. A task searches one shard for one query block, using hits from
earlier pages to prune most vectors in later ones. Neither side is broadcast or collected.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from sluiceway.llm.arrays import lengths_to_run_ids
from sluiceway.llm.tasks import (
    Columns,
    repartition_evenly,
    map_cogroups,
    map_groups,
    stage,
)

_NUM_CELLS = 64
_QUERY_BATCH_SIZE = 128
_COMPONENTS_PER_SHARD = 1 << 23
# Below this squared norm, no inner product or partial sum can overflow a long.
_MAX_SQUARED_LENGTH = 9e18
# Bounds are computed in floating point, so each cell is widened by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-9

_PAGE_SCHEMA = (
    "page long, dimensions int, ids binary, marks binary, cells binary, exact binary"
)
_HIT_SCHEMA = "query_id long, version long, vec_id long, score long"


class TopKHits(NamedTuple):
    """The ids and scores of the current top-k vectors, in descending score order."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`; return null if any is null or non-finite."""
    values = embedding.cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(values, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    rows_per_page: int = 8192,
    queries_per_block: int = 4096,
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and an integer `vector`. A query is compared with every vector of the
    same dimension and a different id, and ties go to the smaller `vec_id`. Duplicate vector rows
    count as separate hits, while queries are deduplicated. A query with no candidates yields no rows.

    Rows are skipped if their id or vector is null, or the vector is empty, has a null component
    or has a norm large enough to overflow a score. Other columns are dropped. `rows_per_page` and
    `queries_per_block` control task size and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    # Unique row ids spread even duplicate rows across pages; staging keeps them stable on retry.
    vectors = stage(
        _filter_valid_vectors(vectors).withColumn(
            "serial", monotonically_increasing_id()
        ),
        "vectors",
    )
    queries = stage(_filter_valid_vectors(queries).distinct(), "queries")
    num_rows, num_components = vectors.agg(count("*"), F.sum(size("vector"))).first()
    num_pages = math.ceil(num_rows / rows_per_page) or 1
    num_blocks = math.ceil(queries.count() / queries_per_block) or 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        num_pages,
        math.ceil(
            max((num_components or 0) / _COMPONENTS_PER_SHARD, parallelism / num_blocks)
        ),
    )

    def replicate_across_tiles(
        df: DataFrame, col_name: str, num_replicas: int
    ) -> DataFrame:
        replicated_df = df.withColumn(
            col_name, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tiled_df = replicated_df.withColumn(
            "tile", col("shelf").cast("long") * num_blocks + col("block")
        )
        return repartition_evenly(tiled_df, "tile", num_shards * num_blocks)

    query_hash = xxhash64("vec_id", "vector")
    paged_df = vectors.withColumns(
        {"page": pmod(xxhash64("serial"), lit(num_pages)), "dimensions": size("vector")}
    )
    va_files = map_groups(
        paged_df, ["page", "dimensions"], _approximate_page, _PAGE_SCHEMA
    )
    query_blocks = queries.withColumns(
        {"version": query_hash, "block": pmod(query_hash, lit(num_blocks))}
    )
    hits = map_cogroups(
        replicate_across_tiles(
            va_files.withColumn("shelf", col("page") % num_shards), "block", num_blocks
        ),
        replicate_across_tiles(query_blocks, "shelf", num_shards),
        ["lane", "tile"],
        lambda shard, query_block: _search_tile(shard, query_block, k),
        _HIT_SCHEMA,
    )
    rank_window = Window.partitionBy("query_id", "version").orderBy(
        desc("score"), "vec_id"
    )
    ranked_df = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class ApproximationFile(NamedTuple):
    """A page of exact vectors and their approximations, a one-byte cell index per dimension."""

    ids: np.ndarray
    marks: np.ndarray
    """Lower bounds indexed by cell and dimension; the final row holds the last cells' upper bounds."""
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "ApproximationFile":
        """Build a VA-file by binning each dimension into equal-frequency cells."""
        boundaries = np.sort(vectors, axis=0)[
            np.linspace(0, len(ids) - 1, _NUM_CELLS + 1).astype(int)
        ]
        cells = [
            np.searchsorted(edges[1:-1], values)
            for edges, values in zip(boundaries.T, vectors.T)
        ]
        min_dtype = np.min_scalar_type(-np.abs(vectors).max() - 1)
        return cls(
            ids,
            boundaries,
            np.column_stack(cells).astype(np.uint8),
            vectors.astype(min_dtype),
        )

    @classmethod
    def load(cls, row: dict) -> "ApproximationFile":
        """Deserialize a page from a row holding its `dimensions` and the bytes of each field."""
        exact_dtype = f"i{len(row['exact']) // len(row['cells'])}"
        dtypes = {"marks": np.int64, "cells": np.uint8, "exact": exact_dtype}
        flat_arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()
        )
        matrices = (array.reshape(-1, row["dimensions"]) for array in flat_arrays)
        return cls(np.frombuffer(row["ids"], np.int64), *matrices)

    def score_bounds(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's lower and upper score bounds for every vector, using only the cells."""
        low = np.take_along_axis(self.marks[:-1], self.cells, axis=0).astype(float)
        high = np.take_along_axis(self.marks[1:], self.cells, axis=0).astype(float)
        midpoint = (low + high) / 2
        half_width = (high - low) / 2 + _ROUNDING_TOLERANCE * (abs(low) + abs(high))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[start : start + _QUERY_BATCH_SIZE].astype(float)
            estimate = batch @ midpoint.T
            max_error = abs(batch) @ half_width.T
            yield from zip(estimate - max_error, estimate + max_error, strict=True)

    def best(
        self,
        query_id: int,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        previous_hits: TopKHits = TopKHits(),
    ) -> TopKHits:
        """Return the top `k` hits across this page and `previous_hits`.

        Exact scoring stops once no remaining candidate can enter the top `k`.
        """
        ids, scores = previous_hits
        threshold = scores[-1] if len(scores) == k else -np.inf
        candidates = np.flatnonzero(
            (self.ids != query_id) & (upper_bounds >= threshold)
        )
        if len(candidates) > k:
            candidates = candidates[
                upper_bounds[candidates]
                >= np.partition(lower_bounds[candidates], -k)[-k]
            ]
        candidates = candidates[np.argsort(-upper_bounds[candidates])]

        batch_size = k
        while len(candidates) and (
            len(ids) < k or upper_bounds[candidates[0]] >= scores[-1]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self.exact[batch] @ query)
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return TopKHits(ids, scores)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    filtered_df = typed_df.where("vec_id IS NOT NULL AND size(vector) > 0")
    return filtered_df.where(squared_norm < _MAX_SQUARED_LENGTH)


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def _approximate_page(page: pa.Table) -> Columns:
    vectors = _to_matrix(page["vector"], page["dimensions"][0].as_py())
    va_file = ApproximationFile.build(page["vec_id"].to_numpy(), vectors)
    serialized = {name: [array.tobytes()] for name, array in va_file._asdict().items()}
    return serialized | {"page": page["page"][:1], "dimensions": page["dimensions"][:1]}


def _search_tile(shard: pa.Table, query_block: pa.Table, k: int) -> Columns:
    query_ids = query_block["vec_id"].to_numpy()
    query_hashes = query_block["version"].to_numpy()
    query_dims = query_block["vector"].combine_chunks().value_lengths().to_numpy()
    hits = [TopKHits()] * len(query_block)
    for page_index in range(len(shard)):
        (row,) = shard.slice(page_index, 1).to_pylist()
        va_file = ApproximationFile.load(row)
        matching_indices = np.flatnonzero(query_dims == row["dimensions"])
        queries = _to_matrix(
            query_block["vector"].take(matching_indices), row["dimensions"]
        )
        for i, query, bounds in zip(
            matching_indices, queries, va_file.score_bounds(queries), strict=True
        ):
            hits[i] = va_file.best(query_ids[i], query, *bounds, k, hits[i])

    query_indices = lengths_to_run_ids(
        np.array([len(query_hits.ids) for query_hits in hits], np.int64)
    )
    ids, scores = map(np.concatenate, zip(TopKHits(), *hits, strict=True))
    keys = {
        "query_id": query_ids[query_indices],
        "version": query_hashes[query_indices],
    }
    return keys | {"vec_id": ids, "score": scores}
