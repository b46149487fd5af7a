"""Cover trees over unit vectors, with a dual-tree traversal to find all similar pairs.

See Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor" (2006).
"""

from typing import NamedTuple

import numpy as np

from sluiceway.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)

# At this depth the radius is under 1e-6, and all remaining points become leaves.
_MAX_LEVELS = 22
# Distances from inner products lose half their precision near zero, so widen bounds by this much.
ROUNDING_TOLERANCE = 1e-6
# Use a full matrix product when the requested pairs make up at least this fraction of it.
_DENSITY_THRESHOLD = 1 / 32


class _Level(NamedTuple):
    """The nodes of one tree level, each identified by the index of its centre point."""

    radius: np.ndarray
    """Distance from each node to its farthest descendant."""
    siblings: np.ndarray
    """Node indices sorted by parent."""
    first_child: np.ndarray
    """Offset into `siblings` of the first child of each node in the parent level."""


def build_levels(points: np.ndarray) -> np.ndarray:
    """Return the index of the centre that covers each point at each level.

    The root covers the sphere with radius 2 and each level halves the radius. A centre remains a
    centre on all lower levels, and siblings are farther apart than their level's radius.
    """
    cosines = points @ points.T
    point_ids = np.arange(len(points), dtype=np.int32)
    levels = [np.zeros_like(point_ids)]
    while (levels[-1] != point_ids).any() and len(levels) < _MAX_LEVELS:
        parents = levels[-1]
        min_cosine = 1 - 2 * 0.25 ** len(levels)
        centres = point_ids.copy()
        for parent in distinct(parents[parents != point_ids]):
            uncovered = np.flatnonzero(parents == parent)
            while len(uncovered) > 1:
                centre, uncovered = uncovered[0], uncovered[1:]
                is_covered = cosines[centre, uncovered] >= min_cosine
                centres[uncovered[is_covered]] = centre
                uncovered = uncovered[~is_covered]
        levels.append(centres)
    return np.array([*levels[:-1], point_ids])


class CoverTree:
    """A cover tree built from `build_levels` output, with each node's exact covering radius."""

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        self.points = points
        self._levels = [
            self._describe(parents, centres)
            for parents, centres in zip(
                [levels[0], *levels], [*levels, levels[-1]], strict=True
            )
        ]

    @property
    def radius(self) -> float:
        """Maximum distance from the root (the first point) to any point."""
        return float(self._levels[0].radius[0])

    def close_pairs(
        self, other: "CoverTree", min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return exactly the index pairs across two trees with cosine similarity >= `min_cosine`.

        Both trees are traversed together. A node pair and its descendants are pruned when the
        distance between the centres exceeds the sum of both radii and the distance threshold.
        A self-join returns each pair of distinct points once.
        """
        max_distance = cosine_to_distance(min_cosine) + ROUNDING_TOLERANCE
        left, right, cosines = self._below_roots(other, max_distance)
        for depth in range(2, max(len(self._levels), len(other._levels)) - 1):
            left_level = self._level(depth)
            right_level = other._level(depth)
            left, right = _expand_to_children(left, right, left_level)
            right, left = _expand_to_children(right, left, right_level)
            cosines = _compute_pair_cosines(self.points, other.points, left, right)
            is_candidate = (
                cosine_to_distance(cosines)
                <= max_distance + left_level.radius[left] + right_level.radius[right]
            )
            left = left[is_candidate]
            right = right[is_candidate]
            cosines = cosines[is_candidate]
        is_match = (cosines >= min_cosine) & ((left < right) | (other is not self))
        return left[is_match], right[is_match]

    def _below_roots(
        self, other: "CoverTree", max_distance: float
    ) -> tuple[np.ndarray, ...]:
        """Return candidate pairs of the roots' children and the cosines of their centres.

        In high dimensions most points are children of the root, so this step is one matrix product.
        """
        left_level = self._level(1)
        right_level = other._level(1)
        left = left_level.siblings
        right = right_level.siblings
        if (
            cosine_to_distance(self.points[0] @ other.points[0])
            > max_distance + self.radius + other.radius
        ):
            return left[:0], right[:0], np.empty(0)
        cosines = self.points[left] @ other.points[right].T
        distance_bounds = max_distance + left_level.radius[left, None]
        is_candidate = cosines >= _distance_to_cosine(distance_bounds)
        nonzero_radius_cols = np.flatnonzero(right_level.radius[right])
        is_candidate[:, nonzero_radius_cols] = cosines[
            :, nonzero_radius_cols
        ] >= _distance_to_cosine(
            distance_bounds + right_level.radius[right[nonzero_radius_cols]]
        )
        rows, cols = np.divmod(np.flatnonzero(is_candidate), len(right))
        return left[rows], right[cols], cosines[rows, cols]

    def _level(self, depth: int) -> _Level:
        """Return the level at `depth`, clamped to the last, where each leaf is its own child."""
        return self._levels[min(depth, len(self._levels) - 1)]

    def _describe(self, parents: np.ndarray, centres: np.ndarray) -> _Level:
        radius = np.zeros(len(centres))
        covered = np.flatnonzero(centres != np.arange(len(centres)))
        deltas = self.points[covered] - self.points[centres[covered]]
        np.maximum.at(radius, centres[covered], np.linalg.norm(deltas, axis=1))
        nodes = distinct(centres)
        siblings = nodes[np.argsort(parents[nodes], kind="stable")].astype(np.int64)
        return _Level(
            radius,
            siblings,
            lengths_to_offsets(np.bincount(parents[nodes], None, len(centres))),
        )


def cosine_to_distance(cosine):
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _distance_to_cosine(distance: np.ndarray) -> np.ndarray:
    """Convert Euclidean distance to cosine similarity; the inverse of `cosine_to_distance`."""
    return 1 - distance**2 / 2


def _expand_to_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: _Level
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(child_level.first_child)[nodes]
    return (
        child_level.siblings[concat_ranges(child_level.first_child[nodes], counts)],
        paired_nodes[lengths_to_run_ids(counts)],
    )


def _compute_pair_cosines(
    left: np.ndarray, right: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
) -> np.ndarray:
    if len(left_ids) >= _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[left_ids, right_ids]
    return np.einsum("ij,ij->i", left[left_ids], right[right_ids])
