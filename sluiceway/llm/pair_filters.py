"""Find similar pairs among a bounded number of shingle sets.

Candidate pairs are pruned one tile at a time with the filters of Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection" (2008). The remaining pairs are verified exactly.
"""

from fractions import Fraction

import numpy as np

from sluiceway.llm.arrays import lengths_to_offsets, lengths_to_run_ids
from sluiceway.llm.shingles import prefix_length

_SUFFIX_PARTS = 4
_WORD_BATCH_SIZE = 1 << 20


class RankedSets:
    """Sets represented by their `sizes` and the sorted ranks of their potentially shared elements.

    Omitted elements are the rarest, so they sort first and only offset the other positions.
    """

    def __init__(
        self, sizes: np.ndarray, shared: list[np.ndarray], threshold: Fraction
    ):
        self._sizes, self._threshold = sizes, threshold
        lengths = np.array([len(ranks) for ranks in shared])
        offsets = lengths_to_offsets(lengths)
        self._owner = lengths_to_run_ids(lengths)
        self._ends = offsets[1:]
        self._suffix = (
            offsets[:-1] + prefix_length(sizes, threshold) - (sizes - lengths)
        )
        _, self._element = np.unique(np.concatenate(shared), return_inverse=True)
        self._lookup = self._owner * len(self._element) + self._element

    def similar(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs x < y from `left` and `right` that meet the Jaccard threshold."""
        x, y = self._within_length(left, right)
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = -(
            -numerator * (self._sizes[x] + self._sizes[y]) // (numerator + denominator)
        )

        in_prefix = np.arange(len(self._element)) < self._suffix[self._owner]
        overlap = self._overlap(x, y, in_prefix)
        x, y, min_overlap, overlap = (
            values[overlap > 0] for values in (x, y, min_overlap, overlap)
        )

        for upper_bound in (self._positional_bound, self._suffix_bound):
            is_candidate = overlap + upper_bound(x, y) >= min_overlap
            x, y, min_overlap, overlap = (
                values[is_candidate] for values in (x, y, min_overlap, overlap)
            )

        verified = self._overlap(x, y, np.ones_like(in_prefix)) >= min_overlap
        return x[verified], y[verified]

    def _within_length(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        numerator, denominator = self._threshold.as_integer_ratio()
        left_sizes = self._sizes[left, None]
        right_sizes = self._sizes[right]
        length_mask = denominator * np.minimum(
            left_sizes, right_sizes
        ) >= numerator * np.maximum(left_sizes, right_sizes)
        rows, columns = np.nonzero(length_mask & (left[:, None] < right))
        return left[rows], right[columns]

    def _positional_bound(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Bound the overlap after the earlier-ending prefix by the size of the smaller remainder."""
        x_start, y_start = self._remainders(x, y)
        return np.minimum(self._ends[x] - x_start, self._ends[y] - y_start)

    def _suffix_bound(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Partition both remainders at a few pivots from `x` and sum each part's positional bound."""
        x_start, y_start = self._remainders(x, y)
        bound = 0
        for remaining_parts in range(_SUFFIX_PARTS, 0, -1):
            x_end = x_start + (self._ends[x] - x_start) // remaining_parts
            y_end = np.where(
                x_end > x_start, self._after(y, self._element[x_end - 1]), y_start
            )
            bound += np.minimum(x_end - x_start, y_end - y_start)
            x_start, y_start = x_end, y_end
        return bound

    def _remainders(
        self, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        last_in_prefix = self._element[self._suffix - 1]
        last_compared = np.minimum(last_in_prefix[x], last_in_prefix[y])
        return self._after(x, last_compared), self._after(y, last_compared)

    def _after(self, set_ids: np.ndarray, elements: np.ndarray) -> np.ndarray:
        """Return the position of each set's first element greater than the given one."""
        return np.searchsorted(
            self._lookup, set_ids * len(self._element) + elements, side="right"
        )

    def _overlap(self, x: np.ndarray, y: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Count each pair's common elements among those in `mask`, using bitset intersection."""
        set_ids = self._owner[mask]
        elements = self._element[mask]
        is_shared = np.bincount(elements) > 1
        set_ids = set_ids[is_shared[elements]]
        bit = (np.cumsum(is_shared) - 1)[elements[is_shared[elements]]]
        bitsets = np.zeros((len(self._sizes), is_shared.sum() // 64 + 1), np.uint64)
        np.add.at(
            bitsets, (set_ids, bit // 64), np.uint64(1) << (bit % 64).astype(np.uint64)
        )

        overlap = np.empty(len(x), np.int64)
        batch_size = _WORD_BATCH_SIZE // bitsets.shape[1] + 1
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(x), batch_size)
        ):
            overlap[batch] = np.bitwise_count(
                bitsets[x[batch]] & bitsets[y[batch]]
            ).sum(axis=1)
        return overlap
