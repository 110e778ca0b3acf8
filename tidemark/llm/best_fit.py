"""Best-fit decreasing bin packing within a single task, with lower bounds for measuring packing quality."""

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


class BinCapacityIndex:
    """Index of open bins by remaining capacity.

    Uses a segment tree with one leaf per capacity value. Each node stores the largest remaining capacity of any bin
    in its subtree, so a best-fit lookup takes ``log(capacity)`` steps regardless of the number of open bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        largest = self._largest
        node = self._leaves + remaining
        while node and largest[node] < remaining:
            largest[node] = remaining
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``length`` and return its ID and remaining capacity, or None if no bin fits."""
        largest, node = self._largest, 1
        if largest[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            largest[node] = 0
            while (node := node >> 1) and largest[node] == remaining:
                largest[node] = max(largest[2 * node], largest[2 * node + 1])
        return bin_id, remaining


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin ID and its offset within that bin.

    Lengths must be between 1 and ``capacity``. Items of equal length are packed in input order.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins = BinCapacityIndex(capacity)
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins += bin_id == num_bins
        bin_ids[item], offsets[item] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms lengths so that items that fit in one bin still do, which makes the
    transformed total a valid bound just like the original total. This takes the best bound over two families from
    Fekete and Schepers and all their compositions. One rounds down to multiples of ``1 / k``; the other drops items
    below a threshold and counts items larger than ``capacity - threshold`` as full bins.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bin_counts = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    functions = [(sizes, capacity)]
    for k in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1):
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        functions.append(
            (np.where(remainder == 0, k * sizes, quotient * capacity), k * capacity)
        )
    best_bound = 0
    for values, scaled_capacity in functions:
        prefix_sums = np.concatenate([[0], np.cumsum(values * counts)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        best_bound = max(
            best_bound,
            int((full_bin_counts - (-medium_item_totals // scaled_capacity)).max()),
        )
    return best_bound
