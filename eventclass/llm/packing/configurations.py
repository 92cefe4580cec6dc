"""Bin packing for a few distinct item sizes, using the configuration linear programme (Gilmore and Gomory, 1961)."""

import numpy as np

_EPSILON = 1e-12
_MIN_GAIN = 1e-7
# Stop once the solution is provably within this relative gap of the optimum, or within one bin.
_GAP_TOLERANCE = 3e-4
_MAX_PRICING_ROUNDS = 400
_PIVOTS_PER_PRICING = 64


def optimise_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations (rows of item counts per size) and the fractional number of bins that use each.

    Uses the revised simplex method with column generation: there are too many configurations to enumerate, so a
    knapsack subproblem generates new ones.
    """
    basis = np.diag(capacity // sizes).astype(np.float64)
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands by far less than one item, since equal demands would cause stalling on degenerate bases.
    bin_counts = basis_inv @ (
        demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        dual_prices = np.append(basis_inv.sum(axis=0), 0)
        candidates = _solve_pricing_problem(sizes, dual_prices[:-1], capacity)
        lower_bound = max(
            lower_bound, bin_counts.sum() / dual_prices[candidates].sum(axis=1).max()
        )
        if bin_counts.sum() - lower_bound <= max(1, _GAP_TOLERANCE * lower_bound):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            candidate_values = dual_prices[candidates].sum(axis=1)
            if candidate_values.max() <= 1 + _MIN_GAIN:
                break
            entering = candidates[candidate_values.argmax()]
            entering = entering[entering < len(sizes)]
            direction = basis_inv[:, entering].sum(axis=1)
            leaving = np.where(
                direction > _MIN_GAIN, bin_counts / direction.clip(_MIN_GAIN), np.inf
            ).argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = bin_counts[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            dual_prices[:-1] -= (candidate_values.max() - 1) * pivot_row
            bin_counts = (bin_counts - direction * step).clip(0)
            basis_inv[leaving], bin_counts[leaving], basis[leaving] = (
                pivot_row,
                step,
                np.bincount(entering, minlength=len(sizes)),
            )
    return basis.astype(np.int64), bin_counts


def _solve_pricing_problem(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, find the configuration with the highest total dual price that contains an item of that size.

    Each configuration is a row of indices into ``sizes``, padded with ``len(sizes)``.
    """
    min_size = sizes.min()
    # The lower half of the table represents negative remaining capacity, which is infeasible.
    best_value = np.append(np.full(capacity, -np.inf), np.zeros(capacity + 1))
    best_item = np.zeros(capacity + 1, np.int64)
    for start in range(min_size, capacity - min_size + 1, min_size):
        remaining = np.arange(start, start + min_size)
        totals = best_value[capacity + remaining[:, None] - sizes] + dual_prices
        best_item[remaining], best_value[capacity + remaining] = totals.argmax(
            axis=1
        ), totals.max(axis=1).clip(0)
    items = [np.arange(len(sizes))]
    remaining = capacity - sizes
    while (can_extend := best_value[capacity + remaining] > 0).any():
        items.append(np.where(can_extend, best_item[remaining], len(sizes)))
        remaining = remaining - can_extend * sizes[best_item[remaining]]
    return np.column_stack(items)
