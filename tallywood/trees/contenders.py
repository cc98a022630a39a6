"""Find the best cut between a node's histogram bins, and the bins that may contain a better one.

Each histogram row is a bin of one feature, spanning `low` to `high`. For each class count and for
the point count, `in_*` is the count inside the bin, and `before_*` and `after_*` are the counts
below and above it. Bins can therefore be evaluated independently, without loading the full
histogram into memory. A cut's cost is the total weighted impurity of its two sides, and
`least_cost` is the lowest cost found so far.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallywood.trees.impurity import TIE_TOLERANCE, Criterion
from tallywood.trees.settings import TreeSettings


def filter_candidate_bins(
    batches: Iterable[pa.RecordBatch],
    weight_columns: Sequence[str],
    settings: TreeSettings,
    impurity_floor: float,
    retained_features: Sequence[int] = (),
) -> Iterator[pa.RecordBatch]:
    """Yield the bin with the best upper cut (`is_best`) and bins that may improve it (`is_open`).

    `weight_columns` names the class counts followed by the point count. Bins may arrive in any
    order; only the current candidates stay in memory, and they are re-evaluated with each batch.
    At least one bin is flagged `is_kept` to preserve the node's counts. All other bins of
    `retained_features` are also yielded.
    """
    candidates: list[pa.RecordBatch] = []
    for batch in batches:
        bins = pa.Table.from_batches([*candidates, batch])
        bins = _flag_candidate_bins(bins, weight_columns, settings, impurity_floor)
        is_kept = bins["is_kept"].to_numpy()
        yield from bins.filter(
            ~is_kept & np.isin(bins["feature"], retained_features)
        ).to_batches()
        candidates = bins.filter(is_kept).to_batches()
    yield from candidates


def _flag_candidate_bins(
    bins: pa.Table,
    weight_columns: Sequence[str],
    settings: TreeSettings,
    impurity_floor: float,
) -> pa.Table:
    bins = bins.sort_by([("feature", "ascending"), ("low", "ascending")])
    before, inside, after = (
        _stack_weights(bins, p, weight_columns[:-1]) for p in ("before", "in", "after")
    )
    criterion = settings.impurity
    left = before + inside
    total = (left + after)[:, :1]
    tie_tolerance = TIE_TOLERANCE * total.sum()
    is_best, is_open = np.zeros((2, len(bins)), dtype=bool)
    least_cost = bins["least_cost"].to_numpy().min()

    if criterion.weighted(total)[0] > impurity_floor:
        is_valid = (
            np.minimum(left.sum(axis=0), after.sum(axis=0)) >= settings.min_leaf_rows
        )
        cost = np.where(
            is_valid, criterion.weighted(left) + criterion.weighted(after), np.inf
        )
        least_cost = min(least_cost, cost.min())
        near_best = np.flatnonzero(is_valid & (cost <= least_cost + tie_tolerance))
        if len(near_best):
            is_best[
                near_best[criterion.first_best(left[:, near_best], after[:, near_best])]
            ] = True
        cost_limit = least_cost * (1 - settings.tolerance) + tie_tolerance
        is_splittable = bins["low"].to_numpy() < bins["high"].to_numpy()
        is_open = is_splittable & (
            _cost_lower_bound(criterion, before, inside, after) <= cost_limit
        )

    is_kept = is_best | is_open
    is_kept[0] |= not is_kept.any()
    least_costs = np.full(len(bins), least_cost)
    updates = {
        "least_cost": least_costs,
        "is_best": is_best,
        "is_open": is_open,
        "is_kept": is_kept,
    }
    return _with_columns(bins, updates)


def _cost_lower_bound(
    criterion: Criterion, before: np.ndarray, inside: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the cost of any cut inside each bin.

    Weighted impurity is concave in the class counts. Each row therefore adds at least the average
    per-row cost of adding the entire bin to the cheaper side, if all its rows had that row's class.
    """
    n_rows = inside.sum(axis=0)
    side_costs = [(side, criterion.weighted(side)) for side in (before, after)]
    bound = sum(cost for _, cost in side_costs)
    for one_hot, class_count in zip(np.eye(len(inside), dtype=int), inside):
        pure_bin = np.outer(one_hot, n_rows)
        cost_increases = (
            criterion.weighted(side + pure_bin) - cost for side, cost in side_costs
        )
        bound += np.minimum(*cost_increases) * class_count / n_rows
    return bound


def _stack_weights(
    bins: pa.Table, prefix: str, weight_columns: Sequence[str]
) -> np.ndarray:
    return np.stack([bins[f"{prefix}_{name}"].to_numpy() for name in weight_columns])


def _with_columns(table: pa.Table, columns: dict[str, np.ndarray]) -> pa.Table:
    return pa.table(
        dict(zip(table.column_names, table.columns)) | columns, schema=table.schema
    )
