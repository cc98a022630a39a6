"""Impurity criteria. A node's *weighted* impurity is its row count times its impurity.

The split search uses floating point. Splits within `TIE_TOLERANCE` per row of the best are
compared again using exact gains, so rounding error never breaks a tie between equal splits.
"""

from collections.abc import Sequence
from decimal import Context

import numpy as np

from tallywood.functions.sql import Sql

TIE_TOLERANCE = 1e-13

# Exact gains are fixed-point integers scaled by this factor. Their sums and means, once rounded to
# a double, are equal whenever the true values are.
GAIN_SCALE = 1 << 200

# Each scaled entropy term is truncated to an integer, so equal gains may differ by a few units.
_ENTROPY_ERROR = 1 << 16


class Gini:
    """Gini impurity: one minus the sum of the squared class proportions."""

    name = "gini"

    def weighted_sql(self, counts: Sequence[Sql], n_rows: Sql) -> Sql:
        """Build SQL for the weighted impurity of class counts that sum to `n_rows`."""
        numerator = " + ".join(
            f"double({count}) * ({n_rows} - {count})" for count in counts
        )
        return f"(({numerator}) / greatest({n_rows}, 1))"

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        """Return the weighted impurity of each column of class counts."""
        n_rows = counts.sum(axis=0, dtype=float)
        return (counts * (n_rows - counts)).sum(axis=0) / np.maximum(n_rows, 1)

    def gain_sql(
        self, left: Sequence[Sql], n_left: Sql, right: Sequence[Sql], n_right: Sql
    ) -> Sql:
        """Build SQL for a split's weighted impurity decrease, exactly 0 when there is no gain."""
        diffs = (
            f"double({a}) * {n_right} - double({b}) * {n_left}"
            for a, b in zip(left, right)
        )
        squares = " + ".join(f"pow({diff}, 2)" for diff in diffs)
        return (
            f"(({squares}) / (double({n_left}) * {n_right} * ({n_left} + {n_right})))"
        )

    def exact_gain(self, left: Sequence[int], right: Sequence[int]) -> int:
        """Return a split's weighted impurity decrease, scaled by `GAIN_SCALE`."""
        n_left, n_right = sum(left), sum(right)
        squares = sum((a * n_right - b * n_left) ** 2 for a, b in zip(left, right))
        return squares * GAIN_SCALE // (n_left * n_right * (n_left + n_right))

    def first_best(self, left: np.ndarray, right: np.ndarray) -> int:
        """Return the column index of the first near-tied split with the highest exact gain."""
        gains = list(map(self.exact_gain, left.T.tolist(), right.T.tolist()))
        return gains.index(max(gains))

    def close_means_equal(self, n_rows: np.ndarray) -> np.ndarray:
        """Flag nodes small enough that unequal gains always differ by more than the tolerance."""
        return 16 / n_rows.astype(float) ** 4 > 2 * TIE_TOLERANCE * n_rows


class Entropy:
    """Shannon entropy of the class proportions, in bits."""

    name = "entropy"

    def __init__(self) -> None:
        self._known_terms = {0: 0}

    def weighted_sql(self, counts: Sequence[Sql], n_rows: Sql) -> Sql:
        """Build SQL for the weighted impurity of class counts that sum to `n_rows`."""
        terms = (
            f"IF({count} > 0, {count} * log2({n_rows} / {count}), 0D)"
            for count in counts
        )
        return f"({' + '.join(terms)})"

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        """Return the weighted impurity of each column of class counts."""
        n_rows = np.maximum(counts.sum(axis=0), 1)
        return (counts * np.log2(n_rows / np.maximum(counts, 1))).sum(axis=0)

    def gain_sql(
        self, left: Sequence[Sql], n_left: Sql, right: Sequence[Sql], n_right: Sql
    ) -> Sql:
        """Build SQL for a split's weighted impurity decrease, exactly 0 when there is no gain."""
        terms = (
            f"IF({count} > 0, {count} * log2(double({count}) * ({n_left} + {n_right})"
            f" / (double({n_side}) * ({a} + {b}))), 0D)"
            for a, b in zip(left, right)
            for count, n_side in ((a, n_left), (b, n_right))
        )
        return f"greatest({' + '.join(terms)}, 0D)"

    def exact_gain(self, left: Sequence[int], right: Sequence[int]) -> int:
        """Return a split's weighted impurity decrease, scaled by `GAIN_SCALE`."""
        n_left, n_right = sum(left), sum(right)
        if all(a * n_right == b * n_left for a, b in zip(left, right)):
            return 0
        parent = [a + b for a, b in zip(left, right)]
        return self._weighted(parent) - self._weighted(left) - self._weighted(right)

    def _weighted(self, counts: Sequence[int]) -> int:
        return self._term(sum(counts)) - sum(map(self._term, counts))

    def _term(self, count: int) -> int:
        if count not in self._known_terms:
            context = Context(prec=90)
            log2_count = context.divide(context.ln(count), context.ln(2))
            self._known_terms[count] = int(
                context.multiply(log2_count, count * GAIN_SCALE)
            )
        return self._known_terms[count]

    def first_best(self, left: np.ndarray, right: np.ndarray) -> int:
        """Return the column index of the first near-tied split with the highest exact gain."""
        gains = list(map(self.exact_gain, left.T.tolist(), right.T.tolist()))
        gain_threshold = max(gains) - _ENTROPY_ERROR
        return [gain >= gain_threshold for gain in gains].index(True)

    def close_means_equal(self, n_rows: np.ndarray) -> np.ndarray:
        """Return False for every node, as unequal sums of logarithms can be arbitrarily close."""
        return np.zeros(len(n_rows), dtype=bool)


Criterion = Gini | Entropy


def get_criterion(name: str) -> Criterion:
    """Return the criterion with the given name, either "gini" or "entropy"."""
    for criterion in (Gini, Entropy):
        if criterion.name == name:
            return criterion()
    raise ValueError(f"Unknown criterion {name!r}; use 'gini' or 'entropy'")
