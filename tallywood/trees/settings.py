"""Hyperparameters for growing decision trees."""

from dataclasses import dataclass, replace

from tallywood.trees.impurity import Criterion, get_criterion


@dataclass(frozen=True)
class TreeSettings:
    """Size limits and split settings. By default, a tree grows until no node can be split.

    Thresholds are midpoints of a node's adjacent values, and `value <= threshold` goes left. An
    impure node splits even at zero gain. Ties go to the earlier feature, then the lower threshold.

    Attributes:
        max_depth: Maximum leaf depth; the root has depth 0.
        min_leaf_rows: Minimum number of training rows in a leaf.
        max_leaves: Maximum number of leaves. The leaf with the highest gain is split first, with
            ties going to the leftmost.
        criterion: "gini" or "entropy".
        tolerance: Fraction by which a split's impurity may exceed the best split's. If positive,
            all nodes are split using binned counts, regardless of size, with few scans per level.
        impurity_floor: A node is not split if its row count times impurity is at most this value.
        task_points: Nodes with at most this many distinct feature vectors have their subtree grown
            in a single task, unless `tolerance` is positive. If None, it is derived from the data
            and the cluster. It never affects the resulting tree.
    """

    max_depth: int | None = None
    min_leaf_rows: int = 1
    max_leaves: int | None = None
    criterion: str = "gini"
    tolerance: float = 0.0
    impurity_floor: float = 0.0
    task_points: int | None = None

    def __post_init__(self) -> None:
        minimums = {
            "max_depth": 1,
            "min_leaf_rows": 1,
            "max_leaves": 2,
            "task_points": 1,
        }
        for name, minimum in (minimums | {"tolerance": 0, "impurity_floor": 0}).items():
            value = getattr(self, name)
            if value is not None and value < minimum:
                raise ValueError(f"{name} must be at least {minimum}, not {value}")
        if self.tolerance >= 1:
            raise ValueError(f"tolerance must be below 1, not {self.tolerance}")
        get_criterion(self.criterion)

    @property
    def impurity(self) -> Criterion:
        """The implementation of the configured impurity criterion."""
        return get_criterion(self.criterion)

    @property
    def unlimited(self) -> "TreeSettings":
        """A copy of these settings without the depth, leaf size and leaf count limits."""
        return replace(self, max_depth=None, min_leaf_rows=1, max_leaves=None)

    @property
    def depth_limit(self) -> int | None:
        """The maximum leaf depth implied by `max_depth` and `max_leaves`, or None if unlimited."""
        limits = [self.max_depth, self.max_leaves and self.max_leaves - 1]
        return min(filter(None, limits), default=None)
