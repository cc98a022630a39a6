"""Reference CART implementation for validating the Spark trees. Gini uses exact fractions."""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction


def weighted_impurity(counts: Counter, criterion: str = "gini"):
    n = counts.total()
    if criterion == "gini":
        return n - Fraction(sum(c * c for c in counts.values()), n)
    return math.fsum(c * math.log2(n / c) for c in counts.values() if c)


@dataclass(frozen=True)
class Node:
    counts: Counter
    feature: int | None = None
    threshold: float | None = None
    gain: Fraction | float = 0

    @property
    def prediction(self):
        return min(self.counts, key=lambda label: (-self.counts[label], label))


def find_best_split(examples, features, min_leaf_rows=1, criterion="gini") -> Node:
    """Return a node with the best split of `(values, label)` examples, by exhaustive search."""
    counts = Counter(label for _, label in examples)
    best = Node(counts)
    for feature in features:
        ordered = sorted((values[feature], label) for values, label in examples)
        left = Counter()
        for n_left, ((low, label), (high, _)) in enumerate(
            zip(ordered, ordered[1:]), 1
        ):
            left[label] += 1
            if low < high and min_leaf_rows <= n_left <= len(ordered) - min_leaf_rows:
                right = counts - left
                parent, *children = (
                    weighted_impurity(c, criterion) for c in (counts, left, right)
                )
                gain = (
                    parent - sum(children)
                    if criterion == "gini"
                    else round(parent - sum(children), 9)
                )
                if best.feature is None or gain > best.gain:
                    best = Node(counts, feature, (low + high) / 2, gain)
    return best


def grow(examples, max_depth=None, min_leaf_rows=1, max_leaves=None, criterion="gini"):
    """Grow a tree best-first and return it as a mapping from path to node."""
    tree, candidates = {}, {}

    def add_leaf(path, samples):
        tree[path] = Node(Counter(label for _, label in samples))
        if len(tree[path].counts) > 1 and len(path) != max_depth:
            split = find_best_split(
                samples, range(len(samples[0][0])), min_leaf_rows, criterion
            )
            if split.feature is not None:
                candidates[path] = split, samples

    if examples:
        add_leaf("", examples)
    while candidates and (len(tree) + 1) // 2 != max_leaves:
        path = min(candidates, key=lambda path: (-candidates[path][0].gain, path))
        node, samples = candidates.pop(path)
        tree[path] = node
        add_leaf(
            path + "L", [s for s in samples if s[0][node.feature] <= node.threshold]
        )
        add_leaf(
            path + "R", [s for s in samples if s[0][node.feature] > node.threshold]
        )
    return tree


def grow_small(examples, criterion="gini"):
    return grow(
        examples, max_depth=4, min_leaf_rows=5, max_leaves=8, criterion=criterion
    )


def leaf_path(tree, values) -> str:
    path = ""
    while tree[path].feature is not None:
        path += "L" if values[tree[path].feature] <= tree[path].threshold else "R"
    return path


def predict(tree, values):
    return tree[leaf_path(tree, values)].prediction


def count_correct(tree, examples) -> int:
    return sum(predict(tree, values) == label for values, label in examples)


def accuracy(tree, examples) -> float:
    return count_correct(tree, examples) / len(examples)


def _risk(tree, path) -> Fraction:
    return weighted_impurity(tree[path].counts) / tree[""].counts.total()


def _collapse_subtree(tree, subtree_path):
    remaining = {
        path: node for path, node in tree.items() if not path.startswith(subtree_path)
    }
    return remaining | {subtree_path: Node(tree[subtree_path].counts)}


def pruning_path(tree) -> list[tuple[Fraction, Fraction, int]]:
    """Return the alpha, impurity and node count at each step of weakest-link pruning."""
    alpha, steps = Fraction(0), []
    while True:
        subtree_stats = {}
        for path in sorted(tree, reverse=True):
            if tree[path].feature is None:
                subtree_stats[path] = _risk(tree, path), 1
            else:
                subtree_stats[path] = tuple(
                    map(sum, zip(subtree_stats[path + "L"], subtree_stats[path + "R"]))
                )
        steps.append((alpha, subtree_stats[""][0], len(tree)))
        if len(tree) == 1:
            return steps
        alpha, weakest_link = min(
            ((_risk(tree, path) - risk) / (n_leaves - 1), path)
            for path, (risk, n_leaves) in subtree_stats.items()
            if n_leaves > 1
        )
        tree = _collapse_subtree(tree, weakest_link)


def prune(tree, alpha: Fraction):
    """Return the smallest subtree minimizing cost-complexity: impurity plus `alpha` per leaf."""

    def best_subtree(path):
        as_leaf = _risk(tree, path) + alpha, {path: Node(tree[path].counts)}
        if tree[path].feature is None:
            return as_leaf
        (left_cost, left), (right_cost, right) = best_subtree(path + "L"), best_subtree(
            path + "R"
        )
        as_split = left_cost + right_cost, {path: tree[path]} | left | right
        return as_split if as_split[0] < as_leaf[0] else as_leaf

    return best_subtree("")[1] if alpha else tree


def node_rows(tree, features, classes, criterion="gini") -> list[tuple]:
    """List each node's path, depth, feature, threshold, size, class counts, impurity and prediction."""
    return [
        (
            path,
            len(path),
            None if node.feature is None else features[node.feature],
            node.threshold,
            node.counts.total(),
            [node.counts[label] for label in classes],
            float(weighted_impurity(node.counts, criterion) / node.counts.total()),
            node.prediction,
        )
        for path, node in tree.items()
    ]


def survival_rows(tree, features, criterion="gini") -> list[tuple]:
    """Return `node_rows` with the survivor count in place of the class counts."""
    return [
        (*row[:5], row[5][1], *row[6:])
        for row in node_rows(tree, features, (0, 1), criterion)
    ]


class FeatureEncoder:
    """Imputes missing values and ordinal-encodes categorical features, fitted on `table`."""

    def __init__(self, table: list[dict], names: tuple[str, ...]):
        self.names = names
        self.fills, self.categories = {}, {}
        for name in names:
            values = [row[name] for row in table if row[name] is not None]
            if name in ("sex", "embarked"):
                self.categories[name] = sorted(set(values))
                mode = max(self.categories[name], key=values.count)
                self.fills[name] = mode if name == "embarked" else None
            else:
                self.fills[name] = math.fsum(values) / len(values) if values else 0.0

    def values(self, row: dict) -> tuple:
        return tuple(self._value(name, row[name]) for name in self.names)

    def examples(
        self, table: list[dict], label_col="survived", classes=(0, 1)
    ) -> list[tuple]:
        return [
            (self.values(row), row[label_col])
            for row in table
            if row[label_col] in classes
        ]

    def _value(self, name, value):
        value = self.fills[name] if value is None else value
        if name not in self.categories:
            return value
        return (
            self.categories[name].index(value) if value in self.categories[name] else -1
        )
