"""Test tree training, pruning and prediction on the distributed and single-task code paths."""

import random
import tracemalloc
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywood.functions import binning
from tallywood.operators import joins, ranking
from tallywood.trees import branches, growth, pruning, routing, selection, splits
from tallywood.trees.branches import grow_subtree
from tallywood.trees.growth import grow_trees
from tallywood.trees.impurity import Gini
from tallywood.trees.model import Target, TreeModel
from tallywood.trees.points import Points
from tallywood.trees.pruning import Prunable, grow_pruned
from tallywood.trees.settings import TreeSettings
from tests import plain_cart as cart
from tests.support import assert_rows, rows

FEATURE_NAMES = ("a", "b", "c")
STEP_EXAMPLES = [
    ((float(x), 0.0, 0.0), label)
    for x, counts in {1: (1, 9), 2: (4, 6), 3: (8, 2), 4: (10, 0)}.items()
    for label, count in enumerate(counts)
    for _ in range(count)
]
XOR_EXAMPLES = [((float(a), float(b), 0.0), a ^ b) for a in (0, 1) for b in (0, 1)]

local_and_distributed = pytest.mark.parametrize(
    "task_points", [10**6, 1], ids=["in_a_task", "by_the_cluster"]
)


def noisy_examples(n_examples, n_classes=2, seed=0):
    """Generate noisy examples with low-cardinality, long-tailed and single-coarse-bin features."""
    rng = random.Random(seed)
    examples = []
    for _ in range(n_examples):
        values = (
            float(rng.randrange(4)),
            rng.lognormvariate(0, 2) - 1,
            1e7 + rng.random(),
        )
        signal = (values[0] > 1) + (values[1] > 0.5) + (values[2] % 1 > 0.6)
        examples.append(
            (values, (signal + (rng.random() < 0.2) * rng.randrange(9)) % n_classes)
        )
    return examples


@pytest.fixture
def table_of(frame):
    schema = "a double, b double, c double, y int"
    return lambda examples: frame(
        schema, [(*values, label) for values, label in examples]
    )


@pytest.fixture
def points_of(table_of):
    return lambda examples: Points.gather(table_of(examples), FEATURE_NAMES, "y")


@pytest.fixture
def set_batch_rows(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    yield lambda n_rows: spark.conf.set(config_key, n_rows)
    spark.conf.unset(config_key)


def assert_tree(trees, expected):
    report = trees.report().drop("tree", "class_name")
    assert_rows(
        report, cart.node_rows(expected, FEATURE_NAMES, trees.classes, trees.criterion)
    )
    thresholds = dict(rows(trees.nodes.select("node_path", "threshold")))
    assert thresholds == {path: node.threshold for path, node in expected.items()}


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    examples=st.lists(
        st.tuples(st.tuples(*[st.integers(0, 4).map(float)] * 3), st.integers(0, 2)),
        min_size=1,
        max_size=60,
    ),
    limits=st.tuples(
        st.none() | st.integers(1, 4),
        st.integers(1, 4),
        st.none() | st.integers(2, 9),
        st.sampled_from(["gini", "entropy"]),
    ),
)
def test_subtree_matches_reference_with_tied_splits(examples, limits):
    values = np.array([values for values, _ in examples]).T
    counts = np.array(
        [[label == k for _, label in examples] for k in range(3)], dtype=np.int64
    )
    actual = {
        node["node_path"]: (node["feature"], node["threshold"], node["class_counts"])
        for node in grow_subtree(values, counts, "", TreeSettings(*limits)).to_pylist()
    }
    assert actual == {
        path: (node.feature, node.threshold, [node.counts[k] for k in range(3)])
        for path, node in cart.grow(examples, *limits).items()
    }


@pytest.mark.parametrize(("block_points", "block_nodes"), [(1, 1), (7, 3), (64, 1000)])
@pytest.mark.parametrize("limits", [(None, 1, None, "gini"), (6, 2, 12, "entropy")])
def test_subtree_is_independent_of_block_size(
    monkeypatch, block_points, block_nodes, limits
):
    monkeypatch.setattr(branches, "BLOCK_POINTS", block_points)
    monkeypatch.setattr(branches, "BLOCK_NODES", block_nodes)
    examples = noisy_examples(200, 3) + XOR_EXAMPLES * 5
    values = np.array([values for values, _ in examples]).T
    counts = np.array(
        [[label == k for _, label in examples] for k in range(3)], dtype=np.int8
    )
    nodes = pa.concat_tables(
        branches.stream_branch(values, counts, "", TreeSettings(*limits))
    )
    assert sorted(
        zip(*nodes.drop_columns("left_counts").to_pydict().values())
    ) == sorted(
        (path, node.feature, node.threshold, [node.counts[k] for k in range(3)])
        for path, node in cart.grow(examples, *limits).items()
    )


@pytest.mark.parametrize("n_values", [3, 300, 70_000])
def test_read_points_is_lossless_when_later_batch_needs_wider_dtype(n_values):
    x = np.array([*np.arange(n_values)[::-1] / 3, 0, 1e300, np.inf, -np.inf, 5e-324])
    c0 = np.array([*[255] * (len(x) - 1), 2**60 + 1])
    table = pa.table({"x": x, "c0": c0, "c1": np.arange(len(x))})
    (values,), counts = branches.read_points(table.to_batches(100), ["x"], ["c0", "c1"])
    assert values.take(np.arange(len(x))).tolist() == x.tolist()
    assert values.argsort(kind="stable").tolist() == x.argsort(kind="stable").tolist()
    assert counts.tolist() == [c0.tolist(), list(range(len(x)))]


def test_large_subtree_peak_memory_is_below_input_size():
    rng = np.random.default_rng(0)
    values = rng.random((7, 500_000))
    is_positive = values[0] + values[1] > 2 * rng.random(500_000)
    counts = np.array([~is_positive, is_positive], dtype=np.int64)
    # Warm up so that Arrow's lazy imports don't count towards peak memory.
    grow_subtree(values[:, :10], counts[:, :10], "", TreeSettings())
    tracemalloc.start()
    try:
        nodes = grow_subtree(values, counts, "", TreeSettings(max_depth=3))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(nodes) == 15
    assert peak_bytes < values.nbytes + counts.nbytes


def test_subtree_uses_little_memory_beyond_sort_indices_of_non_constant_features():
    rng = np.random.default_rng(0)
    n_points = 1_000_000
    columns = {
        f"x{i}": rng.integers(n, size=n_points) / 2
        for i, n in enumerate([1, 9, 1, 10**5])
    }
    labels = (
        columns["x1"] / 4 + columns["x3"] / 50_000 > 2 * rng.random(n_points)
    ).astype(int)
    table = pa.table(columns | {"c0": 1 - labels, "c1": labels})
    values, counts = branches.read_points(
        table.to_batches(10_000), list(columns), ["c0", "c1"]
    )
    # Warm up so that Arrow's lazy imports don't count towards peak memory.
    grow_subtree(rng.random((1, 10)), counts[:, :10], "", TreeSettings())
    tracemalloc.start()
    try:
        nodes = grow_subtree(values, counts, "", TreeSettings(max_depth=3))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(nodes) == 15 and set(nodes["feature"].to_pylist()) == {1, 3, None}
    assert peak_bytes < (2 * 4 + 16) * n_points


def test_no_task_materializes_full_histogram(points_of, set_batch_rows):
    class SizeCheckedGini(Gini):
        def weighted(self, counts):
            assert counts.shape[1] <= 200
            return super().weighted(counts)

    class SizeCheckedSettings(TreeSettings):
        impurity = SizeCheckedGini()

    examples = noisy_examples(1000)
    points = points_of(examples)
    set_batch_rows(50)
    trees = grow_trees(points, SizeCheckedSettings(max_depth=2, task_points=1)).stored()
    assert_tree(trees, cart.grow(examples, max_depth=2))


def test_ties_across_batches_prefer_first_feature_and_lowest_threshold(
    points_of, set_batch_rows
):
    examples = [((float(x), float(-x), 1e7 + x), int(3 <= x < 9)) for x in range(12)]
    points = points_of(examples)
    set_batch_rows(1)
    assert_tree(
        grow_trees(points, TreeSettings(task_points=1)).stored(), cart.grow(examples)
    )


@local_and_distributed
@pytest.mark.parametrize(
    "examples", [STEP_EXAMPLES, XOR_EXAMPLES], ids=["steps", "xor"]
)
def test_keeps_splits_with_zero_gain_or_unchanged_prediction(
    points_of, examples, task_points
):
    trees = grow_trees(
        points_of(examples), TreeSettings(task_points=task_points)
    ).stored()
    assert trees.nodes.count() == 7
    assert_tree(trees, cart.grow(examples))


@pytest.mark.parametrize(
    ("n_classes", "limits"),
    [
        (2, (None, 1, None, "gini")),
        (3, (None, 7, 5, "gini")),
        (2, (3, 20, None, "entropy")),
        (9, (2, 1, None, "gini")),
    ],
)
def test_distributed_training_matches_reference(points_of, n_classes, limits):
    examples = noisy_examples(500, n_classes)
    trees = grow_trees(
        points_of(examples), TreeSettings(*limits, task_points=60)
    ).stored()
    assert trees.nodes.filter("branch IS NULL").count() > 1
    assert_tree(trees, cart.grow(examples, *limits))


def test_tree_beyond_max_numbered_depth_has_bounded_plan_size_estimate(
    points_of, monkeypatch
):
    monkeypatch.setattr(growth, "MAX_NUMBERED_DEPTH", 5)
    alternating_examples = [((float(x), 0.0, 0.0), x % 2) for x in range(80)]
    trees = grow_trees(
        points_of(alternating_examples), TreeSettings(task_points=70)
    ).stored()
    assert_tree(trees, cart.grow(alternating_examples))
    estimated_bytes = (
        trees.nodes._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert estimated_bytes < 10**100


@pytest.mark.parametrize("is_sortable", [True, False])
def test_larger_sibling_uses_histogram_subtraction(points_of, monkeypatch, is_sortable):
    passes = []
    original_histogram = splits.SplitSearch._histogram

    def histogram_spy(search, routed, features, opened, *args, **kwargs):
        bins = original_histogram(search, routed, features, opened, *args, **kwargs)
        totals = bins.groupBy("feature").sum("in_points")
        passes.append(None if opened else dict(totals.collect()))
        return bins

    monkeypatch.setattr(splits.SplitSearch, "_histogram", histogram_spy)
    monkeypatch.setattr(splits, "BINS_PER_TASK", 250_000 if is_sortable else 50)
    examples = noisy_examples(600, 3, seed=2)
    trees = grow_trees(
        points_of(examples), TreeSettings(max_depth=3, task_points=1)
    ).stored()
    assert_tree(trees, cart.grow(examples, max_depth=3))
    _, *child_passes = filter(None, passes)
    assert len(child_passes) == 2 and all(
        2 * counts[0] <= counts[1] for counts in child_passes
    )
    assert (passes[-2:] == child_passes) == is_sortable


def test_histogram_subtraction_supports_nodes_keyed_by_path(points_of, monkeypatch):
    monkeypatch.setattr(growth, "MAX_NUMBERED_DEPTH", 1)
    monkeypatch.setattr(growth, "MAX_INLINE_SPLITS", 0)
    examples = [
        ((a, b // 2 % 5, c * 4 // 1 % 4), y) for (a, b, c), y in noisy_examples(600, 3)
    ]
    trees = grow_trees(
        points_of(examples), TreeSettings(max_depth=4, task_points=3)
    ).stored()
    assert_tree(trees, cart.grow(examples, max_depth=4))


def test_large_bins_are_refined_iteratively_and_joined_without_broadcast(
    points_of, monkeypatch
):
    monkeypatch.setattr(binning, "MAX_SORTED_VALUES", 10)
    monkeypatch.setattr(binning, "FINER_PARTS", 8)
    monkeypatch.setattr(splits, "BINS_PER_TASK", 6)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 50)
    examples = noisy_examples(400, seed=1)
    trees = grow_trees(
        points_of(examples), TreeSettings(max_depth=2, task_points=1)
    ).stored()
    assert_tree(trees, cart.grow(examples, max_depth=2))


@local_and_distributed
@pytest.mark.parametrize(
    ("criterion", "big"), [("gini", 10**11 + 7), ("entropy", 10**13 + 7)]
)
def test_tie_breaking_is_exact_with_trillions_of_rows(
    frame, task_points, criterion, big
):
    def find_best_threshold(extra_rows):
        counts = [
            (0, 1.0, 3 * big, big),
            (0, 2.0, big, big),
            (0, 3.0, big, 3 * big + extra_rows),
        ]
        points = Points(
            frame("tree int, x0 double, c0 bigint, c1 bigint", counts),
            ("a",),
            (0, 1),
            "int",
            3,
        )
        trees = grow_trees(
            points, TreeSettings(1, criterion=criterion, task_points=task_points)
        )
        return trees.nodes.filter("node_path = ''").first().threshold

    assert find_best_threshold(extra_rows=0) == 1.5
    assert find_best_threshold(extra_rows=1) == 2.5


@local_and_distributed
def test_threshold_separates_adjacent_floats_and_infinities(points_of, task_points):
    next_float = np.nextafter(1.0, 2).item()
    values = [
        -float("inf"),
        next_float,
        np.nextafter(next_float, 2).item(),
        float("inf"),
    ]
    examples = [((value, 0.0, 0.0), label) for label, value in enumerate(values)]
    trees = grow_trees(points_of(examples), TreeSettings(task_points=task_points))
    assert rows(
        selection.score(trees, points_of(examples)).select("test_accuracy")
    ) == [(1.0,)]


def test_approximate_split_is_within_tolerance_and_has_exact_counts(points_of):
    examples = noisy_examples(3000, seed=2)
    approx_settings = TreeSettings(max_depth=1, tolerance=0.01, task_points=1)
    root = (
        grow_trees(points_of(examples), approx_settings)
        .nodes.filter("node_path = ''")
        .first()
    )
    binarized = [
        ((values[root.feature] > root.threshold,), label) for values, label in examples
    ]
    actual = cart.find_best_split(binarized, [0])
    best = cart.find_best_split(examples, range(3))
    impurity = cart.weighted_impurity(best.counts)
    assert 0.99 * (impurity - actual.gain) <= impurity - best.gain
    assert root.left_counts == [binarized.count(((False,), label)) for label in (0, 1)]


def test_approximate_tree_is_independent_of_partitioning_and_task_size(table_of):
    examples = [
        ((x / 7, 0.0, 0.0), int(x > 1234) ^ (x % 5 == 0)) for x in range(3000)
    ] * 2

    def fit_tree(task_points, n_partitions, collapse):
        df = table_of(examples).repartition(n_partitions)
        approx_settings = TreeSettings(
            max_depth=2, tolerance=0.3, task_points=task_points
        )
        nodes = grow_trees(
            Points.gather(df, FEATURE_NAMES, "y", collapse=collapse), approx_settings
        ).nodes
        return {node.node_path: node for node in nodes.collect()}

    nodes = fit_tree(10**6, 1, True)
    exact = cart.grow(examples, max_depth=2)
    assert nodes == fit_tree(1, 7, False)
    assert any(node.threshold != exact[path].threshold for path, node in nodes.items())
    leaf_assignments = [
        (cart.leaf_path(nodes, values), label) for values, label in examples
    ]
    for path, node in nodes.items():
        labels = [label for leaf, label in leaf_assignments if leaf.startswith(path)]
        assert node.class_counts == [labels.count(0), labels.count(1)]


def test_only_highly_duplicated_data_trains_in_single_task(points_of):
    for n_copies, n_distributed_nodes in (1, 3), (growth.MIN_ROWS_PER_POINT, 0):
        examples = noisy_examples(100) * n_copies
        trees = grow_trees(points_of(examples)).stored()
        assert trees.nodes.filter("branch IS NULL").count() == n_distributed_nodes
        assert_tree(trees, cart.grow(examples))


def test_trains_one_tree_per_group_with_skewed_group_sizes(frame):
    groups = {
        "large": noisy_examples(300),
        "small": STEP_EXAMPLES,
        "pure": XOR_EXAMPLES[:1],
    }
    df = frame(
        "site string, a double, b double, c double, y int",
        [
            (site, *values, label)
            for site, examples in groups.items()
            for values, label in examples
        ],
    )
    limits = TreeSettings(4, 5, 6, task_points=120)
    trees = grow_trees(
        Points.gather(df, FEATURE_NAMES, "y", tree="site"), limits
    ).stored()
    for site, examples in groups.items():
        site_tree = replace(trees, nodes=trees.nodes.filter(f"tree = '{site}'"))
        assert_tree(site_tree, cart.grow(examples, 4, 5, 6))


def test_best_split_per_feature_returns_first_valid_split_for_constant_labels(
    points_of,
):
    points = points_of([((float(x), 0.0, float(x > 4)), 1) for x in range(6)])
    best_splits = splits.best_split_per_feature(points, TreeSettings(min_leaf_rows=2))
    expected = [("a", 1.5, 0.0), ("b", None, None), ("c", None, None)]
    assert_rows(
        best_splits.select("feature", "threshold", "gain"), expected, ordered=True
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_feature_importance_is_zero_when_total_gain_is_zero(points_of, criterion):
    trees = grow_trees(
        points_of(XOR_EXAMPLES * 3), TreeSettings(max_depth=1, criterion=criterion)
    )
    assert rows(trees.importance()) == [("a", 1, 0.0), ("b", 0, 0.0), ("c", 0, 0.0)]


def test_rejects_missing_feature_values_and_invalid_settings(points_of):
    with pytest.raises(ValueError, match="Feature b has missing values"):
        points_of([((1.0, float("nan"), 1.0), 0)])
    for kwargs in (
        {"max_depth": 0},
        {"max_leaves": 1},
        {"min_leaf_rows": 0},
        {"criterion": "mse"},
    ):
        with pytest.raises(ValueError):
            TreeSettings(**kwargs)


def test_pruning_path_matches_hand_computed_values(points_of):
    path = Prunable.of(grow_trees(points_of(STEP_EXAMPLES))).path().drop("tree")
    expected = [(0, 0.0, 0.245, 7), (1, 0.01, 0.255, 5), (2, 0.0225, 0.2775, 3)]
    assert_rows(path, [*expected, (3, 0.21125, 0.48875, 1)])


@pytest.mark.parametrize(
    ("alpha", "n_nodes"), [(0, 7), (0.0224, 5), (0.0225, 3), (1, 1)]
)
def test_pruning_alpha_boundary_is_inclusive(points_of, alpha, n_nodes):
    assert grow_pruned(points_of(STEP_EXAMPLES), alpha).nodes.count() == n_nodes


def test_distributed_pruning_matches_reference(points_of, monkeypatch, many_partitions):
    monkeypatch.setattr(pruning, "MAX_TASK_NODES", 0)
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    examples = noisy_examples(400, seed=3)
    expected = cart.grow(examples)
    prunable = Prunable.of(
        grow_trees(points_of(examples), TreeSettings(task_points=190))
    )
    steps = enumerate(cart.pruning_path(expected))
    assert_rows(
        prunable.path(), [(0, i, float(a), float(r), n) for i, (a, r, n) in steps]
    )
    assert_tree(prunable.at(0.002), cart.prune(expected, Fraction("0.002")))


@pytest.mark.parametrize("task_points", [10**6, 3])
def test_distributed_pruning_path_handles_tied_alphas(
    points_of, monkeypatch, task_points
):
    monkeypatch.setattr(pruning, "MAX_TASK_NODES", 0)
    mirrored = [((a + 10, b, c), 1 - label) for (a, b, c), label in STEP_EXAMPLES]
    examples = (
        STEP_EXAMPLES
        + mirrored
        + [((20 + a, b, c), label) for (a, b, c), label in XOR_EXAMPLES]
    )
    prunable = Prunable.of(
        grow_trees(points_of(examples), TreeSettings(task_points=task_points))
    )
    steps = enumerate(cart.pruning_path(cart.grow(examples)))
    assert_rows(
        prunable.path(), [(0, i, float(a), float(r), n) for i, (a, r, n) in steps]
    )


@pytest.mark.parametrize("max_broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_deep_model_predicts_using_joins(table_of, monkeypatch, max_broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    train = noisy_examples(900)
    test = noisy_examples(200, seed=4)
    expected = cart.grow(train)
    assert len(expected) > routing.MAX_INLINE_NODES
    assert max(map(len, expected)) > routing.PAGE_LEVELS
    model = TreeModel.fit(table_of(train), Target("y", FEATURE_NAMES))
    assert_rows(
        model.predict(table_of(test)),
        [
            (*v, y, cart.leaf_path(expected, v), cart.predict(expected, v))
            for v, y in test
        ],
    )


def test_saved_model_predicts_string_labels_from_raw_columns(spark, frame, tmp_path):
    schema = "`size.cm` int, colour string, kind string"
    train = [
        (1, "red", "berry"),
        (2, "red", "berry"),
        (None, "green", "lime"),
        (30, None, "melon"),
    ]
    model = TreeModel.fit(frame(schema, train), Target("kind", ("size.cm", "colour")))
    assert not TreeModel.is_saved(spark, str(tmp_path))
    model.save(str(tmp_path))
    loaded = TreeModel.load(spark, str(tmp_path))
    test_df = frame(
        schema, [(None, "blue", "lime"), (50, "red", "berry"), (0, None, "plum")]
    )
    assert rows(loaded.predict(test_df).select("prediction")) == [
        ("lime",),
        ("melon",),
        ("berry",),
    ]
    assert rows(loaded.accuracy(test_df, "kind")) == [(2, 1, 0.5)]
