"""Test every tree-training plan against the reference CART implementation."""

from collections import defaultdict
from fractions import Fraction
from itertools import product

import pyarrow.parquet as pq
import pytest

from tallywood.plans import feeds, forms, loading, modelling, runs, tuning
from tallywood.trees.model import TreeModel
from tallywood.trees.splits import SplitSearch
from tests import plain_cart as cart
from tests.support import assert_rows, query_duckdb_records, records

TWO_FEATURES = ("age", "sex")
SEVEN_FEATURES = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")
CLASS_NAMES = ("Not Survived", "Survived")


@pytest.fixture(scope="module")
def passengers(data_dir):
    return records(data_dir, "passengers")


@pytest.fixture(scope="module")
def csv_rows(data_dir):
    return query_duckdb_records(data_dir, loading.CSV_READ_TYPED_SQL)


@pytest.fixture
def by_the_cluster(monkeypatch):
    """Assert that at least the top two tree levels use the distributed split search."""
    calls, original_run = [], SplitSearch.run
    monkeypatch.setattr(
        SplitSearch, "run", lambda *args: calls.append(1) or original_run(*args)
    )
    yield
    assert len(calls) >= 2


def make_examples(records, feature_names=TWO_FEATURES):
    return cart.FeatureEncoder(records, feature_names).examples(records)


def train_test_examples(records, feature_names):
    train = [row for row in records if row["passenger_id"] % 7]
    encoder = cart.FeatureEncoder(train, feature_names)
    test = [row for row in records if row["passenger_id"] % 7 == 0]
    return encoder.examples(train), encoder.examples(test)


def reference_alpha_sweep(train, test):
    full_tree = cart.grow(train)
    for step, (alpha, impurity, _) in enumerate(
        cart.pruning_path(cart.grow_small(train))
    ):
        tree = cart.prune(full_tree, alpha)
        scores = cart.accuracy(tree, train), cart.accuracy(tree, test)
        yield step, float(alpha), float(impurity), len(tree), *scores


def pruning_path_rows(tree):
    steps = enumerate(cart.pruning_path(tree))
    return [
        (step, float(alpha), float(impurity), size)
        for step, (alpha, impurity, size) in steps
    ]


def test_tree_nodes(spark, data_dir, passengers):
    nodes = cart.survival_rows(cart.grow_small(make_examples(passengers)), TWO_FEATURES)
    assert_rows(
        modelling.tree_nodes(spark, data_dir), [(*n, CLASS_NAMES[n[-1]]) for n in nodes]
    )


def test_tree_entropy(spark, data_dir, passengers):
    tree = cart.grow_small(make_examples(passengers), "entropy")
    assert_rows(
        modelling.tree_entropy(spark, data_dir),
        cart.survival_rows(tree, TWO_FEATURES, "entropy"),
    )


def test_tree_predictions(spark, data_dir, passengers):
    encoder = cart.FeatureEncoder(passengers, TWO_FEATURES)
    tree = cart.grow_small(make_examples(passengers))
    paths = {
        row["passenger_id"]: cart.leaf_path(tree, encoder.values(row))
        for row in passengers
    }
    expected = [(key, path, tree[path].prediction) for key, path in paths.items()]
    assert_rows(modelling.tree_predictions(spark, data_dir), expected)


def test_tree_accuracy(spark, data_dir, passengers):
    examples = make_examples(passengers)
    tree = cart.grow_small(examples)
    outcomes = [(cart.predict(tree, values), label) for values, label in examples]
    confusion_counts = [
        outcomes.count(cell) for cell in ((1, 1), (1, 0), (0, 0), (0, 1))
    ]
    expected = [(len(examples), *confusion_counts, cart.accuracy(tree, examples))]
    assert_rows(modelling.tree_accuracy(spark, data_dir), expected)


def test_best_split_per_feature(spark, data_dir, passengers):
    examples = make_examples(passengers, SEVEN_FEATURES)
    expected = []
    for feature_idx, name in enumerate(SEVEN_FEATURES):
        split = cart.find_best_split(examples, [feature_idx], min_leaf_rows=5)
        if split.feature is None:
            expected.append((name, *[None] * 6))
            continue
        left = [
            label
            for values, label in examples
            if values[feature_idx] <= split.threshold
        ]
        right = [
            label for values, label in examples if values[feature_idx] > split.threshold
        ]
        gain = float(split.gain / len(examples))
        expected.append(
            (name, split.threshold, gain, len(left), sum(left), len(right), sum(right))
        )
    assert_rows(modelling.best_split_per_feature(spark, data_dir), expected)


def test_tree_all_features(spark, data_dir, passengers, by_the_cluster):
    tree = cart.grow_small(make_examples(passengers, SEVEN_FEATURES))
    assert_rows(
        modelling.tree_all_features(spark, data_dir),
        cart.survival_rows(tree, SEVEN_FEATURES),
    )


def test_approx_split_tree(spark, data_dir, passengers, by_the_cluster):
    def leaf_impurity(nodes):
        return sum(node[4] * node[6] for node in nodes if node[2] is None)

    exact = cart.survival_rows(
        cart.grow_small(make_examples(passengers, SEVEN_FEATURES)), SEVEN_FEATURES
    )
    approximate = modelling.approx_split_tree(spark, data_dir).collect()
    assert leaf_impurity(approximate) <= 1.02 * leaf_impurity(exact)
    assert len(approximate) <= 15
    assert all(node.depth <= 4 and node.n_rows >= 5 for node in approximate)
    examples_by_path = {"": make_examples(passengers, SEVEN_FEATURES)}
    for node in sorted(approximate):
        subset = examples_by_path[node.node_path]
        assert (node.n_rows, node.n_survived) == (
            len(subset),
            sum(label for _, label in subset),
        )
        for values, label in subset if node.feature else []:
            direction = "LR"[
                values[SEVEN_FEATURES.index(node.feature)] > node.threshold
            ]
            examples_by_path.setdefault(node.node_path + direction, []).append(
                (values, label)
            )


def test_tree_multiclass(spark, data_dir, passengers, by_the_cluster):
    features = ("fare", "age", "sibsp", "parch")
    classes = sorted({row["pclass"] for row in passengers} - {None})
    tree = cart.grow_small(
        cart.FeatureEncoder(passengers, features).examples(
            passengers, "pclass", classes
        )
    )
    assert_rows(
        modelling.tree_multiclass(spark, data_dir),
        cart.node_rows(tree, features, classes),
    )


def test_tree_per_route(spark, data_dir, passengers):
    encoder = cart.FeatureEncoder(passengers, TWO_FEATURES)
    rows_by_route = defaultdict(list)
    for row in passengers:
        rows_by_route[row["route_id"]].append(row)
    expected = [
        (route, *node)
        for route, route_rows in rows_by_route.items()
        for node in cart.survival_rows(
            cart.grow_small(encoder.examples(route_rows)), TWO_FEATURES
        )
        if route is not None
    ]
    assert_rows(modelling.tree_per_route(spark, data_dir), expected)


def test_unlimited_tree(spark, data_dir, passengers, by_the_cluster):
    tree = cart.grow(make_examples(passengers, SEVEN_FEATURES))
    assert_rows(
        modelling.unlimited_tree(spark, data_dir),
        cart.survival_rows(tree, SEVEN_FEATURES),
    )


def test_tree_wide_importance(spark, data_dir, passengers, by_the_cluster):
    labels = {row["passenger_id"]: row["survived"] for row in passengers}
    labelled_forms = [
        form | {"survived": labels.get(form["passenger_id"])}
        for form in records(data_dir, "boarding_forms")
    ]
    nodes = cart.grow_small(
        make_examples(labelled_forms, forms.NUMERIC_ANSWER_COLUMNS)
    ).values()
    expected = []
    for feature_idx, name in enumerate(forms.NUMERIC_ANSWER_COLUMNS):
        gains = [node.gain for node in nodes if node.feature == feature_idx]
        expected.append(
            (name, len(gains), float(sum(gains) / sum(node.gain for node in nodes)))
        )
    assert_rows(forms.tree_wide_importance(spark, data_dir), expected)


def test_pruning_path(spark, data_dir, passengers):
    tree = cart.grow_small(make_examples(passengers))
    assert_rows(tuning.pruning_path(spark, data_dir), pruning_path_rows(tree))


def test_unlimited_pruning_path(spark, data_dir, passengers):
    tree = cart.grow(make_examples(passengers))
    assert_rows(tuning.unlimited_pruning_path(spark, data_dir), pruning_path_rows(tree))


@pytest.mark.parametrize("alpha", ["0.0001", "0.002"])
def test_pruned_tree(spark, data_dir, passengers, alpha):
    tree = cart.prune(cart.grow(make_examples(passengers)), Fraction(alpha))
    assert_rows(
        tuning.pruned_tree(spark, data_dir, float(alpha)),
        cart.survival_rows(tree, TWO_FEATURES),
    )


def test_alpha_sweep_holdout(spark, data_dir, passengers):
    expected = [
        (*step[:2], *step[3:])
        for step in reference_alpha_sweep(
            *train_test_examples(passengers, TWO_FEATURES)
        )
    ]
    assert_rows(tuning.alpha_sweep_holdout(spark, data_dir), expected, ordered=True)


def test_alpha_cross_validation(spark, data_dir, passengers):
    encoder = cart.FeatureEncoder(passengers, TWO_FEATURES)
    all_examples = encoder.examples(passengers)
    alphas = [alpha for alpha, _, _ in cart.pruning_path(cart.grow_small(all_examples))]
    correct_counts = [0] * len(alphas)
    for fold in range(5):
        train = encoder.examples(
            [r for r in passengers if r["passenger_id"] % 5 != fold]
        )
        validation = encoder.examples(
            [r for r in passengers if r["passenger_id"] % 5 == fold]
        )
        tree = cart.grow(train)
        for step, alpha in enumerate(alphas):
            correct_counts[step] += cart.count_correct(
                cart.prune(tree, alpha), validation
            )
    best_step = max(range(len(alphas)), key=lambda step: (correct_counts[step], step))
    expected = [
        (
            step,
            float(alpha),
            len(all_examples),
            n,
            n / len(all_examples),
            step == best_step,
        )
        for step, (alpha, n) in enumerate(zip(alphas, correct_counts))
    ]
    assert_rows(tuning.alpha_cross_validation(spark, data_dir), expected, ordered=True)


def test_tree_limit_search(spark, data_dir, passengers, by_the_cluster):
    train, test = train_test_examples(passengers, SEVEN_FEATURES)
    expected = []
    for limits in product((2, 4, 8), (5, 50), (8, 32)):
        tree = cart.grow(train, *limits)
        expected.append(
            (*limits, len(tree), cart.accuracy(tree, train), cart.accuracy(tree, test))
        )
    assert_rows(tuning.tree_limit_search(spark, data_dir), expected, ordered=True)


def test_unlimited_tree_holdout(spark, data_dir, passengers, by_the_cluster):
    train, test = train_test_examples(passengers, SEVEN_FEATURES)
    tree = cart.grow(train)
    scores = cart.accuracy(tree, train), cart.accuracy(tree, test)
    expected = [(len(train), len(test), len(tree), *scores)]
    assert_rows(tuning.unlimited_tree_holdout(spark, data_dir), expected)


def test_train_tree_job(spark, data_dir, csv_rows):
    examples = make_examples(csv_rows)
    tree = cart.grow_small(examples)
    expected = [
        (*node, CLASS_NAMES[node[-1]], cart.accuracy(tree, examples))
        for node in cart.survival_rows(tree, TWO_FEATURES)
    ]
    assert_rows(runs.train_tree_job(spark, data_dir), expected)


def test_pruning_study_job(spark, data_dir, csv_rows):
    examples = make_examples(csv_rows)
    assert_rows(
        runs.pruning_study_job(spark, data_dir),
        list(reference_alpha_sweep(examples, examples)),
    )


def test_score_test_job(spark, data_dir, csv_rows):
    encoder = cart.FeatureEncoder(csv_rows, TWO_FEATURES)
    tree = cart.grow_small(make_examples(csv_rows))
    expected = [
        (
            r["file_id"],
            r["record_no"],
            r["passenger_id"],
            cart.predict(tree, encoder.values(r)),
        )
        for r in query_duckdb_records(data_dir, loading.CSV_READ_MULTILINE_SQL)
    ]
    assert_rows(runs.score_test_job(spark, data_dir), expected)


def test_custom_tree_job(spark, data_dir, csv_rows, tmp_path):
    features = ("route_id", "fare", "pclass", "age", "sex")
    ports = tuple(sorted({row["embarked"] for row in csv_rows} - {None}))
    examples = cart.FeatureEncoder(csv_rows, features).examples(
        csv_rows, "embarked", ports
    )
    tree = cart.grow(examples, max_depth=6, min_leaf_rows=20, max_leaves=24)
    accuracy = cart.accuracy(tree, examples)
    expected = [(*node, accuracy) for node in cart.node_rows(tree, features, ports)]
    assert_rows(runs.custom_tree_job(spark, data_dir, str(tmp_path)), expected)
    model = TreeModel.load(spark, str(tmp_path / "model"))
    assert (model.settings, model.tree.classes) == (
        runs.PORT_TREE_OPTIONS.settings,
        ports,
    )


def test_select_model_job(spark, data_dir, csv_rows, passengers, tmp_path):
    encoder = cart.FeatureEncoder(csv_rows, TWO_FEATURES)
    train = encoder.examples(csv_rows)
    test = encoder.examples(passengers)
    steps = list(reference_alpha_sweep(train, test))
    best = max(steps, key=lambda step: (step[-1], step[0]))
    expected = [
        (*s[:-1], len(test), round(s[-1] * len(test)), s[-1], s is best) for s in steps
    ]
    assert_rows(runs.select_model_job(spark, data_dir, str(tmp_path)), expected)

    model = TreeModel.load(spark, str(tmp_path / "model"))
    alpha, _, _ = cart.pruning_path(cart.grow_small(train))[best[0]]
    nodes = cart.node_rows(cart.prune(cart.grow(train), alpha), TWO_FEATURES, (0, 1))
    assert_rows(model.tree.report().drop("tree", "class_name"), nodes)
    assert model.alpha == pytest.approx(float(alpha))


def test_retrain_job(spark, data_dir, passengers, tmp_path):
    current_rows = query_duckdb_records(data_dir, feeds.CURRENT_PASSENGERS_SQL)
    actual = runs.retrain_job(spark, data_dir, str(tmp_path))
    (report,) = pq.read_table(tmp_path / "comparison").to_pylist()
    paths, predictions = {}, {}
    for version, records in {"old": passengers, "new": current_rows}.items():
        encoder, tree = cart.FeatureEncoder(records, TWO_FEATURES), cart.grow_small(
            make_examples(records)
        )
        paths[version] = [
            cart.leaf_path(tree, encoder.values(row)) for row in current_rows
        ]
        predictions[version] = [tree[path].prediction for path in paths[version]]
        assert report[f"{version}_accuracy"] == cart.accuracy(
            tree, encoder.examples(current_rows)
        )
        model = TreeModel.load(
            spark, str(tmp_path / "model"), report[f"{version}_edition"]
        )
        assert model.preparation.fill_values["age"] == pytest.approx(
            encoder.fills["age"]
        )
    ids, labels = (
        [row[name] for row in current_rows] for name in ("passenger_id", "survived")
    )
    assert_rows(actual, zip(ids, labels, *paths.values(), *predictions.values()))
    assert report["n_changed"] == sum(
        old != new for old, new in zip(*predictions.values())
    )
    latest_model = TreeModel.load(spark, str(tmp_path / "model"))
    assert latest_model.preparation.fill_values == model.preparation.fill_values


def test_tree_rules(spark, data_dir, passengers):
    encoder = cart.FeatureEncoder(passengers, SEVEN_FEATURES)
    tree = cart.grow_small(encoder.examples(passengers))
    rules_by_leaf = defaultdict(list)
    for rule in modelling.tree_rules(spark, data_dir).collect():
        rules_by_leaf[rule.leaf_path].append(rule)
        leaf = tree[rule.leaf_path]
        assert rule[-3:] == (
            leaf.counts.total(),
            leaf.counts[1],
            CLASS_NAMES[leaf.prediction],
        )

    def matches(value, rule):
        if value is None:
            return rule.takes_missing
        if rule.categories is not None:
            return value in rule.categories
        low, high = rule.value_above, rule.value_at_most
        return (low is None or value > low) and (high is None or value <= high)

    for row in passengers:
        matched_paths = [
            path
            for path, rules in rules_by_leaf.items()
            if all(matches(row[r.feature], r) for r in rules)
        ]
        assert matched_paths == [cart.leaf_path(tree, encoder.values(row))]


def test_analysis_job(spark, data_dir, csv_rows, tmp_path):
    encoder = cart.FeatureEncoder(csv_rows, SEVEN_FEATURES)
    examples = make_examples(csv_rows)
    tree = cart.grow_small(examples)
    pruning_path = cart.pruning_path(tree)
    expected_findings = (
        len(csv_rows),
        len(query_duckdb_records(data_dir, loading.CSV_READ_MULTILINE_SQL)),
        ",".join(
            name for name in csv_rows[0] if any(row[name] is None for row in csv_rows)
        ),
        encoder.fills["embarked"],
        encoder.fills["age"],
        encoder.categories["sex"],
        min(csv_rows, key=lambda row: row["line_id"])["sex"],
        len(tree),
        cart.accuracy(tree, examples),
        len(pruning_path),
        float(pruning_path[-1][0]),
    )
    assert_rows(runs.analysis_job(spark, data_dir, str(tmp_path)), [expected_findings])
    outputs = {
        "rejected_lines",
        "rejected_records",
        "column_profile",
        "clean_table",
        "model",
    }
    outputs |= {"category_codes", "node_report", "pruning_study", "findings"}
    assert outputs <= {entry.name for entry in tmp_path.iterdir()}


def expected_feed_predictions(data_dir, passengers):
    encoder = cart.FeatureEncoder(passengers, TWO_FEATURES)
    tree = cart.grow_small(make_examples(passengers))
    deduplicated = {
        row["record_id"]: row for row in records(data_dir, "passenger_feed")
    }
    return [
        (row, cart.predict(tree, encoder.values(row))) for row in deduplicated.values()
    ]


def test_stream_score_passengers(spark, data_dir, passengers):
    scored = expected_feed_predictions(data_dir, passengers)
    expected = [
        (row["record_id"], row["passenger_id"], prediction)
        for row, prediction in scored
    ]
    assert_rows(feeds.stream_score_passengers(spark, data_dir), expected)


def test_stream_daily_accuracy(spark, data_dir, passengers):
    hits_by_day = defaultdict(list)
    for row, prediction in expected_feed_predictions(data_dir, passengers):
        if row["recorded_at"] and row["survived"] in (0, 1):
            hits_by_day[row["recorded_at"].date()].append(prediction == row["survived"])
    expected = [
        (day, len(hits), sum(hits), sum(hits) / len(hits))
        for day, hits in hits_by_day.items()
    ]
    assert_rows(feeds.stream_daily_accuracy(spark, data_dir), expected)
