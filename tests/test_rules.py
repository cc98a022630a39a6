"""Test rule extraction from decision trees."""

import pytest

from tallywood.jobs.training import run_rules
from tallywood.operators import encoding, joins
from tallywood.trees.model import Target, TreeModel
from tallywood.trees.rules import extract_leaf_rules
from tests.support import assert_rows


def test_numeric_splits_merge_into_ranges_and_nulls_follow_imputed_mean(
    spark, frame, tmp_path
):
    train_df = frame(
        "x double, y string", [(0.0, "a")] * 3 + [(2.0, "b"), (None, "b"), (8.0, "c")]
    )
    TreeModel.fit(train_df, Target("y", ("x",))).save(str(tmp_path))
    expected = [
        ("L", "x", None, 1.0, None, False, 3, [3, 0, 0], "a"),
        ("RL", "x", 1.0, 5.0, None, True, 2, [0, 2, 0], "b"),
        ("RR", "x", 5.0, None, None, False, 1, [0, 0, 1], "c"),
    ]
    assert_rows(run_rules(spark, str(tmp_path), str(tmp_path)), expected)


@pytest.mark.parametrize("is_large", [False, True])
def test_decodes_categories_and_null_only_leaf_has_no_categories(
    frame, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(encoding, "MAX_INLINE_CATEGORIES", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    train_df = frame(
        "x string, y int", [(None, 0)] * 5 + [("a", 1), ("B", 1), ("c", 2)]
    )
    expected = [
        ("L", "x", None, None, [], True, 5, [5, 0, 0], 0),
        ("RL", "x", None, None, ["B", "a"], False, 2, [0, 2, 0], 1),
        ("RR", "x", None, None, ["c"], False, 1, [0, 0, 1], 2),
    ]
    assert_rows(
        extract_leaf_rules(TreeModel.fit(train_df, Target("y", ("x",)))), expected
    )


def test_tree_without_splits_has_no_rules(frame):
    train_df = frame("x double, y int", [(1.0, 0), (2.0, 0)])
    assert extract_leaf_rules(TreeModel.fit(train_df, Target("y", ("x",)))).count() == 0
