"""Tests for binning, rate aggregation, imputation and categorical encoding."""

import datetime
from decimal import Decimal

import pytest

from tallywood.functions.binning import Bins
from tallywood.operators import cleaning, joins, rates
from tallywood.operators.encoding import Categories
from tallywood.operators.preparation import Preparation
from tallywood.passengers import AGE_BINS
from tests.awkward_tables import EDGE_CASE_TEXTS, NAN
from tests.support import assert_rows, rows


def test_bins_are_left_closed_right_open(frame):
    ages_df = frame("age double", [-1.0, 0.0, 10.0, 79.5, 80.0, NAN, None])
    labels = [
        label
        for (label,) in rows(rates.with_bins(ages_df, "age", AGE_BINS).select("bin"))
    ]
    assert labels == [None, "0-10", "10-20", "70-80", None, None, None]


@pytest.mark.parametrize(
    "arguments", [([1],), ([1, 1],), ([0, 2, 1],), ([0, 1], ["a", "b"])]
)
def test_rejects_invalid_bins(arguments):
    with pytest.raises(ValueError):
        Bins(*arguments)


def test_rate_by_group_drops_missing_keys_and_keeps_groups_without_outcomes(frame):
    df = frame(
        "outcome double, hit boolean",
        [
            (2.0, None),
            (1.0, True),
            (1.0, False),
            (1.0, False),
            (NAN, True),
            (None, True),
        ],
    )
    expected = [(1.0, 3, 1, 0.3333), (2.0, 0, 0, None)]
    assert rows(rates.rate_by_group(df, ["outcome"], "hit")) == expected


def test_equal_quartiles_produce_empty_bins(frame):
    df = frame("x int, y int", [(5, 1), (5, 0), (None, 1)])
    assert rows(rates.rate_by_quantile(df, "x", "y")) == [
        (0, None, 5.0, 0, 0, None),
        (1, 5.0, 5.0, 0, 0, None),
        (2, 5.0, 5.0, 0, 0, None),
        (3, 5.0, None, 2, 1, 0.5),
    ]


def test_returns_all_combinations_for_high_cardinality_keys(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity", "id AS x", "1 AS y")
    result_df = rates.rate_by_combination(
        df, ["id", "parity"], "x", Bins([0, 50, 99]), "y"
    )
    expected = [
        (i, parity, bin_index, int(parity == i % 2 and bin_index == i // 50 and i < 99))
        for i in range(100)
        for parity in (0, 1)
        for bin_index in (0, 1)
    ]
    assert_rows(result_df.select("id", "parity", "bin_index", "total"), expected)


def test_mean_imputation_widens_integers_and_mode_preserves_type(frame):
    df = frame(
        "a int, b int, c double", [(1, 10, NAN), (2, 9, None), (None, None, None)]
    )
    imputed_df = cleaning.fill_missing(
        df, cleaning.learn_fill_values(df, ["a", "c"], ["b"])
    )
    assert_rows(
        imputed_df, [(1.0, 10, None), (2.0, 9, None), (1.5, 9, None)], ordered=True
    )
    assert not any(flag for *_, flag in rows(cleaning.fill_and_flag(df, "c", None)))


def test_rejects_unknown_and_non_numeric_columns(frame):
    df = frame("a int, b string", [(1, "x")])
    with pytest.raises(KeyError, match="cabin"):
        cleaning.drop_columns(df, ["cabin"])
    with pytest.raises(KeyError, match="age"):
        cleaning.fill_missing(df, {"age": 1.0})
    with pytest.raises(KeyError, match="port"):
        cleaning.learn_fill_values(df, modes=["port"])
    with pytest.raises(TypeError, match="not numeric"):
        cleaning.column_means(df, ["b"])


def test_verify_raises_on_recipe_violations(frame):
    df = frame("a int, b int", [(1, 1), (None, 2)])
    recipe = cleaning.CleaningRecipe({"a": 1.0}, dropped=["b"])
    assert rows(recipe.verify(recipe.apply(df), 2)) == [("a", "1.0", 0, 2, 1)]
    expected_message = "b was not dropped; a still has 1 gaps; 3 rows became 2"
    with pytest.raises(cleaning.CleaningError, match=expected_message):
        recipe.verify(df, 3)


def test_triage_drops_only_columns_more_than_half_null(spark, frame):
    df = frame(
        "full int, half int, sparse int, tick boolean",
        [
            (1, 1, 1, True),
            (2, 2, None, False),
            (3, None, None, None),
            (4, None, None, None),
        ],
    )
    assert rows(cleaning.Triage.of(df, df.columns).report(spark)) == [
        ("full", 0, "keep", None, None),
        ("half", 2, "fill_mean", 1.5, None),
        ("sparse", 3, "drop", None, None),
        ("tick", 2, "fill_mode", None, "false"),
    ]


@pytest.mark.parametrize(
    ("n_extra", "max_broadcast_bytes"),
    [(0, joins.MAX_BROADCAST_BYTES), (500, joins.MAX_BROADCAST_BYTES), (500, -1)],
    ids=["inline", "broadcast", "salted"],
)
def test_category_encoding_uses_code_point_order_and_round_trips(
    frame, monkeypatch, many_partitions, n_extra, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    train_values = [*EDGE_CASE_TEXTS, *map(str, range(n_extra)), *["hot"] * 300]
    codes = {text: code for code, text in enumerate(sorted(set(train_values) - {None}))}
    categories = Categories.fit(frame("code string", train_values), "code")
    encoded_df = categories.encode(
        frame("code string", [*train_values, "unseen"]), "code", "n"
    )
    assert_rows(
        categories.decode(encoded_df, "n", "back"),
        [
            (t, codes.get(t, -1), t if t in codes else None)
            for t in [*train_values, "unseen"]
        ],
    )


def test_preparation_save_and_load_preserves_values_of_all_types(
    spark, frame, tmp_path
):
    values = (
        0.1,
        2**60 + 1,
        "it's",
        False,
        datetime.date(2024, 2, 29),
        Decimal("1.25"),
    )
    df = frame(
        "x double, n bigint, text string, tick boolean, day date, price decimal(5,2)",
        [values, (None,) * len(values)],
    ).selectExpr("*", "timestamp_micros(n % 1000000007) AS moment")
    Preparation.fit(df, ["x"], df.columns[1:], df.columns[2:]).save(
        spark, str(tmp_path)
    )
    complete_row, imputed_row = rows(Preparation.load(spark, str(tmp_path)).apply(df))
    assert imputed_row == complete_row
    assert complete_row[-5:] == (0,) * 5
