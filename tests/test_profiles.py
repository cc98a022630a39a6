"""Test summary statistics, frequencies, correlations and sketches on edge-case inputs."""

import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallywood.functions import binning
from tallywood.functions.numeric import round_half_even, utc_date
from tallywood.functions.sql import literal
from tallywood.operators import correlation, frequencies, gaps, joins, profile, sketches
from tests.awkward_tables import EDGE_CASE_TEXTS, NAN
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(0)
    n = 4000
    with_nans = np.where(rng.random(n) < 0.6, np.nan, rng.normal(size=n))
    return pd.DataFrame(
        {
            "serial": np.arange(n) * 3.0,
            "narrow": 1e7 + rng.normal(size=n) / 100,
            "long_tail": rng.standard_cauchy(n) ** 3,
            "hot": np.where(
                rng.random(n) < 0.34, 7.25, 7.25 + rng.normal(size=n) / 1000
            ),
            "gappy": with_nans,
            "far_from_gappy": 1e9 + np.nan_to_num(with_nans) + rng.normal(size=n),
            "constant_with_gappy": np.where(
                np.isnan(with_nans), rng.normal(size=n) * 1e6, 0.1
            ),
        }
    )


@pytest.fixture(scope="module")
def numbers_frame(spark, numbers):
    return spark.createDataFrame(pa.Table.from_pandas(numbers))


def describe_with_pandas(pdf):
    return [
        (name, int(count), *stats)
        for name, count, *stats in pdf.describe().T.itertuples()
    ]


def test_sql_literals_round_trip(spark):
    values = [
        *EDGE_CASE_TEXTS,
        True,
        -(2**63),
        5e-324,
        -1e308,
        float("-inf"),
        Decimal("1.50"),
    ]
    values.append(datetime.date(1912, 4, 15))
    assert rows(spark.range(1).selectExpr(*map(literal, values))) == [tuple(values)]


def test_round_half_even_uses_binary_value_and_normalizes_negative_zero(frame):
    rounded = frame("x double", [1 / 32, 17 / 800, -0.00001]).selectExpr(
        round_half_even("x")
    )
    assert [repr(x) for (x,) in rows(rounded)] == ["0.0312", "0.0213", "0.0"]


def test_utc_date_ignores_session_time_zone(frame):
    days = frame("t bigint", [-1, 0, 86_399_999_999]).selectExpr(
        utc_date("timestamp_micros(t)")
    )
    assert [str(day) for (day,) in rows(days)] == [
        "1969-12-31",
        "1970-01-01",
        "1970-01-01",
    ]


def test_describe_numeric_interpolates_quartiles_and_skips_missing_values(frame):
    df = frame(
        "`a.b` int, one float, none double, tenth double, flag boolean",
        [(x, 1.0 if x == 1 else NAN, None, 0.1, x > 2) for x in (1, 2, 3, 10)],
    )
    summary = profile.describe_numeric(df).collect()
    expected = [
        ("a.b", 4, 4.0, (50 / 3) ** 0.5, 1.0, 1.75, 2.5, 4.75, 10.0),
        ("one", 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("none", 0, *[None] * 7),
    ]
    assert_rows(summary[:3], expected, ordered=True)
    assert rows(summary[3:]) == [("tenth", 4, 0.1, 0.0, *[0.1] * 5)]


def test_quartiles_handle_extreme_values(frame):
    values = [-float("inf"), -1e308, 5e-324, 1.7e308, float("inf")]
    summary = profile.describe_numeric(frame("x double", values))
    assert rows(summary.select("min_value", "p25", "p50", "p75", "max_value")) == [
        tuple(values)
    ]


@pytest.mark.parametrize("max_sorted", [binning.MAX_SORTED_VALUES, 20])
def test_describe_numeric_matches_pandas_regardless_of_bin_refinement(
    numbers, numbers_frame, monkeypatch, max_sorted
):
    monkeypatch.setattr(binning, "MAX_SORTED_VALUES", max_sorted)
    monkeypatch.setattr(binning, "FINER_PARTS", 32)
    assert_rows(
        profile.describe_numeric(numbers_frame),
        describe_with_pandas(numbers),
        ordered=True,
    )


def test_describe_groups_matches_pandas_without_broadcast(
    numbers, numbers_frame, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 500)
    keyed_df = numbers_frame.selectExpr(
        "*", "IF(serial < 4000, -1D, serial % 50) AS value"
    )
    group_keys = np.where(numbers.serial < 4000, -1.0, numbers.serial % 50)
    expected = [
        (float(key), *row)
        for key, group_pdf in numbers[["hot", "gappy"]].groupby(group_keys)
        for row in describe_with_pandas(group_pdf)
    ]
    assert_rows(
        profile.describe_groups(keyed_df, ["value"], ["hot", "gappy"]), expected
    )


def test_frequency_ties_break_by_first_occurrence_or_smallest_value(frame):
    df = frame(
        "id int, x string", enumerate([None, "b", "b", "a", "a", "c", None, None])
    )
    columns = ["n_values", "n_unique", "top_value", "top_freq"]
    assert rows(profile.describe(df, ["x"], order_by="id").select(*columns)) == [
        (5, 3, "b", 2)
    ]
    assert rows(profile.describe(df, ["x"]).select(*columns)) == [(5, 3, "a", 2)]
    assert rows(frequencies.column_modes(df, ["x"])) == [("x", None, "a", 2)]
    by_count = [(1, "b", 2), (2, "a", 2), (3, "c", 1)]
    assert rows(frequencies.value_counts(df, "x", "id")) == by_count
    by_first_occurrence = [(0, None, 0), (1, "b", 1), (2, "a", 3), (3, "c", 5)]
    assert rows(frequencies.distinct_values(df, "x", "id")) == by_first_occurrence


def test_distinct_counts_compare_by_value_at_full_precision(frame):
    df = frame(
        "big bigint, zero double, text string",
        [(2**60, 0.0, ""), (2**60 + 1, -0.0, " "), (None, NAN, None)],
    )
    expected = [("big", 2), ("zero", 1), ("text", 2)]
    assert rows(frequencies.distinct_counts(df)) == expected
    assert rows(sketches.approx_distinct_counts(df).drop("n_values")) == expected


def test_incomplete_columns_is_empty_without_missing_values(frame):
    assert (
        rows(gaps.incomplete_columns(frame("x int, y string", [(1, "NA"), (2, "")])))
        == []
    )


def test_matrix_pairwise_and_grouped_correlations_match_pandas(
    spark, numbers, numbers_frame
):
    columns = list(numbers)
    centred = numbers - numbers.median()
    matrix = centred.corr().round(4).astype(object).where(lambda m: m.notna(), None)
    assert matrix.loc["gappy", "constant_with_gappy"] is None
    n_pairs = numbers.notna().T.astype(int) @ numbers.notna().astype(int)

    def get_pair_stats(a, b):
        return int(n_pairs.loc[a, b]), matrix.loc[a, b]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        assert rows(correlation.correlation_matrix(numbers_frame)) == rows(
            matrix.itertuples()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    pairs = [(a, b, *get_pair_stats(a, b)) for a in columns for b in columns if a < b]
    assert rows(correlation.correlation_pairs(numbers_frame)) == sorted(pairs)
    single_group_df = numbers_frame.selectExpr("*", "1 AS a")
    assert_rows(
        correlation.correlation_by_group(single_group_df, ["a"], columns, "gappy"),
        [(1, column, *get_pair_stats(column, "gappy")) for column in columns],
    )


def test_correlation_is_null_with_fewer_than_two_observations(frame):
    df = frame(
        "x int, y int, once int, never int", [(1, 2, 5, None), (2, 4, None, None)]
    )
    assert rows(correlation.correlation_matrix(df)) == [
        ("x", 1.0, 1.0, None, None),
        ("y", 1.0, 1.0, None, None),
        ("once", None, None, None, None),
        ("never", None, None, None, None),
    ]


@pytest.fixture(scope="module")
def large(spark):
    """Return 300,000 rows, a third in group 0, where each `rank` equals its sorted position."""
    return spark.range(300_000).selectExpr(
        "id * 7919 % 300000 AS rank",
        "double(NULL) AS empty",
        "IF(id % 3 = 0, 0, id % 200) AS grp",
        "CASE WHEN id % 100 = 0 THEN '' WHEN id % 201 = 1 THEN 'rare' ELSE string(id) END AS text",
    )


def test_approx_quartiles_are_within_rank_error(large):
    ranks, empty = sketches.approx_describe(large, ["rank", "empty"]).collect()
    assert (ranks.n_values, ranks.min_value, ranks.max_value) == (300_000, 0, 299_999)
    assert [ranks.p25, ranks.p50, ranks.p75] == pytest.approx(
        [75_000, 150_000, 225_000], abs=300
    )
    assert tuple(empty) == ("empty", 0, *[None] * 7)


def test_approx_distinct_counts_are_within_tolerance(large):
    exact = dict(rows(frequencies.distinct_counts(large)))
    estimates = dict(rows(sketches.approx_distinct_counts(large).drop("n_values")))
    assert estimates == pytest.approx(exact, rel=0.05)


def test_frequent_values_returns_only_heavy_hitters(large):
    (row,) = sketches.frequent_values(large, ["text", "empty"]).collect()
    assert tuple(row) == ("text", "", 300_000, pytest.approx(3000, abs=300))


def test_group_sketches_merge_over_subset_of_groups(large):
    sketches_df = sketches.group_sketches(large, ["grp"], "text", "rank")
    subset_pdf = large.where("grp < 50").toArrow().to_pandas()
    (merged,) = sketches.combine_sketches(sketches_df.where("grp < 50")).collect()
    assert (merged.n_rows, merged.n_values) == (len(subset_pdf), len(subset_pdf))
    assert merged.approx_distinct == pytest.approx(subset_pdf.text.nunique(), rel=0.05)
    assert (subset_pdf["rank"] < merged.approx_median).mean() == pytest.approx(
        0.5, abs=0.01
    )
