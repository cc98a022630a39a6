"""Test that plans with random or approximate results stay within their guaranteed bounds."""

from collections import Counter, defaultdict

import pytest

from tallywood.passengers import COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from tallywood.plans import browsing, estimating, profiling
from tests.support import assert_rows, run_duckdb, records


@pytest.fixture(scope="module")
def passengers(data_dir):
    return records(data_dir, "passengers")


def non_null_values(records, column):
    return [row[column] for row in records if row[column] is not None]


def assert_rank(values, estimate, quantile, rank_error):
    assert (
        sum(value < estimate for value in values)
        <= (quantile + rank_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - rank_error) * len(values) - 1
    )


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2 * bool(values))


def test_sample_rows(spark, data_dir, passengers):
    sampled = [row.asDict() for row in browsing.sample_rows(spark, data_dir).collect()]
    assert len({row["passenger_id"] for row in sampled}) == 5
    assert all(row in passengers for row in sampled)


def test_approx_describe(spark, data_dir, passengers):
    result = estimating.approx_describe(spark, data_dir)
    exact_sql = (
        f"SELECT * EXCLUDE (p25, p50, p75) FROM ({profiling.DESCRIBE_NUMERIC_SQL})"
    )
    assert_rows(
        result.drop("p25", "p50", "p75"), run_duckdb(data_dir, exact_sql).fetchall()
    )
    for column, row in zip(NUMERIC_COLUMNS, result.collect(), strict=True):
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert_rank(non_null_values(passengers, column), estimate, quantile, 0.001)


def test_approx_distinct_counts(spark, data_dir, passengers):
    result = estimating.approx_distinct_counts(spark, data_dir).collect()
    for column, row in zip(COLUMNS, result, strict=True):
        values = non_null_values(passengers, column)
        assert tuple(row) == (column, len(values), approx_distinct_count(values))


def test_approx_frequent_values(spark, data_dir, passengers):
    result = estimating.approx_frequent_values(spark, data_dir).collect()
    for column in TEXT_COLUMNS:
        counts = Counter(non_null_values(passengers, column))
        n = counts.total()
        estimates = {row.value_text: row for row in result if row.column_name == column}
        assert estimates.keys() >= {
            value for value, count in counts.items() if count >= 0.01 * n
        }
        for value, row in estimates.items():
            assert row.n_values == n and counts[value] >= 0.005 * n
            assert abs(row.approx_rows - counts[value]) <= 0.005 * n


def test_approx_route_profile(spark, data_dir, passengers):
    rows_by_route = defaultdict(list, all=passengers)
    for row in passengers:
        rows_by_route[str(row["route_id"]).lower()].append(row)
    result = estimating.approx_route_profile(spark, data_dir).collect()
    assert sorted(row.route_key for row in result) == sorted(rows_by_route)
    for row in result:
        route_rows = rows_by_route[row.route_key]
        fares = non_null_values(route_rows, "fare")
        assert (row.n_rows, row.n_fares) == (len(route_rows), len(fares))
        assert row.approx_tickets == approx_distinct_count(
            non_null_values(route_rows, "ticket")
        )
        assert row.approx_median_fare in (fares or [None])
        assert_rank(fares, row.approx_median_fare, 0.5, 0.01)
