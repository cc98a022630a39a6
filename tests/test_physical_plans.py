"""Check physical plans for column pruning, predicate pushdown and minimal shuffling."""

import re

import pytest

from tallywood.plans import browsing, loading, modelling, preparing, profiling, survival
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    yield lambda query: physical_plan(query(spark, sample_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (survival.survival_by_sex_class, {"sex", "pclass", "survived"}),
        (survival.age_distribution, {"age", "survived"}),
        (
            profiling.correlation_matrix,
            {"survived", "pclass", "age", "sibsp", "parch", "fare"},
        ),
        (modelling.tree_predictions, {"passenger_id", "age", "sex"}),
    ],
)
def test_scan_prunes_unused_columns(plan_of, query, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*?)>", plan_of(query))
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "query",
    [preparing.feature_table, preparing.clean_passengers, modelling.tree_predictions],
)
def test_imputation_encoding_and_prediction_avoid_shuffles_joins_and_python_udfs(
    plan_of, query
):
    assert not re.search("Exchange|Join|Python|Arrow", plan_of(query))


@pytest.mark.parametrize("query", [browsing.head_rows, browsing.row_at_position])
def test_row_lookups_use_predicate_pushdown(plan_of, query):
    assert re.search(
        r"PushedFilters: \[.*(In|GreaterThanOrEqual)\(passenger_id", plan_of(query)
    )


def test_top_values_use_partial_window_group_limit(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(profiling.top_values_per_column)
    )


def test_csv_lines_are_split_only_once(plan_of):
    assert plan_of(loading.csv_read_typed).count("regexp_extract_all") == 1
