"""Survival rates by group, bin, feature value and missingness."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.operators import rates
from tallywood.operators.gaps import nan_to_null
from tallywood.passengers import (
    AGE_BINS,
    ATTRIBUTE_COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    rename_survival_columns,
    read_passengers,
)
from tallywood.plans import duckdb_sql as duck
from tallywood.sources.tables import read_table

DISCRETE_COLUMNS = ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")


def survival_by_sex_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger count, survivor count and survival rate by sex and travel class."""
    passengers = read_passengers(spark, data_dir)
    return rename_survival_columns(
        rates.rate_by_group(passengers, ["sex", "pclass"], LABEL_COLUMN)
    )


SURVIVAL_BY_SEX_CLASS_SQL = f"""
SELECT sex, pclass, {duck.SURVIVAL_AGGREGATES}
FROM passengers WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY 1, 2"""


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passenger to a ten-year age bin."""
    ages = nan_to_null(read_passengers(spark, data_dir).select(ID_COLUMN, "age"))
    return rates.with_bins(ages, "age", AGE_BINS).withColumnRenamed("bin", "age_bin")


AGE_BINS_SQL = f"""
SELECT passenger_id, age, bin_index, age_bin
FROM {duck.PASSENGERS} LEFT JOIN {duck.AGE_BINS} ON {duck.IN_AGE_BIN}"""


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by ten-year age bin, including empty bins."""
    return rename_survival_columns(
        rates.rate_by_bin(
            read_passengers(spark, data_dir), "age", AGE_BINS, LABEL_COLUMN
        )
    )


AGE_DISTRIBUTION_SQL = f"""
SELECT bin_index, age_bin, {duck.SURVIVAL_AGGREGATES}
FROM {duck.AGE_BINS} LEFT JOIN {duck.PASSENGERS} ON {duck.IN_AGE_BIN} GROUP BY 1, 2"""


def survival_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates for every route in `routes`, including those with no passengers."""
    routes = read_table(spark, data_dir, "routes")
    passengers = read_passengers(spark, data_dir)
    return rename_survival_columns(
        rates.rate_by_domain(passengers, routes, ["route_id"], LABEL_COLUMN)
    )


SURVIVAL_BY_ROUTE_SQL = f"""
SELECT route_id, route_name, {duck.SURVIVAL_AGGREGATES}
FROM routes LEFT JOIN passengers USING (route_id) GROUP BY 1, 2"""


def survival_by_sex_class_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by sex, travel class and age bin, including empty combinations."""
    passengers = read_passengers(spark, data_dir)
    survival_rates = rates.rate_by_combination(
        passengers, ["sex", "pclass"], "age", AGE_BINS, LABEL_COLUMN
    )
    return rename_survival_columns(survival_rates)


SURVIVAL_BY_SEX_CLASS_AGE_SQL = f"""
WITH by_sex AS (
    SELECT *, unnest((SELECT list_distinct(list(sex)) FROM passengers)) AS sex
    FROM {duck.AGE_BINS}),
grid AS (
    SELECT *, unnest((SELECT list_distinct(list(pclass)) FROM passengers)) AS pclass
    FROM by_sex)
SELECT grid.sex, grid.pclass, bin_index, age_bin, {duck.SURVIVAL_AGGREGATES}
FROM grid LEFT JOIN {duck.PASSENGERS} p
    ON p.sex = grid.sex AND p.pclass = grid.pclass AND {duck.IN_AGE_BIN}
GROUP BY 1, 2, 3, 4"""


def survival_by_fare_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by fare quartile, using exact quantiles as bin edges."""
    quartiles = rates.rate_by_quantile(
        read_passengers(spark, data_dir), "fare", LABEL_COLUMN, 4
    )
    column_renames = {"value_from": "fare_from", "value_below": "fare_below"}
    return rename_survival_columns(quartiles).withColumnsRenamed(column_renames)


SURVIVAL_BY_FARE_QUARTILE_SQL = f"""
WITH edges AS (SELECT quantile_cont(fare, [0.25, 0.5, 0.75]) AS edge FROM {duck.PASSENGERS}),
bins AS (
    SELECT i::INT AS bin_index, edge[i] AS fare_from, edge[i + 1] AS fare_below
    FROM (SELECT edge, unnest(range(4)) AS i FROM edges))
SELECT bin_index, fare_from, fare_below, {duck.SURVIVAL_AGGREGATES}
FROM bins LEFT JOIN {duck.PASSENGERS}
    ON fare >= coalesce(fare_from, '-inf') AND fare < coalesce(fare_below, 'inf')
GROUP BY 1, 2, 3"""


def survival_by_feature_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates for each distinct value of each discrete column."""
    passengers = read_passengers(spark, data_dir)
    return rename_survival_columns(
        rates.rate_by_value(passengers, DISCRETE_COLUMNS, LABEL_COLUMN)
    )


SURVIVAL_BY_FEATURE_VALUE_SQL = f"""
SELECT column_name, v AS value_text, {duck.SURVIVAL_AGGREGATES}
FROM {duck.unpivot("passengers", DISCRETE_COLUMNS, "VARCHAR", LABEL_COLUMN)}
WHERE v IS NOT NULL GROUP BY 1, 2"""


def survival_by_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by each column's missingness to show whether it is informative."""
    passengers = read_passengers(spark, data_dir)
    return rename_survival_columns(
        rates.rate_by_missingness(passengers, ATTRIBUTE_COLUMNS, LABEL_COLUMN)
    )


SURVIVAL_BY_MISSINGNESS_SQL = "\nUNION ALL ".join(
    f"SELECT '{column}' AS column_name, {is_missing} AS is_missing, {duck.SURVIVAL_AGGREGATES} "
    f"FROM {duck.PASSENGERS} WHERE ({column} IS NULL) = {is_missing}"
    for column in ATTRIBUTE_COLUMNS
    for is_missing in ("false", "true")
)
