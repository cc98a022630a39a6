"""Preprocessing queries that impute, drop and encode passenger columns."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs.cleaning import fit_cleaning_recipe
from tallywood.operators import cleaning
from tallywood.operators.encoding import Categories
from tallywood.operators.frequencies import value_counts
from tallywood.operators.gaps import nan_to_null
from tallywood.operators.preparation import Preparation
from tallywood.operators.profile import NUMERIC_STATISTICS, describe
from tallywood.passengers import (
    ID_COLUMN,
    LABEL_COLUMN,
    SURVIVAL_TARGET,
    read_passengers,
    read_unlabelled,
)
from tallywood.plans import duckdb_sql as duck
from tallywood.sources.tables import write_table
from tallywood.storage import new_output_path

_MEAN_AGE_SQL = f"(SELECT avg(age) FROM {duck.PASSENGERS})"


def fill_embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ports of embarkation with the mode and flag the imputed rows."""
    ports = read_passengers(spark, data_dir).select(ID_COLUMN, "embarked")
    modes = cleaning.most_frequent_values(ports, ["embarked"])
    return cleaning.fill_and_flag(ports, "embarked", modes["embarked"])


FILL_EMBARKED_MODE_SQL = f"""
SELECT passenger_id, coalesce(p.embarked, {duck.mode("embarked")}) AS embarked,
       p.embarked IS NULL AND {duck.mode("embarked")} IS NOT NULL AS was_filled
FROM passengers p"""


def fill_age_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the mean and flag the imputed rows."""
    ages = read_passengers(spark, data_dir).select(ID_COLUMN, "age")
    return cleaning.fill_and_flag(
        ages, "age", cleaning.column_means(ages, ["age"])["age"]
    )


FILL_AGE_MEAN_SQL = f"""
SELECT passenger_id, coalesce(p.age, {_MEAN_AGE_SQL}) AS age,
       p.age IS NULL AND {_MEAN_AGE_SQL} IS NOT NULL AS was_filled
FROM {duck.PASSENGERS} p"""


def fill_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare age statistics before and after mean imputation to show the reduced variance."""
    stages = read_passengers(spark, data_dir).selectExpr(
        "age AS before", "age AS after"
    )
    summary = describe(
        cleaning.fill_missing(stages, cleaning.column_means(stages, ["after"]))
    )
    return summary.selectExpr(
        "column_name AS stage", "missing_count", "n_values", *NUMERIC_STATISTICS
    )


FILL_EFFECT_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) - count(v) AS missing_count, count(v) AS n_values, "
    f"{duck.NUMERIC_STATISTICS} FROM (SELECT {age_expr} AS v FROM {duck.PASSENGERS})"
    for stage, age_expr in (
        ("before", "age"),
        ("after", f"coalesce(age, {_MEAN_AGE_SQL})"),
    )
)


def filled_embarked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per port after mode imputation to check its effect on the distribution."""
    counts = value_counts(fill_embarked_mode(spark, data_dir), "embarked")
    return counts.withColumnRenamed("value", "embarked")


FILLED_EMBARKED_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, embarked) AS freq_rank,
       embarked, count(*) AS n_rows
FROM ({FILL_EMBARKED_MODE_SQL}) WHERE embarked IS NOT NULL GROUP BY embarked"""


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed passenger table with `age` and `embarked` imputed and `cabin` dropped."""
    passengers = read_passengers(spark, data_dir)
    return nan_to_null(fit_cleaning_recipe(passengers).apply(passengers))


CLEAN_PASSENGERS_SQL = f"""
SELECT * EXCLUDE (cabin) REPLACE (coalesce(age, {_MEAN_AGE_SQL}) AS age,
                                  coalesce(embarked, {duck.mode("embarked")}) AS embarked)
FROM {duck.PASSENGERS}"""


def clean_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute `age` with the per-route mean and `embarked` with the per-route mode."""
    passengers = read_passengers(spark, data_dir).select(
        ID_COLUMN, "route_id", "age", "embarked"
    )
    return cleaning.fill_by_group(
        passengers, ["route_id"], means=["age"], modes=["embarked"]
    )


CLEAN_BY_ROUTE_SQL = f"""
SELECT passenger_id, route_id,
       coalesce(age, avg(age) OVER (PARTITION BY route_id)) AS age,
       coalesce(embarked, first(embarked) OVER (PARTITION BY route_id ORDER BY n DESC, embarked))
           AS embarked
FROM (SELECT *, count(embarked) OVER (PARTITION BY route_id, embarked) AS n
      FROM {duck.PASSENGERS})"""


def category_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the category codes for `sex` and `embarked`, saving them for reuse on other tables."""
    preprocessor = Preparation.fit(
        read_passengers(spark, data_dir), encoded=["sex", "embarked"]
    )
    preprocessor.save(
        spark, output_dir or new_output_path(spark, "category_dictionary")
    )
    return preprocessor.dictionary(spark).selectExpr(
        "column_name", "int(code) AS code", "category"
    )


CATEGORY_DICTIONARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{column}' AS column_name, code::INT AS code, category FROM {duck.dictionary(column)}"
    for column in ("sex", "embarked")
)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the survival model's input table: imputed age, encoded sex and the label."""
    passengers = read_passengers(spark, data_dir)
    preprocessed = SURVIVAL_TARGET.prepare(passengers).apply(passengers)
    return preprocessed.selectExpr(
        ID_COLUMN, "age", "int(sex_code) AS sex_code", LABEL_COLUMN
    )


FEATURE_TABLE_SQL = f"""
SELECT passenger_id, coalesce(age, {_MEAN_AGE_SQL}) AS age,
       coalesce(code, -1)::INT AS sex_code, survived
FROM {duck.PASSENGERS} LEFT JOIN {duck.dictionary("sex")} ON sex = category"""


def encode_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dictionary-encode `ticket`. The dictionary grows with the data and is saved as a table."""
    passengers = read_passengers(spark, data_dir).select(ID_COLUMN, "ticket")
    encoder = Categories.fit(passengers, "ticket")
    write_table(
        encoder.table,
        output_dir or new_output_path(spark, "tickets"),
        "ticket_dictionary",
    )
    return encoder.encode(passengers, "ticket", "ticket_code").drop("ticket")


ENCODE_TICKETS_SQL = f"""
SELECT passenger_id, coalesce(code, -1) AS ticket_code
FROM passengers LEFT JOIN {duck.dictionary("ticket")} ON ticket = category"""


def prepare_test_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and encode the unlabelled table with a saved preprocessor fitted on labelled data."""
    preprocessor_dir = output_dir or new_output_path(spark, "preparation")
    passengers = read_passengers(spark, data_dir)
    Preparation.fit(passengers, ["age"], ["embarked"], ["sex", "embarked"]).save(
        spark, preprocessor_dir
    )
    preprocessed = Preparation.load(spark, preprocessor_dir).apply(
        read_unlabelled(spark, data_dir)
    )
    return preprocessed.selectExpr(
        ID_COLUMN,
        "age",
        "embarked",
        "int(sex_code) AS sex_code",
        "int(embarked_code) AS embarked_code",
    )


PREPARE_TEST_TABLE_SQL = f"""
SELECT passenger_id, coalesce(age, {_MEAN_AGE_SQL}) AS age, port AS embarked,
       coalesce(sexes.code, -1)::INT AS sex_code, coalesce(ports.code, -1)::INT AS embarked_code
FROM (SELECT *, coalesce(embarked, {duck.mode("embarked")}) AS port FROM {duck.UNLABELLED})
LEFT JOIN {duck.dictionary("sex")} sexes ON sex = sexes.category
LEFT JOIN {duck.dictionary("embarked")} ports ON port = ports.category"""
