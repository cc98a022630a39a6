"""Passenger table profiling: types, missing values, frequencies, statistics and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.operators import correlation, frequencies, gaps, profile
from tallywood.passengers import (
    COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    read_passengers,
)
from tallywood.plans import duckdb_sql as duck


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's shape and each column's index, data type and non-missing count."""
    return gaps.table_info(read_passengers(spark, data_dir))


TABLE_INFO_SQL = duck.aggregate_per_column(
    duck.PASSENGERS,
    "{i} AS column_index, {t} AS data_type, count({c}) AS n_values, "
    f"count(*) AS n_rows, {len(COLUMNS)} AS n_columns",
)


def describe_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for numeric columns, and cardinality and top values for string columns."""
    return profile.describe(read_passengers(spark, data_dir), order_by=ID_COLUMN).drop(
        "missing_count"
    )


DESCRIBE_ALL_SQL = f"""
SELECT * EXCLUDE (missing_count)
FROM ({duck.describe_columns("passengers", NUMERIC_COLUMNS, TEXT_COLUMNS, ID_COLUMN)})"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profile.describe_numeric(read_passengers(spark, data_dir))


DESCRIBE_NUMERIC_SQL = f"""
SELECT column_name, count(v) AS n_values, {duck.NUMERIC_STATISTICS}
FROM {duck.unpivot("passengers", NUMERIC_COLUMNS, "DOUBLE")} GROUP BY 1"""


def describe_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for age and fare per route."""
    return profile.describe_groups(
        read_passengers(spark, data_dir), ["route_id"], ["age", "fare"]
    )


DESCRIBE_BY_ROUTE_SQL = f"""
SELECT route_id, column_name, count(v) AS n_values, {duck.NUMERIC_STATISTICS}
FROM {duck.unpivot("passengers", ["age", "fare"], "DOUBLE", "route_id")}
WHERE route_id IS NOT NULL GROUP BY 1, 2"""


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of missing values per column."""
    return gaps.missing_report(read_passengers(spark, data_dir))


MISSING_REPORT_SQL = duck.aggregate_per_column(
    duck.PASSENGERS,
    "count(*) - count({c}) AS missing_count, "
    + duck.round_half_even("(count(*) - count({c})) / nullif(count(*), 0)")
    + " AS missing_rate",
)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missingness pattern, the set of columns that are missing together."""
    return gaps.missing_patterns(read_passengers(spark, data_dir))


MISSING_PATTERNS_SQL = f"""
SELECT coalesce(array_to_string(gaps, ','), '') AS pattern, len(gaps)::INT AS n_columns,
       count(*) AS n_rows, {duck.round_half_even("count(*) / sum(count(*)) OVER ()")} AS row_share
FROM (SELECT list_filter([{", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in COLUMNS)}],
                         lambda name: name IS NOT NULL) AS gaps
      FROM {duck.PASSENGERS})
GROUP BY gaps"""


def incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile columns with missing values to help decide whether to impute or drop them."""
    return gaps.incomplete_columns(read_passengers(spark, data_dir))


INCOMPLETE_COLUMNS_SQL = "SELECT * FROM ({}) WHERE missing_count > 0".format(
    duck.aggregate_per_column(
        duck.PASSENGERS,
        "{t} AS data_type, count(*) - count({c}) AS missing_count, "
        "count(DISTINCT {c}) AS n_unique",
    )
)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each column."""
    return frequencies.distinct_counts(read_passengers(spark, data_dir))


DISTINCT_COUNTS_SQL = duck.aggregate_per_column(
    duck.PASSENGERS, "count(DISTINCT {c}) AS n_unique"
)


def age_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per age, ranked by descending frequency."""
    counts = frequencies.value_counts(
        read_passengers(spark, data_dir), "age", ID_COLUMN
    )
    return counts.withColumnRenamed("value", "age")


AGE_VALUE_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, min(passenger_id)) AS freq_rank,
       age, count(*) AS n_rows
FROM {duck.PASSENGERS} WHERE age IS NOT NULL GROUP BY age"""


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column."""
    return frequencies.top_values(
        read_passengers(spark, data_dir), TEXT_COLUMNS, 10, ID_COLUMN
    )


TOP_VALUES_PER_COLUMN_SQL = f"""
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, min(passenger_id))::INT
           AS freq_rank,
       v AS value_text, count(*) AS n_rows
FROM {duck.unpivot("passengers", TEXT_COLUMNS, "VARCHAR", ID_COLUMN)}
WHERE v IS NOT NULL GROUP BY column_name, v QUALIFY freq_rank <= 10"""


def distinct_values_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ports of embarkation, including null, in order of first appearance."""
    values = frequencies.distinct_values(
        read_passengers(spark, data_dir), "embarked", ID_COLUMN
    )
    return values.toDF("appearance", "embarked", "first_passenger_id")


DISTINCT_VALUES_IN_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY min(passenger_id)) - 1 AS appearance,
       embarked, min(passenger_id) AS first_passenger_id
FROM passengers GROUP BY embarked"""


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each column except the passenger ID."""
    return frequencies.column_modes(read_passengers(spark, data_dir).drop(ID_COLUMN))


COLUMN_MODES_SQL = f"""
SELECT column_name, number AS number_mode, text AS text_mode,
       count(coalesce(number::VARCHAR, text)) AS mode_count
FROM (SELECT column_name, v AS number
      FROM {duck.unpivot("passengers", NUMERIC_COLUMNS[1:], "DOUBLE")}
      UNION ALL BY NAME
      SELECT column_name, v AS text FROM {duck.unpivot("passengers", TEXT_COLUMNS, "VARCHAR")})
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY mode_count DESC, number, text) = 1"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the label and five numeric columns."""
    return correlation.correlation_matrix(
        read_passengers(spark, data_dir), MEASURE_COLUMNS
    )


CORRELATION_MATRIX_SQL = duck.correlation_matrix(duck.PASSENGERS)


def correlation_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's correlation with survival per route."""
    passengers = read_passengers(spark, data_dir)
    return correlation.correlation_by_group(
        passengers, ["route_id"], MEASURE_COLUMNS[1:], LABEL_COLUMN
    )


CORRELATION_BY_ROUTE_SQL = f"""
SELECT route_id, column_name, count(v + survived) AS n_pairs,
       {duck.pearson("v", "survived")} AS correlation
FROM {duck.unpivot("passengers", MEASURE_COLUMNS[1:], "DOUBLE", "route_id, survived")}
WHERE route_id IS NOT NULL GROUP BY 1, 2"""
