"""Queries that profile and compare multiple tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywood.operators import profile
from tallywood.passengers import ATTRIBUTE_COLUMNS, read_passengers, read_unlabelled
from tallywood.plans import duckdb_sql as duck
from tallywood.session import run_concurrently
from tallywood.sources.tables import read_table

CATEGORY_COLUMNS = ("sex", "cabin", "embarked")
WAREHOUSE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events")


def train_test_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profiles of the labelled and unlabelled tables to detect distribution shift."""
    train_df = read_passengers(spark, data_dir)
    test_df = read_unlabelled(spark, data_dir)
    return profile.compare_profiles(train_df, test_df, ATTRIBUTE_COLUMNS)


_AS_NUMBER_SQL = "if(typeof({c}) = 'VARCHAR', NULL, TRY_CAST({c} AS DOUBLE))"
_PROFILE_AGGREGATES_SQL = (
    duck.round_half_even("(count(*) - count({c})) / nullif(count(*), 0)")
    + " AS missing_rate, count(DISTINCT {c}) AS n_unique, "
    + f"avg({_AS_NUMBER_SQL}) AS mean, stddev_samp({_AS_NUMBER_SQL}) AS std"
)

TRAIN_TEST_PROFILE_SQL = f"""
SELECT column_name, a.missing_rate AS train_missing_rate, b.missing_rate AS test_missing_rate,
       a.n_unique AS train_n_unique, b.n_unique AS test_n_unique,
       a.mean AS train_mean, b.mean AS test_mean, a.std AS train_std, b.std AS test_std
FROM ({duck.aggregate_per_column(duck.PASSENGERS, _PROFILE_AGGREGATES_SQL, ATTRIBUTE_COLUMNS)}) a
JOIN ({duck.aggregate_per_column(duck.UNLABELLED, _PROFILE_AGGREGATES_SQL, ATTRIBUTE_COLUMNS)}) b USING (column_name)"""


def train_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count categories in the train and test tables, flagging those unseen in training."""
    train_df = read_passengers(spark, data_dir)
    test_df = read_unlabelled(spark, data_dir)
    return profile.compare_categories(train_df, test_df, CATEGORY_COLUMNS)


TRAIN_TEST_CATEGORIES_SQL = f"""
SELECT column_name, v AS category, count(*) FILTER (is_train) AS train_rows,
       count(*) FILTER (NOT is_train) AS test_rows, train_rows = 0 AS is_unseen
FROM (FROM {duck.unpivot("passengers", CATEGORY_COLUMNS, "VARCHAR", "true AS is_train")}
      UNION ALL
      FROM {duck.unpivot("test_passengers", CATEGORY_COLUMNS, "VARCHAR", "false")})
WHERE v IS NOT NULL GROUP BY 1, 2"""


def multi_table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> DataFrame:
    """Compute missing counts, distinct counts and moments per column of several unrelated tables."""
    dfs = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in tables)
    )
    return profile.profile_tables(dict(zip(tables, dfs))).select(
        "table_name",
        "column_name",
        "n_rows",
        "missing_count",
        "n_unique",
        *profile.MOMENTS,
    )


MULTI_TABLE_PROFILE_SQL = "\nUNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, count(*) AS n_rows,
           count(*) - count(text) AS missing_count, count(DISTINCT text) AS n_unique, {duck.MOMENT_AGGREGATES}
    FROM (SELECT column_name,
                 CASE WHEN cell.type != 'DOUBLE' THEN cell.text
                      ELSE (nullif(TRY_CAST(cell.text AS DOUBLE), 'NaN') + 0)::VARCHAR END AS text,
                 CASE WHEN cell.type IN ('DOUBLE', 'BIGINT', 'INTEGER')
                      THEN TRY_CAST(text AS DOUBLE) END AS v
          FROM (UNPIVOT (SELECT {{'text': COLUMNS(*)::VARCHAR, 'type': typeof(COLUMNS(*))}}
                         FROM {table})
                ON COLUMNS(*) INTO NAME column_name VALUE cell))
    GROUP BY column_name""" for table in WAREHOUSE_TABLES)
