"""Queries over the boarding questionnaires, a wide table with more than a hundred columns."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs.cleaning import write_cleaned_table
from tallywood.operators.cleaning import Triage
from tallywood.operators.correlation import correlation_pairs
from tallywood.operators.joins import salted_join
from tallywood.operators.profile import describe
from tallywood.passengers import (
    ID_COLUMN,
    LABEL_COLUMN,
    SMALL_TREE_SETTINGS,
    read_passengers,
)
from tallywood.plans import duckdb_sql as duck
from tallywood.session import run_concurrently
from tallywood.sources.tables import read_table
from tallywood.storage import new_output_path
from tallywood.trees.growth import grow_trees
from tallywood.trees.model import Target


def _numbered_columns(prefix: str, count: int) -> tuple[str, ...]:
    return tuple(f"{prefix}_{number:02}" for number in range(1, count + 1))


KEY_COLUMNS = ("form_id", ID_COLUMN)
NUMERIC_ANSWER_COLUMNS = _numbered_columns("rating", 40) + _numbered_columns(
    "spend", 20
)

_NUMERIC_COLUMNS = (
    "form_edition",
    "scale_reading",
    "spare_amount",
    *NUMERIC_ANSWER_COLUMNS,
)
_NON_NUMERIC_COLUMNS = (
    "signed_on",
    "remarks",
    *_numbered_columns("tick", 25),
    *_numbered_columns("choice", 20),
)


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boarding_forms")


def wide_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column, including constant and all-null columns."""
    return describe(_read_forms(spark, data_dir), order_by="form_id")


WIDE_PROFILE_SQL = duck.describe_columns(
    "boarding_forms", KEY_COLUMNS + _NUMERIC_COLUMNS, _NON_NUMERIC_COLUMNS, "form_id"
)


def wide_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric columns, excluding the key columns."""
    return correlation_pairs(_read_forms(spark, data_dir).drop(*KEY_COLUMNS))


WIDE_CORRELATION_SQL = f"""
WITH cells AS {duck.unpivot("boarding_forms", _NUMERIC_COLUMNS, "DOUBLE", "form_id")}
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
       {duck.pearson("a.v", "b.v")} AS correlation
FROM cells a JOIN cells b ON a.form_id = b.form_id AND a.column_name < b.column_name
GROUP BY 1, 2"""


def wide_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply rule-based cleaning, write the cleaned table and report each column's treatment."""
    forms_df = _read_forms(spark, data_dir)
    triage = Triage.of(
        forms_df, [name for name in forms_df.columns if name not in KEY_COLUMNS]
    )
    write_cleaned_table(
        forms_df, triage.recipe, output_dir or new_output_path(spark, "wide_clean")
    )
    return triage.report(spark)


WIDE_CLEAN_SQL = f"""
SELECT column_name, missing_count,
       CASE WHEN missing_count = 0 THEN 'keep'
            WHEN 2 * missing_count > n_rows THEN 'drop'
            ELSE fill END AS treatment,
       if(treatment = 'fill_mean', mean, NULL) AS fill_number,
       if(treatment = 'fill_mode', mode, NULL) AS fill_text
FROM (SELECT column_name, count(*) AS n_rows, count(*) - count(v) AS missing_count,
             'fill_mean' AS fill, avg(v) AS mean
      FROM {duck.unpivot("boarding_forms", _NUMERIC_COLUMNS, "DOUBLE")} GROUP BY 1
      UNION ALL BY NAME
      SELECT column_name, sum(n) AS n_rows,
             coalesce(max(n) FILTER (v IS NULL), 0) AS missing_count,
             'fill_mode' AS fill, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS mode
      FROM (SELECT column_name, v, count(*) AS n
            FROM {duck.unpivot("boarding_forms", _NON_NUMERIC_COLUMNS, "VARCHAR")} GROUP BY 1, 2)
      GROUP BY 1)"""


def tree_wide_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a survival tree on the forms and return the feature importance of each numeric answer."""
    target = Target(LABEL_COLUMN, NUMERIC_ANSWER_COLUMNS, classes=(0, 1))
    forms_df = _read_forms(spark, data_dir).select(ID_COLUMN, *NUMERIC_ANSWER_COLUMNS)
    labels_df = read_passengers(spark, data_dir).select(ID_COLUMN, LABEL_COLUMN)
    preprocessing, labelled_df = run_concurrently(
        spark,
        lambda: target.prepare(forms_df),
        lambda: salted_join(
            forms_df.filter(f"{ID_COLUMN} IS NOT NULL"), labels_df, [ID_COLUMN], "inner"
        ),
    )
    return grow_trees(
        target.points(labelled_df, preprocessing), SMALL_TREE_SETTINGS
    ).importance()
