"""Column profiling for a single table, per group, or across several tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallywood.frames import aggregate, numeric_fields
from tallywood.functions.numeric import rounded_ratio
from tallywood.functions.sql import quoted
from tallywood.operators.cells import Cells
from tallywood.operators.frequencies import frequency_summary
from tallywood.operators.groups import GroupKeys
from tallywood.operators.summary import QUARTILES, moments, moments_and_quantiles

MOMENTS = ("mean", "std", "min_value", "max_value")
NUMERIC_STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summarise numeric columns: count, mean, sample stddev, min, max and exact quartiles."""
    cells = Cells.of(df, [field.name for field in numeric_fields(df, columns)])
    return cells.report(moments_and_quantiles(cells)).selectExpr(
        "column_name", "coalesce(n_values, 0) AS n_values", *NUMERIC_STATISTICS
    )


def describe_groups(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Summarise numeric columns for groups of any size, excluding rows with a missing key."""
    keys = GroupKeys.of(df, by)
    cells = Cells.of(
        df.filter(keys.are_present), [f.name for f in numeric_fields(df, columns)]
    )
    return moments_and_quantiles(cells, by=keys).selectExpr(
        *keys.restored,
        f"{cells.column_name} AS column_name",
        "n_values",
        *NUMERIC_STATISTICS,
    )


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Profile columns of any type.

    Numeric columns get the `describe_numeric` statistics. Other columns get their distinct count
    and mode. Ties go to the first value in `order_by` order, or the smallest if no order is given.
    """
    cells = Cells.of(df, columns)
    return cells.report(
        moments_and_quantiles(cells.numeric),
        frequency_summary(cells.non_numeric, order_by).drop("top"),
    ).selectExpr(
        "column_name",
        "coalesce(missing_count, 0) AS missing_count",
        "coalesce(n_values, 0) AS n_values",
        "IF(is_numeric, NULL, coalesce(n_unique, 0)) AS n_unique",
        "top_value",
        "top_freq",
        *NUMERIC_STATISTICS,
    )


def profile_tables(
    tables: Mapping[str, DataFrame], quartiles: bool = False
) -> DataFrame:
    """Report shape, types, missing and distinct counts, and moments of several tables in one job."""
    cells = Cells.of_tables(tables)
    summarise = moments_and_quantiles if quartiles else moments
    stat_columns = NUMERIC_STATISTICS if quartiles else MOMENTS
    return cells.report(
        frequency_summary(cells).select(
            "column_id", "missing_count", "n_values", "n_unique"
        ),
        summarise(cells.numeric).select("column_id", *stat_columns),
    ).selectExpr(
        "table_name",
        "column_name",
        "column_index",
        "data_type",
        "coalesce(n_values + missing_count, 0) AS n_rows",
        "n_columns",
        "coalesce(n_values, 0) AS n_values",
        "coalesce(missing_count, 0) AS missing_count",
        "coalesce(n_unique, 0) AS n_unique",
        *stat_columns,
    )


def compare_profiles(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's missing rate, distinct count, mean and stddev between train and test."""
    quoted_columns = [quoted(column) for column in columns]
    profiles_df = profile_tables(
        {
            "train": train_df.select(*quoted_columns),
            "test": test_df.select(*quoted_columns),
        }
    )
    stat_exprs = {
        "missing_rate": rounded_ratio("missing_count", "n_rows"),
        "n_unique": "n_unique",
        "mean": "mean",
        "std": "std",
    }
    pivot_exprs = (
        f"max(IF(table_name = '{split}', {sql}, NULL)) AS {split}_{name}"
        for name, sql in stat_exprs.items()
        for split in ("train", "test")
    )
    comparison_df = aggregate(
        profiles_df, ["column_index", "column_name"], *pivot_exprs
    )
    return comparison_df.orderBy("column_index").drop("column_index")


def compare_categories(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count each non-missing value in train and test, and flag categories unseen in train."""
    quoted_columns = [quoted(column) for column in columns]
    combined_df = train_df.selectExpr(
        *quoted_columns, "true AS __is_train"
    ).unionByName(test_df.selectExpr(*quoted_columns, "false AS __is_train"))
    cells = Cells.of(combined_df, columns)
    return aggregate(
        cells.values("__is_train").filter(cells.has_value),
        ["column_id", *cells.slots],
        "count_if(__is_train) AS train_rows",
        "count_if(NOT __is_train) AS test_rows",
    ).selectExpr(
        f"{cells.column_name} AS column_name",
        f"{cells.as_text()} AS category",
        "train_rows",
        "test_rows",
        "train_rows = 0 AS is_unseen",
    )
