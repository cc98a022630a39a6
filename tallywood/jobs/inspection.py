"""Exploratory profiling of new data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs.loading import ROW_ORDER, both_inputs
from tallywood.jobs.options import Options
from tallywood.operators.frequencies import distinct_values, value_counts
from tallywood.operators.profile import profile_tables
from tallywood.operators.rows import head, sample, tail
from tallywood.passengers import COLUMNS, UNLABELLED_SCHEMA
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table


def run(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    output_dir: str,
    options: Options = Options(),
) -> DataFrame:
    """Profile both inputs, write exploratory views of the training data, and return the profile."""
    with both_inputs(spark, train_input, test_input, output_dir, options) as (
        train_df,
        test_df,
    ):
        return inspect(train_df, test_df, output_dir)


def inspect(train_df: DataFrame, test_df: DataFrame, output_dir: str) -> DataFrame:
    """Write `column_profile`, `incomplete_columns` and exploratory views of the training data."""

    def write_profile() -> DataFrame:
        tables = {
            "train": train_df.select(*COLUMNS),
            "test": test_df.select(*UNLABELLED_SCHEMA.names),
        }
        profile_df = profile_tables(tables, quartiles=True).withColumnRenamed(
            "table_name", "dataset"
        )
        written_df = write_table(profile_df, output_dir, "column_profile")
        incomplete_df = written_df.filter(
            "dataset = 'train' AND missing_count > 0"
        ).select("column_name", "data_type", "missing_count", "n_unique")
        write_table(incomplete_df, output_dir, "incomplete_columns")
        return written_df

    def write_view(name: str, build_view: Callable[[], DataFrame]) -> None:
        write_table(build_view(), output_dir, name)

    view_builders = {
        "first_rows": partial(head, train_df, ROW_ORDER, 5),
        "last_rows": partial(tail, train_df, ROW_ORDER, 10),
        "random_rows": partial(sample, train_df, ROW_ORDER, 5),
        "age_frequencies": partial(value_counts, train_df, "age", ROW_ORDER),
        "embarked_values": partial(distinct_values, train_df, "embarked", ROW_ORDER),
    }
    writers = [
        partial(write_view, name, build_view)
        for name, build_view in view_builders.items()
    ]
    return run_concurrently(train_df.sparkSession, write_profile, *writers)[0]
