"""Clean the labelled passenger data, write it to a table and validate the output."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs.loading import labelled_rows
from tallywood.jobs.options import Options
from tallywood.operators.cleaning import CleaningRecipe, learn_fill_values
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table


def run(
    spark: SparkSession, train_input: str, output_dir: str, options: Options = Options()
) -> DataFrame:
    """Impute `age` and `embarked`, drop `cabin`, and return the written table."""
    with labelled_rows(spark, train_input, output_dir, options) as df:
        return write_cleaned_table(df, fit_cleaning_recipe(df), output_dir)


def fit_cleaning_recipe(df: DataFrame) -> CleaningRecipe:
    """Fit a recipe that imputes `age` with its mean and `embarked` with its mode.

    `cabin` is dropped because it is too sparse and high-cardinality to impute.
    """
    return CleaningRecipe(
        learn_fill_values(df, means=["age"], modes=["embarked"]), dropped=["cabin"]
    )


def write_cleaned_table(
    df: DataFrame, recipe: CleaningRecipe, output_dir: str
) -> DataFrame:
    """Write `clean_table`, validate it, and write the validation results to `cleaning_report`."""
    cleaned_df, n_rows = run_concurrently(
        df.sparkSession,
        lambda: write_table(recipe.apply(df), output_dir, "clean_table"),
        df.count,
    )
    write_table(recipe.verify(cleaned_df, n_rows), output_dir, "cleaning_report")
    return cleaned_df
