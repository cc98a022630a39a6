"""Run inspection, cleaning, training and the pruning study, parsing the input only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywood.jobs.cleaning import fit_cleaning_recipe, write_cleaned_table
from tallywood.jobs.inspection import inspect
from tallywood.jobs.loading import ROW_ORDER, both_inputs
from tallywood.jobs.options import Options
from tallywood.jobs.training import write_model_outputs, write_pruning_study
from tallywood.operators.encoding import Categories
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table
from tallywood.trees.growth import grow_trees
from tallywood.trees.model import TreeModel


def run(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    output_dir: str,
    options: Options = Options(),
) -> DataFrame:
    """Write the outputs of all four jobs, then write and return the single-row `findings` table."""
    with both_inputs(spark, train_input, test_input, output_dir, options) as (
        train_df,
        test_df,
    ):
        recipe, sex_categories = run_concurrently(
            spark,
            lambda: fit_cleaning_recipe(train_df),
            lambda: Categories.fit(train_df, "sex"),
        )
        profile_df, (nodes_df, study_df), _ = run_concurrently(
            spark,
            lambda: inspect(train_df, test_df, output_dir),
            lambda: _write_model_and_study(train_df, output_dir, options),
            lambda: write_cleaned_table(train_df, recipe, output_dir),
        )
        findings = {
            "embarked_mode": F.lit(recipe.fill_values["embarked"]).cast("string"),
            "age_mean": F.lit(recipe.fill_values["age"]).cast("double"),
            "sex_categories": sex_categories.table.selectExpr(
                "sort_array(collect_list(category))"
            ).scalar(),
            "first_sex": train_df.orderBy(ROW_ORDER).limit(1).select("sex").scalar(),
            "node_count": nodes_df.selectExpr("count(*)").scalar(),
            "train_accuracy": nodes_df.selectExpr("max(train_accuracy)").scalar(),
            "n_alphas": study_df.selectExpr("int(count(*))").scalar(),
            "max_alpha": study_df.selectExpr("max(alpha)").scalar(),
        }
        return write_table(
            _summarize_profile(profile_df).withColumns(findings), output_dir, "findings"
        )


def _write_model_and_study(
    train_df: DataFrame, output_dir: str, options: Options
) -> list[DataFrame]:
    preprocessor = options.target.prepare(train_df)
    train_points = options.target.points(train_df, preprocessor)

    def fit_and_save_model() -> DataFrame:
        tree = grow_trees(train_points, options.settings).stored()
        model = TreeModel(
            preprocessor, tree, options.settings, label=options.target.label
        )
        return write_model_outputs(model, output_dir, options)

    return run_concurrently(
        train_df.sparkSession,
        fit_and_save_model,
        lambda: write_pruning_study(train_points, output_dir, options),
    )


def _summarize_profile(profile_df: DataFrame) -> DataFrame:
    incomplete_column = "IF(dataset = 'train' AND missing_count > 0, struct(column_index, column_name), NULL)"
    return profile_df.selectExpr(
        "max(IF(dataset = 'train', n_rows, 0)) AS train_rows",
        "max(IF(dataset = 'test', n_rows, 0)) AS test_rows",
        f"concat_ws(',', sort_array(collect_list({incomplete_column})).column_name) AS gap_columns",
    )
