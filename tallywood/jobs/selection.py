"""Select the model to deploy by evaluating pruned trees on held-out data."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs.loading import evaluation_rows, labelled_rows
from tallywood.jobs.options import Options
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table
from tallywood.storage import join_path
from tallywood.trees.model import TreeModel
from tallywood.trees.selection import choose_pruning

STUDY_COLUMNS = (
    "step",
    "alpha",
    "path_impurity",
    "node_count",
    "train_accuracy",
    "test_rows",
    "test_correct",
    "test_accuracy",
    "is_best",
)


def run(
    spark: SparkSession,
    train_input: str,
    evaluation_input: str,
    output_dir: str,
    options: Options = Options(),
) -> DataFrame:
    """Save the best pruned tree as `model`, and write and return the `pruning_study`.

    `evaluation_input` is a typed table or CSV input. It is imputed and encoded with values fitted
    on the training input. Its rejected records are quarantined in the `evaluation` directory.
    """
    target = options.target
    evaluation_dir = join_path(output_dir, "evaluation")
    with (
        evaluation_rows(
            spark, evaluation_input, evaluation_dir, options
        ) as evaluation_df,
        labelled_rows(
            spark, train_input, output_dir, options, target.columns
        ) as train_df,
    ):
        preparation = target.prepare(train_df)
        train = target.points(train_df, preparation)
        held_out = replace(target, classes=train.classes).points(
            evaluation_df, preparation
        )
    study, alpha, tree = choose_pruning(train, options.settings, held_out)
    model = TreeModel(
        preparation, tree, options.settings.unlimited, alpha, options.target.label
    )
    return run_concurrently(
        spark,
        lambda: write_table(study.select(*STUDY_COLUMNS), output_dir, "pruning_study"),
        lambda: model.save(join_path(output_dir, "model")),
    )[0]
