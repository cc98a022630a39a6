"""Jobs to fit a tree, evaluate its pruning path and score unlabelled passengers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallywood.functions.sql import literal
from tallywood.jobs.loading import evaluation_rows, labelled_rows, unlabelled_rows
from tallywood.jobs.options import Options
from tallywood.passengers import ID_COLUMN, LABEL_COLUMN, report_survival_nodes
from tallywood.session import run_concurrently
from tallywood.sources.csv_export import write_csv
from tallywood.sources.tables import write_table
from tallywood.storage import join_path
from tallywood.trees.model import TreeModel
from tallywood.trees.points import Points
from tallywood.trees.rules import extract_leaf_rules
from tallywood.trees.selection import pruning_study


def run_training(
    spark: SparkSession, train_input: str, output_dir: str, options: Options = Options()
) -> DataFrame:
    """Fit and save the size-limited tree, and write and return its node report."""
    return write_model_outputs(
        fit_from_csv(spark, train_input, output_dir, options), output_dir, options
    )


def run_pruning_study(
    spark: SparkSession,
    train_input: str,
    output_dir: str,
    options: Options = Options(),
    evaluation_input: str | None = None,
) -> DataFrame:
    """Write and return the size and accuracy of the fully grown tree at each pruning alpha.

    `test_accuracy` is measured on the labelled `evaluation_input` if given, otherwise on the
    training rows. Rejected evaluation records are quarantined in the `evaluation` directory.
    """
    target, held_out = options.target, None
    with labelled_rows(spark, train_input, output_dir, options, target.columns) as df:
        preparation = target.prepare(df)
        train = target.points(df, preparation)
    if evaluation_input:
        evaluation_dir = join_path(output_dir, "evaluation")
        with evaluation_rows(spark, evaluation_input, evaluation_dir, options) as df:
            held_out = replace(target, classes=train.classes).points(df, preparation)
    return write_pruning_study(train, output_dir, options, held_out)


def run_scoring(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    output_dir: str,
    options: Options = Options(),
) -> DataFrame:
    """Train on `train_input`, and write and return CSV `predictions` for `test_input`."""
    model = fit_from_csv(spark, train_input, output_dir, options)
    columns = list(dict.fromkeys([ID_COLUMN, *options.target.features]))
    prediction = f"{options.prediction} AS prediction"
    with unlabelled_rows(spark, test_input, output_dir, options, columns) as test_df:
        predictions = model.predict(test_df).selectExpr(
            "file_id", "record_no", ID_COLUMN, prediction
        )
        return write_csv(predictions, output_dir, "predictions")


def run_rules(spark: SparkSession, model_dir: str, output_dir: str) -> DataFrame:
    """Write and return the leaf `rules` of a saved model."""
    return write_table(
        extract_leaf_rules(TreeModel.load(spark, model_dir)), output_dir, "rules"
    )


def fit_from_csv(
    spark: SparkSession, train_input: str, output_dir: str, options: Options
) -> TreeModel:
    """Fit the tree on labelled CSV input, quarantining lines that fail to load."""
    with labelled_rows(
        spark, train_input, output_dir, options, options.target.columns
    ) as train_df:
        return TreeModel.fit(train_df, options.target, options.settings)


def write_model_outputs(
    model: TreeModel, output_dir: str, options: Options
) -> DataFrame:
    """Write `model`, its `category_codes` and its `node_report`, and return the report."""
    spark = model.tree.nodes.sparkSession

    def write_node_report() -> DataFrame:
        if options.target.label == LABEL_COLUMN and model.tree.classes == (0, 1):
            nodes = report_survival_nodes(model.tree, "class_name")
        else:
            nodes = model.tree.report().drop("tree")
        (score,) = model.tree.training_score().collect()
        report = nodes.selectExpr(
            "*", f"double({literal(score.train_accuracy)}) AS train_accuracy"
        )
        return write_table(
            report.sortWithinPartitions("node_path"), output_dir, "node_report"
        )

    return run_concurrently(
        spark,
        write_node_report,
        lambda: model.save(join_path(output_dir, "model")),
        lambda: write_table(
            model.preparation.dictionary(spark), output_dir, "category_codes"
        ),
    )[0]


def write_pruning_study(
    points: Points, output_dir: str, options: Options, held_out: Points | None = None
) -> DataFrame:
    """Write `pruning_study`: impurity, accuracy and tree size by alpha, ready for plotting."""
    study = pruning_study(points, options.settings, held_out).select(
        "step",
        "alpha",
        "path_impurity",
        "node_count",
        "train_accuracy",
        "test_accuracy",
    )
    return write_table(study, output_dir, "pruning_study")
