"""Entry points for running end-to-end jobs on the CSV tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs import (
    analysis,
    cleaning,
    inspection,
    intake,
    reporting,
    retraining,
    saved_scoring,
    selection,
    training,
)
from tallywood.jobs.options import Options
from tallywood.passengers import (
    COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_COLUMNS,
    SURVIVAL_ALL_FEATURES_TARGET,
    TEXT_COLUMNS,
    UNLABELLED_SCHEMA,
    read_passengers,
    make_target,
)
from tallywood.plans import duckdb_sql as duck
from tallywood.plans import profiling, survival
from tallywood.plans.feeds import FEED_TABLE
from tallywood.plans.loading import (
    CSV_READ_MULTILINE_SQL,
    CSV_READ_TYPED_SQL,
    train_input_path,
    unlabelled_input_path,
)
from tallywood.plans.preparing import CLEAN_PASSENGERS_SQL
from tallywood.sources.tables import table_path
from tallywood.storage import join_path, new_output_path
from tallywood.trees.model import TreeModel
from tallywood.trees.settings import TreeSettings

PORT_TREE_OPTIONS = Options(
    target=make_target("embarked", ("route_id", "fare", "pclass", "age", "sex")),
    settings=TreeSettings(max_depth=6, min_leaf_rows=20, max_leaves=24),
)

_VALID_PASSENGERS_CTE = f"WITH passengers AS MATERIALIZED ({CSV_READ_TYPED_SQL})"


def report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five CSV reports for the labelled files and return one row per report cell."""
    return reporting.run(
        spark,
        train_input_path(data_dir),
        output_dir or new_output_path(spark, "reports"),
    )


def _report_cells_sql(
    report: str, query: str, row_key: str, fields: dict[str, str]
) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{report}' AS report, {row_key} AS row_key, '{header}' AS field_name, "
        f"{'NULL' if header == 'top' else column}::DOUBLE AS number_value, "
        f"{column if header == 'top' else 'NULL'}::VARCHAR AS text_value FROM ({query})"
        for header, column in fields.items()
    )


_STATISTICS_FIELDS = {
    "count": "n_values",
    "unique": "n_unique",
    "top": "top_value",
    "freq": "top_freq",
    "mean": "mean",
    "std": "std",
    "min": "min_value",
    "25%": "p25",
    "50%": "p50",
    "75%": "p75",
    "max": "max_value",
}
_MISSING_FIELDS = {name: name for name in ("missing_count", "missing_rate")}
_SURVIVAL_FIELDS = {name: name for name in ("total", "survived", "survival_rate")}

REPORT_CELLS_SQL = f"""
{_VALID_PASSENGERS_CTE},
statistics AS MATERIALIZED (
    {duck.describe_columns("passengers", NUMERIC_COLUMNS, TEXT_COLUMNS, "line_id")})
""" + "\nUNION ALL ".join(
    _report_cells_sql(*report_spec)
    for report_spec in (
        ("basic_statistics", "FROM statistics", "column_name", _STATISTICS_FIELDS),
        (
            "missing_values",
            profiling.MISSING_REPORT_SQL,
            "column_name",
            _MISSING_FIELDS,
        ),
        (
            "survival_by_sex_class",
            survival.SURVIVAL_BY_SEX_CLASS_SQL,
            "sex || '|' || pclass",
            _SURVIVAL_FIELDS,
        ),
        (
            "age_distribution",
            survival.AGE_DISTRIBUTION_SQL,
            "age_bin",
            _SURVIVAL_FIELDS,
        ),
        (
            "correlation_matrix",
            profiling.CORRELATION_MATRIX_SQL,
            "column_name",
            {name: name for name in MEASURE_COLUMNS},
        ),
    )
)


def inspect_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the labelled and unlabelled files and save a preview of the labelled rows."""
    output_path = output_dir or new_output_path(spark, "inspection")
    return inspection.run(
        spark, train_input_path(data_dir), unlabelled_input_path(data_dir), output_path
    )


DATASET_PROFILE_SQL = f"""
WITH train AS MATERIALIZED ({CSV_READ_TYPED_SQL}), test AS MATERIALIZED ({CSV_READ_MULTILINE_SQL})
""" + "\nUNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name, {column_index} AS column_index,
           {duck.type_name("cell")} AS data_type,
           count(*) AS n_rows, {len(columns)} AS n_columns, count(cell) AS n_values,
           count(*) - count(cell) AS missing_count, count(DISTINCT cell) AS n_unique,
           {duck.NUMERIC_STATISTICS}
    FROM (SELECT {column} AS cell, {"NULL" if column in TEXT_COLUMNS else column}::DOUBLE AS v
          FROM {dataset})"""
    for dataset, columns in (("train", COLUMNS), ("test", UNLABELLED_SCHEMA.names))
    for column_index, column in enumerate(columns)
)


def clean_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the labelled files and write the result as a validated table."""
    return cleaning.run(
        spark,
        train_input_path(data_dir),
        output_dir or new_output_path(spark, "cleaning"),
    )


CLEAN_LINES_SQL = f"{_VALID_PASSENGERS_CTE} {CLEAN_PASSENGERS_SQL}"


def train_tree_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the survival tree on the labelled files, and report its nodes."""
    output_path = output_dir or new_output_path(spark, "training")
    return training.run_training(spark, train_input_path(data_dir), output_path)


def pruning_study_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the pruning trade-off between tree size and accuracy on the labelled files."""
    output_path = output_dir or new_output_path(spark, "pruning_study")
    return training.run_pruning_study(spark, train_input_path(data_dir), output_path)


def score_test_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled files and predict survival for the unlabelled ones."""
    output_path = output_dir or new_output_path(spark, "scoring")
    return training.run_scoring(
        spark, train_input_path(data_dir), unlabelled_input_path(data_dir), output_path
    )


def analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run profiling, cleaning, training and pruning evaluation, and return a summary."""
    output_path = output_dir or new_output_path(spark, "analysis")
    return analysis.run(
        spark, train_input_path(data_dir), unlabelled_input_path(data_dir), output_path
    )


def custom_tree_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = PORT_TREE_OPTIONS,
) -> DataFrame:
    """Fit and save a tree with custom features, size limits and label (`embarked` by default)."""
    output_path = output_dir or new_output_path(spark, "training")
    return training.run_training(
        spark, train_input_path(data_dir), output_path, options
    ).drop("class_name")


def select_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the labelled files, validate on `passengers` and save the best pruned tree."""
    output_path = output_dir or new_output_path(spark, "selection")
    return selection.run(
        spark,
        train_input_path(data_dir),
        table_path(data_dir, "passengers"),
        output_path,
    )


def schemaless_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the unlabelled files using an inferred schema and profile the result."""
    output_path = output_dir or new_output_path(spark, "intake")
    return intake.run(spark, unlabelled_input_path(data_dir), output_path).drop(
        "stored_as"
    )


def retrain_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return current passengers' leaves and predictions before and after retraining on the feed."""
    passengers_path, feed_path = (
        table_path(data_dir, name) for name in ("passengers", FEED_TABLE)
    )
    return retraining.run(
        spark,
        passengers_path,
        feed_path,
        output_dir or new_output_path(spark, "retraining"),
    )


def saved_model_score_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the unlabelled table with a saved model.

    If `model_dir` is omitted, first fit and save a fully grown seven-feature tree.
    """
    output_path = output_dir or new_output_path(spark, "scoring")
    if model_dir is None:
        model_dir = join_path(output_path, "model")
        TreeModel.fit(
            read_passengers(spark, data_dir), SURVIVAL_ALL_FEATURES_TARGET
        ).save(model_dir)
    return saved_scoring.run(
        spark, model_dir, table_path(data_dir, "test_passengers"), output_path
    )
