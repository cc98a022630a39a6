"""Retrain after upserting new and corrected records, and report which predictions change."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywood.frames import get_field
from tallywood.functions.missing import value_or_null
from tallywood.functions.numeric import safe_ratio
from tallywood.functions.sql import column_list, literal
from tallywood.jobs.options import Options
from tallywood.operators.merging import upsert
from tallywood.passengers import (
    FEED_RECENCY_COLUMNS,
    FEED_SCHEMA,
    ID_COLUMN,
    LABELLED_SCHEMA,
)
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table
from tallywood.storage import join_path
from tallywood.trees.model import Target, TreeModel


def run(
    spark: SparkSession,
    table: str,
    feed: str,
    output_dir: str,
    options: Options = Options(),
) -> DataFrame:
    """Fit trees before and after upserting the feed, and write and return their `predictions`.

    Each is published as a complete version of `model`, with its own imputation values and category
    codes. The new one is published last, so readers load it by default. `comparison` records both
    versions, their accuracy on the current labelled rows and the number of changed predictions.
    """
    columns = list(dict.fromkeys([ID_COLUMN, *options.target.columns]))
    base_df = spark.read.schema(LABELLED_SCHEMA).parquet(table).select(*columns)
    merged_df = upsert(
        base_df,
        spark.read.schema(FEED_SCHEMA).parquet(feed),
        ID_COLUMN,
        FEED_RECENCY_COLUMNS,
    )
    fit = partial(TreeModel.fit, target=options.target, settings=options.settings)
    old_model, new_model = run_concurrently(
        spark, partial(fit, base_df), partial(fit, merged_df)
    )

    model_dir = join_path(output_dir, "model")
    versions = {"old": old_model.save(model_dir), "new": new_model.save(model_dir)}
    loaders = (
        partial(TreeModel.load, spark, model_dir, version)
        for version in versions.values()
    )
    models = dict(zip(versions, run_concurrently(spark, *loaders)))
    predictions = write_table(
        _predict_with_models(merged_df, models, options), output_dir, "predictions"
    )
    write_table(
        _compare_predictions(predictions, versions, options.target),
        output_dir,
        "comparison",
    )
    return predictions


def _predict_with_models(
    df: DataFrame, models: Mapping[str, TreeModel], options: Options
) -> DataFrame:
    """Predict with all models in one pass. Each model imputes the raw values independently."""
    df = df.selectExpr(f"struct({column_list(df.columns)}) AS raw")
    for prefix, model in models.items():
        df = model.predict(df.select("*", "raw.*")).selectExpr(
            *df.columns,
            f"leaf_path AS {prefix}_leaf_path",
            f"{options.prediction} AS {prefix}_prediction",
        )
    output_columns = (
        f"{prefix}_{name}" for name in ("leaf_path", "prediction") for prefix in models
    )
    return df.select(f"raw.{ID_COLUMN}", f"raw.{options.target.label}", *output_columns)


def _compare_predictions(
    predictions: DataFrame, versions: Mapping[str, str], target: Target
) -> DataFrame:
    label = value_or_null(get_field(predictions, target.label))
    label_filter = (
        f"IN ({', '.join(map(literal, target.classes))})"
        if target.classes
        else "IS NOT NULL"
    )
    n_labelled = f"count_if({label} {label_filter})"
    return predictions.selectExpr(
        *(
            f"{literal(version)} AS {prefix}_edition"
            for prefix, version in versions.items()
        ),
        "count(*) AS n_rows",
        f"{n_labelled} AS n_labelled",
        *(
            f"{safe_ratio(f'sum(int({prefix}_prediction = {label}))', n_labelled)} AS {prefix}_accuracy"
            for prefix in versions
        ),
        "count_if(old_prediction IS DISTINCT FROM new_prediction) AS n_changed",
    )
