"""Score new data with a saved model, without requiring its training data.

The model defines its required columns and how to impute and encode them. Nothing is fitted on the
input, so each row's prediction is independent of the other rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tallywood.frames import get_fields, create_small_df
from tallywood.passengers import ID_COLUMN, SURVIVAL_TARGET, UNLABELLED_SCHEMA
from tallywood.sources.csv_export import write_csv
from tallywood.sources.csv_files import (
    FILE_SCHEMA,
    ParsedFiles,
    read_files,
    require_columns,
)
from tallywood.sources.tables import is_parquet_table, write_quarantine
from tallywood.storage import join_path
from tallywood.trees.model import TreeModel


def run(spark: SparkSession, model_dir: str, source: str, output_dir: str) -> DataFrame:
    """Write and return CSV `predictions`, and write `rejected_records`.

    `model_dir` is a saved model, or the output directory of a job that saved one. `source` is a
    typed Parquet table or any CSV input; predictions for CSV input include `file_id` and
    `record_no`. Nothing is written if the model is incomplete, or if the table or any file is
    missing a required feature.
    """
    nested_dir = join_path(model_dir, "model")
    model = TreeModel.load(
        spark, nested_dir if TreeModel.is_saved(spark, nested_dir) else model_dir
    )
    if (
        is_parquet_table(source)
        and "csv_text" not in (source_df := spark.read.parquet(source)).columns
    ):
        get_fields(source_df, model.tree.features)
        # A typed table has no malformed records, so clear any rejects from an earlier CSV run.
        empty_parsed = ParsedFiles.of(
            create_small_df(spark, [], FILE_SCHEMA), StructType()
        )
        write_quarantine(empty_parsed.rejected, output_dir, "rejected_records")
        return _write_predictions(
            model, source_df, output_dir, *{ID_COLUMN} & set(source_df.columns)
        )
    files_df = read_files(spark, source)
    require_columns(files_df, model.tree.features)
    columns = list(dict.fromkeys([ID_COLUMN, *model.tree.features]))
    with ParsedFiles.of(files_df, _csv_schema(model)).keeping(
        columns
    ).cached() as parsed:
        write_quarantine(parsed.rejected, output_dir, "rejected_records")
        return _write_predictions(
            model, parsed.accepted, output_dir, "file_id", "record_no", ID_COLUMN
        )


def _csv_schema(model: TreeModel) -> StructType:
    """Return the unlabelled passenger schema, plus any other features with their training types."""
    schema = StructType(list(UNLABELLED_SCHEMA))
    encodings = model.preparation.categories
    for name in model.tree.features:
        if name not in schema.names:
            data_type = encodings[name].category_type if name in encodings else "double"
            schema.add(name, DataType.fromDDL(data_type))
    return schema


def _write_predictions(
    model: TreeModel, df: DataFrame, output_dir: str, *id_columns: str
) -> DataFrame:
    """Write predictions with leaf path, training row count and (survival trees) survivor count."""
    counts = {"leaf_rows": model.tree.counts.n_rows}
    prediction = "prediction"
    if (
        model.label in (None, SURVIVAL_TARGET.label)
        and model.tree.classes == SURVIVAL_TARGET.classes
    ):
        counts = counts | {"leaf_survived": "class_counts[1]"}
        prediction = "int(prediction)"
    scored_df = model.predict(df, **counts)
    columns = [*id_columns, "leaf_path", *counts, f"{prediction} AS prediction"]
    written_df = write_csv(scored_df.selectExpr(*columns), output_dir, "predictions")
    # The root node's empty path is read back from CSV as null.
    leaf_path = "IF(leaf_rows IS NULL, NULL, coalesce(leaf_path, '')) AS leaf_path"
    return written_df.selectExpr(*id_columns, leaf_path, *counts, "prediction")
