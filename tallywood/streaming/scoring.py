"""Streaming model scoring."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallywood.frames import empty_like
from tallywood.functions.sql import quoted
from tallywood.storage import join_path
from tallywood.streaming.deduplication import deduplicate_stream
from tallywood.streaming.runner import start_foreach_batch
from tallywood.streaming.versions import Versions
from tallywood.trees.model import TreeModel


def load_or_fit_model(
    spark: SparkSession, folder: str, fit: Callable[[], TreeModel]
) -> TreeModel:
    """Load a stream's model, fitting and saving it on the first run so that restarts reuse it."""
    model_folder = join_path(folder, "model")
    if not TreeModel.is_saved(spark, model_folder):
        fit().save(model_folder)
    return TreeModel.load(spark, model_folder)


def get_predictions_table(spark: SparkSession, folder: str) -> Versions:
    """Return the table that `score_records` appends to."""
    return Versions(spark, join_path(folder, "predictions"))


def score_records(
    records: DataFrame,
    model: TreeModel,
    record_id: str,
    passthrough_columns: Sequence[str],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each record's ID, `passthrough_columns` and `prediction`, deduplicated by ID."""
    scored_df = model.predict(records).select(
        *map(quoted, [record_id, *passthrough_columns]), "prediction"
    )
    table = get_predictions_table(records.sparkSession, folder)
    if not table.finished():
        table.write(empty_like(scored_df), 0)
    return start_foreach_batch(
        deduplicate_stream(scored_df, record_id), table.write, folder, interval
    )
