"""Reports, tables and predictions updated incrementally from the passenger feed.

Each query processes all available data and returns its persisted result. Calling it again with the
same `output_dir` resumes the query and reads only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywood.frames import create_small_df, sort_report
from tallywood.operators.rates import with_bins
from tallywood.passengers import (
    AGE_BINS,
    ATTRIBUTE_COLUMNS,
    COLUMNS,
    FEED_RECENCY_COLUMNS,
    FEED_SCHEMA,
    ID_COLUMN,
    LABEL_COLUMN,
    LABELLED_SCHEMA,
    MEASURE_COLUMNS,
    SMALL_TREE_SETTINGS,
    SURVIVAL_TARGET,
    rename_survival_columns,
    read_passengers,
)
from tallywood.plans import duckdb_sql as duck
from tallywood.plans.loading import VALIDATED_LINES_SQL, train_input_path
from tallywood.sources.tables import stream_table, table_path
from tallywood.storage import new_output_path
from tallywood.streaming.ingest import CsvIngest
from tallywood.streaming.latest import UpsertTable
from tallywood.streaming.monitors import Monitor
from tallywood.streaming.rates import RunningRates
from tallywood.streaming.scoring import (
    load_or_fit_model,
    score_records,
    get_predictions_table,
)
from tallywood.streaming.versions import get_report_table
from tallywood.trees.model import TreeModel

FEED_TABLE = "passenger_feed"

# Maximum files per micro-batch when processing a backlog. Each batch is a recovery point.
FILES_PER_BATCH = 1000

_DEDUPLICATED_RECORDS_SQL = (
    f"(SELECT DISTINCT ON (record_id) * FROM {duck.nan_to_null(FEED_TABLE)})"
)
_LATEST_RECORDS_SQL = f"""(
    SELECT {", ".join(COLUMNS)} FROM {_DEDUPLICATED_RECORDS_SQL}
    QUALIFY row_number() OVER (
        PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1)"""


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(
        spark, table_path(data_dir, FEED_TABLE), FEED_SCHEMA, FILES_PER_BATCH
    )


def _create_monitor(spark: SparkSession, data_dir: str, folder: str) -> Monitor:
    return Monitor(_read_feed_stream(spark, data_dir), "record_id", folder)


def _load_or_fit_survival_model(
    spark: SparkSession, data_dir: str, folder: str
) -> TreeModel:
    return load_or_fit_model(
        spark,
        folder,
        lambda: TreeModel.fit(
            read_passengers(spark, data_dir), SURVIVAL_TARGET, SMALL_TREE_SETTINGS
        ),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest labelled lines into a typed table, quarantine invalid ones and return line counts."""
    ingest = CsvIngest(
        spark, output_dir or new_output_path(spark, "csv_ingest"), LABELLED_SCHEMA
    )
    ingest.start(train_input_path(data_dir), FILES_PER_BATCH).awaitTermination()
    return ingest.line_counts()


LINE_COUNTS_SQL = f"""
SELECT lines.file_name, count(*) AS n_lines, count(*) - count(judged.line_id) AS n_skipped,
       count(reason) AS n_rejected, count(judged.line_id) - count(reason) AS n_accepted
FROM train_csv lines LEFT JOIN ({VALIDATED_LINES_SQL}) judged ON lines.line_id = judged.line_id
GROUP BY 1"""


def stream_numeric_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the running count, mean, stddev, min and max of the feed's numeric columns."""
    folder = output_dir or new_output_path(spark, "numeric_summary")
    _create_monitor(spark, data_dir, folder).numeric_summary(
        MEASURE_COLUMNS
    ).awaitTermination()
    return get_report_table(spark, folder).latest()


FEED_SUMMARY_SQL = f"""
SELECT column_name, count(*) - count(v) AS missing_count, count(v) AS n_values, {duck.MOMENT_AGGREGATES}
FROM {duck.unpivot(_DEDUPLICATED_RECORDS_SQL, MEASURE_COLUMNS, "DOUBLE")} GROUP BY 1"""


def stream_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the running correlation matrix of the feed's numeric columns."""
    folder = output_dir or new_output_path(spark, "correlation")
    _create_monitor(spark, data_dir, folder).correlation_matrix(
        MEASURE_COLUMNS
    ).awaitTermination()
    return get_report_table(spark, folder).latest()


FEED_CORRELATION_SQL = duck.correlation_matrix(_DEDUPLICATED_RECORDS_SQL)


def stream_daily_missing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily missing values per column, to detect when a producer stops populating a field."""
    folder = output_dir or new_output_path(spark, "daily_missing")
    monitor = _create_monitor(spark, data_dir, folder)
    monitor.daily_missing(
        "recorded_at", [LABEL_COLUMN, *ATTRIBUTE_COLUMNS]
    ).awaitTermination()
    return get_report_table(spark, folder).latest()


_RECORD_DAY_SQL = "make_timestamp(epoch_us(recorded_at))::DATE AS record_day"

DAILY_MISSING_SQL = f"""
SELECT record_day, column_name, count(*) AS n_records, count(*) - count(v) AS missing_count,
       {duck.round_half_even("missing_count / n_records")} AS missing_rate
FROM {duck.unpivot(_DEDUPLICATED_RECORDS_SQL, [LABEL_COLUMN, *ATTRIBUTE_COLUMNS], "VARCHAR", _RECORD_DAY_SQL)}
WHERE record_day IS NOT NULL GROUP BY 1, 2"""


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the survival model's accuracy on each day's newly labelled records."""
    folder = output_dir or new_output_path(spark, "daily_accuracy")
    model = _load_or_fit_survival_model(spark, data_dir, folder)
    _create_monitor(spark, data_dir, folder).daily_accuracy(
        "recorded_at", model, LABEL_COLUMN
    ).awaitTermination()
    return get_report_table(spark, folder).latest()


def stream_score_passengers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed record with the survival model."""
    folder = output_dir or new_output_path(spark, "feed_scoring")
    model = _load_or_fit_survival_model(spark, data_dir, folder)
    score_records(
        _read_feed_stream(spark, data_dir), model, "record_id", [ID_COLUMN], folder
    ).awaitTermination()
    predictions_df = get_predictions_table(spark, folder).all()
    return predictions_df.selectExpr(
        "record_id", ID_COLUMN, "int(prediction) AS prediction"
    )


def stream_passenger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected feed records into the stored passenger table and return it."""
    folder = output_dir or new_output_path(spark, "passenger_table")
    table = UpsertTable(spark, folder, FEED_SCHEMA, ID_COLUMN, FEED_RECENCY_COLUMNS)
    table.start_from(read_passengers(spark, data_dir))
    table.follow(_read_feed_stream(spark, data_dir)).awaitTermination()
    return table.read().select(*COLUMNS)


CURRENT_PASSENGERS_SQL = f"""
FROM {_LATEST_RECORDS_SQL}
UNION ALL FROM {duck.PASSENGERS} WHERE passenger_id NOT IN (SELECT passenger_id FROM {FEED_TABLE})"""


def stream_survival_by_sex_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute survival rates by sex and class from each passenger's latest feed record."""
    folder = output_dir or new_output_path(spark, "survival_report")
    rates = RunningRates(
        spark,
        folder,
        FEED_SCHEMA,
        ID_COLUMN,
        FEED_RECENCY_COLUMNS,
        ["sex", "pclass"],
        LABEL_COLUMN,
    )
    rates.follow(_read_feed_stream(spark, data_dir)).awaitTermination()
    return rename_survival_columns(rates.report())


FEED_SURVIVAL_SQL = f"""
SELECT sex, pclass, {duck.SURVIVAL_AGGREGATES}
FROM {_LATEST_RECORDS_SQL} WHERE sex IS NOT NULL AND pclass IS NOT NULL GROUP BY 1, 2"""


def incremental_age_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Incrementally refresh the passenger age report from new feed files in `n_loads` batches."""

    def read_binned_records(paths: list[str]) -> DataFrame:
        return with_bins(
            spark.read.schema(FEED_SCHEMA).parquet(*paths), "age", AGE_BINS
        )

    folder = output_dir or new_output_path(spark, "age_report")
    feed_path = table_path(data_dir, FEED_TABLE)
    schema = read_binned_records([feed_path]).schema
    bins_df = create_small_df(
        spark, enumerate(AGE_BINS.labels), "bin_index int, bin string"
    )
    rates = RunningRates(
        spark,
        folder,
        schema,
        ID_COLUMN,
        FEED_RECENCY_COLUMNS,
        bins_df.columns,
        LABEL_COLUMN,
        bins_df,
    )
    rates.start_from(with_bins(read_passengers(spark, data_dir), "age", AGE_BINS))
    rates.refresh(feed_path, read_binned_records, "received_at", n_loads)
    return rename_survival_columns(sort_report(rates.report(), "bin_index"))


CURRENT_AGE_DISTRIBUTION_SQL = f"""
SELECT bin_index, age_bin, {duck.SURVIVAL_AGGREGATES}
FROM {duck.AGE_BINS} LEFT JOIN ({CURRENT_PASSENGERS_SQL}) ON {duck.IN_AGE_BIN} GROUP BY 1, 2"""
