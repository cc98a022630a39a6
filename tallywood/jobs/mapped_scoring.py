"""Score files from sources that use different column names.

A mapping renames any number of headers to standard column names; unmapped headers are unchanged.
A file that still lacks a feature is flagged and gets null predictions, because imputing an entire
column would be unreliable. Missing values in existing columns are imputed as usual.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallywood.jobs.loading import parsed_files
from tallywood.jobs.options import Options
from tallywood.jobs.training import fit_from_csv
from tallywood.passengers import COLUMNS, ID_COLUMN
from tallywood.sources.csv_export import write_csv
from tallywood.sources.csv_files import read_files


def run(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    output_dir: str,
    options: Options = Options(),
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Train on `train_input` and score `test_input`. `mapping` maps headers to standard columns."""
    return score_files(
        read_files(spark, test_input), train_input, output_dir, options, mapping
    )


def score_files(
    files_df: DataFrame,
    train_input: str,
    output_dir: str,
    options: Options = Options(),
    mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write and return CSV `predictions` for a DataFrame of files, including `absent_features`."""
    mapping = {header: column for column, header in options.headers.items()} | dict(
        mapping or {}
    )
    if unknown := sorted(set(mapping.values()) - set(COLUMNS)):
        raise ValueError(f"Unknown columns {unknown}; passengers have {list(COLUMNS)}")
    model = fit_from_csv(files_df.sparkSession, train_input, output_dir, options)
    columns = list(dict.fromkeys([ID_COLUMN, *options.target.features]))
    with parsed_files(
        files_df, output_dir, replace(options, headers={}), columns, mapping
    ) as parsed:
        predictions = model.predict(parsed.flagged).selectExpr(
            "file_id",
            "record_no",
            ID_COLUMN,
            "absent_columns AS absent_features",
            f"IF(absent_columns = '', {options.prediction}, NULL) AS prediction",
        )
        # Empty strings are read back from CSV as null.
        return write_csv(predictions, output_dir, "predictions").fillna(
            {"absent_features": ""}
        )
