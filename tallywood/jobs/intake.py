"""Ingest CSV files with unknown, differing schemas into one typed table and profile it.

Schemas are merged by exact column name; if a header has duplicate names, the first one is used.
Types are inferred from all values, so casts never fail and records are rejected only for malformed
quoting or extra fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywood.functions.numeric import rounded_ratio
from tallywood.functions.sql import map_values
from tallywood.jobs.reporting import HEADERS
from tallywood.operators.profile import NUMERIC_STATISTICS, describe
from tallywood.session import run_concurrently
from tallywood.sources.csv_export import write_csv
from tallywood.sources.csv_files import ParsedFiles, column_names, read_files
from tallywood.sources.csv_records import value_columns
from tallywood.sources.tables import write_quarantine, write_table

MISSING_VALUE_METRICS = ("missing_count", "missing_rate")
STATISTICS = ("n_values", "n_unique", "top_value", "top_freq", *NUMERIC_STATISTICS)

# Encode row order as one number. Unlike a struct, it lets Spark find first occurrences without
# sorting.
_ROW_POSITION = f"CAST(file_id AS decimal(19, 0)) * {2**32} + record_no"


def run(spark: SparkSession, csv_input: str, output_dir: str) -> DataFrame:
    """Write `united_table`, `rejected_records` and two CSV reports, and return `column_profile`.

    The profile's `stored_as` gives each column's name in the table. It differs from the header name
    when that is empty, `file_id`, `record_no`, or a case-insensitive duplicate of an earlier name.
    """
    files_df = read_files(spark, csv_input)
    header_names = list(dict.fromkeys(column_names(files_df)))
    with ParsedFiles.of(files_df, names=header_names).cached() as parsed:
        merged_df, _ = run_concurrently(
            spark,
            lambda: write_table(parsed.accepted, output_dir, "united_table"),
            lambda: write_quarantine(parsed.rejected, output_dir, "rejected_records"),
        )
    profile_df = write_table(
        _profile_columns(merged_df, header_names), output_dir, "column_profile"
    )

    def write_report(name: str, columns: Sequence[str]) -> None:
        report_df = profile_df.select("column_name", *columns).withColumnsRenamed(
            HEADERS
        )
        write_csv(report_df, output_dir, name)

    run_concurrently(
        spark,
        lambda: write_report("basic_statistics", STATISTICS),
        lambda: write_report("missing_values", MISSING_VALUE_METRICS),
    )
    return profile_df


def _profile_columns(df: DataFrame, header_names: Sequence[str]) -> DataFrame:
    """Profile columns under positional aliases so headers can't collide with statistic names."""
    schema = df.schema[2:]
    columns = value_columns(schema)
    positional_df = df.toDF(*df.columns[:2], *columns).selectExpr(
        *columns, f"{_ROW_POSITION} AS place"
    )
    name_expr, type_expr, stored_as_expr = (
        map_values("position", dict(zip(columns, values)))
        for values in (
            header_names,
            [field.dataType.simpleString() for field in schema],
            schema.names,
        )
    )
    stats_df = describe(positional_df, columns, "place").withColumnRenamed(
        "column_name", "position"
    )
    return stats_df.selectExpr(
        f"{name_expr} AS column_name",
        f"{type_expr} AS inferred_type",
        "missing_count",
        f"{rounded_ratio('missing_count', 'missing_count + n_values')} AS missing_rate",
        *STATISTICS,
        f"{stored_as_expr} AS stored_as",
    )
