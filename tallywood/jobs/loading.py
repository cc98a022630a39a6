"""Shared input loading for jobs: parse the input once and quarantine invalid records."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.frames import get_fields, create_small_df
from tallywood.jobs.options import Options
from tallywood.passengers import (
    ATTRIBUTE_COLUMNS,
    COLUMNS,
    ID_COLUMN,
    LABELLED_SCHEMA,
    UNLABELLED_SCHEMA,
)
from tallywood.session import run_concurrently
from tallywood.sources.csv_files import ParsedFiles, layouts, read_files
from tallywood.sources.csv_lines import (
    LINE_SCHEMA,
    ParsedLines,
    mismatched_headers,
    read_lines,
    require_columns,
)
from tallywood.sources.tables import is_parquet_table, write_quarantine, write_table

ROW_ORDER = "line_id"


def report_mismatched_headers(
    lines_df: DataFrame, output_dir: str, header_names: Sequence[str] = COLUMNS
) -> DataFrame:
    """Write `mismatched_headers`, listing labelled files with an unexpected header."""
    return write_quarantine(
        mismatched_headers(lines_df, header_names), output_dir, "mismatched_headers"
    )


@contextmanager
def labelled_rows(
    spark: SparkSession,
    csv_input: str,
    output_dir: str,
    options: Options,
    columns: Sequence[str] = COLUMNS,
    by_header: bool = False,
) -> Iterator[DataFrame]:
    """Write `rejected_lines` and `mismatched_headers`, and yield the accepted rows."""
    lines_df = read_lines(spark, csv_input)
    header_names = options.header_names(COLUMNS)
    if by_header or options.headers:
        parse_result = ParsedLines.by_header(lines_df, LABELLED_SCHEMA, header_names)
    else:
        parse_result = ParsedLines.of(lines_df, LABELLED_SCHEMA)
    with parse_result.keeping(columns).cached() as cached_result:
        run_concurrently(
            spark,
            lambda: write_quarantine(
                cached_result.rejected, output_dir, "rejected_lines"
            ),
            lambda: report_mismatched_headers(lines_df, output_dir, header_names),
        )
        yield cached_result.accepted


@contextmanager
def evaluation_rows(
    spark: SparkSession, source: str, output_dir: str, options: Options
) -> Iterator[DataFrame]:
    """Yield the label and feature columns from a typed table or from CSV files read by header.

    Raises if the table or any file lacks one of these columns, since the score would be unreliable.
    """
    columns = options.target.columns
    if (
        is_parquet_table(source)
        and "raw_line" not in (source_df := spark.read.parquet(source)).columns
    ):
        yield source_df.select(
            *(field.name for field in get_fields(source_df, columns))
        )
        # A typed table has no rejected lines, so clear stale quarantine output from earlier CSV runs.
        empty_df = create_small_df(spark, [], LINE_SCHEMA)
        write_quarantine(
            ParsedLines.of(empty_df, StructType()).rejected,
            output_dir,
            "rejected_lines",
        )
        report_mismatched_headers(empty_df, output_dir)
    else:
        require_columns(read_lines(spark, source), options.header_names(columns))
        with labelled_rows(
            spark, source, output_dir, options, columns, by_header=True
        ) as accepted_df:
            yield accepted_df


@contextmanager
def parsed_files(
    files: DataFrame,
    output_dir: str,
    options: Options,
    columns: Sequence[str],
    mapping: Mapping[str, str] | None = None,
) -> Iterator[ParsedFiles]:
    """Parse unlabelled files, write `rejected_records` and `layouts`, and yield the cached result."""
    header_names, feature_headers = map(
        options.header_names, (UNLABELLED_SCHEMA.names, options.target.features)
    )
    parse_result = ParsedFiles.of(
        files, UNLABELLED_SCHEMA, header_names, mapping, feature_headers
    )
    with parse_result.keeping(columns).cached() as cached_result:
        run_concurrently(
            files.sparkSession,
            lambda: write_quarantine(
                cached_result.rejected, output_dir, "rejected_records"
            ),
            lambda: write_table(
                layouts(files, header_names, mapping), output_dir, "layouts"
            ),
        )
        yield cached_result


@contextmanager
def unlabelled_rows(
    spark: SparkSession,
    csv_input: str,
    output_dir: str,
    options: Options,
    columns: Sequence[str] = (ID_COLUMN, *ATTRIBUTE_COLUMNS),
) -> Iterator[DataFrame]:
    """Write `rejected_records`, including file-level rejections, and yield the accepted rows.

    `layouts` lists each distinct header and its missing columns, which are read as null.
    """
    with parsed_files(
        read_files(spark, csv_input), output_dir, options, columns
    ) as parsed:
        yield parsed.accepted


@contextmanager
def both_inputs(
    spark: SparkSession,
    train_input: str,
    test_input: str,
    output_dir: str,
    options: Options,
) -> Iterator[list[DataFrame]]:
    """Load the labelled and unlabelled inputs concurrently and yield both DataFrames."""
    with ExitStack() as stack:
        yield run_concurrently(
            spark,
            lambda: stack.enter_context(
                labelled_rows(spark, train_input, output_dir, options)
            ),
            lambda: stack.enter_context(
                unlabelled_rows(spark, test_input, output_dir, options)
            ),
        )
