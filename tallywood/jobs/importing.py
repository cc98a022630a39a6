"""Load a batch of CSV files of any size or compression into a single typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.frames import aggregate, union_all
from tallywood.session import run_concurrently
from tallywood.sources.archives import infer_compression
from tallywood.sources.csv_files import ParsedFiles, read_files
from tallywood.sources.tables import write_quarantine, write_table


def run(
    spark: SparkSession,
    csv_input: str,
    output_dir: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Write `typed_table`, `rejected_records` and `file_report`, and return `typed_table`.

    Rows keep their `file_id` and 0-based `record_no`. Without a schema, column names come from the
    headers and types are inferred from all values. Corrupt archives and files with malformed
    quoting produce no rows. The report lists each file's name, compression, error and record counts.
    """
    files_df = read_files(spark, csv_input)
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with ParsedFiles.of(files_df, declared_schema).cached() as parsed:
        typed_df = write_table(parsed.accepted, output_dir, "typed_table")
        run_concurrently(
            spark,
            lambda: write_quarantine(parsed.rejected, output_dir, "rejected_records"),
            lambda: write_table(
                _build_file_report(files_df, parsed), output_dir, "file_report"
            ),
        )
    return typed_df


def _build_file_report(files_df: DataFrame, parsed: ParsedFiles) -> DataFrame:
    file_keys_df = files_df.filter("is_first").select("file_id", "file_name")
    is_record_expr = "record_no IS NOT NULL AS is_record"
    validation_df = parsed.judged.selectExpr(
        *file_keys_df.columns, is_record_expr, "reason"
    )
    # max() on a string forces a sort-based aggregation, so pre-aggregate the record counts.
    counts_df = aggregate(validation_df, validation_df.columns, "count(*) AS n")
    return aggregate(
        union_all([counts_df, file_keys_df]),
        file_keys_df.columns,
        f"{infer_compression('file_name')} AS compression",
        "max(IF(is_record, NULL, reason)) AS fault",
        "sum(IF(is_record AND reason IS NULL, n, 0)) AS n_accepted",
        "sum(IF(is_record AND reason IS NOT NULL, n, 0)) AS n_rejected",
    )
