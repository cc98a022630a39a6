"""Queries that read, validate and write passenger CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.jobs.loading import report_mismatched_headers
from tallywood.passengers import (
    LABELLED_SCHEMA,
    TEXT_COLUMNS,
    UNLABELLED_SCHEMA,
    read_passengers,
)
from tallywood.plans import duckdb_sql as duck
from tallywood.sources import csv_files, csv_lines
from tallywood.sources.csv_export import write_csv
from tallywood.sources.tables import write_quarantine, table_path
from tallywood.storage import new_output_path


def train_input_path(data_dir: str) -> str:
    """Return the path of the labelled CSV data, stored as a table with one row per line."""
    return table_path(data_dir, "train_csv")


def unlabelled_input_path(data_dir: str) -> str:
    """Return the path of the unlabelled CSV data, stored as a table with one row per file."""
    return table_path(data_dir, "test_csv")


_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_MULTILINE_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\n]*)'
_NUMBER_PATTERNS = {
    "bigint": " *[+-]?[0-9]+ *",
    "double": r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def _split_fields_sql(record: str) -> str:
    return f"""list_transform(
        regexp_extract_all({record} || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))"""


def _nullable_fields_sql(record: str) -> str:
    is_missing = f"t IN ({duck.NULL_TOKEN_LIST})"
    return f"list_transform({_split_fields_sql(record)}, lambda t: if({is_missing}, NULL, t))"


def _cast_value_sql(text: str, data_type: str) -> str:
    if data_type not in _NUMBER_PATTERNS:
        return text
    return f"""if(regexp_full_match({text}, '{_NUMBER_PATTERNS[data_type]}'),
                  TRY_CAST(trim({text}) AS {data_type}), NULL)"""


def _typed_columns_sql(schema: StructType, positions: list[str]) -> str:
    """Cast the `texts` list to `schema`, reporting the first column that fails as `bad_column`."""
    select_exprs, error_cases = [], []
    for field, position in zip(schema, positions):
        value = _cast_value_sql(f"texts[{position}]", field.dataType.simpleString())
        select_exprs.append(f"{value} AS {field.name}")
        error_cases.append(
            f"WHEN texts[{position}] IS NOT NULL AND {value} IS NULL THEN '{field.name}'"
        )
    return f"{', '.join(select_exprs)}, CASE {' '.join(error_cases)} END AS bad_column"


_SPLIT_LINES_SQL = f"""(
    SELECT *, regexp_full_match(raw_line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS is_sound,
           {_nullable_fields_sql("raw_line")} AS texts
    FROM train_csv WHERE line_no != 1 AND trim(raw_line, ' ') != '')"""

VALIDATED_LINES_SQL = f"""
SELECT *, CASE WHEN NOT is_sound THEN 'quoting'
               WHEN len(texts) > {len(LABELLED_SCHEMA)} THEN 'too_many_fields'
               WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
FROM (SELECT *, {_typed_columns_sql(LABELLED_SCHEMA, [str(i + 1) for i in range(len(LABELLED_SCHEMA))])}
      FROM {_SPLIT_LINES_SQL})"""

_SPLIT_FILES_SQL = rf"""(
    SELECT file_id, records[2:] AS records, {_split_fields_sql("records[1]")} AS names
    FROM (SELECT file_id, list_filter(
                     regexp_extract_all(text, '((?:[^"\n]|"[^"]*")*?)(?:\r?\n|\z)', 1),
                     lambda r: trim(r, ' ') != '') AS records
          FROM (SELECT file_id, regexp_replace(csv_text, '^' || chr(65279), '') AS text
                FROM test_csv)
          WHERE regexp_full_match(text, '({_MULTILINE_FIELD_PATTERN}(,|\r?\n))*{_MULTILINE_FIELD_PATTERN}'))
    WHERE len(records) > 0)"""


def csv_read_typed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid labelled lines into typed rows, and report files with mismatched headers."""
    lines = csv_lines.read_lines(spark, train_input_path(data_dir))
    report_mismatched_headers(
        lines, output_dir or new_output_path(spark, "header_check")
    )
    return csv_lines.ParsedLines.of(lines, LABELLED_SCHEMA).accepted


CSV_READ_TYPED_SQL = f"""
SELECT line_id, {", ".join(LABELLED_SCHEMA.names)} FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NULL"""


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine labelled lines that fail to parse, and return them with their rejection reasons."""
    lines = csv_lines.read_lines(spark, train_input_path(data_dir))
    rejected_df = csv_lines.ParsedLines.of(lines, LABELLED_SCHEMA).rejected
    return write_quarantine(
        rejected_df,
        output_dir or new_output_path(spark, "quarantine"),
        "rejected_lines",
    )


CSV_REJECTED_LINES_SQL = f"""
SELECT line_id, file_name, line_no, raw_line, reason,
       if(reason = 'bad_number', bad_column, NULL) AS bad_column
FROM ({VALIDATED_LINES_SQL}) WHERE reason IS NOT NULL"""


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type in the labelled data, with the supporting value counts per type."""
    return csv_lines.infer_types(
        csv_lines.read_lines(spark, train_input_path(data_dir))
    )


CSV_INFER_TYPES_SQL = f"""
WITH header AS (
    SELECT {_split_fields_sql("raw_line")} AS names FROM train_csv WHERE line_no = 1
    ORDER BY line_id LIMIT 1),
cells AS (
    SELECT i, texts[i] AS text
    FROM (SELECT texts, unnest((SELECT range(1, len(names) + 1) FROM header)) AS i
          FROM {_SPLIT_LINES_SQL} WHERE is_sound AND len(texts) <= (SELECT len(names) FROM header))),
kinds AS (
    SELECT i, CASE WHEN text IS NULL THEN 'missing'
                   WHEN {_cast_value_sql("text", "bigint")} IS NOT NULL THEN 'integer'
                   WHEN {_cast_value_sql("text", "double")} IS NOT NULL THEN 'decimal'
                   WHEN lower(text) IN ('true', 'false') THEN 'boolean' ELSE 'text' END AS kind
    FROM cells)
SELECT (i - 1)::INT AS column_index, column_name,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'boolean') AS n_boolean,
       count(*) FILTER (kind = 'text') AS n_text,
       CASE count(kind) - n_missing WHEN 0 THEN 'double' WHEN n_integer THEN 'bigint'
            WHEN n_integer + n_decimal THEN 'double' WHEN n_boolean THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM (SELECT generate_subscripts(names, 1) AS i, unnest(names) AS column_name FROM header)
LEFT JOIN kinds USING (i) GROUP BY i, column_name"""


def csv_read_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the labelled lines with an inferred schema, quarantining malformed lines."""
    quarantine_dir = output_dir or new_output_path(spark, "quarantine")
    return csv_lines.read_csv(
        spark, train_input_path(data_dir), quarantine=quarantine_dir
    )


def csv_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data line's row index within its file and across all files."""
    return csv_lines.index_rows(csv_lines.read_lines(spark, train_input_path(data_dir)))


CSV_ROW_INDEX_SQL = """
SELECT line_id, file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS file_row,
       row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index
FROM train_csv WHERE line_no != 1 AND trim(raw_line, ' ') != ''"""


def csv_read_multiline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the unlabelled files into one typed table, quarantining malformed records and files."""
    input_path = unlabelled_input_path(data_dir)
    quarantine_dir = output_dir or new_output_path(spark, "quarantine")
    return csv_files.read_multiline_csv(
        spark, input_path, UNLABELLED_SCHEMA, quarantine_dir
    )


_HEADER_POSITIONS = [
    f"list_position(names, '{name}')" for name in UNLABELLED_SCHEMA.names
]

CSV_READ_MULTILINE_SQL = f"""
SELECT * EXCLUDE (bad_column)
FROM (SELECT file_id, record_no, {_typed_columns_sql(UNLABELLED_SCHEMA, _HEADER_POSITIONS)}
      FROM (SELECT *, {_nullable_fields_sql("record")} AS texts
            FROM (SELECT file_id, names, generate_subscripts(records, 1) - 1 AS record_no,
                         unnest(records) AS record
                  FROM {_SPLIT_FILES_SQL}))
      WHERE len(texts) <= len(names))
WHERE bad_column IS NULL"""


def csv_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct headers in the unlabelled files, with their missing and extra columns."""
    files = csv_files.read_files(spark, unlabelled_input_path(data_dir))
    return csv_files.layouts(files, UNLABELLED_SCHEMA.names)


CSV_LAYOUTS_SQL = f"""
SELECT array_to_string(names, ',') AS layout, count(*) AS n_files,
       sum(len(records))::BIGINT AS n_records,
       coalesce(array_to_string(
           list_filter({UNLABELLED_SCHEMA.names}, lambda n: NOT list_contains(names, n)), ','), '')
           AS absent_columns,
       coalesce(array_to_string(
           list_filter(names, lambda n: NOT list_contains({UNLABELLED_SCHEMA.names}, n)), ','), '')
           AS extra_columns
FROM {_SPLIT_FILES_SQL} GROUP BY names"""


def csv_write_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the passenger table as CSV and return the data read back from the files."""
    folder = output_dir or new_output_path(spark, "export")
    return write_csv(read_passengers(spark, data_dir), folder, "passengers")


CSV_WRITE_ROUND_TRIP_SQL = "SELECT * REPLACE ({}) FROM {}".format(
    ", ".join(
        f"if({c} IN ({duck.NULL_TOKEN_LIST}), NULL, {c}) AS {c}" for c in TEXT_COLUMNS
    ),
    duck.PASSENGERS,
)
