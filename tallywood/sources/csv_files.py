"""Read CSV files of any size or compression, with varying headers and multiline fields.

These functions take a DataFrame of files (`file_id`, `file_name`, `csv_text`) or the parts that
`csv_parts` produces from those files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.frames import (
    aggregate,
    with_columns_evaluated_once,
    repartition_if_small,
)
from tallywood.functions import csv_text
from tallywood.functions.sql import Sql, constant_array, map_values
from tallywood.sources.csv_inference import (
    collect_column_names,
    column_keys,
    count_value_kinds,
    column_positions,
    build_inferred_schema,
)
from tallywood.sources.csv_parts import parts_of, read_parts
from tallywood.sources.csv_records import (
    ParsedRecords,
    split_records,
    cast_and_validate_records,
    value_columns,
)
from tallywood.sources.tables import is_parquet_table, write_quarantine
from tallywood.storage import stage_as_parquet

FILE_SCHEMA = "file_id bigint, file_name string, csv_text string"


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV parts from a Parquet table of files, or from a CSV file, folder or glob pattern."""
    if is_parquet_table(path):
        return repartition_if_small(
            parts_of(spark.read.schema(FILE_SCHEMA).parquet(path))
        )
    return read_parts(spark, path)


def _split_files(
    files: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Add each part's `records` (header first), its `header`, and the mapped `names` and `keys`.

    All four columns are null if the file is unreadable.
    """
    text = csv_text.strip_byte_order_mark("csv_text")
    records = (
        f"IF({csv_text.is_well_quoted_file(text)}, {csv_text.file_records(text)}, NULL)"
    )
    header = csv_text.header_names("get(records, 0)")
    names = (
        f"transform(header, name -> {map_values('name', mapping)})"
        if mapping
        else "header"
    )
    with_header = with_columns_evaluated_once(
        with_columns_evaluated_once(parts_of(files), records=records), header=header
    )
    return with_columns_evaluated_once(
        with_header.selectExpr("*", f"{names} AS names"), keys=column_keys("names")
    )


def _missing_columns_sql(expected: Sequence[str]) -> Sql:
    """Build SQL for a comma-separated list of the `expected` columns missing from a header."""
    return f"concat_ws(',', array_except({constant_array(expected, 'string')}, names))"


def column_names(files: DataFrame) -> list[str]:
    """Return the column names across all validly quoted files, in order of first appearance."""
    return collect_column_names(_split_files(files).filter("is_first"), "file_id")


def require_columns(files: DataFrame, names: Sequence[str]) -> None:
    """Raise `KeyError` if a readable file's header is missing any of `names`."""
    headers = _split_files(files).filter("is_first")
    invalid_headers = headers.selectExpr(
        "file_name", f"{_missing_columns_sql(names)} AS absent"
    ).filter("absent != ''")
    if first_invalid := invalid_headers.orderBy("file_name").head():
        raise KeyError(
            f"The header of {first_invalid.file_name} lacks the columns {first_invalid.absent}"
        )


def _split_records(
    files: DataFrame,
    columns: Sequence[str],
    mapping: Mapping[str, str] | None,
    expected_columns: Sequence[str],
) -> DataFrame:
    """Split data records into fields and align them with `columns` using each file's header."""
    layout = {
        "positions": column_positions(columns, "keys"),
        "n_names": "size(names)",
        "is_sound": "records IS NOT NULL",
        "absent_columns": _missing_columns_sql(expected_columns),
    }
    explode_sql = (
        "posexplode(IF(is_sound, slice(records, 2, size(records)), array(csv_text)))"
    )
    records = with_columns_evaluated_once(
        _split_files(files, mapping), **layout
    ).selectExpr(
        "file_id",
        "file_name",
        "first_record",
        "fault",
        *layout,
        f"{explode_sql} AS (place, raw_text)",
    )
    records = records.selectExpr("*", "IF(is_sound, raw_text, NULL) AS record")
    positions = [f"positions[{i}]" for i in range(len(columns))]
    return split_records(records, "record", "n_names", positions)


class ParsedFiles(ParsedRecords):
    """Data records with validation results. An unreadable file counts as one rejected record."""

    @classmethod
    def of(
        cls,
        files: DataFrame,
        schema: StructType | None = None,
        names: Sequence[str] | None = None,
        mapping: Mapping[str, str] | None = None,
        expected_columns: Sequence[str] = (),
    ) -> "ParsedFiles":
        """Parse and validate records against `schema`. Columns missing from a header are null.

        Without a schema, use the union of all header columns and infer their types. `names` gives
        the header name of each schema column after `mapping` is applied. `flagged` reports which
        `expected_columns` are missing from each record's file.
        """
        if not names:
            names = column_names(files) if schema is None else schema.names
        fields_df = _split_records(files, names, mapping, expected_columns)
        if schema is None:
            # Fields are read twice, for inference and casting. Casts to inferred types can't fail.
            raw_text = "IF(layout_fault IS NULL, NULL, raw_text) AS raw_text"
            fields_df = stage_as_parquet(
                fields_df.selectExpr("* EXCEPT (raw_text, record)", raw_text)
            )
            schema = build_inferred_schema(
                count_value_kinds(fields_df, names), reserved=["file_id", "record_no"]
            )
        validated_df = cast_and_validate_records(fields_df, schema).selectExpr(
            "file_id",
            "file_name",
            "IF(is_sound, first_record + place, NULL) AS record_no",
            "IF(reason IS NULL, NULL, raw_text) AS raw_text",
            "coalesce(fault, reason) AS reason",
            "bad_column",
            "absent_columns",
            *value_columns(schema),
        )
        return cls(validated_df, schema)

    @property
    def accepted(self) -> DataFrame:
        """The valid, typed rows with their `file_id` and 0-based `record_no`."""
        return self._typed_rows("reason IS NULL", "file_id", "record_no")

    @property
    def flagged(self) -> DataFrame:
        """The accepted rows plus `absent_columns`, to distinguish missing columns from nulls."""
        return self._typed_rows(
            "reason IS NULL", "file_id", "record_no", "absent_columns"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected records and files with their rejection reasons.

        A rejected file has a null `record_no`, and includes `raw_text` only if the file is small.
        """
        rejected_df = self.judged.filter("reason IS NOT NULL")
        return rejected_df.drop("absent_columns", *value_columns(self.schema))


def layouts(
    files: DataFrame, names: Sequence[str], mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Count files and records per header, and list its missing and extra columns.

    Headers are compared with `names` after `mapping` is applied.
    """
    expected = constant_array(names, "string")
    headers = (
        _split_files(files, mapping)
        .filter("names IS NOT NULL")
        .selectExpr(
            "*", "concat_ws(',', header) AS layout", "size(records) - 1 AS n_records"
        )
    )
    return aggregate(
        headers,
        ["layout"],
        "count_if(is_first) AS n_files",
        "sum(n_records) AS n_records",
        "min(names) AS names",
    ).selectExpr(
        "layout",
        "n_files",
        "n_records",
        f"{_missing_columns_sql(names)} AS absent_columns",
        f"concat_ws(',', filter(names, name -> NOT array_contains({expected}, name)))"
        " AS extra_columns",
    )


def read_multiline_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by header and inferring the schema if none is given.

    Invalid records and unreadable files are written to `rejected_records` in the `quarantine`
    folder. If `quarantine` is not set, they raise an error.
    """
    parsed = ParsedFiles.of(read_files(spark, path), schema)
    if quarantine is None:
        return parsed.strict().accepted
    parsed = parsed.stored()
    write_quarantine(parsed.rejected, quarantine, "rejected_records")
    return parsed.accepted
