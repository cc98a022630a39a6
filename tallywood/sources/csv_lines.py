"""Read CSV input with one record per line. Files of any size are read in parallel splits.

These functions take a DataFrame of lines with `line_id` (increasing in file order), `file_name`,
`line_no` (1 is the header) and `raw_line`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.frames import (
    aggregate,
    with_columns_evaluated_once,
    repartition_if_small,
)
from tallywood.functions import csv_text
from tallywood.functions.sql import constant_array
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.operators.ranking import running_totals, with_row_index
from tallywood.sources.csv_inference import (
    collect_column_names,
    column_keys,
    count_value_kinds,
    column_positions,
    build_inferred_schema,
)
from tallywood.sources.csv_records import (
    ParsedRecords,
    split_records,
    cast_and_validate_records,
    value_columns,
)
from tallywood.sources.tables import is_parquet_table, write_quarantine
from tallywood.storage import checkpoint

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, raw_line string"
LINE_COLUMNS = ("line_id", "file_name", "line_no", "raw_line")

_IS_HEADER = "line_no = 1"
_IS_DATA = f"(line_no != 1 AND NOT {csv_text.is_blank('raw_line')})"
_HEADER_NAMES = csv_text.header_names("raw_line")
_SPLIT_SIZE_CHANGED_ERROR = (
    "raise_error('The split size changed after the lines were counted')"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a Parquet table of lines, or from a CSV file, folder or glob pattern."""
    if is_parquet_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return with_line_numbers(with_split_metadata(spark.read.text(path, lineSep="\n")))


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line",
    )


def with_line_numbers(lines_with_metadata: DataFrame) -> DataFrame:
    """Assign line numbers from per-split line counts, which avoids sorting the lines.

    The join key is the partition ID and a hash of the split. This keeps the offsets table small
    enough to broadcast, even with a few hundred thousand splits.
    """
    split_columns = ["file_name", "split_start"]
    join_keys = ["task", "split"]
    lines = lines_with_metadata.selectExpr(
        "*",
        "monotonically_increasing_id() AS serial",
        "spark_partition_id() AS task",
        "xxhash64(file_name, split_start) AS split",
    )
    splits = aggregate(
        lines,
        split_columns + join_keys,
        "count(*) AS n_lines",
        "max(serial) AS last_serial",
    )
    file_running_total = (
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start)"
    )
    offsets = running_totals(splits, [], split_columns, {"upto": "n_lines"}).selectExpr(
        *join_keys,
        "upto - last_serial AS id_offset",
        f"{file_running_total} - last_serial AS number_offset",
    )
    return lines.join(
        measure_table(checkpoint(offsets)).for_join(), join_keys, "left"
    ).selectExpr(
        "serial + id_offset AS line_id",
        "file_name",
        f"coalesce(serial + number_offset, {_SPLIT_SIZE_CHANGED_ERROR}) AS line_no",
        "raw_line",
    )


class ParsedLines(ParsedRecords):
    """Lines with validation results. Each line is either skipped, rejected or accepted."""

    @classmethod
    def of(cls, lines: DataFrame, schema: StructType) -> "ParsedLines":
        """Parse and validate lines, matching fields to `schema` by position."""
        return cls._judging(_split_by_position(lines, len(schema)), schema)

    @classmethod
    def by_header(
        cls,
        lines: DataFrame,
        schema: StructType | None = None,
        names: Sequence[str] | None = None,
    ) -> "ParsedLines":
        """Parse and validate lines, matching fields to columns using each file's header.

        Columns missing from a file are null for its rows. Without a schema, use the union of all
        header columns and infer their types. `names` gives the header name of each schema column.
        """
        headers = with_columns_evaluated_once(
            lines.filter(_IS_HEADER), names=_HEADER_NAMES
        ).selectExpr("line_id", "file_name", f"{column_keys('names')} AS keys")
        names = names or (
            collect_column_names(headers, "line_id") if schema is None else schema.names
        )
        fields_df = _split_by_header(lines, headers, names)
        if schema is None:
            schema = build_inferred_schema(
                count_value_kinds(fields_df.filter(_IS_DATA), names),
                reserved=["line_id"],
            )
        return cls._judging(fields_df, schema)

    @classmethod
    def _judging(cls, fields_df: DataFrame, schema: StructType) -> "ParsedLines":
        validated_df = cast_and_validate_records(fields_df, schema).selectExpr(
            "line_id",
            "file_name",
            "line_no",
            "IF(reason IS NULL, NULL, raw_line) AS raw_line",
            f"{_IS_DATA} AS is_data",
            "reason",
            "bad_column",
            *value_columns(schema),
        )
        return cls(validated_df, schema)

    @property
    def accepted(self) -> DataFrame:
        """The valid, typed rows with their `line_id`."""
        return self._typed_rows("is_data AND reason IS NULL", "line_id")

    @property
    def rejected(self) -> DataFrame:
        """The invalid lines with their source location, `reason` and `bad_column`."""
        rejected_df = self.judged.filter("is_data AND reason IS NOT NULL")
        return rejected_df.select(*LINE_COLUMNS, "reason", "bad_column")

    @property
    def counts(self) -> DataFrame:
        """The total, skipped, rejected and accepted line counts per file."""
        return aggregate(
            self.judged,
            ["file_name"],
            "count(*) AS n_lines",
            "count_if(NOT is_data) AS n_skipped",
            "count_if(is_data AND reason IS NOT NULL) AS n_rejected",
            "count_if(is_data AND reason IS NULL) AS n_accepted",
        )


def _split_by_position(lines: DataFrame, n_columns: int) -> DataFrame:
    return split_records(
        repartition_if_small(lines), "raw_line", str(n_columns), range(n_columns)
    )


def _split_by_header(
    lines: DataFrame, headers: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Split lines into fields and align them with `names` using each file's header.

    Only files whose header differs from `names` need a lookup, so the join is usually skipped.
    """
    default_positions = constant_array(range(len(names)), "int")
    layouts = aggregate(
        headers, ["file_name"], "min_by(keys, line_id) AS keys"
    ).selectExpr(
        "file_name",
        f"{column_positions(names, 'keys')} AS positions",
        "size(keys) AS n_names",
    )
    is_mismatched = f"positions != {default_positions} OR n_names != {len(names)}"
    mismatched_layouts = measure_table(checkpoint(layouts.filter(is_mismatched)))
    if not mismatched_layouts.n_rows:
        return _split_by_position(lines, len(names))
    positions = [f"coalesce(positions[{i}], {i})" for i in range(len(names))]
    joined_df = lookup_join(
        repartition_if_small(lines), mismatched_layouts, ["file_name"]
    )
    return split_records(
        joined_df, "raw_line", f"coalesce(n_names, {len(names)})", positions
    )


def mismatched_headers(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the files whose header doesn't match `names` exactly, including order."""
    is_well_formed = csv_text.is_fully_parsed(
        csv_text.split_raw_fields("raw_line"), "raw_line"
    )
    matches = (
        f"{is_well_formed} AND {_HEADER_NAMES} = {constant_array(names, 'string')}"
    )
    mismatched = lines.filter(f"{_IS_HEADER} AND NOT ({matches})")
    return mismatched.selectExpr("file_name", "raw_line AS header")


def require_columns(lines: DataFrame, names: Sequence[str]) -> None:
    """Raise `KeyError` if a file's header is missing any of `names`."""
    missing_columns = (
        f"array_except({constant_array(names, 'string')}, {_HEADER_NAMES}) AS absent"
    )
    headers = lines.filter(_IS_HEADER).selectExpr("file_name", missing_columns)
    if first_invalid := headers.filter("size(absent) > 0").orderBy("file_name").head():
        raise KeyError(
            f"The header of {first_invalid.file_name} lacks the columns {first_invalid.absent}"
        )


def header_names(lines: DataFrame) -> list[str]:
    """Return the column names in the first file's header."""
    header_rows = (
        lines.filter(_IS_HEADER)
        .orderBy("line_id")
        .limit(1)
        .selectExpr(_HEADER_NAMES)
        .collect()
    )
    return header_rows[0][0] if header_rows else []


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type and count its values by kind. All files must share one header."""
    names = header_names(lines)
    return count_value_kinds(
        _split_by_position(lines, len(names)).filter(_IS_DATA), names
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a merged schema from the headers and values of all files."""
    return ParsedLines.by_header(lines).schema


def index_rows(lines: DataFrame) -> DataFrame:
    """Assign each data line a 0-based `file_row` and a global `row_index` in file name order."""
    locations = lines.filter(_IS_DATA).select("line_id", "file_name", "line_no")
    indexed = with_row_index(
        locations, ["file_name", "line_no", "line_id"], "row_index"
    )
    file_offsets = checkpoint(
        aggregate(indexed, ["file_name"], "min(row_index) AS first_index")
    )
    return lookup_join(indexed, measure_table(file_offsets), ["file_name"]).selectExpr(
        "line_id", "file_name", "row_index - first_index AS file_row", "row_index"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read CSV input, matching columns by header and inferring the schema if none is given.

    Invalid lines are written to `rejected_lines` in the `quarantine` folder. If `quarantine` is
    not set, they raise an error.
    """
    parsed = ParsedLines.by_header(read_lines(spark, path), schema)
    if quarantine is None:
        return parsed.strict("is_data").accepted
    write_quarantine(parsed.rejected, quarantine, "rejected_lines")
    return parsed.accepted
