"""Missing value normalisation and reports."""

from pyspark.sql import DataFrame

from tallywood.frames import aggregate
from tallywood.functions.missing import is_missing, value_or_null
from tallywood.functions.numeric import rounded_ratio
from tallywood.functions.sql import literal, quoted, inline_rows
from tallywood.operators.cells import Cells
from tallywood.operators.frequencies import frequency_summary


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.selectExpr(
        *(f"{value_or_null(field)} AS {quoted(field.name)}" for field in df.schema)
    )


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's index, data type and non-missing count, plus the table's shape."""
    return df.selectExpr(
        inline_rows(
            {
                "column_name": literal(field.name),
                "column_index": str(index),
                "data_type": literal(field.dataType.simpleString()),
                "n_values": f"count({value_or_null(field)})",
                "n_rows": "count(*)",
                "n_columns": str(len(df.columns)),
            }
            for index, field in enumerate(df.schema)
        )
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Return the count and rate of missing values in each column."""
    return table_info(df).selectExpr(
        "column_name",
        "n_rows - n_values AS missing_count",
        f"{rounded_ratio('n_rows - n_values', 'n_rows')} AS missing_rate",
    )


def incomplete_columns(df: DataFrame) -> DataFrame:
    """List the columns that have missing values, with their data types and distinct counts.

    Missing values are counted first, so that complete columns such as IDs are never shuffled.
    """
    incomplete_info = table_info(df).filter("n_values < n_rows").collect()
    cells = Cells.of(df, [row.column_name for row in incomplete_info])
    counts_df = frequency_summary(cells).select(
        "column_id", "missing_count", "n_unique"
    )
    return cells.report(counts_df).select(
        "column_name", "data_type", "missing_count", "n_unique"
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count the rows for each set of columns that are missing together."""
    flags = {f"gap_{index}": field for index, field in enumerate(df.schema)}
    flags_df = df.selectExpr(
        *(f"{is_missing(field)} AS {flag}" for flag, field in flags.items())
    )
    name_exprs = (
        f"IF({flag}, {literal(field.name)}, NULL)" for flag, field in flags.items()
    )
    total_rows = df.selectExpr("count(*)").scalar()
    return (
        aggregate(flags_df, list(flags), "count(*) AS n_rows")
        .withColumn("table_rows", total_rows)
        .selectExpr(
            f"concat_ws(',', {', '.join(name_exprs)}) AS pattern",
            f"{' + '.join(f'int({flag})' for flag in flags)} AS n_columns",
            "n_rows",
            f"{rounded_ratio('n_rows', 'table_rows')} AS row_share",
        )
    )
