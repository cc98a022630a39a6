"""Value frequencies: frequency tables, distinct counts, top values and modes.

All operators build on counts per column and value. These are partially aggregated before the
shuffle, so even a heavily skewed value shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywood.frames import aggregate, get_field, sort_report
from tallywood.functions.missing import value_or_null
from tallywood.functions.sql import column_list, quoted
from tallywood.operators.cells import Cells
from tallywood.operators.groups import NO_GROUP_KEYS, GroupKeys
from tallywood.operators.ranking import with_row_index


def _count_values(
    cells: Cells, order_by: str | None, by: GroupKeys = NO_GROUP_KEYS
) -> DataFrame:
    """Count rows per column and value, adding `precedence` as an ascending tie-breaker."""
    if order_by is None:
        values_df = cells.values(*by.renamed)
        precedence = f"struct({column_list(cells.slots)})"
    else:
        values_df = cells.values(*by.renamed, f"{quoted(order_by)} AS place")
        precedence = "min(place)"
    return aggregate(
        values_df,
        [*by.names, "column_id", *cells.slots],
        "count(*) AS n_rows",
        f"{precedence} AS precedence",
    )


def frequency_summary(
    cells: Cells, order_by: str | None = None, by: GroupKeys = NO_GROUP_KEYS
) -> DataFrame:
    """Compute missing, non-missing and distinct counts and the mode per group and `column_id`.

    `top` holds the mode as a struct of the slot columns, and `top_value` holds it as a string.
    Ties go to the first value in `order_by` order, or to the smallest if no order is given.
    """
    non_missing_filter = f"FILTER (WHERE {cells.has_value})"
    return aggregate(
        _count_values(cells, order_by, by),
        [*by.names, "column_id"],
        f"sum(IF({cells.has_value}, 0, n_rows)) AS missing_count",
        f"sum(IF({cells.has_value}, n_rows, 0)) AS n_values",
        f"count_if({cells.has_value}) AS n_unique",
        f"min_by(struct({column_list(cells.slots)}), struct(-n_rows, precedence)) {non_missing_filter} AS top",
        f"max(n_rows) {non_missing_filter} AS top_freq",
    ).selectExpr(
        "*", f"{cells.as_text([f'top.{slot}' for slot in cells.slots])} AS top_value"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the exact number of distinct non-missing values in each column."""
    cells = Cells.of(df, columns)
    counts_df = frequency_summary(cells).select("column_id", "n_unique")
    return cells.report(counts_df).selectExpr(
        "column_name", "coalesce(n_unique, 0) AS n_unique"
    )


def column_modes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's mode, ignoring missing values. Ties go to the smallest value."""
    cells = Cells.of(df, columns)
    numeric_exprs = dict.fromkeys(
        f"double(top.{cells.slot_of(c)})" for c in cells.numeric.columns
    )
    return cells.report(frequency_summary(cells)).selectExpr(
        "column_name",
        f"coalesce({', '.join([*numeric_exprs, 'double(NULL)'])}) AS number_mode",
        "IF(is_numeric, NULL, top_value) AS text_mode",
        "coalesce(top_freq, 0) AS mode_count",
    )


def top_values(
    df: DataFrame, columns: Sequence[str], k: int = 10, order_by: str | None = None
) -> DataFrame:
    """Return each column's `k` most frequent non-missing values with their exact counts.

    Spark keeps only each task's top `k` per column before the final ranking.
    """
    cells = Cells.of(df, columns)
    ranked_df = (
        _count_values(cells, order_by)
        .filter(cells.has_value)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY column_id ORDER BY n_rows DESC, precedence)"
            " AS freq_rank",
        )
        .filter(f"freq_rank <= {int(k)}")
    )
    return sort_report(ranked_df, "column_id", "freq_rank").selectExpr(
        f"{cells.column_name} AS column_name",
        "freq_rank",
        f"{cells.as_text()} AS value_text",
        "n_rows",
    )


def value_counts(df: DataFrame, column: str, order_by: str | None = None) -> DataFrame:
    """Rank a column's non-missing values by descending count: `freq_rank`, `value`, `n_rows`."""
    cells = Cells.of(df, [column])
    counts_df = _count_values(cells, order_by).filter(cells.has_value)
    return with_row_index(
        counts_df, [F.desc("n_rows"), "precedence"], "position"
    ).selectExpr(
        "position + 1 AS freq_rank",
        f"CAST({cells.slots[0]} AS {get_field(df, column).dataType.simpleString()}) AS value",
        "n_rows",
    )


def distinct_values(df: DataFrame, column: str, order_by: str) -> DataFrame:
    """Return a column's distinct values, including null: `appearance`, `value`, `first_seen`."""
    value_expr = value_or_null(get_field(df, column))
    values_df = df.selectExpr(f"{value_expr} AS value", f"{quoted(order_by)} AS place")
    first_seen_df = aggregate(values_df, ["value"], "min(place) AS first_seen")
    indexed_df = with_row_index(first_seen_df, ["first_seen"], "appearance")
    return indexed_df.select("appearance", "value", "first_seen")
