"""DuckDB SQL fragments shared by the plans' `*_SQL` constants."""

from collections.abc import Iterable

from tallywood.functions.csv_text import NULL_TOKENS
from tallywood.passengers import COLUMNS, MEASURE_COLUMNS

NULL_TOKEN_LIST = ", ".join(f"'{token}'" for token in NULL_TOKENS)

MOMENT_AGGREGATES = (
    "avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, max(v) AS max_value"
)

NUMERIC_STATISTICS = """
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
    quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
    max(v) AS max_value"""

AGE_BINS = """(
    SELECT i::INT AS bin_index, 10 * i AS age_from, 10 * i + 10 AS age_below,
           (10 * i) || '-' || (10 * i + 10) AS age_bin
    FROM range(8) bins(i))"""

IN_AGE_BIN = "age >= age_from AND age < age_below"


def nan_to_null(table: str) -> str:
    """Build a subquery that replaces NaN with null in a passenger table."""
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in ("age", "fare")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


PASSENGERS = nan_to_null("passengers")
UNLABELLED = nan_to_null("test_passengers")


def round_half_even(value: str) -> str:
    """Round to four decimal places, half to even."""
    return f"(round_even(({value})::DOUBLE * 10000, 0) / 10000 + 0)"


SURVIVAL_AGGREGATES = f"""
    count(survived) AS total, coalesce(sum(survived), 0)::BIGINT AS survived,
    {round_half_even("sum(survived) / nullif(count(survived), 0)")} AS survival_rate"""


def unpivot(
    table: str, columns: Iterable[str], as_type: str, passthrough: str = "NULL"
) -> str:
    """Unpivot to one row per cell: `column_name`, the value `v` (NaN as null) and `passthrough`."""

    def select_column(name: str) -> str:
        is_nan = (
            f"typeof({name}) = 'DOUBLE' AND isnan(TRY_CAST({name}::VARCHAR AS DOUBLE))"
        )
        value = f"CASE WHEN {is_nan} THEN NULL ELSE {name}::{as_type} END"
        return (
            f"SELECT '{name}' AS column_name, {value} AS v, {passthrough} FROM {table}"
        )

    return "(" + "\nUNION ALL ".join(map(select_column, columns)) + ")"


def type_name(column: str) -> str:
    """Build an aggregate expression that returns the column's Spark type name."""
    return f"replace(lower(typeof(min({column}))), 'varchar', 'string')"


def aggregate_per_column(
    table: str, agg_template: str, columns: Iterable[str] = COLUMNS
) -> str:
    """Build a query that returns one row of aggregates per column.

    In `agg_template`, `{c}` is the column name, `{i}` its position and `{t}` its type name.
    """
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS column_name, {agg_template.format(c=name, i=i, t=type_name(name))} "
        f"FROM {table}"
        for i, name in enumerate(columns)
    )


def pearson(x: str, y: str) -> str:
    """Build a rounded Pearson correlation expression that is null if either column is constant."""
    non_null = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = f"min({x}) {non_null} < max({x}) {non_null} AND min({y}) {non_null} < max({y}) {non_null}"
    return f"CASE WHEN {both_vary} THEN {round_half_even(f'corr({x}, {y})')} END"


def correlation_matrix(table: str) -> str:
    """Build a query for the correlation matrix of `MEASURE_COLUMNS`."""
    return aggregate_per_column(
        table,
        ", ".join(f"{pearson('{c}', m)} AS {m}" for m in MEASURE_COLUMNS),
        MEASURE_COLUMNS,
    )


def describe_columns(
    table: str,
    numeric_columns: Iterable[str],
    other_columns: Iterable[str],
    order_by: str,
) -> str:
    """Build a query that profiles both numeric and non-numeric columns."""
    return f"""
    SELECT column_name, missing_count, n_values, n_unique, top_value, top_freq,
           mean, std, min_value, p25, p50, p75, max_value
    FROM (
        SELECT column_name, count(*) - count(v) AS missing_count, count(v) AS n_values,
               {NUMERIC_STATISTICS}
        FROM {unpivot(table, numeric_columns, "DOUBLE")} GROUP BY 1
        UNION ALL BY NAME
        SELECT column_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS missing_count,
               coalesce(sum(n) FILTER (v IS NOT NULL), 0)::BIGINT AS n_values,
               count(v) AS n_unique,
               first(v ORDER BY n DESC, first_seen) FILTER (v IS NOT NULL) AS top_value,
               max(n) FILTER (v IS NOT NULL) AS top_freq
        FROM (SELECT column_name, v, count(*) AS n, min({order_by}) AS first_seen
              FROM {unpivot(table, other_columns, "VARCHAR", order_by)} GROUP BY 1, 2)
        GROUP BY 1)"""


def mode(column: str, table: str = "passengers") -> str:
    """Build a subquery for the most frequent non-null value, breaking ties by smallest value."""
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def dictionary(column: str) -> str:
    """Build a subquery mapping each non-null `category` in the labelled table to its `code`."""
    return f"""(SELECT {column} AS category, row_number() OVER (ORDER BY {column}) - 1 AS code
                FROM passengers WHERE {column} IS NOT NULL GROUP BY {column})"""
