"""Impute missing values with means and modes, and drop columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, TimestampNTZType, TimestampType

from tallywood.frames import (
    aggregate,
    get_field,
    get_fields,
    is_numeric,
    numeric_fields,
    only_row,
    create_small_df,
    union_all,
)
from tallywood.functions.missing import is_missing, double_or_null, value_or_null
from tallywood.functions.numeric import mean
from tallywood.functions.sql import Sql, literal, quoted
from tallywood.operators.cells import COLUMNS_PER_SCAN, Cells
from tallywood.operators.frequencies import frequency_summary
from tallywood.operators.gaps import table_info
from tallywood.operators.groups import GroupKeys
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.session import run_concurrently
from tallywood.storage import checkpoint

FillValues = Mapping[str, Any]
"""The fill value for each column; None if the column had no values to compute one from."""


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the unrounded mean of each column's non-missing values."""
    mean_exprs = (mean(double_or_null(field)) for field in numeric_fields(df, columns))
    scans = (
        partial(only_row, df, *batch) for batch in batched(mean_exprs, COLUMNS_PER_SCAN)
    )
    return dict(zip(columns, chain(*run_concurrently(df.sparkSession, *scans))))


def most_frequent_values(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Compute each column's mode, breaking ties by the smallest value."""
    if not columns:
        return {}
    cells = Cells.of(df, columns)
    modes = dict.fromkeys(columns)
    for row in frequency_summary(cells).filter("top IS NOT NULL").collect():
        column = cells.columns[row.column_id]
        # Collected timestamps use Python's local time zone; strings stay in the session time zone.
        is_timestamp = isinstance(
            column.field.dataType, (TimestampType, TimestampNTZType)
        )
        modes[column.field.name] = (
            row.top_value if is_timestamp else row.top[cells.slot_of(column)]
        )
    return modes


def learn_fill_values(
    df: DataFrame, means: Sequence[str] = (), modes: Sequence[str] = ()
) -> dict[str, Any]:
    """Compute the mean of each column in `means` and the mode of each column in `modes`."""
    mean_values, mode_values = run_concurrently(
        df.sparkSession,
        lambda: column_means(df, means),
        lambda: most_frequent_values(df, modes),
    )
    return mean_values | mode_values


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute missing values from `fill_values`. Numeric columns filled with a float become double."""

    def build_fill_expr(field: StructField) -> Sql:
        value = fill_values[field.name]
        widen_to_double = isinstance(value, float) and is_numeric(field)
        data_type = "double" if widen_to_double else field.dataType.simpleString()
        return (
            f"coalesce({value_or_null(field)}, CAST({literal(value)} AS {data_type}))"
        )

    return _replace_columns(
        df,
        {field.name: build_fill_expr(field) for field in get_fields(df, fill_values)},
    )


def fill_and_flag(
    df: DataFrame, column: str, value: Any, flag_column: str = "was_filled"
) -> DataFrame:
    """Fill one column's missing values and flag the imputed rows."""
    flag_expr = f"{is_missing(get_field(df, column))} AND {value is not None} AS {quoted(flag_column)}"
    return fill_missing(df.selectExpr("*", flag_expr), {column: value})


def fill_by_group(
    df: DataFrame,
    by: Sequence[str],
    means: Sequence[str] = (),
    modes: Sequence[str] = (),
) -> DataFrame:
    """Impute with per-group means and modes. Rows with a missing key form one group."""
    keys = GroupKeys.of(df, by)
    fill_aliases = {column: f"__fill_{i}" for i, column in enumerate([*means, *modes])}
    if not fill_aliases:
        return df
    stats_dfs = []
    if means:
        numeric_exprs = (
            f"{double_or_null(f)} AS {fill_aliases[f.name]}"
            for f in numeric_fields(df, means)
        )
        mean_exprs = (
            f"{mean(fill_aliases[column])} AS {fill_aliases[column]}"
            for column in means
        )
        stats_dfs.append(
            aggregate(
                df.selectExpr(*keys.renamed, *numeric_exprs), keys.names, *mean_exprs
            )
        )
    if modes:
        cells = Cells.of(df, modes)
        mode_exprs = (
            f"IF(column_id = {c.column_id}, CAST(top.{cells.slot_of(c)} AS "
            f"{c.field.dataType.simpleString()}), NULL) AS {fill_aliases[c.field.name]}"
            for c in cells.columns
        )
        stats_dfs.append(
            frequency_summary(cells, by=keys).selectExpr(*keys.names, *mode_exprs)
        )
    group_stats_df = aggregate(
        union_all(stats_dfs),
        keys.names,
        *(f"max({name}) AS {name}" for name in fill_aliases.values()),
    )
    fill_exprs = {
        f.name: f"coalesce({value_or_null(f)}, {fill_aliases[f.name]})"
        for f in get_fields(df, fill_aliases)
    }
    keyed_df = df.selectExpr("*", *keys.renamed)
    joined_df = lookup_join(
        keyed_df, measure_table(checkpoint(group_stats_df)), keys.names, equals="<=>"
    )
    return _replace_columns(joined_df, fill_exprs).drop(*group_stats_df.columns)


def _replace_columns(df: DataFrame, replacements: Mapping[str, Sql]) -> DataFrame:
    return df.selectExpr(
        *(
            f"{replacements.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises an error for an unknown column."""
    return df.drop(*(field.name for field in get_fields(df, columns)))


class CleaningError(RuntimeError):
    """Raised when a cleaned table fails validation against its recipe."""


@dataclass(frozen=True)
class CleaningRecipe:
    """Fill values and columns to drop, applicable to any table that has those columns."""

    fill_values: FillValues
    dropped: Sequence[str] = ()

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the configured columns and fill missing values, keeping every row."""
        return fill_missing(drop_columns(df, self.dropped), self.fill_values)

    def verify(self, cleaned_df: DataFrame, expected_rows: int) -> DataFrame:
        """Validate a cleaned table and report fill values, remaining missing counts and shape."""
        info = {
            column.column_name: column for column in table_info(cleaned_df).collect()
        }
        actual_rows = next(iter(info.values())).n_rows
        missing_counts = {
            name: actual_rows - info[name].n_values for name in self.fill_values
        }
        errors = [f"{name} was not dropped" for name in self.dropped if name in info]
        errors += [
            f"{name} still has {missing_counts[name]} gaps"
            for name, value in self.fill_values.items()
            if value is not None and missing_counts[name]
        ]
        if actual_rows != expected_rows:
            errors.append(f"{expected_rows} rows became {actual_rows}")
        if errors:
            raise CleaningError("; ".join(errors))
        return create_small_df(
            cleaned_df.sparkSession,
            (
                (name, _as_text(value), missing_counts[name], actual_rows, len(info))
                for name, value in self.fill_values.items()
            ),
            "column_name string, fill_value string, gaps_left bigint, n_rows bigint, n_columns int",
        )


def _as_text(value: Any) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None else str(value)


@dataclass(frozen=True)
class Triage:
    """A rule-based cleaning recipe and the missing-value counts it was derived from."""

    recipe: CleaningRecipe
    treatments: Mapping[str, str]
    missing_counts: Mapping[str, int]
    n_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], max_missing_ratio: float = 0.5
    ) -> "Triage":
        """Choose a cleaning strategy for each column.

        Columns above `max_missing_ratio` are dropped. Other columns with missing values are imputed
        with the mean if numeric, and with the mode otherwise.
        """
        fields = get_fields(df, columns)
        info = table_info(df.select(*map(quoted, columns))).collect()
        n_rows = info[0].n_rows
        missing_counts = {
            column.column_name: n_rows - column.n_values for column in info
        }

        def choose_strategy(field: StructField) -> str:
            if missing_counts[field.name] == 0:
                return "keep"
            if missing_counts[field.name] > max_missing_ratio * n_rows:
                return "drop"
            return "fill_mean" if is_numeric(field) else "fill_mode"

        strategies = {field.name: choose_strategy(field) for field in fields}
        means, modes, dropped = (
            [name for name in columns if strategies[name] == strategy]
            for strategy in ("fill_mean", "fill_mode", "drop")
        )
        return cls(
            CleaningRecipe(learn_fill_values(df, means, modes), dropped),
            strategies,
            missing_counts,
            n_rows,
        )

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per column with its missing count, cleaning strategy and fill value."""
        fill_values = self.recipe.fill_values
        return create_small_df(
            spark,
            (
                (
                    name,
                    self.missing_counts[name],
                    strategy,
                    fill_values[name] if strategy == "fill_mean" else None,
                    _as_text(fill_values[name]) if strategy == "fill_mode" else None,
                )
                for name, strategy in self.treatments.items()
            ),
            "column_name string, missing_count bigint, treatment string, "
            "fill_number double, fill_text string",
        )
