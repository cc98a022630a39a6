"""Positive rate of a binary (0/1) outcome by group, bin, value or missingness.

Every report has `total` (the number of non-missing outcomes), `positives` (their sum) and `rate`,
which is rounded to four decimal places and is null when `total` is 0.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallywood.frames import (
    aggregate,
    get_field,
    get_fields,
    create_small_df,
    sort_report,
)
from tallywood.functions.binning import Bins
from tallywood.functions.missing import is_missing, double_or_null, value_or_null
from tallywood.functions.numeric import rounded_ratio
from tallywood.functions.sql import Sql, constant_array, literal, quoted, inline_rows
from tallywood.operators.cells import Cells
from tallywood.operators.encoding import Categories
from tallywood.operators.groups import GroupKeys
from tallywood.operators.summary import moments_and_quantiles
from tallywood.session import run_concurrently
from tallywood.storage import checkpoint

RATE_COLUMNS = (
    "coalesce(total, 0) AS total",
    "coalesce(positives, 0) AS positives",
    f"{rounded_ratio('positives', 'total')} AS rate",
)


def _outcome(df: DataFrame, column: str) -> Sql:
    return f"bigint({value_or_null(get_field(df, column))})"


def _count_outcomes(outcomes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(
        outcomes_df, keys, "count(outcome) AS total", "sum(outcome) AS positives"
    )


def _count_outcomes_by_group(df: DataFrame, keys: GroupKeys, outcome: str) -> DataFrame:
    valid_df = df.filter(keys.are_present)
    return _count_outcomes(
        valid_df.selectExpr(*keys.renamed, f"{_outcome(df, outcome)} AS outcome"),
        keys.names,
    )


def _count_outcomes_by_bin(
    df: DataFrame, bin_index: Sql, n_bins: int, outcome: str
) -> DataFrame:
    """Count outcomes per bin, in bin order. Null-outcome placeholder rows preserve empty bins."""
    outcomes_df = df.selectExpr(
        f"{bin_index} AS bin_index", f"{_outcome(df, outcome)} AS outcome"
    )
    placeholders_df = create_small_df(
        df.sparkSession,
        [(i, None) for i in range(n_bins)],
        "bin_index int, outcome bigint",
    )
    counts_df = _count_outcomes(outcomes_df.unionByName(placeholders_df), ["bin_index"])
    return sort_report(counts_df.filter("bin_index IS NOT NULL"), "bin_index")


def with_bins(df: DataFrame, column: str, bins: Bins) -> DataFrame:
    """Add each row's `bin_index` and `bin` label. Both are null if the value matches no bin."""
    indexed_df = df.selectExpr(
        "*", f"{bins.index(value_or_null(get_field(df, column)))} AS bin_index"
    )
    return indexed_df.selectExpr("*", f"{bins.label('bin_index')} AS bin")


def rate_by_group(df: DataFrame, by: Sequence[str], outcome: str) -> DataFrame:
    """Return the rate per observed group, sorted by key. Rows with a missing key are excluded."""
    keys = GroupKeys.of(df, by)
    counts_df = _count_outcomes_by_group(df, keys, outcome).orderBy(*keys.names)
    return counts_df.selectExpr(*keys.restored, *RATE_COLUMNS)


def rate_by_domain(
    df: DataFrame, domain_df: DataFrame, by: Sequence[str], outcome: str
) -> DataFrame:
    """Return the rate for each known group in `domain_df`, including those absent from `df`."""
    keys = GroupKeys.of(df, by)
    counts_df = _count_outcomes_by_group(df, keys, outcome).selectExpr(
        *keys.restored, "total", "positives"
    )
    joined_df = domain_df.join(counts_df, list(by), "left")
    return joined_df.selectExpr(*map(quoted, domain_df.columns), *RATE_COLUMNS)


def rate_by_bin(df: DataFrame, column: str, bins: Bins, outcome: str) -> DataFrame:
    """Return the rate per bin, including empty bins."""
    bin_index = bins.index(value_or_null(get_field(df, column)))
    return _count_outcomes_by_bin(df, bin_index, len(bins.labels), outcome).selectExpr(
        "bin_index", f"{bins.label('bin_index')} AS bin", *RATE_COLUMNS
    )


def rate_by_quantile(
    df: DataFrame, column: str, outcome: str, n_bins: int = 4
) -> DataFrame:
    """Return the rate per bin, split at the column's exact quantiles. Outer bins are open-ended."""
    probabilities = {f"edge_{i}": i / n_bins for i in range(1, n_bins)}
    summary_df = moments_and_quantiles(Cells.of(df, [column]), probabilities)
    (edges,) = summary_df.select(*probabilities).collect() or [
        [None] * len(probabilities)
    ]
    value_expr = double_or_null(get_field(df, column))
    bin_index = " + ".join(f"int({value_expr} >= {literal(edge)})" for edge in edges)
    bounds = constant_array([None, *edges, None], "double")
    return _count_outcomes_by_bin(df, bin_index, n_bins, outcome).selectExpr(
        "bin_index",
        f"{bounds}[bin_index] AS value_from",
        f"{bounds}[bin_index + 1] AS value_below",
        *RATE_COLUMNS,
    )


def rate_by_combination(
    df: DataFrame, by: Sequence[str], column: str, bins: Bins, outcome: str
) -> DataFrame:
    """Return the rate for every combination of non-missing key values and bins, observed or not.

    The Cartesian product is built by decoding a range of mixed-radix IDs into category codes, so
    Spark generates it in parallel at any size and needs only equi-joins.
    """
    spark = df.sparkSession
    keys = GroupKeys.of(df, by)
    outcomes_df = df.selectExpr(
        *keys.renamed,
        f"{bins.index(value_or_null(get_field(df, column)))} AS bin_index",
        f"{_outcome(df, outcome)} AS outcome",
    )
    counts_df = checkpoint(_count_outcomes(outcomes_df, [*keys.names, "bin_index"]))
    domains = run_concurrently(
        spark, *(partial(Categories.fit, counts_df, key) for key in keys.names)
    )

    stride = len(bins.labels)
    grid_df = spark.range(stride * math.prod(domain.size for domain in domains))
    grid_df = grid_df.selectExpr("id", f"int(id % {stride}) AS bin_index")
    for key, domain in zip(keys.names, domains):
        grid_df = domain.decode(grid_df, f"id DIV {stride} % {domain.size}", key)
        stride *= domain.size
    return grid_df.join(counts_df, [*keys.names, "bin_index"], "left").selectExpr(
        *keys.restored, "bin_index", f"{bins.label('bin_index')} AS bin", *RATE_COLUMNS
    )


def rate_by_value(df: DataFrame, columns: Sequence[str], outcome: str) -> DataFrame:
    """Return the rate per column and non-missing value, to screen many columns in one pass."""
    cells = Cells.of(df, columns)
    values_df = cells.values(f"{_outcome(df, outcome)} AS outcome").filter(
        cells.has_value
    )
    return _count_outcomes(values_df, ["column_id", *cells.slots]).selectExpr(
        f"{cells.column_name} AS column_name",
        f"{cells.as_text()} AS value_text",
        *RATE_COLUMNS,
    )


def rate_by_missingness(
    df: DataFrame, columns: Sequence[str], outcome: str
) -> DataFrame:
    """Return two rows per column: the rate where it is missing and the rate where it is not."""

    def build_count_exprs(field, missing: bool) -> dict[str, Sql]:
        outcome_expr = (
            f"IF({is_missing(field)} = {missing}, {_outcome(df, outcome)}, NULL)"
        )
        return {
            "column_name": literal(field.name),
            "is_missing": literal(missing),
            "total": f"count({outcome_expr})",
            "positives": f"sum({outcome_expr})",
        }

    count_exprs = (
        build_count_exprs(field, missing)
        for field in get_fields(df, columns)
        for missing in (False, True)
    )
    return df.selectExpr(inline_rows(count_exprs)).selectExpr(
        "column_name", "is_missing", *RATE_COLUMNS
    )
