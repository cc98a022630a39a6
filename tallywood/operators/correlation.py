"""Pearson correlations over pairwise-complete rows.

Correlations are rounded to four decimal places. The result is null if a pair has fewer than two
complete rows or either column is constant on them. Spark's built-in `corr` raises an error in that
situation, and `stat.corr` treats nulls as zeros.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from tallywood.frames import (
    aggregate,
    to_single_partition,
    numeric_fields,
    create_small_df,
    union_all,
)
from tallywood.functions.missing import double_or_null
from tallywood.functions.numeric import round_half_even
from tallywood.functions.sql import Sql, constant_array, quoted, inline_rows
from tallywood.operators import comoments
from tallywood.operators.groups import NO_GROUP_KEYS, GroupKeys


def _pearson(ab: Sql, aa: Sql, bb: Sql, both_have_variance: Sql) -> Sql:
    ratio = f"nanvl(try_divide({ab}, sqrt({aa}) * sqrt({bb})), NULL)"
    return f"IF({both_have_variance}, {round_half_even(ratio)}, NULL) AS correlation"


def upper_triangle_pairs(n_columns: int) -> list[tuple[int, int]]:
    """Return the index pairs `a <= b` of a matrix's upper triangle."""
    return list(combinations_with_replacement(range(n_columns), 2))


def _correlate_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every pair `a <= b` that has complete rows, using a single scan."""
    numeric_exprs = (
        f"double({quoted(column)}) AS x{i}" for i, column in enumerate(columns)
    )
    moments_df = df.selectExpr(*numeric_exprs).mapInArrow(
        comoments.partition_moments, comoments.SCHEMA
    )
    pair_window = "OVER (PARTITION BY a, b)"
    centred_df = moments_df.selectExpr(
        "*",
        f"mean_a - sum(n * mean_a) {pair_window} / sum(n) {pair_window} AS gap_a",
        f"mean_b - sum(n * mean_b) {pair_window} / sum(n) {pair_window} AS gap_b",
    )
    return aggregate(
        centred_df,
        ["a", "b"],
        "sum(n) AS n_pairs",
        _pearson(
            "sum(ab + n * gap_a * gap_b)",
            "sum(aa + n * gap_a * gap_a)",
            "sum(bb + n * gap_b * gap_b)",
            "(max(aa) > 0 OR min(mean_a) < max(mean_a))"
            " AND (max(bb) > 0 OR min(mean_b) < max(mean_b))",
        ),
    )


def correlate_pairs(
    df: DataFrame,
    columns: Sequence[str],
    pairs: Sequence[tuple[int, int]],
    by: GroupKeys = NO_GROUP_KEYS,
) -> DataFrame:
    """Correlate a few column pairs, given as indices into `columns`, in one aggregation.

    Unlike the matrix products used by `correlation_matrix`, this supports grouping and streaming.
    """
    numeric_exprs = (
        f"{double_or_null(f)} AS x{i}"
        for i, f in enumerate(numeric_fields(df, columns))
    )
    pairs_expr = inline_rows(
        {
            "a": str(a),
            "b": str(b),
            "x": f"IF(x{b} IS NULL, NULL, x{a})",
            "y": f"IF(x{a} IS NULL, NULL, x{b})",
        }
        for a, b in pairs
    )
    return aggregate(
        df.selectExpr(*by.renamed, *numeric_exprs).selectExpr(*by.names, pairs_expr),
        [*by.names, "a", "b"],
        "count(x) AS n_pairs",
        _pearson(
            "covar_pop(x, y)",
            "var_pop(x)",
            "var_pop(y)",
            "min(x) < max(x) AND min(y) < max(y)",
        ),
    )


def _pad_missing_pairs(correlations: DataFrame, n_columns: int) -> DataFrame:
    """Add a placeholder row per pair so that pairs with no data still appear in the output."""
    all_pairs_df = create_small_df(
        correlations.sparkSession, upper_triangle_pairs(n_columns), "a int, b int"
    )
    return to_single_partition(union_all([correlations, all_pairs_df]))


def pivot_to_matrix(correlations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot the correlations of pairs `a <= b` into a symmetric, labelled matrix."""
    symmetric_df = _pad_missing_pairs(correlations, len(columns)).selectExpr(
        inline_rows([{"down": "a", "across": "b"}, {"down": "b", "across": "a"}]),
        "correlation",
    )
    pivot_exprs = (
        f"max(IF(across = {i}, correlation, NULL)) AS c{i}" for i in range(len(columns))
    )
    return (
        aggregate(symmetric_df, ["down"], *pivot_exprs)
        .orderBy("down")
        .selectExpr(
            f"{constant_array(columns, 'string')}[down] AS column_name",
            *(f"c{i} AS {quoted(column)}" for i, column in enumerate(columns)),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the correlation matrix, with one row and one column per numeric column."""
    columns = [field.name for field in numeric_fields(df, columns)]
    return pivot_to_matrix(_correlate_all(df, columns), columns)


def correlation_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return one correlation row per pair of distinct numeric columns, ordered by column name."""
    columns = sorted(field.name for field in numeric_fields(df, columns))
    names = constant_array(columns, "string")
    pairs_df = _pad_missing_pairs(_correlate_all(df, columns), len(columns)).filter(
        "a < b"
    )
    return (
        aggregate(
            pairs_df,
            ["a", "b"],
            "max(n_pairs) AS n_pairs",
            "max(correlation) AS correlation",
        )
        .orderBy("a", "b")
        .selectExpr(
            f"{names}[a] AS column_a",
            f"{names}[b] AS column_b",
            "coalesce(n_pairs, 0) AS n_pairs",
            "correlation",
        )
    )


def correlation_by_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], target: str
) -> DataFrame:
    """Correlate each column with `target` per group, excluding rows with a missing group key."""
    keys = GroupKeys.of(df, by)
    pairs = [(position, len(columns)) for position in range(len(columns))]
    return correlate_pairs(
        df.filter(keys.are_present), [*columns, target], pairs, keys
    ).selectExpr(
        *keys.restored,
        f"{constant_array(columns, 'string')}[a] AS column_name",
        "n_pairs",
        "correlation",
    )
