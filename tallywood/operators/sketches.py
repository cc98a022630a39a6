"""Approximate profiling with fixed-size sketches, in one scan and without shuffling raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tallywood.frames import aggregate, get_field, get_fields, numeric_fields
from tallywood.functions.missing import double_or_null, value_or_null
from tallywood.functions.sql import Sql, literal, inline_rows
from tallywood.operators.cells import Cells
from tallywood.operators.groups import GroupKeys
from tallywood.operators.profile import NUMERIC_STATISTICS
from tallywood.operators.summary import QUARTILES, moment_aggregates

# HyperLogLog with 2^14 registers has a relative standard error of 0.8%.
HLL_BITS = 14
# These KLL sketch sizes keep rank error within 0.02% and 0.3% respectively, with 99% confidence.
FINE_KLL_SIZE = 16_000
COMPACT_KLL_SIZE = 1_000


def _distinct_sketch(expr: Sql) -> Sql:
    """Build an HLL sketch of hashed values, as HLL supports few types and ignores empty strings."""
    return f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {HLL_BITS})"


def _quantile(sketch: Sql, n_values: Sql, probability: float) -> Sql:
    return f"IF({n_values} > 0, kll_sketch_get_quantile_double({sketch}, {literal(probability)}), NULL)"


def approx_describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summarise numeric columns with exact moments and approximate quartiles (rank error <= 0.1%)."""

    def build_summary_exprs(field: StructField) -> dict[str, Sql]:
        moment_exprs = moment_aggregates(double_or_null(field))
        sketch = f"kll_sketch_agg_double({double_or_null(field)}, {FINE_KLL_SIZE})"
        quartile_exprs = {
            name: _quantile(sketch, moment_exprs["n_values"], p)
            for name, p in QUARTILES.items()
        }
        return {"column_name": literal(field.name)} | moment_exprs | quartile_exprs

    summary_df = df.selectExpr(
        inline_rows(map(build_summary_exprs, numeric_fields(df, columns)))
    )
    return summary_df.select("column_name", "n_values", *NUMERIC_STATISTICS)


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    return df.selectExpr(
        inline_rows(
            {
                "column_name": literal(field.name),
                "n_values": f"count({value_or_null(field)})",
                "approx_unique": f"hll_sketch_estimate({_distinct_sketch(value_or_null(field))})",
            }
            for field in get_fields(df, columns)
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return every value with a relative frequency of at least `min_share`, and none below half that.

    The count error is guaranteed to be at most `min_share / 10` of the column's non-missing count.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must be between 0.0001 and 1")
    cells = Cells.of(df, columns)
    n_reported = math.ceil(2 / min_share)
    n_tracked = math.ceil(35 / min_share)
    return (
        aggregate(
            cells.values().filter(cells.has_value),
            ["column_id"],
            "count(*) AS n_values",
            f"approx_top_k({cells.as_text()}, {n_reported}, {n_tracked}) AS top",
        )
        .selectExpr(
            f"{cells.column_name} AS column_name",
            "n_values",
            "inline(top) AS (value_text, approx_rows)",
        )
        .filter(f"approx_rows >= {literal(0.75 * min_share)} * n_values")
        .select("column_name", "value_text", "n_values", "approx_rows")
    )


def group_sketches(
    df: DataFrame, by: Sequence[str], distinct_column: str, median_column: str
) -> DataFrame:
    """Build kilobyte-scale HLL and KLL sketches per group, mergeable with `combine_sketches`."""
    keys = GroupKeys.of(df, by)
    values_df = df.selectExpr(
        *keys.renamed,
        f"{value_or_null(get_field(df, distinct_column))} AS item",
        f"{double_or_null(get_field(df, median_column))} AS value",
    )
    return aggregate(
        values_df,
        keys.names,
        "count(*) AS n_rows",
        "count(value) AS n_values",
        f"{_distinct_sketch('item')} AS distinct_sketch",
        f"kll_sketch_agg_double(value, {COMPACT_KLL_SIZE}) AS quantile_sketch",
    ).selectExpr(
        *keys.restored, "n_rows", "n_values", "distinct_sketch", "quantile_sketch"
    )


def combine_sketches(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge `group_sketches` rows into an estimated distinct count and median per `by` group."""
    merged_sketch = f"kll_merge_agg_double(quantile_sketch, {COMPACT_KLL_SIZE})"
    return aggregate(
        sketches_df,
        by,
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_values), 0) AS n_values",
        "hll_sketch_estimate(hll_union_agg(distinct_sketch)) AS approx_distinct",
        f"{_quantile(merged_sketch, 'sum(n_values)', 0.5)} AS approx_median",
    )
