"""Counts, moments and exact quantiles of numeric columns.

Spark's exact `percentile` collects a group's distinct values in one buffer, and sorting shuffles
all of them. Instead, this module builds a coarse histogram in one scan to locate the bins that
contain the target ranks. Each further scan refines only those bins, at roughly a thousand times
the resolution, until each holds a single distinct value. This takes one scan for small integers,
two for most columns and three or four for a trillion distinct values. Only bin counts are shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallywood.frames import aggregate, union_all
from tallywood.functions import binning
from tallywood.functions.numeric import mean
from tallywood.functions.sql import Sql, column_list, literal
from tallywood.operators.cells import Cells
from tallywood.operators.groups import NO_GROUP_KEYS, GroupKeys
from tallywood.operators.joins import Measured, lookup_join, measure_table
from tallywood.storage import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def moment_aggregates(value: Sql) -> dict[str, Sql]:
    """Return summary aggregates for a double, keyed by name. A constant's stddev is exactly zero."""
    is_constant = f"count({value}) > 1 AND min({value}) = max({value})"
    return {
        "missing_count": f"count(*) - count({value})",
        "n_values": f"count({value})",
        "mean": mean(value),
        "std": f"IF({is_constant}, 0D, stddev_samp({value}))",
        "min_value": f"min({value})",
        "max_value": f"max({value})",
    }


def moments(cells: Cells) -> DataFrame:
    """Compute `moment_aggregates` per `column_id` in one aggregation. Supports streaming input."""
    agg_exprs = (f"{sql} AS {name}" for name, sql in moment_aggregates("value").items())
    return aggregate(cells.numbers(), ["column_id"], *agg_exprs)


def moments_and_quantiles(
    cells: Cells,
    quantiles: Mapping[str, float] = QUARTILES,
    by: GroupKeys = NO_GROUP_KEYS,
) -> DataFrame:
    """Compute `moments` and exact quantiles per group, interpolating at position `(n - 1) * p`."""
    if not quantiles or not all(0 <= p <= 1 for p in quantiles.values()):
        raise ValueError("Ask for at least one quantile, each between 0 and 1")
    ranks = {
        f"{name}_{rounding}": f"{rounding}({_quantile_position(p)})"
        for name, p in quantiles.items()
        for rounding in ("floor", "ceil")
    }
    keys = [*by.names, "column_id"]
    stats_df = aggregate(
        _build_histograms(cells, by, ranks.values()),
        [*keys, "n_values"],
        "sum(n_rows) AS n_rows",
        "max(mean) AS mean",
        "sum(n * (variance + pow(total / nullif(n, 0) - mean, 2))) AS squares",
        "min(low) AS min_value",
        "max(high) AS max_value",
        *(f"{_value_at_rank(rank)} AS {name}" for name, rank in ranks.items()),
    )
    return stats_df.selectExpr(
        *keys,
        "n_rows - n_values AS missing_count",
        "n_values",
        "greatest(least(mean, max_value), min_value) AS mean",
        "sqrt(IF(min_value = max_value, 0D, squares) / nullif(n_values - 1, 0)) AS std",
        "min_value",
        *(
            f"{_interpolate_quantile(name, p)} AS {name}"
            for name, p in quantiles.items()
        ),
        "max_value",
    )


def _build_histograms(cells: Cells, by: GroupKeys, ranks: Iterable[Sql]) -> DataFrame:
    """Return all coarse bins plus their refinements, until each rank is in a single-value bin.

    A bin holds `n` values from `low` to `high`. `below` counts how many of the group's `n_values`
    precede it.
    """
    keys = [*by.names, "column_id"]
    needs_refinement = f"low < high AND ({' OR '.join(map(_bin_contains_rank, ranks))})"
    histograms = [checkpoint(_coarse_histogram(_assign_bins(cells, by, []), keys))]
    parent_levels = []
    while True:
        parent_bins_df = (
            histograms[-1]
            .filter(needs_refinement)
            .drop("n_rows", "total", "variance", "mean")
        )
        parent_levels.append(
            measure_table(
                parent_bins_df, largest="max(n)", column_ids="collect_set(column_id)"
            )
        )
        bin_stats = parent_levels[-1].facts
        if not bin_stats.column_ids:
            return union_all(histograms)
        refined_df = _refine_histogram(
            _assign_bins(cells.only(bin_stats.column_ids), by, parent_levels), keys
        )
        if bin_stats.largest <= binning.MAX_SORTED_VALUES:
            return union_all([*histograms, refined_df])
        histograms.append(checkpoint(refined_df))


def _assign_bins(
    cells: Cells, by: GroupKeys, parent_levels: Sequence[Measured]
) -> DataFrame:
    """Bin numeric values, keeping only those in bins that earlier scans selected for refinement."""
    keys = [*by.names, "column_id"]
    binned_df = cells.numbers(*by.renamed).selectExpr(
        "*", f"{binning.coarse_bin('value')} AS bin"
    )
    for parent_bins in parent_levels:
        matched_df = lookup_join(
            binned_df.drop("n_values", "below"), parent_bins, [*keys, "bin"], "inner"
        )
        refined_bin = binning.refine_bin("value", "low", "high", "n")
        binned_df = matched_df.selectExpr(
            *keys, "value", "n_values", "below", f"{refined_bin} AS bin"
        )
    return binned_df


def _coarse_histogram(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_window = f"PARTITION BY {column_list(keys)}"
    return aggregate(
        binned_df,
        [*keys, "bin"],
        "count(*) AS n_rows",
        "count(value) AS n",
        "min(value) AS low",
        "max(value) AS high",
        "sum(value) AS total",
        "var_pop(value) AS variance",
    ).selectExpr(
        "*",
        f"sum(n) OVER ({group_window} ORDER BY low ROWS UNBOUNDED PRECEDING) - n AS below",
        f"sum(n) OVER ({group_window}) AS n_values",
        f"try_divide(sum(total) OVER ({group_window}), sum(n) OVER ({group_window})) AS mean",
    )


def _refine_histogram(binned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    parent_window = (
        f"PARTITION BY {column_list(keys)}, below ORDER BY low ROWS UNBOUNDED PRECEDING"
    )
    return aggregate(
        binned_df,
        [*keys, "n_values", "below", "bin"],
        "count(*) AS n",
        "min(value) AS low",
        "max(value) AS high",
    ).selectExpr(
        *keys,
        "bin",
        "n",
        "low",
        "high",
        f"below + sum(n) OVER ({parent_window}) - n AS below",
        "n_values",
    )


def _quantile_position(probability: float) -> Sql:
    return f"(n_values - 1) * {literal(float(probability))}"


def _bin_contains_rank(rank: Sql) -> Sql:
    return f"(below <= {rank} AND {rank} < below + n)"


def _value_at_rank(rank: Sql) -> Sql:
    return f"max(IF(low = high AND {_bin_contains_rank(rank)}, low, NULL))"


def _interpolate_quantile(name: str, probability: float) -> Sql:
    lower, upper = f"{name}_floor", f"{name}_ceil"
    interpolated = (
        f"{lower} + ({upper} - {lower}) * ({_quantile_position(probability)} % 1)"
    )
    return f"IF({lower} = {upper}, {lower}, {interpolated})"
