"""Global row indexes and running totals without a single-partition window.

Both operators range-partition the rows, compute within each partition, and add an offset from the
preceding partitions. The partitioned data is checkpointed because range boundaries are sampled
and could change on recomputation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywood.frames import aggregate
from tallywood.functions.sql import constant_array, column_list, quoted
from tallywood.storage import checkpoint, is_single_partition

MAX_WINDOW_ROWS = 250_000


def with_row_index(
    df: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a consecutive 0-based row index. `order` must sort the rows without ties."""
    sorted_df = df.orderBy(
        *(quoted(key) if isinstance(key, str) else key for key in order)
    )
    partitioned_df = checkpoint(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS __slice",
            "monotonically_increasing_id() AS __serial",
        )
    )
    index_expr = f"__serial + {constant_array(_partition_offsets(partitioned_df), 'bigint')}[__slice]"
    return partitioned_df.selectExpr(
        *map(quoted, df.columns), f"{index_expr} AS {quoted(name)}"
    )


def _partition_offsets(partitioned_df: DataFrame) -> list[int]:
    """Return per-partition offsets that convert monotonically increasing IDs to row indexes."""
    if is_single_partition(partitioned_df):
        return [0]
    partition_stats = sorted(
        aggregate(partitioned_df, ["__slice"], "min(__serial)", "count(*)").collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_row_id, n_rows in partition_stats:
        offsets[partition_id] = preceding_rows - first_row_id
        preceding_rows += n_rows
    return offsets


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add running sums per group of `keys`, in ascending `order`, including the current row.

    `totals` maps each output column to the column it sums, which must not contain nulls. If groups
    are guaranteed to be small, pass their maximum size as `max_group_rows` to use a plain window.
    """
    if max_group_rows is not None and max_group_rows <= MAX_WINDOW_ROWS:
        return _with_running_sums(df, keys, order, totals)
    partitioned_df = checkpoint(
        df.repartitionByRange(*map(quoted, [*keys, *order])).selectExpr(
            "*",
            "spark_partition_id() AS __slice",
            f"struct({column_list(keys) or 0}) AS __group",
        )
    )
    local_sums_df = _with_running_sums(
        partitioned_df, ["__slice", "__group"], order, totals
    )
    if is_single_partition(partitioned_df):
        return local_sums_df.drop("__slice", "__group")
    # Only a partition's first group can start in an earlier partition, so this broadcasts at most
    # one row per partition.
    offsets_df = F.broadcast(
        _preceding_partition_totals(partitioned_df, list(totals.values()))
    )
    return local_sums_df.join(offsets_df, ["__slice", "__group"], "left").selectExpr(
        *map(quoted, df.columns),
        *(
            f"{quoted(name)} + coalesce(__earlier_{i}, 0) AS {quoted(name)}"
            for i, name in enumerate(totals)
        ),
    )


def _with_running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    window = f"PARTITION BY {column_list(keys) or 0} ORDER BY {column_list(order)} ROWS UNBOUNDED PRECEDING"
    sum_exprs = (
        f"sum({quoted(column)}) OVER ({window}) AS {quoted(name)}"
        for name, column in totals.items()
    )
    return df.selectExpr("*", *sum_exprs)


def _preceding_partition_totals(
    partitioned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    sum_exprs = (
        f"sum({quoted(column)}) AS sum_{i}" for i, column in enumerate(columns)
    )
    preceding_window = "PARTITION BY __group ORDER BY __slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        aggregate(partitioned_df, ["__slice", "__group"], *sum_exprs)
        .selectExpr(
            "__slice",
            "__group",
            *(
                f"sum(sum_{i}) OVER ({preceding_window}) AS __earlier_{i}"
                for i in range(len(columns))
            ),
        )
        .filter("__earlier_0 IS NOT NULL")
    )
