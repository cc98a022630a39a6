"""Batch upserts of new and updated records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywood.frames import aggregate
from tallywood.functions.sql import column_list, quoted
from tallywood.operators.joins import measure_table
from tallywood.storage import checkpoint


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest record per `key` from `updates_df`, as ranked by the `order_by` columns.

    `target_df` must have one row per key, and keys must not be null. Nulls in `order_by` columns
    sort as oldest. Each task deduplicates its updates before the shuffle, which avoids key skew.
    `target_df` is not shuffled as long as the set of changed keys is small enough to broadcast.
    """
    latest_expr = f"max_by(struct({column_list(target_df.columns)}), struct({column_list(order_by)})) AS __record"
    latest_df = checkpoint(
        aggregate(updates_df, [key], latest_expr).select("__record.*")
    )
    changed_keys = measure_table(latest_df.select(quoted(key)))
    return target_df.join(changed_keys.for_join(), key, "left_anti").unionByName(
        latest_df
    )
