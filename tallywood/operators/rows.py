"""Row selection by position or random sampling.

A DataFrame has no row order, so every operator takes `order_by`: a unique, non-null column.
The target keys are found by scanning only that column. The rows are then fetched with a filter on
it, so predicate pushdown lets a columnar source skip nearly all of its row groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallywood.frames import aggregate, get_field, sort_report
from tallywood.functions.sql import Sql, constant_array, quoted
from tallywood.operators.gaps import nan_to_null
from tallywood.operators.ranking import running_totals, with_row_index

BLOCK_BITS = 16


def _head_or_tail_keys(df: DataFrame, order_by: str, n: int, from_start: bool) -> list:
    keys_df = df.select(quoted(order_by)).orderBy(
        quoted(order_by), ascending=from_start
    )
    return [key for (key,) in keys_df.take(n)]


def _filter_by_keys(df: DataFrame, order_by: str, keys: Sequence) -> DataFrame:
    key_col = F.col(quoted(order_by))
    return (
        nan_to_null(df.filter(key_col.isin(list(keys))))
        .orderBy(key_col)
        .limit(len(keys))
    )


def head(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows."""
    return _filter_by_keys(
        df, order_by, _head_or_tail_keys(df, order_by, n, from_start=True)
    )


def tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the last `n` rows, in ascending `order_by` order."""
    return _filter_by_keys(
        df, order_by, _head_or_tail_keys(df, order_by, n, from_start=False)
    )


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Return the first and last `n` rows with their `row_index`. Overlapping rows appear once."""
    last_index = df.count() - 1
    index_by_key = {
        key: i
        for i, key in enumerate(_head_or_tail_keys(df, order_by, n, from_start=True))
    }
    for i, key in enumerate(_head_or_tail_keys(df, order_by, n, from_start=False)):
        index_by_key[key] = last_index - i
    keys = F.lit(list(index_by_key)).cast(
        f"array<{get_field(df, order_by).dataType.simpleString()}>"
    )
    index_map = F.map_from_arrays(
        keys, F.expr(constant_array(index_by_key.values(), "bigint"))
    )
    row_index = index_map[F.col(quoted(order_by))].alias("row_index")
    return _filter_by_keys(df, order_by, list(index_by_key)).select(row_index, "*")


def sample(df: DataFrame, order_by: str, n: int = 5, seed: int = 0) -> DataFrame:
    """Sample exactly `n` rows without replacement.

    The sample depends only on the seed and the keys, so it is deterministic across task retries
    and repartitioning.
    """
    key_col = quoted(order_by)
    seeded_hash = F.expr(f"xxhash64(xxhash64({int(seed)}L), {key_col})")
    sampled_keys = df.select(key_col).orderBy(seeded_hash, key_col).take(n)
    return _filter_by_keys(df, order_by, [key for (key,) in sampled_keys])


def select_rows_by_position(
    df: DataFrame, order_by: str, positions: Sequence[int]
) -> DataFrame:
    """Return the rows at 0-based `positions` with their `row_index`, ignoring any out of range."""
    positions_expr = constant_array(sorted(set(positions)), "bigint")
    if isinstance(get_field(df, order_by).dataType, IntegralType):
        indexed_df = _index_matching_blocks(df, order_by, positions_expr)
    else:
        indexed_df = with_row_index(df, [order_by], "row_index")
    matched_df = indexed_df.filter(f"array_contains({positions_expr}, row_index)")
    columns = ["row_index", *map(quoted, df.columns)]
    return sort_report(nan_to_null(matched_df.select(*columns)), "row_index")


def _index_matching_blocks(df: DataFrame, order_by: str, positions: Sql) -> DataFrame:
    """Index only the blocks (key ranges) containing a requested position, avoiding a global sort.

    Keys are unique integers, so a block has at most `2 ** BLOCK_BITS` rows.
    """
    key_col = quoted(order_by)
    block_expr = f"shiftright(bigint({key_col}), {BLOCK_BITS})"
    block_sizes_df = aggregate(
        df.selectExpr(f"{block_expr} AS block"), ["block"], "count(*) AS n_rows"
    )
    offset_by_block = dict(
        running_totals(block_sizes_df, [], ["block"], {"upto": "n_rows"})
        .filter(
            f"exists({positions}, position -> upto - n_rows <= position AND position < upto)"
        )
        .selectExpr("block", "upto - n_rows")
        .collect()
    )
    block_filter = " OR ".join(
        f"({key_col} >= {block_id << BLOCK_BITS} AND {key_col} <= {(block_id + 1 << BLOCK_BITS) - 1})"
        for block_id in offset_by_block
    )
    block_ids, offsets = (
        constant_array(v, "bigint") for v in (offset_by_block, offset_by_block.values())
    )
    local_index = (
        f"row_number() OVER (PARTITION BY {block_expr} ORDER BY {key_col}) - 1"
    )
    return df.filter(block_filter or "false").selectExpr(
        "*",
        f"map_from_arrays({block_ids}, {offsets})[{block_expr}] + {local_index} AS row_index",
    )
