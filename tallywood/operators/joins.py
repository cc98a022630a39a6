"""Lookup joins: broadcast if the table passes a size check, otherwise shuffle and salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallywood.frames import only_row
from tallywood.functions.sql import Sql, column_list, quoted

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it has at least MIN_HOT_ROWS rows and 1 / MAX_HOT_KEYS of all rows, which caps
# the number of hot keys at MAX_HOT_KEYS. Milder skew is left to adaptive query execution.
MIN_HOT_ROWS = 100_000
MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class Measured:
    """A DataFrame with its row count, estimated size and any extra aggregates from the same pass."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    facts: Row

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def narrowed(self, frame: DataFrame) -> "Measured":
        """Reuse the measured size as an upper bound for a filtered or projected DataFrame."""
        return replace(self, frame=frame)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, otherwise a sort-merge hint."""
        return F.broadcast(self.frame) if self.is_small else self.frame.hint("merge")


def measure_table(df: DataFrame, **extra_aggs: Sql) -> Measured:
    """Compute the row count, estimated size and `extra_aggs` of a stored or checkpointed `df`."""
    row_bytes = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    stats = only_row(
        df,
        "count(*) AS n_rows",
        f"coalesce(sum(16L + {row_bytes}), 0) AS n_bytes",
        *(f"{sql} AS {name}" for name, sql in extra_aggs.items()),
    )
    return Measured(df, stats.n_rows, stats.n_bytes, stats)


def _byte_size_sql(expr: Sql, data_type: DataType) -> Sql:
    match data_type:
        case StringType() | BinaryType():
            return f"8 + coalesce(octet_length({expr}), 0)"
        case StructType():
            return " + ".join(
                _byte_size_sql(f"{expr}.{quoted(f.name)}", f.dataType)
                for f in data_type
            )
        case ArrayType():
            element_bytes = _byte_size_sql("item", data_type.elementType)
            return f"coalesce(aggregate({expr}, 16L, (size, item) -> size + {element_bytes}), 8)"
        case MapType():
            key_bytes = _byte_size_sql(
                f"map_keys({expr})", ArrayType(data_type.keyType)
            )
            return f"{key_bytes} + {_byte_size_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    return "8"


def lookup_join(
    df: DataFrame,
    table: Measured,
    keys: Sequence[str],
    how: str = "left",
    equals: str = "=",
) -> DataFrame:
    """Join `df` to the lookup `table` on `keys`.

    `how` is "left" or "inner". Pass `equals="<=>"` for a null-safe join.
    """
    if table.is_small or df.isStreaming:
        return _join(df, table.for_join(), keys, how, equals)
    return salted_join(df, table.for_join(), keys, how, equals)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    equals: str = "=",
) -> DataFrame:
    """Join like `lookup_join` to a table of any size, salting the hot keys of `df` to reduce skew.

    The salt is derived from the input partition ID, so it is stable across task retries. Lookup
    rows for hot keys are replicated once per salt value.
    """
    key_hash = f"xxhash64({column_list(keys)})"
    hot_hashes = _find_hot_keys(df, key_hash)
    if not hot_hashes:
        return _join(df, table, keys, how, equals)
    is_hot = f"{key_hash} IN ({', '.join(map(str, hot_hashes))})"
    n_salts = 4 * df.sparkSession.sparkContext.defaultParallelism
    salted_df = df.selectExpr(
        "*", f"IF({is_hot}, spark_partition_id() % {n_salts}, 0) AS __salt"
    )
    key_casts = {key: F.col(quoted(key)).cast(df.schema[key].dataType) for key in keys}
    replicated_df = table.withColumns(key_casts).selectExpr(
        "*", f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0))) AS __salt"
    )
    return _join(salted_df, replicated_df, [*keys, "__salt"], how, equals).drop(
        "__salt"
    )


def _find_hot_keys(df: DataFrame, key_expr: Sql) -> list[int]:
    total_rows, top_keys = only_row(
        df, "count(*)", f"approx_top_k({key_expr}, {MAX_HOT_KEYS})"
    )
    threshold = max(MIN_HOT_ROWS, total_rows / MAX_HOT_KEYS)
    return [key for key, n_rows in top_keys if n_rows >= threshold]


def _join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str, equals: str
) -> DataFrame:
    aliases = {key: f"__match_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} {equals} {alias}" for key, alias in aliases.items()
    )
    joined_df = df.join(table.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())
