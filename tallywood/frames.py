"""Helpers for building DataFrames and validating their columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructField, StructType

from tallywood.functions.sql import Sql, quoted

MIN_PARTITION_BYTES = 128 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def get_fields(
    df: DataFrame, columns: Iterable[str] | None = None
) -> list[StructField]:
    """Return the schema fields of `columns` (default: all). Raise KeyError for unknown columns."""
    if columns is None:
        return list(df.schema)
    fields_by_name = {field.name: field for field in df.schema}
    columns = list(columns)
    unknown_columns = [name for name in columns if name not in fields_by_name]
    if unknown_columns:
        raise KeyError(
            f"Unknown columns {unknown_columns}; the table has {list(fields_by_name)}"
        )
    return [fields_by_name[name] for name in columns]


def get_field(df: DataFrame, column: str) -> StructField:
    """Return the schema field of `column`. Raise KeyError if it doesn't exist."""
    return get_fields(df, [column])[0]


def is_numeric(field: StructField) -> bool:
    """Return whether a field is numeric. Booleans, dates and timestamps are not."""
    return isinstance(field.dataType, NumericType)


def numeric_fields(
    df: DataFrame, columns: Iterable[str] | None = None
) -> list[StructField]:
    """Return the fields of `columns`, which must be numeric (default: all numeric columns)."""
    if columns is None:
        return [field for field in df.schema if is_numeric(field)]
    fields = get_fields(df, columns)
    non_numeric_columns = [field.name for field in fields if not is_numeric(field)]
    if non_numeric_columns:
        raise TypeError(f"Columns {non_numeric_columns} are not numeric")
    return fields


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: Sql) -> DataFrame:
    """Group by `keys` and compute the given SQL aggregate expressions."""
    return df.groupBy(*map(quoted, keys)).agg(*map(F.expr, aggregates))


def only_row(df: DataFrame, *aggregates: Sql) -> Row:
    """Compute global aggregates and collect the single result row."""
    (row,) = df.selectExpr(*aggregates).collect()
    return row


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as a list of columns or bins."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def to_single_partition(df: DataFrame) -> DataFrame:
    """Repartition a report to one partition so later grouping and sorting need no shuffle.

    Only use this for results that don't grow with the input, such as one row per column, bin, day
    or parameter.
    """
    return df.repartition(1)


def sort_report(df: DataFrame, *order: str) -> DataFrame:
    """Sort a report that is small enough for `to_single_partition`."""
    return to_single_partition(df).orderBy(*order)


def with_columns_evaluated_once(df: DataFrame, **expressions: Sql) -> DataFrame:
    """Add expensive columns without recomputing them in downstream filters and projections.

    Catalyst inlines an ordinary projection into every filter that references it. It never inlines
    a generator, and this one yields exactly one row per input row.
    """
    fields_sql = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.selectExpr("*", f"inline(array(struct({fields_sql})))")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which for a plain scan is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of a batch or streaming DataFrame."""
    return create_small_df(df.sparkSession, [], df.schema.toDDL())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition inputs too small to have one split per core. Return larger inputs unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, n_bytes // MIN_PARTITION_BYTES)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and n_bytes < n_cores * MIN_SPLIT_BYTES
        else df
    )
