"""Infer a CSV schema from all input values, without sampling."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType, StructType

from tallywood.frames import aggregate, to_single_partition, create_small_df, union_all
from tallywood.functions.csv_text import typed
from tallywood.functions.sql import Sql, array_of, constant_array

MAX_COLUMNS = 10_000

VALUE_KINDS = ("missing", "integer", "decimal", "boolean", "text")

_VALUE_KIND_SQL = f"""CASE
    WHEN text IS NULL THEN 'missing'
    WHEN {typed("text", LongType())} IS NOT NULL THEN 'integer'
    WHEN {typed("text", DoubleType())} IS NOT NULL THEN 'decimal'
    WHEN {typed("text", BooleanType())} IS NOT NULL THEN 'boolean'
    ELSE 'text'
END"""

_INFERRED_TYPE_SQL = """CASE
    WHEN n_text > 0 OR (n_boolean > 0 AND n_integer + n_decimal > 0) THEN 'string'
    WHEN n_boolean > 0 THEN 'boolean'
    WHEN n_integer > 0 AND n_decimal = 0 THEN 'bigint'
    ELSE 'double'
END"""


def column_keys(names: Sql) -> Sql:
    """Build `<0-based occurrence>:<name>` keys to disambiguate duplicate header names."""
    occurrence_index = f"size(filter(slice({names}, 1, place), other -> other = name))"
    return f"transform({names}, (name, place) -> concat({occurrence_index}, ':', name))"


def keys_of(names: Sequence[str]) -> list[str]:
    """Return the same keys as `column_keys` for a Python sequence of names."""
    return [f"{names[:index].count(name)}:{name}" for index, name in enumerate(names)]


def column_positions(names: Sequence[str], header_keys: Sql) -> Sql:
    """Build SQL for each named column's 0-based position in a header, or -1 if it is missing."""
    expected_keys = constant_array(keys_of(names), "string")
    return f"transform({expected_keys}, key -> int(array_position({header_keys}, key)) - 1)"


def collect_column_names(headers: DataFrame, order: str) -> list[str]:
    """Collect the column names from all headers' `keys`, in order of first appearance."""
    keys_df = headers.selectExpr(order, "posexplode(keys) AS (place, key)")
    first_occurrences = aggregate(
        keys_df, ["key"], f"min(struct({order}, place)) AS first"
    )
    rows = first_occurrences.orderBy("first").take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_COLUMNS} columns; do the files have any?"
        )
    return [row.key.partition(":")[2] for row in rows]


def count_value_kinds(fields_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count values by kind for each column from `split_records`, and add its `inferred_type`.

    Malformed records (those with a `layout_fault`) are ignored.
    """
    fields_array = (
        f"CAST({array_of(f'text_{i}' for i in range(len(names)))} AS array<string>)"
    )
    value_kinds = fields_df.selectExpr(
        f"posexplode(IF(layout_fault IS NULL, {fields_array}, NULL)) AS (column_index, text)"
    ).selectExpr("column_index", f"{_VALUE_KIND_SQL} AS kind")
    columns_df = create_small_df(
        fields_df.sparkSession, enumerate(names), "column_index int, name string"
    )
    counts_by_kind = union_all(
        [aggregate(value_kinds, value_kinds.columns, "count(*) AS n"), columns_df]
    )
    counts = aggregate(
        to_single_partition(counts_by_kind),
        ["column_index"],
        "max(name) AS column_name",
        *(f"sum(IF(kind = '{kind}', n, 0)) AS n_{kind}" for kind in VALUE_KINDS),
    )
    return counts.selectExpr("*", f"{_INFERRED_TYPE_SQL} AS inferred_type").orderBy(
        "column_index"
    )


def build_inferred_schema(
    kind_counts: DataFrame, reserved: Sequence[str] = ()
) -> StructType:
    """Build a schema with unique column names from the output of `count_value_kinds`.

    As in pandas, an empty name becomes e.g. `Unnamed: 3`, and a duplicate or `reserved` name gets
    a suffix, e.g. `age.1`. Names that differ only in case count as duplicates, because Spark
    resolves columns case-insensitively.
    """
    schema = StructType()
    used_names = {name.casefold() for name in reserved}
    for column in kind_counts.collect():
        base_name = column.column_name or f"Unnamed: {column.column_index}"
        candidates = (
            f"{base_name}.{suffix}" if suffix else base_name for suffix in count()
        )
        name = next(name for name in candidates if name.casefold() not in used_names)
        used_names.add(name.casefold())
        schema.add(name, DataType.fromDDL(column.inferred_type))
    return schema
