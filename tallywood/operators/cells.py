"""Unpivot tables to long format (one row per cell) so a single aggregation covers all columns."""

from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tallywood.frames import (
    aggregate,
    get_fields,
    to_single_partition,
    is_numeric,
    create_small_df,
    union_all,
)
from tallywood.functions.missing import double_or_null, value_or_null
from tallywood.functions.sql import Sql, array_of, constant_array, inline_rows

# Scan wide tables in batches of columns. This costs nothing extra for columnar input, whereas the
# code generated for many columns at once is too large for the JVM to compile and runs far slower.
COLUMNS_PER_SCAN = 24


@dataclass(frozen=True)
class TableColumn:
    """A column of a source table, identified by `column_id` in long format."""

    column_id: int
    table: str
    position: int
    field: StructField

    @property
    def slot_type(self) -> str:
        """The SQL type used to compare this column's values. Integral types widen to bigint."""
        data_type = self.field.dataType
        return (
            "bigint"
            if isinstance(data_type, IntegralType)
            else data_type.simpleString()
        )


@dataclass(frozen=True)
class Cells:
    """A selection of columns from one or more tables."""

    tables: Mapping[str, DataFrame]
    columns: Sequence[TableColumn]

    @classmethod
    def of(cls, df: DataFrame, columns: Iterable[str] | None = None) -> "Cells":
        """Select the given columns of a table, or all columns by default."""
        fields = get_fields(df, columns)
        return cls(
            {"": df}, [TableColumn(i, "", i, field) for i, field in enumerate(fields)]
        )

    @classmethod
    def of_tables(cls, tables: Mapping[str, DataFrame]) -> "Cells":
        """Select every column of several named tables."""
        column_specs = [
            (name, *entry)
            for name, df in tables.items()
            for entry in enumerate(df.schema)
        ]
        return cls(
            tables, [TableColumn(i, *spec) for i, spec in enumerate(column_specs)]
        )

    @property
    def numeric(self) -> "Cells":
        """The numeric columns, with their ids preserved."""
        return replace(self, columns=[c for c in self.columns if is_numeric(c.field)])

    @property
    def non_numeric(self) -> "Cells":
        """The non-numeric columns, with their ids preserved."""
        return replace(
            self, columns=[c for c in self.columns if not is_numeric(c.field)]
        )

    def only(self, column_ids: Container[int]) -> "Cells":
        """Select the columns with the given ids."""
        return replace(
            self, columns=[c for c in self.columns if c.column_id in column_ids]
        )

    @cached_property
    def _slot_names(self) -> dict[str, str]:
        types = dict.fromkeys(column.slot_type for column in self.columns) or ["string"]
        return {slot_type: f"slot_{i}" for i, slot_type in enumerate(types)}

    @property
    def slots(self) -> list[str]:
        """The value columns that `values` produces, one per type to avoid losing precision."""
        return list(self._slot_names.values())

    def slot_of(self, column: TableColumn) -> str:
        """Return the name of the slot that holds a column's values."""
        return self._slot_names[column.slot_type]

    @property
    def has_value(self) -> Sql:
        """SQL predicate that is true when a row of `values` has a non-missing value."""
        return "(" + " OR ".join(f"{slot} IS NOT NULL" for slot in self.slots) + ")"

    def as_text(self, slots: Iterable[Sql] | None = None) -> Sql:
        """Return a SQL expression that casts the value in a row of `values` to a string."""
        return (
            f"coalesce({', '.join(f'string({slot})' for slot in slots or self.slots)})"
        )

    @property
    def column_name(self) -> Sql:
        """SQL expression that maps a row's `column_id` to the source column name."""
        names = {column.column_id: column.field.name for column in self.columns}
        ordered_names = map(names.get, range(max(names, default=0) + 1))
        return f"{constant_array(ordered_names, 'string')}[column_id]"

    def numbers(self, *passthrough: Sql) -> DataFrame:
        """Unpivot to `passthrough`, `column_id` and a double `value` that is null if missing."""

        def unpivot(df: DataFrame, columns: Sequence[TableColumn]) -> DataFrame:
            values = f"CAST({array_of(double_or_null(c.field) for c in columns)} AS array<double>)"
            ids = constant_array((c.column_id for c in columns), "int")
            exploded_df = df.selectExpr(
                *passthrough, f"posexplode({values}) AS (column_id, value)"
            )
            return exploded_df.withColumn("column_id", F.expr(f"{ids}[column_id]"))

        return self._stacked(unpivot)

    def values(self, *passthrough: Sql) -> DataFrame:
        """Unpivot to `passthrough`, `column_id` and the slots (all null for a missing value)."""
        null_slots = {
            slot: f"CAST(NULL AS {slot_type})"
            for slot_type, slot in self._slot_names.items()
        }
        default_row = {"column_id": "0"} | null_slots

        def build_row(column: TableColumn) -> dict[str, Sql]:
            value = f"CAST({value_or_null(column.field)} AS {column.slot_type})"
            return default_row | {
                "column_id": str(column.column_id),
                self.slot_of(column): value,
            }

        def unpivot(df: DataFrame, columns: Sequence[TableColumn]) -> DataFrame:
            return df.selectExpr(
                *passthrough, inline_rows([*map(build_row, columns)] or [default_row])
            )

        return self._stacked(unpivot)

    def _stacked(
        self, unpivot: Callable[[DataFrame, Sequence[TableColumn]], DataFrame]
    ) -> DataFrame:
        dfs = [
            unpivot(self.tables[table], batch)
            for table, columns in groupby(self.columns, lambda column: column.table)
            for batch in batched(columns, COLUMNS_PER_SCAN)
        ]
        return (
            union_all(dfs)
            if dfs
            else unpivot(next(iter(self.tables.values())), []).limit(0)
        )

    def report(self, *statistics: DataFrame) -> DataFrame:
        """Merge DataFrames keyed by `column_id` into one row per column, in schema order.

        Each row includes the column's table, name, position and type. Missing statistics are null.
        """
        column_counts = {name: len(df.columns) for name, df in self.tables.items()}
        metadata_df = create_small_df(
            statistics[0].sparkSession,
            (
                (
                    column.column_id,
                    column.table,
                    column_counts[column.table],
                    column.field.name,
                    column.position,
                    column.field.dataType.simpleString(),
                    is_numeric(column.field),
                )
                for column in self.columns
            ),
            "column_id int, table_name string, n_columns int, column_name string, "
            "column_index int, data_type string, is_numeric boolean",
        )
        combined_df = to_single_partition(union_all([metadata_df, *statistics]))
        agg_exprs = (
            f"first({name}, true) AS {name}" for name in combined_df.columns[1:]
        )
        return aggregate(combined_df, ["column_id"], *agg_exprs).orderBy("column_id")
