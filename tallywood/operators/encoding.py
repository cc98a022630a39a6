"""Dictionary encoding that maps sorted categories to zero-based codes, at any cardinality."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
)

from tallywood.frames import get_field, create_small_df
from tallywood.functions.missing import value_or_null
from tallywood.functions.sql import Sql, constant_array
from tallywood.operators.joins import Measured, lookup_join, measure_table
from tallywood.operators.ranking import with_row_index
from tallywood.storage import checkpoint

UNKNOWN_CODE = -1
MAX_INLINE_CATEGORIES = 64

_INLINE_TYPES = (StringType, IntegralType, DoubleType, BooleanType, DateType)


@dataclass(frozen=True)
class Categories:
    """A column's distinct non-missing values in ascending order, as a `code`, `category` table.

    Small dictionaries are also stored in `inline` and applied as an array literal to avoid a join.
    Larger ones are not collected to the driver; `measured` holds their size, which is used to
    choose the join strategy.
    """

    table: DataFrame
    inline: tuple | None = None
    measured: Measured | None = None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "Categories":
        """Build the dictionary from a column's distinct values. Strings sort by code point."""
        values_df = df.selectExpr(f"{value_or_null(get_field(df, column))} AS category")
        distinct_df = checkpoint(values_df.filter("category IS NOT NULL").distinct())
        inline = _collect_inline_categories(distinct_df)
        if inline is None:
            table = with_row_index(distinct_df, ["category"], "code").select(
                "code", "category"
            )
            return cls(table, measured=measure_table(table))
        schema = f"code bigint, category {_category_type(distinct_df)}"
        return cls(create_small_df(df.sparkSession, enumerate(inline), schema), inline)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Categories":
        """Load categories from an existing dictionary table."""
        inline = _collect_inline_categories(table)
        return cls(table, inline, measure_table(table) if inline is None else None)

    @property
    def size(self) -> int:
        """The number of categories."""
        return self.measured.n_rows if self.inline is None else len(self.inline)

    @property
    def category_type(self) -> str:
        """The SQL type of the categories."""
        return _category_type(self.table)

    def encode(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Put the code of `column` into a bigint column; -1 for missing and unknown values."""
        value_expr = value_or_null(get_field(df, column))
        if self.inline is not None:
            code_expr = f"array_position({constant_array(self.inline, self.category_type)}, {value_expr}) - 1"
            return df.withColumn(
                output_column, F.expr(f"coalesce({code_expr}, {UNKNOWN_CODE})")
            )
        joined_df = self._joined(df, value_expr, "__category")
        encoded_df = joined_df.withColumn(
            output_column, F.expr(f"coalesce(__code, {UNKNOWN_CODE})")
        )
        return encoded_df.drop("__code", "__category")

    def decode(self, df: DataFrame, code_expr: Sql, output_column: str) -> DataFrame:
        """Decode `code_expr` to categories in `output_column`; unknown codes become null."""
        if self.inline is not None:
            categories = constant_array(self.inline, self.category_type)
            return df.withColumn(
                output_column,
                F.expr(f"get({categories}, try_cast({code_expr} AS int))"),
            )
        joined_df = self._joined(df, f"bigint({code_expr})", "__code")
        return joined_df.withColumn(output_column, F.col("__category")).drop(
            "__code", "__category"
        )

    def _joined(self, df: DataFrame, key_expr: Sql, key: str) -> DataFrame:
        lookup_df = self.table.selectExpr("code AS __code", "category AS __category")
        return lookup_join(
            df.withColumn(key, F.expr(key_expr)),
            self.measured.narrowed(lookup_df),
            [key],
        )


def _category_type(table: DataFrame) -> str:
    return table.schema["category"].dataType.simpleString()


def _collect_inline_categories(table: DataFrame) -> tuple | None:
    if not isinstance(table.schema["category"].dataType, _INLINE_TYPES):
        return None
    rows = table.select("category").take(MAX_INLINE_CATEGORIES + 1)
    return (
        None
        if len(rows) > MAX_INLINE_CATEGORIES
        else tuple(sorted(row[0] for row in rows))
    )
