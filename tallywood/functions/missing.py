"""SQL expressions for missing values, defined as null or floating-point NaN."""

from pyspark.sql.types import DoubleType, FloatType, StructField

from tallywood.functions.sql import Sql, quoted


def value_or_null(field: StructField) -> Sql:
    """Return the column's value, converting NaN to null."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"nanvl({quoted(field.name)}, NULL)"
    return quoted(field.name)


def double_or_null(field: StructField) -> Sql:
    """Cast the column to double, converting -0.0 to 0.0 and missing values to null."""
    return f"(double({value_or_null(field)}) + 0D)"


def is_missing(field: StructField) -> Sql:
    """Check whether the column is null or NaN. Empty strings don't count as missing."""
    return f"({value_or_null(field)} IS NULL)"
