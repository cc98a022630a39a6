"""Helpers for safely quoting identifiers and formatting literals in Spark SQL."""

import datetime
import decimal
import math
from collections.abc import Iterable, Mapping
from typing import Any

Sql = str
"""A Spark SQL expression."""

# A dollar sign is escaped because Spark substitutes ${...} in SQL text.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> Sql:
    """Backtick-quote a column name so it can contain any character, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> Sql:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: Any) -> Sql:
    """Format a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return (
                f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
            )
        case decimal.Decimal():
            return f"{value}BD"
        case str():
            return "'" + value.translate(_STRING_ESCAPES) + "'"
        case datetime.datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"No SQL constant for a value of type {type(value).__name__}")


def array_of(expressions: Iterable[Sql]) -> Sql:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def constant_array(values: Iterable[Any], element_type: str) -> Sql:
    """Format Python values as a typed array literal, which may be empty."""
    return f"CAST({array_of(map(literal, values))} AS array<{element_type}>)"


def map_values(expr: Sql, mapping: Mapping[str, str]) -> Sql:
    """Replace strings that exactly match a key in `mapping`, leaving other values unchanged."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expr} {cases} ELSE {expr} END" if mapping else expr


def inline_rows(rows: Iterable[dict[str, Sql]]) -> Sql:
    """Generate one output row per mapping of column name to expression."""
    structs = (
        ", ".join(f"{sql} AS {quoted(name)}" for name, sql in row.items())
        for row in rows
    )
    return f"inline({array_of(f'struct({fields_sql})' for fields_sql in structs)})"
