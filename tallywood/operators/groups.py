"""Internal aliases for grouping keys, so input columns never collide with an operator's columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tallywood.frames import get_fields
from tallywood.functions.missing import is_missing, value_or_null
from tallywood.functions.sql import Sql, quoted


@dataclass(frozen=True)
class GroupKeys:
    """The columns to group by. With no keys, the whole table is a single group."""

    fields: Sequence[StructField] = ()

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "GroupKeys":
        """Create grouping keys from the named columns of `df`."""
        return cls(get_fields(df, columns))

    @property
    def names(self) -> list[str]:
        """The internal aliases of the keys."""
        return [f"__key_{i}" for i in range(len(self.fields))]

    @property
    def renamed(self) -> list[Sql]:
        """Expressions that select the keys under their internal aliases, with NaN as null."""
        return [
            f"{value_or_null(field)} AS {alias}"
            for field, alias in zip(self.fields, self.names)
        ]

    @property
    def restored(self) -> list[Sql]:
        """Expressions that restore the keys' original column names."""
        return [
            f"{alias} AS {quoted(field.name)}"
            for field, alias in zip(self.fields, self.names)
        ]

    @property
    def are_present(self) -> Sql:
        """A predicate that matches input rows with no missing keys."""
        return (
            " AND ".join(f"NOT {is_missing(field)}" for field in self.fields) or "true"
        )


NO_GROUP_KEYS = GroupKeys()
