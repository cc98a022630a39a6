"""Judging and typing CSV records, wherever their text came from.

Each field is a column of its own rather than an array element, which keeps all the work in
generated code.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from tallywood.frames import with_columns_evaluated_once
from tallywood.functions import csv_text
from tallywood.functions.sql import Sql, literal, quoted
from tallywood.storage import stage_as_parquet

BROKEN_QUOTING = "quoting"
TOO_MANY_FIELDS = "too_many_fields"
BAD_NUMBER = "bad_number"


def split_records(
    df: DataFrame, record: Sql, max_fields: Sql, positions: Sequence[Sql | int]
) -> DataFrame:
    """Add each record's `layout_fault`, if any, and its fields at `positions` as `text_0`, ...

    Absent fields and those that spell a missing value are null.
    """
    fault = f"""CASE
        WHEN {csv_text.is_fully_parsed("raw_fields", record)} IS NOT TRUE THEN '{BROKEN_QUOTING}'
        WHEN size(raw_fields) > {max_fields} THEN '{TOO_MANY_FIELDS}'
    END"""
    texts = [f"text_{i}" for i in range(len(positions))]
    split = df.selectExpr(
        "*", f"{csv_text.split_raw_fields(record)} AS raw_fields"
    ).selectExpr(
        *df.columns,
        f"{fault} AS layout_fault",
        *(
            f"get(raw_fields, {position}) AS {text}"
            for text, position in zip(texts, positions)
        ),
    )
    for step in (csv_text.unquoted, csv_text.unless_null_token):
        split = split.selectExpr(
            *df.columns, "layout_fault", *(f"{step(t)} AS {t}" for t in texts)
        )
    return split


def cast_and_validate_records(split: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed `value_0`, ..., the `reason` for rejection and the first `bad_column`."""
    values = {
        f"value_{i}": csv_text.typed(f"text_{i}", f.dataType)
        for i, f in enumerate(schema)
    }
    unfit = [
        f"IF(text_{i} IS NOT NULL AND value_{i} IS NULL, {literal(field.name)}, NULL)"
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    typed = split.selectExpr("*", *(f"{sql} AS {name}" for name, sql in values.items()))
    return with_columns_evaluated_once(
        typed.selectExpr(
            "*", f"coalesce({', '.join([*unfit, 'string(NULL)'])}) AS first_unfit"
        ),
        reason=f"coalesce(layout_fault, IF(first_unfit IS NULL, NULL, '{BAD_NUMBER}'))",
        bad_column="IF(layout_fault IS NULL, first_unfit, NULL)",
    )


def value_columns(schema: StructType) -> list[str]:
    """The columns in which `type_records` puts the values."""
    return [f"value_{i}" for i in range(len(schema))]


@dataclass(frozen=True)
class ParsedRecords:
    """Records with their verdicts and their values under `schema`."""

    judged: DataFrame
    schema: StructType

    def keeping(self, columns: Sequence[str]) -> Self:
        """Keep the values of some columns only. The verdicts still rest on all of them."""
        places = dict(zip(self.schema.names, value_columns(self.schema)))
        schema = StructType([self.schema[name] for name in columns])
        verdicts = [name for name in self.judged.columns if name not in places.values()]
        values = (
            f"{places[name]} AS {new}"
            for name, new in zip(columns, value_columns(schema))
        )
        return replace(
            self, judged=self.judged.selectExpr(*verdicts, *values), schema=schema
        )

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Parse once for all the actions of a block. What an executor loses is parsed again."""
        self.judged.persist()
        try:
            yield self
        finally:
            self.judged.unpersist()

    def stored(self) -> Self:
        """Parse now and only once, for results that outlive the caller."""
        return replace(self, judged=stage_as_parquet(self.judged))

    def strict(self, is_data: Sql = "true") -> Self:
        """Make it an error to come upon a record that can't be loaded."""
        message = "concat('Unreadable CSV (', reason, ') in ', file_name, '; name a quarantine')"
        reason = f"IF({is_data} AND reason IS NOT NULL, raise_error({message}), reason) AS reason"
        others = [name for name in self.judged.columns if name != "reason"]
        return replace(self, judged=self.judged.selectExpr(*others, reason))

    def _typed_rows(self, condition: Sql, *place: str) -> DataFrame:
        names = zip(value_columns(self.schema), map(quoted, self.schema.names))
        return self.judged.filter(condition).selectExpr(
            *place, *map(" AS ".join, names)
        )
