"""User-configurable job options."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from tallywood.functions.sql import Sql
from tallywood.passengers import (
    COLUMNS,
    LABEL_COLUMN,
    SMALL_TREE_SETTINGS,
    SURVIVAL_TARGET,
)
from tallywood.trees.model import Target
from tallywood.trees.settings import TreeSettings


@dataclass(frozen=True)
class Options:
    """Job configuration. The defaults fit the small survival tree on files with standard headers.

    Attributes:
        headers: Mapping from standard column names to source headers. If non-empty, labelled files
            are also read by header rather than by position.
        target: The label and feature columns of the tree.
        settings: The limits on tree growth.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    target: Target = SURVIVAL_TARGET
    settings: TreeSettings = SMALL_TREE_SETTINGS

    def __post_init__(self) -> None:
        if unknown := sorted({*self.headers, *self.target.columns} - set(COLUMNS)):
            raise ValueError(
                f"Unknown columns {unknown}; passengers have {list(COLUMNS)}"
            )
        if len(set(self.target.columns)) < len(self.target.columns):
            raise ValueError("The label and the features must all differ")

    def header_names(self, columns: Sequence[str]) -> list[str]:
        """Return the source header name for each column."""
        return [self.headers.get(column, column) for column in columns]

    @property
    def prediction(self) -> Sql:
        """SQL expression for the output `prediction`, cast to int for the survival label."""
        return "int(prediction)" if self.target.label == LABEL_COLUMN else "prediction"
