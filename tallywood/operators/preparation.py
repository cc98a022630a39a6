"""Imputation and categorical encoding, fitted on one DataFrame and applied to others."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywood.frames import get_fields, is_numeric, create_small_df, union_all
from tallywood.functions.sql import Sql, literal, quoted
from tallywood.operators.cleaning import FillValues, fill_missing, learn_fill_values
from tallywood.operators.encoding import Categories
from tallywood.session import run_concurrently
from tallywood.sources.tables import write_table
from tallywood.storage import (
    join_path,
    escape_glob,
    find_latest_snapshot,
    new_snapshot_path,
    write_manifest,
)

MANIFEST_FILE = "preparation.json"


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor that converts raw columns into numeric model features."""

    fill_values: FillValues
    categories: Mapping[str, Categories]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        means: Sequence[str] = (),
        modes: Sequence[str] = (),
        encoded: Sequence[str] = (),
    ) -> "Preparation":
        """Fit fill values for the `means` and `modes` columns, and category codes for `encoded`."""
        fill_values, *categories = run_concurrently(
            df.sparkSession,
            partial(learn_fill_values, df, means, modes),
            *(partial(Categories.fit, df, column) for column in encoded),
        )
        return cls(fill_values, dict(zip(encoded, categories)))

    @classmethod
    def for_features(
        cls, df: DataFrame, features: Sequence[str], modes: Sequence[str] = ()
    ) -> "Preparation":
        """Fit mean imputation for numeric features and codes for the rest. `modes` use the mode."""
        fields = get_fields(df, features)
        mean_columns = [
            field.name
            for field in fields
            if is_numeric(field) and field.name not in modes
        ]
        return cls.fit(
            df,
            mean_columns,
            modes,
            [field.name for field in fields if not is_numeric(field)],
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values, then add a `<column>_code` for each encoded column."""
        prepared_df = fill_missing(df, self.fill_values)
        for column, categories in self.categories.items():
            prepared_df = categories.encode(prepared_df, column, f"{column}_code")
        return prepared_df

    def feature(self, column: str) -> Sql:
        """Return a prepared column's numeric expression, or 0 if no fill value could be fitted."""
        if column in self.categories:
            return quoted(f"{column}_code")
        if column in self.fill_values and self.fill_values[column] is None:
            return "0D"
        return quoted(column)

    def dictionary(self, spark: SparkSession) -> DataFrame:
        """Return all category mappings as `column_name`, `code` and `category` (cast to string)."""
        mapping_dfs = [
            categories.table.selectExpr(
                f"{literal(column)} AS column_name",
                "code",
                "string(category) AS category",
            )
            for column, categories in self.categories.items()
        ]
        if not mapping_dfs:
            return create_small_df(
                spark, [], "column_name string, code bigint, category string"
            )
        return union_all(mapping_dfs)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fill values and one table per category mapping as an atomic snapshot."""
        snapshot_path = new_snapshot_path(spark, folder)
        run_concurrently(
            spark,
            *(
                partial(
                    write_table, categories.table, snapshot_path, f"categories_{index}"
                )
                for index, categories in enumerate(self.categories.values())
            ),
        )
        category_types = {
            column: entry.category_type for column, entry in self.categories.items()
        }
        manifest = {"fill_values": dict(self.fill_values), "encoded": category_types}
        write_manifest(spark, join_path(snapshot_path, MANIFEST_FILE), manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        """Load the latest complete snapshot written by `save`."""
        if not (snapshot := find_latest_snapshot(spark, folder, MANIFEST_FILE)):
            raise FileNotFoundError(f"No saved preparation in {folder}")
        snapshot_path, manifest = snapshot
        categories = {}
        for index, (column, category_type) in enumerate(manifest["encoded"].items()):
            reader = spark.read.schema(f"code bigint, category {category_type}")
            mapping_df = reader.parquet(
                join_path(escape_glob(snapshot_path), f"categories_{index}")
            )
            categories[column] = Categories.from_table(mapping_df)
        return cls(manifest["fill_values"], categories)
