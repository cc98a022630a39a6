"""Parquet folders bucketed by key, so Spark can aggregate and join them without a shuffle.

Spark reads bucketing metadata only from its catalog, so a table is registered just long enough to
write the files or plan their scan. The table is external, so dropping it doesn't delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallywood.functions.sql import Sql, literal, quoted
from tallywood.storage import escape_glob

ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class BucketSpec:
    """A layout that hashes rows by `key` into `count` buckets, each sorted by `key`."""

    key: str
    count: int

    def number_of(self, key: Sql) -> Sql:
        """Return a SQL expression for the bucket ID that Spark assigns to `key`."""
        return f"pmod(hash({key}), {self.count})"

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition `df` into one partition per bucket."""
        return df.repartition(self.count, quoted(self.key))

    def save(self, spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
        """Write each bucket in key order, split into files of at most `ROWS_PER_FILE` rows."""
        if escape_glob(path) != path:
            raise ValueError(f"Spark's catalog would take {path} for a glob pattern")
        bucketed_writer = writer.bucketBy(self.count, self.key).sortBy(self.key)
        with _temp_table_name(spark) as name:
            bucketed_writer.saveAsTable(
                name, "parquet", path=path, maxRecordsPerFile=ROWS_PER_FILE
            )

    def read(self, spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
        """Read the folders or files that match a glob pattern, with one partition per bucket."""
        with _temp_table_name(spark) as name:
            spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({quoted(self.key)}) INTO {self.count} BUCKETS"
                f" LOCATION {literal(pattern)}"
            )
            return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tallywood_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
