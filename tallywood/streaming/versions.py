"""Versioned Parquet folders that make batch writes idempotent and safe to interrupt."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.storage import (
    join_path,
    escape_glob,
    is_file,
    glob_paths,
    require_safe_to_overwrite,
)
from tallywood.streaming.buckets import BucketSpec

_SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Versions:
    """A table stored as folders `v0`, `v1`, ... A version is visible only once it is committed."""

    spark: SparkSession
    folder: str

    def _path(self, version: int) -> str:
        return join_path(self.folder, f"v{version}")

    def write(
        self, df: DataFrame, version: int, buckets: BucketSpec | None = None
    ) -> None:
        """Write a version, overwriting any previous attempt."""
        require_safe_to_overwrite(self.spark, self._path(version))
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if buckets:
            buckets.save(self.spark, writer.mode("overwrite"), self._path(version))
        else:
            writer.parquet(self._path(version), mode="overwrite")

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return is_file(self.spark, join_path(self._path(version), _SUCCESS_MARKER))

    def finished(self) -> list[int]:
        """List the committed versions in ascending order."""
        pattern = join_path(escape_glob(self.folder), "v*", _SUCCESS_MARKER)
        markers = glob_paths(self.spark, pattern)
        return sorted(
            int(re.search(r"/v(\d+)/[^/]+$", marker)[1]) for marker in markers
        )

    def read(self, *versions: int, schema: StructType | None = None) -> DataFrame:
        """Read the rows of the given versions."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(
            *(escape_glob(self._path(version)) for version in versions)
        )

    def latest(self) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.read(*self.finished()[-1:])

    def all(self) -> DataFrame:
        """Read all committed versions, for append-only tables."""
        return self.read(*self.finished())


def get_report_table(spark: SparkSession, folder: str) -> Versions:
    """Return the report table that the stream in `folder` writes to after each batch."""
    return Versions(spark, join_path(folder, "report"))
