"""File pruning for key lookups in a bucketed table.

Each bucket of a folder is sorted by key and split into files of bounded size. Within a folder, a
key can therefore be in only one file: the one in its bucket whose min/max range contains it.
A small index table per folder stores these ranges.

A batch of updates has a few keys spread across the whole table, so its ranges match almost any key.
Batch files therefore also have Bloom filters. Compacted batches (`folds`) and snapshots don't:
their ranges are narrow, and reading their filters would make lookup cost grow with table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallywood.frames import aggregate
from tallywood.functions.sql import literal, quoted
from tallywood.storage import join_path, escape_glob
from tallywood.streaming.buckets import BucketSpec
from tallywood.streaming.key_filters import build_bloom_filters, might_contain
from tallywood.streaming.versions import Versions


@dataclass(frozen=True)
class KeyRangeIndex:
    """An index of per-file min/max keys for the folders under `root`, such as `batches/v3`.

    Folders are immutable once committed. Each is indexed lazily on first use, so an interruption
    can't leave the index out of sync, and a table that is only ever fully scanned has no index.
    """

    spark: SparkSession
    root: str
    key: StructField
    buckets: BucketSpec

    def files_with(self, keys: DataFrame, folders: Sequence[str]) -> list[str]:
        """Return the files in `folders` that may contain any of `keys`, relative to `root`."""
        key = quoted(self.key.name)
        key_type = self.key.dataType.simpleString()
        bounds_ddl = f"least {key_type}, greatest {key_type}"
        schema = f"file string, {bounds_ddl}, bucket int, words array<bigint>"
        ranges = self.spark.read.schema(schema).parquet(*map(self._noted, folders))
        lookup_keys = keys.selectExpr(
            f"{key} AS key", f"{self.buckets.number_of(key)} AS place"
        )
        in_range = "place = bucket AND key BETWEEN least AND greatest"
        join_condition = F.expr(f"{in_range} AND {might_contain('words', 'key')}")
        matches = ranges.join(
            lookup_keys.hint("merge"), join_condition, "left_semi"
        ).select("file")
        return sorted(file for (file,) in matches.collect())

    def _noted(self, folder: str) -> str:
        kind, _, version = folder.rpartition("/v")
        index_table = Versions(self.spark, join_path(self.root, "ranges", kind))
        if not index_table.has(int(version)):
            index_table.write(
                self._measured(folder, with_filters=kind == "batches"), int(version)
            )
        return escape_glob(join_path(self.root, "ranges", folder))

    def _measured(self, folder: str, with_filters: bool) -> DataFrame:
        reader = self.spark.read.schema(StructType([self.key]))
        keys = reader.parquet(escape_glob(join_path(self.root, folder))).selectExpr(
            f"{quoted(self.key.name)} AS key",
            f"concat({literal(folder)}, '/', _metadata.file_name) AS file",
        )
        ranges = aggregate(keys, ["file"], "min(key) AS least", "max(key) AS greatest")
        if with_filters:
            ranges = ranges.join(
                build_bloom_filters(keys).hint("merge"), "file", "left"
            )
        return ranges.selectExpr("*", f"{self.buckets.number_of('least')} AS bucket")
