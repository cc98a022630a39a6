"""A merge-on-read upsert table that holds the latest record for each key.

The table consists of a snapshot plus subsequent batches, all bucketed identically by key. Only new
batches are shuffled; reads and compaction run per bucket. Batches are periodically compacted into
one delta under `folds`. The snapshot is rewritten, with more buckets if needed, only once the
deltas reach a significant fraction of the table. Nothing is deleted: folders older than the latest
snapshot are no longer read and can be left to the storage retention policy.

Lookup cost scales with batch size rather than table size. `key_ranges` selects the files that may
contain a batch's keys, and for small key sets, predicate pushdown also skips Parquet pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType, StringType, StructType

from tallywood.frames import aggregate, estimate_size_bytes, create_small_df
from tallywood.functions.missing import value_or_null
from tallywood.functions.sql import Sql, column_list, literal, quoted, inline_rows
from tallywood.storage import join_path, escape_glob, read_manifest, write_manifest
from tallywood.streaming.buckets import BucketSpec
from tallywood.streaming.key_ranges import KeyRangeIndex
from tallywood.streaming.runner import start_foreach_batch
from tallywood.streaming.versions import Versions

BATCHES_PER_FOLD = 32
MAX_SHARE_OF_BATCHES = 0.25
BUCKET_BYTES = 128 * 1024 * 1024
MAX_BUCKETS = 1 << 16
MAX_PUSHED_KEYS = 1000

# Skip pruning for batches above this fraction of the table, as they touch nearly every file.
MAX_SHARE_TO_PRUNE = 1 / 32

SIGN_COLUMN = "__sign"


class UpsertTable:
    """A table of `schema` that keeps the latest record per `key`, ordered by the `recency` columns.

    Keys must not be null, and nulls in a `recency` column sort as oldest. Records with the same key
    and recency values must be exact duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        recency: Sequence[str],
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema.toNullable()
        self._key = key
        self._recency = recency
        self._snapshots, self._folds, self._batches = (
            Versions(spark, join_path(folder, name))
            for name in ("snapshots", "folds", "batches")
        )

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot if absent. Keys must be unique; missing columns become null."""
        if not self._snapshots.has(0):
            buckets = self._note_buckets(
                0, estimate_size_bytes(df) if df.inputFiles() else 0
            )
            self._snapshots.write(buckets.dealt(self._conformed(df)), 0, buckets)

    def follow(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query that upserts each micro-batch."""
        return start_foreach_batch(records, self.merge, self._folder, interval)

    def merge(self, records: DataFrame, version: int) -> None:
        """Idempotently upsert `records` as batch `version` (1-based)."""
        if not self._batches.has(version):
            self.start_from(records.limit(0))
            buckets = self._buckets(self._base(version))
            latest_df = self._latest(self._conformed(records))
            self._batches.write(buckets.dealt(latest_df), version, buckets)
        if version % BATCHES_PER_FOLD == 0 and self._folders(version)[-1].startswith(
            "batches"
        ):
            self._compact(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest batch."""
        version = self._last_version() if version is None else version
        return self._latest(self._scan(version, self._folders(version)))

    def find(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Look up `keys` as of `version`, scanning only the files that may contain them."""
        version = self._last_version() if version is None else version
        lookup_keys = self._conformed(keys).select(quoted(self._key)).distinct()
        bucketed_keys = self._buckets(self._base(version)).dealt(lookup_keys)
        return self._latest_among(self._scan_for(bucketed_keys, version), bucketed_keys)

    def effect_of(self, version: int) -> DataFrame:
        """Return a merged batch's changelog: `SIGN_COLUMN` is -1 for replaced rows, 1 for new ones."""
        batch_df = self._scan(version - 1, [f"batches/v{version}"])
        stored_df = self._scan(version - 1, self._folders(version - 1))
        if estimate_size_bytes(batch_df) < MAX_SHARE_TO_PRUNE * estimate_size_bytes(
            stored_df
        ):
            stored_df = self._scan_for(batch_df, version - 1)
        previous_df = self._latest_among(stored_df, batch_df)
        before, after = (
            df.selectExpr(
                quoted(self._key),
                f"struct({column_list(self._schema.names)}) AS {name}",
            )
            for df, name in ((previous_df, "__before"), (batch_df, "__after"))
        )
        is_newer = (
            f"__before IS NULL OR {self._age('__after.')} > {self._age('__before.')}"
        )
        changelog_expr = inline_rows(
            [
                {"record": "__before", SIGN_COLUMN: "-1"},
                {"record": "__after", SIGN_COLUMN: "1"},
            ]
        )
        changes = (
            after.join(before, self._key, "left")
            .filter(is_newer)
            .selectExpr(changelog_expr)
        )
        return changes.filter("record IS NOT NULL").select("record.*", SIGN_COLUMN)

    def _last_version(self) -> int:
        return max(self._batches.finished(), default=0)

    def _scan_for(self, keys: DataFrame, version: int) -> DataFrame:
        """Scan for `keys` with file pruning and predicate pushdown. May also return other keys."""
        key = self._schema[self._key]
        folders = self._folders(version)
        index = KeyRangeIndex(
            self._spark, self._folder, key, self._buckets(self._base(version))
        )
        if not (files := index.files_with(keys, folders)):
            return create_small_df(self._spark, [], self._schema.toDDL()).limit(0)
        stored_df = self._scan(version, files)
        if isinstance(key.dataType, IntegralType | StringType):
            key_rows = keys.select(quoted(key.name)).take(MAX_PUSHED_KEYS + 1)
            if len(key_rows) <= MAX_PUSHED_KEYS:
                values = ", ".join(literal(value) for (value,) in key_rows)
                return stored_df.filter(f"{quoted(key.name)} IN ({values})")
        return stored_df

    def _latest_among(self, stored_df: DataFrame, keys: DataFrame) -> DataFrame:
        return self._latest(
            stored_df.join(keys.hint("shuffle_hash"), self._key, "left_semi")
        )

    def _compact(self, version: int) -> None:
        snapshot, *deltas = self._folders(version)
        delta_df = self._scan(version, deltas)
        full_df = self._scan(version, [snapshot, *deltas])
        buckets = self._buckets(self._base(version))
        if estimate_size_bytes(delta_df) < MAX_SHARE_OF_BATCHES * estimate_size_bytes(
            full_df
        ):
            self._folds.write(self._latest(delta_df), version, buckets)
        else:
            new_buckets = self._note_buckets(version, estimate_size_bytes(full_df))
            df = self._latest(full_df)
            self._snapshots.write(
                df if new_buckets == buckets else new_buckets.dealt(df),
                version,
                new_buckets,
            )

    def _base(self, version: int) -> int:
        """Return the latest snapshot version at or before `version`."""
        if not (
            snapshot_versions := [v for v in self._snapshots.finished() if v <= version]
        ):
            raise FileNotFoundError(f"No table has been stored in {self._folder} yet")
        return snapshot_versions[-1]

    def _folders(self, version: int) -> list[str]:
        """List the folders as of `version`: a snapshot, any compacted delta, and later batches."""
        base = self._base(version)
        compacted = [v for v in self._folds.finished() if base < v <= version][-1:]
        batches = range(max([base, *compacted]) + 1, version + 1)
        versions_by_kind = {"snapshots": [base], "folds": compacted, "batches": batches}
        return [
            f"{kind}/v{v}"
            for kind, versions in versions_by_kind.items()
            for v in versions
        ]

    def _scan(self, version: int, paths: Sequence[str]) -> DataFrame:
        pattern = join_path(escape_glob(self._folder), "{" + ",".join(paths) + "}")
        return self._buckets(self._base(version)).read(
            self._spark, pattern, self._schema
        )

    def _note_buckets(self, snapshot: int, n_bytes: int) -> BucketSpec:
        """Choose and save a power-of-two bucket count for a snapshot and its subsequent batches."""
        target_count = max(
            self._spark.sparkContext.defaultParallelism, n_bytes // BUCKET_BYTES
        )
        count = min(1 << (target_count - 1).bit_length(), MAX_BUCKETS)
        write_manifest(self._spark, self._bucket_note(snapshot), {"count": count})
        return BucketSpec(self._key, count)

    def _buckets(self, snapshot: int) -> BucketSpec:
        return BucketSpec(
            self._key, read_manifest(self._spark, self._bucket_note(snapshot))["count"]
        )

    def _bucket_note(self, snapshot: int) -> str:
        return join_path(self._folder, "buckets", f"{snapshot}.json")

    def _age(self, prefix: str = "") -> Sql:
        return f"struct({', '.join(prefix + quoted(name) for name in self._recency)})"

    def _latest(self, records: DataFrame) -> DataFrame:
        latest_expr = f"max_by(struct({column_list(self._schema.names)}), {self._age()}) AS __record"
        columns = {name: f"__record.{quoted(name)}" for name in self._schema.names}
        # Select the grouping key directly; Spark doesn't track bucketing through a struct field.
        columns[self._key] = quoted(self._key)
        return aggregate(records, [self._key], latest_expr).select(*columns.values())

    def _conformed(self, df: DataFrame) -> DataFrame:
        value_exprs = {field.name: value_or_null(field) for field in df.schema}
        return df.selectExpr(
            *(
                f"CAST({value_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
                f" AS {quoted(field.name)}"
                for field in self._schema
            )
        )
