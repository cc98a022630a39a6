"""Outcome rates over the latest record per key, maintained incrementally as records are upserted."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallywood.frames import aggregate, empty_like, only_row, union_all
from tallywood.functions.sql import Sql, quoted
from tallywood.operators.rates import RATE_COLUMNS
from tallywood.sources.tables import list_table_files
from tallywood.storage import join_path, escape_glob, read_manifest, write_manifest
from tallywood.streaming.latest import SIGN_COLUMN, UpsertTable
from tallywood.streaming.runner import start_foreach_batch
from tallywood.streaming.versions import get_report_table


class RunningRates:
    """A materialized report of `total`, `positives` and `rate`, grouped by the `by` columns.

    Each batch adds its new records and retracts the ones they replace, so the report is never fully
    recomputed. Only the required columns are stored per key. A group is dropped when it becomes
    empty, unless it is listed in `domain`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        recency: Sequence[str],
        by: Sequence[str],
        outcome: str,
        domain: DataFrame | None = None,
    ):
        state_schema = StructType(
            [schema[name] for name in dict.fromkeys([key, *recency, *by, outcome])]
        )
        self._spark = spark
        self._folder = folder
        self._by = by
        self._outcome = outcome
        self._domain = domain
        self._members = UpsertTable(
            spark, join_path(folder, "members"), state_schema, key, recency
        )
        self._reports = get_report_table(spark, folder)

    def start_from(self, df: DataFrame) -> None:
        """Build the initial report if it doesn't exist. `df` must have one row per key."""
        if not self._reports.has(0):
            self._members.start_from(df)
            dfs = [self._contributions(self._members.read(0), "1")]
            if self._domain is not None:
                dfs.append(
                    self._domain.selectExpr(*map(quoted, self._by), "true AS is_fixed")
                )
            self._reports.write(self._summed(dfs), 0)

    def follow(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Update the report on each micro-batch. Don't combine with `refresh` on the same folder."""
        self.start_from(empty_like(records))
        return start_foreach_batch(records, self._apply, self._folder, interval)

    def refresh(
        self,
        table: str,
        read_files: Callable[[list[str]], DataFrame],
        arrival_column: str,
        n_batches: int = 1,
    ) -> None:
        """Apply all records in the files of `table` added or modified since the last refresh.

        `read_files` loads the records from a list of paths. They are split into batches of equal
        duration by the `arrival_column` timestamp, with no cutoff for late data. The file list and
        batch boundaries are written to a manifest first, so an interrupted refresh is completed
        with the same batches before the next one begins.
        """
        processed_files, version = set(), 1
        while manifest := read_manifest(self._spark, self._refresh_note(version)):
            processed_files.update(map(tuple, manifest["files"]))
            version = self._finish_loads(manifest, version, read_files, arrival_column)
        if files := sorted(set(list_table_files(self._spark, table)) - processed_files):
            arrival_micros = f"unix_micros({quoted(arrival_column)})"
            range_exprs = (
                f"coalesce(min({arrival_micros}), 0)",
                f"coalesce(max({arrival_micros}), 0)",
            )
            start, end = only_row(read_files(_escaped_paths(files)), *range_exprs)
            boundaries = [
                start + (end - start) * i // n_batches for i in range(1, n_batches)
            ]
            manifest = {"files": files, "cuts": boundaries}
            write_manifest(self._spark, self._refresh_note(version), manifest)
            self._finish_loads(manifest, version, read_files, arrival_column)

    def report(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self._reports.latest().select(
            *map(quoted, self._by), "total", "positives", "rate"
        )

    def _refresh_note(self, first_version: int) -> str:
        return join_path(self._folder, "refreshes", f"{first_version}.json")

    def _finish_loads(
        self, manifest: dict, version: int, read_files: Callable, arrival_column: str
    ) -> int:
        """Apply a refresh's pending batches and return the next version."""
        timestamp = quoted(arrival_column)
        after_bounds = [
            f"(({timestamp} > timestamp_micros({bound})) IS TRUE)"
            for bound in manifest["cuts"]
        ]
        for after_start, after_end in pairwise(["true", *after_bounds, "false"]):
            if not self._reports.has(version):
                records = read_files(_escaped_paths(manifest["files"]))
                self._apply(
                    records.filter(f"{after_start} AND NOT {after_end}"), version
                )
            version += 1
        return version

    def _apply(self, records: DataFrame, version: int) -> None:
        if self._reports.has(version):
            return
        self.start_from(records.limit(0))
        self._members.merge(records, version)
        changes = self._contributions(self._members.effect_of(version), SIGN_COLUMN)
        previous_report = self._reports.read(version - 1, schema=changes.schema)
        self._reports.write(self._summed([previous_report, changes]), version)

    def _contributions(self, df: DataFrame, sign: Sql) -> DataFrame:
        outcome = quoted(self._outcome)
        has_group = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in self._by)
        return df.filter(has_group).selectExpr(
            *map(quoted, self._by),
            f"bigint({sign}) AS members",
            f"IF({outcome} IS NULL, 0L, {sign}) AS total",
            f"{sign} * bigint({outcome}) AS positives",
            "false AS is_fixed",
        )

    def _summed(self, dfs: Sequence[DataFrame]) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}" for name in ("members", "total", "positives")
        )
        return (
            aggregate(union_all(dfs), self._by, *sum_exprs, "any(is_fixed) AS is_fixed")
            .filter("members > 0 OR is_fixed")
            .selectExpr(*map(quoted, self._by), *RATE_COLUMNS, "members", "is_fixed")
        )


def _escaped_paths(files: Sequence[Sequence]) -> list[str]:
    return [escape_glob(path) for path, *_ in files]
