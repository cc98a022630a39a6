"""Monitoring reports over a deduplicated stream.

Reports are running aggregates with one row per column, pair or day. Each starts out empty and is
rewritten in full after every batch. Read them with `get_report_table`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywood.frames import (
    aggregate,
    get_fields,
    to_single_partition,
    empty_like,
    numeric_fields,
)
from tallywood.functions.missing import is_missing
from tallywood.functions.numeric import rounded_ratio, utc_date
from tallywood.functions.sql import Sql, literal, quoted, inline_rows
from tallywood.operators.cells import Cells
from tallywood.operators.correlation import (
    upper_triangle_pairs,
    pivot_to_matrix,
    correlate_pairs,
)
from tallywood.operators.profile import MOMENTS
from tallywood.operators.summary import moments
from tallywood.streaming.deduplication import deduplicate_stream
from tallywood.streaming.runner import start_foreach_batch
from tallywood.streaming.versions import get_report_table
from tallywood.trees.model import TreeModel

Transform = Callable[[DataFrame], DataFrame]


class Monitor:
    """Starts a single streaming report over `records`, deduplicated on `record_id`."""

    def __init__(
        self,
        records: DataFrame,
        record_id: str,
        folder: str,
        interval: str | None = None,
    ):
        self._records = records
        self._record_id = record_id
        self._folder = folder
        self._interval = interval

    def numeric_summary(self, columns: Sequence[str]) -> StreamingQuery:
        """Track each column's missing count, value count, mean, standard deviation, min and max."""
        names = [field.name for field in numeric_fields(self._records, columns)]
        records = self._narrowed(names)

        def format_report(totals: DataFrame) -> DataFrame:
            counts = (
                f"coalesce({name}, 0) AS {name}"
                for name in ("missing_count", "n_values")
            )
            report = Cells.of(records, names).report(totals)
            return report.selectExpr("column_name", *counts, *MOMENTS)

        return self._publish(
            records, lambda df: moments(Cells.of(df, names)), format_report
        )

    def correlation_matrix(self, columns: Sequence[str]) -> StreamingQuery:
        """Track the correlation matrix of a small set of columns."""
        return self._publish(
            self._narrowed(columns),
            lambda df: correlate_pairs(df, columns, upper_triangle_pairs(len(columns))),
            lambda totals: pivot_to_matrix(totals, columns),
        )

    def daily_missing(self, time_column: str, columns: Sequence[str]) -> StreamingQuery:
        """Track missing values per column and UTC day, excluding records with a null timestamp."""
        fields = get_fields(self._records, columns)
        missing_flags = [
            f"{is_missing(field)} AS gap_{i}" for i, field in enumerate(fields)
        ]
        missing_counts = [f"count_if(gap_{i}) AS gaps_{i}" for i in range(len(fields))]
        unpivot_expr = inline_rows(
            {"column_name": literal(column), "missing_count": f"gaps_{i}"}
            for i, column in enumerate(columns)
        )

        def format_report(totals: DataFrame) -> DataFrame:
            daily_df = totals.orderBy("record_day").selectExpr(
                "record_day", "n_records", unpivot_expr
            )
            return daily_df.selectExpr(
                "record_day",
                "column_name",
                "n_records",
                "missing_count",
                f"{rounded_ratio('missing_count', 'n_records')} AS missing_rate",
            )

        return self._publish(
            self._dated(time_column, missing_flags),
            lambda df: aggregate(
                df, ["record_day"], "count(*) AS n_records", *missing_counts
            ),
            format_report,
        )

    def daily_accuracy(
        self, time_column: str, model: TreeModel, label: str
    ) -> StreamingQuery:
        """Track model accuracy per UTC day over records that have both a timestamp and a label."""
        return self._publish(
            self._dated(
                time_column, [*map(quoted, model.tree.features), quoted(label)]
            ),
            lambda df: model.accuracy(df, label, ["record_day"]),
            lambda totals: totals.withColumnRenamed("n_rows", "n_records").orderBy(
                "record_day"
            ),
        )

    def _narrowed(self, columns: Sequence[str]) -> DataFrame:
        return self._records.select(
            *map(quoted, dict.fromkeys([self._record_id, *columns]))
        )

    def _dated(self, time_column: str, select_exprs: Sequence[Sql]) -> DataFrame:
        timestamp = quoted(time_column)
        return self._records.filter(f"{timestamp} IS NOT NULL").selectExpr(
            quoted(self._record_id),
            f"{utc_date(timestamp)} AS record_day",
            *select_exprs,
        )

    def _publish(
        self, records: DataFrame, agg_fn: Transform, format_fn: Transform
    ) -> StreamingQuery:
        report_table = get_report_table(records.sparkSession, self._folder)

        def write_report(totals: DataFrame, version: int) -> None:
            report_table.write(format_fn(to_single_partition(totals)), version)

        if not report_table.finished():
            write_report(agg_fn(empty_like(records)), 0)
        running_totals = agg_fn(deduplicate_stream(records, self._record_id))
        return start_foreach_batch(
            running_totals, write_report, self._folder, self._interval, "complete"
        )
