"""Streaming CSV ingestion."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallywood.frames import aggregate, create_small_df
from tallywood.session import run_concurrently
from tallywood.sources.csv_lines import (
    LINE_SCHEMA,
    ParsedLines,
    with_split_metadata,
    with_line_numbers,
)
from tallywood.sources.tables import is_parquet_table, stream_table
from tallywood.storage import join_path
from tallywood.streaming.runner import start_foreach_batch
from tallywood.streaming.versions import Versions

# For file sources, the low bits of a line ID number it within its batch; the rest hold the batch ID.
_LINE_ID_BITS = 40


class CsvIngest:
    """Appends each CSV batch to the `typed`, `quarantine` and `ledger` (line count) tables."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self.typed, self.quarantine, self.ledger = (
            Versions(spark, join_path(folder, name))
            for name in ("typed", "quarantine", "ledger")
        )

    def start(
        self,
        source: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from a Parquet table of raw lines or a folder of CSV files."""
        if not self.ledger.finished():
            self._load_lines(create_small_df(self._spark, [], LINE_SCHEMA), 0)
        if is_parquet_table(source):
            lines = stream_table(self._spark, source, LINE_SCHEMA, files_per_batch)
            return start_foreach_batch(lines, self._load_lines, self._folder, interval)
        reader = self._spark.readStream
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines_with_metadata = with_split_metadata(reader.text(source, lineSep="\n"))
        return start_foreach_batch(
            lines_with_metadata, self._load_files, self._folder, interval
        )

    def line_counts(self) -> DataFrame:
        """Return the cumulative counts of skipped, rejected and accepted lines per file."""
        ledger_df = self.ledger.all()
        sum_exprs = (f"sum({name}) AS {name}" for name in ledger_df.columns[1:])
        return aggregate(ledger_df, ["file_name"], *sum_exprs)

    def _load_files(self, lines_with_metadata: DataFrame, version: int) -> None:
        lines = with_line_numbers(lines_with_metadata)
        unique_id = lines["line_id"] + ((version - 1) << _LINE_ID_BITS)
        self._load_lines(lines.withColumn("line_id", unique_id), version)

    def _load_lines(self, lines: DataFrame, version: int) -> None:
        with ParsedLines.of(lines, self._schema).cached() as parsed:
            run_concurrently(
                self._spark,
                partial(self.typed.write, parsed.accepted, version),
                partial(
                    self.quarantine.write, parsed.rejected.hint("rebalance"), version
                ),
            )
            self.ledger.write(parsed.counts, version)
