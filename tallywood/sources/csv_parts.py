"""Split plain or compressed CSV files of any size into small, independently parseable parts.

A part is a row with `file_id`, `file_name` and `csv_text`, which holds the file's header followed
by complete records. `first_record` is the index of the part's first record. One part per file has
`is_first` set. A file known to be unreadable has only that part, with a `fault` and no text.

A small file becomes a single part. Large files are read only once and split in four steps:

1. Spark's text reader assigns each task a byte range. `quote_scan` splits it into chunks, which are
   staged with scan results for both initial quote states. A compressed file is a single range,
   because it can only be decompressed from the start.
2. A running sum over a file's ranges resolves the quote states, numbers the records and validates
   the quoting. A file with an unmatched quote is therefore rejected before the rest of it can be
   merged into one record.
3. The first and last records of each chunk may span chunks, so they are reassembled by record
   number. Nothing else is shuffled, provided the table of ranges can be broadcast.
4. The header (record 0) is prepended to each group of records.

The text reader doesn't report whether the last line was terminated, so a large uncompressed file
truncated between a carriage return and its line feed is read as if it ended in CRLF.
"""

import codecs
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywood.frames import aggregate, union_all
from tallywood.functions.sql import Sql, inline_rows
from tallywood.operators.joins import lookup_join, measure_table
from tallywood.operators.ranking import with_row_index
from tallywood.sources.archives import (
    ARCHIVE_TOO_LARGE,
    UNCOMPRESSED,
    BadArchiveError,
    infer_compression,
    decompress_blocks,
)
from tallywood.sources.csv_records import BROKEN_QUOTING
from tallywood.sources.quote_scan import SCAN_RESULT_TYPE, scan_chunks
from tallywood.storage import checkpoint, stage_as_parquet

PART_COLUMNS = ("file_id", "file_name", "csv_text", "first_record", "is_first", "fault")

PIECE_BYTES = 256 * 1024
MAX_SHORT_FILE_BYTES = 4 * PIECE_BYTES

# Spark reads an archive as a single value, which caps its size. Decompressed size is unlimited.
MAX_ARCHIVE_BYTES = 2**31 - 2**20

_FILE_KEYS = ["file_id", "file_name"]
_RANGE_KEYS = [*_FILE_KEYS, "range_start"]
_CHUNK_SCHEMA = (
    "file_id bigint, file_name string, range_start bigint, piece_no int, text binary, "
    f"n_quotes bigint, readings array<{SCAN_RESULT_TYPE}>, fault string, is_whole boolean"
)
_CHUNKS_PER_BATCH = 100
_FILE_PATH_COLUMN = "_metadata.file_path"


def parts_of(files: DataFrame) -> DataFrame:
    """Split files (`file_id`, `file_name`, `csv_text`) into parts. Existing parts pass through."""
    if set(PART_COLUMNS) <= set(files.columns):
        return files
    is_large = f"(octet_length(csv_text) > {MAX_SHORT_FILE_BYTES})"
    large_files = files.where(is_large).selectExpr(
        *_FILE_KEYS, "binary(csv_text) AS content", f"'{UNCOMPRESSED}' AS compression"
    )
    if large_files.isEmpty():
        return _whole_file_parts(files)
    return _whole_file_parts(files.where(f"{is_large} IS NOT TRUE")).union(
        _cut(_scan_content_chunks(large_files))
    )


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob pattern as parts. `file_id` is 1-based, in path order."""
    files = spark.read.format("binaryFile").load(path)
    compression = infer_compression("_metadata.file_name")
    size = "_metadata.file_size"
    # Spark pushes `_metadata` filters down to the file listing, so pruned files are never opened.
    kind_sql = f"""CASE
        WHEN {compression} = '{UNCOMPRESSED}'
            THEN IF({size} > {MAX_SHORT_FILE_BYTES}, 'long', 'short')
        ELSE IF({size} > {MAX_ARCHIVE_BYTES}, 'huge', 'packed')
    END"""

    def select_by_kind(kind: str, source: DataFrame, *columns: Sql) -> DataFrame:
        filtered_df = source.where(f"{kind_sql} = '{kind}'")
        return filtered_df.selectExpr(
            "0L AS file_id", f"{_FILE_PATH_COLUMN} AS file_name", *columns
        )

    listing = files.selectExpr(
        f"{_FILE_PATH_COLUMN} AS file_name", "path", f"{kind_sql} AS kind"
    )
    file_lookup = measure_table(
        with_row_index(listing, ["path"], "position"), kinds="collect_set(kind)"
    )
    parts = [
        _whole_file_parts(select_by_kind("short", files, "string(content) AS csv_text"))
    ]
    chunks = []
    if "huge" in file_lookup.facts.kinds:
        parts.append(
            _unreadable_file_parts(
                select_by_kind("huge", files, f"'{ARCHIVE_TOO_LARGE}' AS fault")
            )
        )
    if "packed" in file_lookup.facts.kinds:
        compressed_files = select_by_kind(
            "packed", files, "content", f"{compression} AS compression"
        )
        chunks.append(_scan_content_chunks(compressed_files))
    if "long" in file_lookup.facts.kinds:
        line_columns = (
            "_metadata.file_block_start AS range_start",
            r"binary(concat(value, '\n')) AS line",
        )
        chunks.append(
            _scan_line_chunks(
                select_by_kind(
                    "long", spark.read.text(path, lineSep="\n"), *line_columns
                )
            )
        )
    if chunks:
        parts.append(_cut(union_all(chunks)))
    return lookup_join(union_all(parts), file_lookup, ["file_name"]).selectExpr(
        "position + 1 AS file_id", "path AS file_name", *PART_COLUMNS[2:]
    )


def _select_part_columns(df: DataFrame, *columns: Sql) -> DataFrame:
    return df.selectExpr(*_FILE_KEYS, *columns).toDF(*PART_COLUMNS)


def _whole_file_parts(files: DataFrame) -> DataFrame:
    return _select_part_columns(files, "csv_text", "0L", "true", "string(NULL)")


def _unreadable_file_parts(files: DataFrame) -> DataFrame:
    return _select_part_columns(files, "string(NULL)", "0L", "true", "fault")


def _scan_line_chunks(lines: DataFrame) -> DataFrame:
    """Scan the text reader's lines into chunks. Lines arrive in order, grouped by byte range."""

    def iter_keyed_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            run_ends = (pc.run_end_encode(batch[name]).run_ends for name in _RANGE_KEYS)
            range_ends = np.unique(np.concatenate(list(run_ends)))
            for start, end in zip([0, *range_ends], range_ends):
                (range_key,) = batch.select(_RANGE_KEYS).slice(start, 1).to_pylist()
                text = b"".join(batch["line"][start:end].to_numpy(zero_copy_only=False))
                yield from ((range_key, block) for block in _iter_blocks(text))

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for range_key, group in groupby(
            iter_keyed_blocks(batches), lambda keyed_block: keyed_block[0]
        ):
            yield from _enumerate_chunks(range_key, (block for _, block in group))

    return _map_to_chunks(lines, iter_chunks)


def _scan_content_chunks(files: DataFrame) -> DataFrame:
    """Decompress and scan each file's `content`. Small results are emitted as a single chunk."""

    def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            blocks = decompress_blocks(
                file.pop("content"), file.pop("compression"), PIECE_BYTES
            )
            range_key = file | {"range_start": 0}
            try:
                head_blocks = list(
                    islice(blocks, MAX_SHORT_FILE_BYTES // PIECE_BYTES + 1)
                )
                if sum(map(len, head_blocks)) <= MAX_SHORT_FILE_BYTES:
                    yield range_key | {"text": b"".join(head_blocks), "is_whole": True}
                else:
                    head_bytes = b"".join(head_blocks).removeprefix(codecs.BOM_UTF8)
                    yield from _enumerate_chunks(
                        range_key, chain(_iter_blocks(head_bytes), blocks)
                    )
            except BadArchiveError as error:
                yield range_key | {"n_quotes": 0, "fault": str(error)}

    return _map_to_chunks(files, iter_chunks)


def _iter_blocks(text: bytes) -> Iterator[bytes]:
    return (
        text[offset : offset + PIECE_BYTES]
        for offset in range(0, len(text), PIECE_BYTES)
    )


def _enumerate_chunks(place: dict, blocks: Iterable[bytes]) -> Iterator[dict]:
    return (
        place | chunk | {"piece_no": index}
        for index, chunk in enumerate(scan_chunks(blocks))
    )


def _map_to_chunks(
    source: DataFrame, iter_chunks: Callable[[Iterable], Iterator[dict]]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_batch in batched(iter_chunks(batches), _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist([*chunk_batch], schema)

    return source.mapInArrow(scan_partition, _CHUNK_SCHEMA)


def _cut(chunks: DataFrame) -> DataFrame:
    """Stage the chunks as Parquet and convert them to parts."""
    staged_chunks = stage_as_parquet(chunks, rows_per_group=_CHUNKS_PER_BATCH)
    scanned_chunks = staged_chunks.where("is_whole IS NULL")
    ranges = measure_table(checkpoint(_resolve_range_states(scanned_chunks)))
    unreadable_files = ranges.frame.where("fault IS NOT NULL AND range_start = 0")
    whole_files = staged_chunks.where("is_whole").selectExpr(
        *_FILE_KEYS, "string(text) AS csv_text"
    )
    valid_ranges = ranges.narrowed(ranges.frame.where("fault IS NULL").drop("fault"))
    parts = [_whole_file_parts(whole_files), _unreadable_file_parts(unreadable_files)]
    if not valid_ranges.frame.isEmpty():
        resolved_chunks = lookup_join(
            scanned_chunks, valid_ranges, _RANGE_KEYS, "inner"
        ).selectExpr("*", "readings[state] AS reading")
        first_record_no = "earlier_records + reading.records_before AS number"
        parts.append(
            _chunks_to_parts(
                resolved_chunks.selectExpr(
                    *_RANGE_KEYS, "piece_no", "text", first_record_no, "reading.*"
                )
            )
        )
    return union_all(parts)


def _resolve_range_states(chunks: DataFrame) -> DataFrame:
    """Compute each range's initial quote `state`, `earlier_records` and file-level `fault`."""

    def aggregate_by_state(agg_func: str, field: str) -> Sql:
        return f"array({agg_func}(readings[0].{field}), {agg_func}(readings[1].{field})) AS {field}"

    file_window = "PARTITION BY file_id, file_name"
    preceding_window = f"{file_window} ORDER BY range_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    has_balanced_quotes = f"sum(n_quotes) OVER ({file_window}) % 2 = 0"
    is_valid = f"{has_balanced_quotes} AND every(is_sound[state]) OVER ({file_window})"
    ranges = aggregate(
        chunks,
        _RANGE_KEYS,
        "sum(n_quotes) AS n_quotes",
        aggregate_by_state("sum", "n_records"),
        aggregate_by_state("every", "is_sound"),
        "max(fault) AS fault",
    )
    state = f"int(coalesce(sum(n_quotes) OVER ({preceding_window}), 0) % 2) AS state"
    return ranges.selectExpr("*", state).selectExpr(
        *_RANGE_KEYS,
        "state",
        f"coalesce(sum(n_records[state]) OVER ({preceding_window}), 0) AS earlier_records",
        f"coalesce(max(fault) OVER ({file_window}), IF({is_valid}, NULL, '{BROKEN_QUOTING}')) AS fault",
    )


def _chunks_to_parts(chunks: DataFrame) -> DataFrame:
    """Build parts from chunks, using their resolved scan results and first record `number`."""

    def slice_text(start: Sql, end: Sql) -> Sql:
        return f"string(substr(text, {start} + 1, {end} - {start}))"

    fragments_sql = inline_rows(
        [
            {
                "record": "number - 1",
                "fragment": slice_text("0", "IF(starts_inside, first_start, 0)"),
            },
            {"record": "number", "fragment": slice_text("first_start", "second_start")},
            {
                "record": "number + n_records - 1",
                "fragment": slice_text("last_start", "length(text)"),
            },
        ]
    )
    fragments = chunks.selectExpr(*_RANGE_KEYS, "piece_no", fragments_sql).where(
        "fragment != ''"
    )
    sorted_fragments = (
        "sort_array(collect_list(struct(range_start, piece_no, fragment))).fragment"
    )
    boundary_records = stage_as_parquet(
        aggregate(
            fragments,
            [*_FILE_KEYS, "record"],
            f"concat_ws('', {sorted_fragments}) AS records",
        )
    )
    interior_records = chunks.where("n_records > 2").selectExpr(
        *_FILE_KEYS,
        "number + 1 AS record",
        f"{slice_text('second_start', 'last_start')} AS records",
    )
    headers = measure_table(
        boundary_records.where("record = 0").selectExpr(
            *_FILE_KEYS, "records AS header"
        )
    )
    return _select_part_columns(
        lookup_join(boundary_records.union(interior_records), headers, _FILE_KEYS),
        "concat(header, IF(record = 0, '', records))",
        "greatest(record - 1, 0)",
        "record = 0",
        "string(NULL)",
    )
