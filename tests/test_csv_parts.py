"""Tests for large and compressed CSV files. All input, valid or malformed, is synthetic."""

import bz2
import gzip
import io
import lzma
import random
import zipfile
from contextlib import contextmanager

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywood.__main__ import main
from tallywood.jobs import importing
from tallywood.sources import csv_files, csv_parts
from tallywood.sources.archives import COMPRESSIONS, BadArchiveError, decompress_blocks
from tallywood.sources.quote_scan import scan_chunks
from tests.support import assert_rows, rows
from tests.test_csv import (
    THREE_STRING_SCHEMA,
    random_texts,
    strict_records,
    expected_parse_result,
)

FIELDS = [
    "",
    "x",
    "é\U0001f6a2",
    " NA",
    '""',
    '"a,b"',
    '"\n"',
    '"1,2\r\n\r\n3,""4""\n"',
    "a\rb",
]


def zipped(*members: bytes) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for i, content in enumerate(members):
            archive.writestr(f"{i}.csv", content)
    return buffer.getvalue()


COMPRESSORS = {
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".xz": lzma.compress,
    ".zip": zipped,
    ".zst": lambda content: pa.compress(content, "zstd", asbytes=True),
}


def make_valid_csv(seed: int, n_records: int) -> str:
    """Generate CSV text with blank lines, a multiline header and field, and extra fields."""
    rng = random.Random(seed)
    records = [
        ",".join(rng.choices(FIELDS, k=rng.randint(1, 5))) for _ in range(n_records)
    ]
    records[n_records // 2] = '"' + "looks,like,records\n" * 40 + '"'
    lines = ["\ufeff", " " * 70, "", 'a,b,c,"a long' + "\n" * 70 + 'name"', *records]
    return "".join(line + rng.choice(["\n", "\r\n"]) for line in lines) + "no,ending"


def expected_parse_results(texts, first_file_id):
    """Return the strict parser's results for files whose headers begin with a, b and c."""
    expected = []
    for file_id, text in enumerate(texts, first_file_id):
        if (records := strict_records(text.removeprefix("\ufeff"))) is None:
            expected.append((file_id, None, "quoting"))
            continue
        for record_no, fields in enumerate(records[1:]):
            fits_header = len(fields) <= len(records[0])
            expected.append(
                (
                    file_id,
                    record_no,
                    *expected_parse_result(fields[:3] if fits_header else fields),
                )
            )
    return expected


def actual_parse_results(files_df):
    with csv_files.ParsedFiles.of(files_df, THREE_STRING_SCHEMA).cached() as parsed:
        rejected_df = parsed.rejected.select("file_id", "record_no", "reason")
        return rows(parsed.accepted) + rows(rejected_df)


@contextmanager
def ranges_of(spark, n_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(n_bytes))
    spark.conf.set("spark.sql.files.maxPartitionNum", "8")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.maxPartitionNum")


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(csv_parts, "PIECE_BYTES", 100)
    monkeypatch.setattr(csv_parts, "MAX_SHORT_FILE_BYTES", 200)


@given(
    st.lists(st.sampled_from(['"', '"\n"', '""', ",", " ", "x", "\n", "\r\n", "\r"]))
)
@settings(deadline=None, max_examples=1000)
def test_chunk_scan_matches_strict_parser_for_both_quote_states(blocks):
    chunks = list(scan_chunks(block.encode() for block in blocks))
    text = "".join(blocks)
    assert b"".join(chunk["text"] for chunk in chunks) == text.encode()
    for state, prefix in enumerate(["", '"\n']):
        scans = [chunk["readings"][state] for chunk in chunks]
        records = strict_records(prefix + text)
        quotes_balanced = (state + sum(chunk["n_quotes"] for chunk in chunks)) % 2 == 0
        assert (records is not None) == (
            quotes_balanced and all(scan["is_sound"] for scan in scans)
        )
        assert records is None or len(records) == state + sum(
            scan["n_records"] for scan in scans
        )


@pytest.mark.parametrize("range_bytes", [61, 1000, 1 << 20])
def test_rows_and_record_numbers_are_independent_of_split_size(
    spark, tmp_path, small_pieces, range_bytes
):
    valid = make_valid_csv(1, 150)
    malformed = [valid + '\n"cut off', valid.replace("\nx", '\nx"', 2)]
    texts = [
        valid,
        *malformed,
        "a,b,c\nshort",
        " \n" * 200,
        "a,b,c" + "\n" * 300,
        make_valid_csv(2, 30),
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"file {i}.csv").write_bytes(text.encode())
    with ranges_of(spark, range_bytes):
        files_df = csv_files.read_files(spark, str(tmp_path))
    assert_rows(actual_parse_results(files_df), expected_parse_results(texts, 1))


def test_small_chunk_parsing_matches_strict_parser_on_random_input(frame, monkeypatch):
    monkeypatch.setattr(csv_parts, "PIECE_BYTES", 5)
    monkeypatch.setattr(csv_parts, "MAX_SHORT_FILE_BYTES", 8)
    tokens = [
        '"',
        '"\n"',
        '"x\r\n"',
        '""',
        ",",
        ",",
        " ",
        "x",
        "x\n",
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["a,b,c\n" + body for body in random_texts(tokens, 3000)]
    files_df = frame(
        csv_files.FILE_SCHEMA, [(i, "f", text) for i, text in enumerate(texts)]
    )
    parts_df = csv_parts.parts_of(files_df)
    assert_rows(actual_parse_results(parts_df), expected_parse_results(texts, 0))
    row_counts = [len(records) - 1 for records in map(strict_records, texts) if records]
    assert_rows(
        csv_files.layouts(parts_df, "abc"),
        [("a,b,c", len(row_counts), sum(row_counts), "", "")],
    )


def test_splits_large_file_across_tasks_with_bounded_part_size(spark, tmp_path):
    records = "".join(f'{n},"line\n{n}"\n' for n in range(150_000))
    (tmp_path / "long.csv").write_text(f"n,note\n{records}")
    with ranges_of(spark, 400_000):
        parts_df = csv_files.read_files(spark, str(tmp_path / "long.csv"))
    assert parts_df.filter(
        f"length(csv_text) > {csv_parts.PIECE_BYTES + 100}"
    ).isEmpty()
    schema = spark.createDataFrame([], "n long, note string").schema
    accepted_df = csv_files.ParsedFiles.of(parts_df, schema).accepted
    is_correct = r"record_no = n AND note = concat('line\n', n)"
    by_task = (
        accepted_df.filter(is_correct)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    rows_per_task = [n_rows for _, n_rows in by_task.count().collect()]
    assert sum(rows_per_task) == 150_000 and max(rows_per_task) < 50_000


@pytest.mark.parametrize("ending", COMPRESSIONS)
def test_rejects_archive_truncated_at_any_offset(ending):
    content = make_valid_csv(3, 20).encode()
    compressed = COMPRESSORS[ending](content)
    assert b"".join(decompress_blocks(compressed, COMPRESSIONS[ending], 64)) == content
    for n_bytes in range(1, len(compressed)):
        with pytest.raises(BadArchiveError, match="damaged"):
            list(decompress_blocks(compressed[:n_bytes], COMPRESSIONS[ending], 64))


def test_mixed_batch_loads_each_file_atomically(
    spark, tmp_path, small_pieces, monkeypatch
):
    monkeypatch.setattr(csv_parts, "MAX_ARCHIVE_BYTES", 5000)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    texts = {"long": make_valid_csv(4, 60), "short": "\ufeffa,b,c\r\n1,2,3"}
    valid_files = {
        f"{name}.csv{suffix.upper() if name == 'long' else suffix}": (
            text,
            compress(text.encode()),
        )
        for name, text in texts.items()
        for suffix, compress in {"": bytes, **COMPRESSORS}.items()
    }
    gzipped = gzip.compress(texts["long"].encode())
    invalid_files = {
        "wrong checksum.csv.gz": (
            "damaged_archive",
            gzipped[:-8] + bytes(4) + gzipped[-4:],
        ),
        "wrong ending.csv.bz2": ("damaged_archive", gzipped),
        "wrong members.csv.zip": ("archive_members", zipped(b"a\n1", b"a\n2")),
        "wrong quotes.csv.gz": ("quoting", gzip.compress(b'a\n"1')),
        "wrong size.csv.xz": ("archive_too_large", bytes(5001)),
        "wrong tail.csv.gz": ("damaged_archive", gzipped[: len(gzipped) * 3 // 4]),
    }
    input_dir.mkdir()
    for name, (_, content) in (valid_files | invalid_files).items():
        (input_dir / name).write_bytes(content)

    result_df = importing.run(
        spark, str(input_dir), str(output_dir), "a string, b string, c string"
    )
    expected = expected_parse_results(
        [valid_files[name][0] for name in sorted(valid_files)], 1
    )
    expected += [
        (n, None, reason)
        for n, (reason, _) in enumerate(invalid_files.values(), len(valid_files) + 1)
    ]
    rejected_df = spark.read.parquet(str(output_dir / "rejected_records"))
    assert_rows(
        rows(result_df) + rows(rejected_df.select("file_id", "record_no", "reason")),
        expected,
    )
    report = sorted(spark.read.parquet(str(output_dir / "file_report")).collect())
    assert [row.file_name.rpartition("/")[2] for row in report] == sorted(
        valid_files | invalid_files
    )
    assert [
        row.compression for row in report[:6]
    ] == "none bzip2 gzip xz zip zstd".split()
    assert sum(
        row.n_accepted + row.n_rejected + bool(row.fault) for row in report
    ) == len(expected)


def test_load_command_infers_schema_and_overwrites_outputs_on_rerun(
    spark, tmp_path, small_pieces
):
    input_path = tmp_path / "list.csv"
    output_dir = tmp_path / "output"
    for text in "old\n1,2\n3\n", "n,note\n" + '1,"two\nlines"\n' * 30 + "2.5,7\n":
        input_path.write_text(text)
        main(["load", "--files", str(input_path), "--output", str(output_dir)])
    expected = [(1, n, 1.0, "two\nlines") for n in range(30)] + [(1, 30, 2.5, "7")]
    assert_rows(spark.read.parquet(str(output_dir / "typed_table")), expected)
    assert spark.read.parquet(str(output_dir / "rejected_records")).isEmpty()
