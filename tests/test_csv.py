"""Reading and writing CSV. The damaged text here is made up for the tests."""

import csv
import io
import random
from contextlib import contextmanager

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StringType, StructField, StructType

from tallywood.functions.csv_text import NULL_TOKENS
from tallywood.plans.loading import csv_read_inferred
from tallywood.sources import csv_files, csv_lines
from tallywood.sources.csv_export import write_csv
from tests.awkward_tables import EDGE_CASE_TEXTS, NAN
from tests.support import assert_rows, physical_plan, records, rows

THREE_STRING_SCHEMA = StructType([StructField(name, StringType()) for name in "abc"])


def strict_records(text: str) -> list[list[str]] | None:
    """Parse a file one character at a time; None if its quoting is broken."""
    found, fields, field, state = [], [], "", "start"
    for position, char in enumerate([*text, None]):
        if state == "quoted":
            if char is None:
                return None
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"':
            if state == "plain":
                return None
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif char in ("\n", None):
            if fields or state == "closed" or field.strip(" "):
                found.append([*fields, field])
            fields, field, state = [], "", "start"
        elif text[position : position + 2] != "\r\n":
            if state == "closed":
                return None
            field, state = field + char, "plain"
    return found


def expected_parse_result(fields: list[str] | None) -> tuple:
    if fields is None or len(fields) > 3:
        return ("quoting" if fields is None else "too_many_fields",)
    return tuple(
        None if text in NULL_TOKENS else text for text in [*fields, "", ""][:3]
    )


def random_texts(pieces, n):
    rng = random.Random(0)
    return ["".join(rng.choices(pieces, k=rng.randrange(9))) for _ in range(n)]


def make_lines_df(frame, texts):
    return frame(
        csv_lines.LINE_SCHEMA, [(i, "f", i, text) for i, text in enumerate(texts, 1)]
    )


@contextmanager
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_random_lines_are_judged_like_a_strict_parser_would(frame):
    texts = random_texts(
        ['"', '"', '""', ",", ",", " ", "x", "NA", "\\", "\r", "\U0001f6a2"], 5000
    )
    parsed = csv_lines.ParsedLines.of(
        make_lines_df(frame, ["a,b,c", *texts]), THREE_STRING_SCHEMA
    )
    expected = [
        (i, *expected_parse_result(found and found[0]))
        for i, found in enumerate(map(strict_records, texts), 2)
        if found != []
    ]
    assert_rows(
        rows(parsed.accepted) + rows(parsed.rejected.select("line_id", "reason")),
        expected,
    )


def test_random_files_are_judged_like_a_strict_parser_would(frame):
    pieces = [
        '"',
        '"\n"',
        '"x\r\n"',
        '""',
        ",",
        ",",
        " ",
        "x",
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    texts = ["a,b,c\n" + body for body in random_texts(pieces, 5000)]
    files = frame(
        csv_files.FILE_SCHEMA, [(i, "f", text) for i, text in enumerate(texts)]
    )
    parsed = csv_files.ParsedFiles.of(files, THREE_STRING_SCHEMA)
    expected = [
        (i, number, *expected_parse_result(fields))
        for i, found in enumerate(map(strict_records, texts))
        for number, fields in (enumerate(found[1:]) if found else [(None, None)])
    ]
    rejected = parsed.rejected.select("file_id", "record_no", "reason")
    assert_rows(rows(parsed.accepted) + rows(rejected), expected)


def test_very_long_fields_and_files_are_read_whole(frame):
    long_text = 'x,"\n' * 200_000
    text = 'a\n"' + long_text.replace('"', '""') + '"\n' + "y\n" * 100_000
    files = frame(csv_files.FILE_SCHEMA, [(1, "f", text)])
    accepted = csv_files.ParsedFiles.of(files, THREE_STRING_SCHEMA).accepted
    assert dict(rows(accepted.groupBy("a").count())) == {long_text: 1, "y": 100_000}


def test_types_are_inferred_from_all_values(frame):
    lines = [
        'i,d,"b",t,mixed,empty',
        "1,1,TRUE,1,1,NA",
        " 2 ,1e3,false,x,true",
        '"cut',
        "1,,,,,,",
    ]
    inferred = csv_lines.infer_schema(make_lines_df(frame, lines)).simpleString()
    assert (
        inferred
        == "struct<i:bigint,d:double,b:boolean,t:string,mixed:string,empty:double>"
    )


def test_empty_and_repeated_names_are_made_distinct(frame):
    schema = csv_lines.infer_schema(make_lines_df(frame, ["a,,a,a,line_id"]))
    assert schema.names == ["a", "Unnamed: 1", "a.1", "a.2", "line_id.1"]


def test_inferred_reading_returns_or_quarantines_every_line(spark, data_dir, tmp_path):
    result = csv_read_inferred(spark, data_dir, str(tmp_path))
    readers = {
        name: {"bigint": int, "double": float}.get(t, str) for name, t in result.dtypes
    }
    lines = records(data_dir, "train_csv")
    headers = {
        line["file_name"]: line["raw_line"] for line in lines if line["line_no"] == 1
    }
    expected, rejected = [], []
    for line in (line for line in lines if line["line_no"] > 1):
        (names,) = strict_records(headers[line["file_name"]])
        found = strict_records(line["raw_line"])
        if found and len(found[0]) <= len(names):
            texts = zip(names, found[0])
            values = {
                name: readers[name](text)
                for name, text in texts
                if text not in NULL_TOKENS
            }
            expected.append((line["line_id"], *map(values.get, result.columns[1:])))
        elif found != []:
            rejected.append((line["line_id"], line["raw_line"]))
    assert_rows(result, expected)
    quarantine = spark.read.parquet(str(tmp_path / "rejected_lines"))
    assert_rows(quarantine.select("line_id", "raw_line"), rejected)


@pytest.mark.parametrize("read", [csv_lines.read_csv, csv_files.read_multiline_csv])
def test_reordered_extra_and_repeated_columns_load_by_name(spark, tmp_path, read):
    for name, text in enumerate(
        ["age,fare\n1,2\n", "fare,age\n3.5,4\n", "age,note,age\n5,x,6\n"]
    ):
        (tmp_path / f"{name}.csv").write_text(text)
    result = read(spark, str(tmp_path)).drop("line_id", "file_id", "record_no")
    assert result.columns == ["age", "fare", "note", "age.1"]
    assert_rows(result, [(1, 2.0, None, None), (4, 3.5, None, None), (5, None, "x", 6)])

    (tmp_path / "3.csv").write_text("age\n7,8\n")
    with pytest.raises(SparkRuntimeException, match="too_many_fields"):
        read(spark, str(tmp_path)).collect()


def test_short_files_are_read_once_and_never_shuffled(spark, sample_dir):
    files = csv_files.read_files(spark, f"{sample_dir}/test_csv.parquet")
    plan = physical_plan(csv_files.ParsedFiles.of(files, THREE_STRING_SCHEMA).accepted)
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_a_folder_is_numbered_in_file_order_across_splits(
    spark, tmp_path, many_partitions
):
    (tmp_path / "a file.csv").write_text(
        "\ufeffn\r\n" + "".join(f"{i}\r\n" for i in range(5000))
    )
    (tmp_path / "b.csv").write_text(
        "other\n\n" + "\n".join(map(str, range(5000, 9000)))
    )
    with small_splits(spark):
        lines = csv_lines.read_lines(spark, str(tmp_path))
        assert (
            csv_lines.infer_schema(lines).simpleString()
            == "struct<n:bigint,other:bigint>"
        )
        schema = StructType.fromDDL("n bigint")
        numbers = rows(lines.orderBy("line_id").select("line_id", "line_no"))
        values = rows(
            csv_lines.ParsedLines.of(lines, schema).accepted.orderBy("line_id")
        )
        ((file_name, header),) = rows(csv_lines.mismatched_headers(lines, schema.names))
    assert numbers == list(enumerate([*range(1, 5002), *range(1, 4003)], 1))
    assert [n for _, n in values] == list(range(9000))
    assert file_name.endswith("/b.csv") and header == "other"


def test_a_folder_of_whole_files_is_matched_by_header(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes('\ufeffc,a\r\n"x\r\ny",é\r\n'.encode())
    (tmp_path / "2.csv").write_bytes(b"b,extra\nz,1")
    files = csv_files.read_files(spark, str(tmp_path))
    accepted = csv_files.ParsedFiles.of(files, THREE_STRING_SCHEMA).accepted
    assert_rows(accepted, [(1, 0, "é", None, "x\r\ny"), (2, 0, None, "z", None)])
    layouts = [("c,a", 1, 1, "b", ""), ("b,extra", 1, 1, "a,c", "extra")]
    assert_rows(csv_files.layouts(files, THREE_STRING_SCHEMA.names), layouts)


def test_types_are_inferred_across_files_with_quoted_line_breaks(spark, tmp_path):
    for name, text in enumerate(
        ['"broken', 'n,note\n1,"two\nlines"\n', "note,n\n7,2.5\n"]
    ):
        (tmp_path / f"{name}.csv").write_text(text)
    result = csv_files.read_multiline_csv(
        spark, f"{tmp_path}/*.csv", quarantine=str(tmp_path)
    )
    rejected = spark.read.parquet(str(tmp_path / "rejected_records"))
    assert_rows(rejected.select("file_id", "raw_text"), [(1, '"broken')])
    assert result.columns == ["file_id", "record_no", "n", "note"]
    assert_rows(result, [(2, 0, 1.0, "two\nlines"), (3, 0, 2.5, "7")])


def test_an_export_is_standard_csv_and_comes_back_undamaged(frame, tmp_path):
    texts = EDGE_CASE_TEXTS + random_texts(list('"",\\\n\r #x\0\t'), 3000)
    doubles = [0.0002, 1 / 3, -5e-324, 1.7976931348623157e308, NAN, None]
    table = [(text, i - 2**63, doubles[i % 6]) for i, text in enumerate(texts)]
    write_csv(frame("stale int", range(20)), str(tmp_path), "out")
    back = write_csv(
        frame("text string, n bigint, x double", table), str(tmp_path), "out"
    )
    kept = {
        n: (None if t in NULL_TOKENS else t, x if x == x else None) for t, n, x in table
    }
    assert {n: (text, x) for text, n, x in rows(back)} == kept

    written = {}
    for part in (tmp_path / "out").glob("*.csv"):
        header, *body = csv.reader(
            io.StringIO(part.read_bytes().decode(), newline=""), strict=True
        )
        assert header == ["text", "n", "x"]
        written |= {int(n): text for text, n, _ in body}
    assert written == {n: text or "" for text, n, _ in table}


@pytest.mark.parametrize(
    ("schema", "values"), [("x string", ["a", None, " "]), ("x int", [1, None])]
)
def test_an_export_of_one_column_keeps_its_gaps(frame, tmp_path, schema, values):
    assert_rows(
        write_csv(frame(schema, values), str(tmp_path), "out"), [(v,) for v in values]
    )
