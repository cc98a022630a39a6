"""End-to-end tests of the outputs each job writes. Passenger records defined here are synthetic."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallywood import __main__ as command_line
from tallywood import storage
from tallywood.jobs import (
    cleaning,
    inspection,
    intake,
    mapped_scoring,
    reporting,
    selection,
)
from tallywood.operators.preparation import Preparation
from tallywood.passengers import COLUMNS
from tallywood.plans import loading, preparing
from tallywood.trees.model import TreeModel
from tests.support import Stopped, assert_rows, records, rows

TRAIN_CSV = f"""{",".join(COLUMNS)}
1,0,3,"Ash, Mr. A",male,20,1,0,t1,8.5,,S,1
2,1,1,"Bay, Ms. B",female,40,1,0,t2,70,C1,C,1
3,1,3,"Cob, Ms. C",female,10,0,0,t3,9,,S,1
4,1,1,"Dew, Ms. D",female,,1,0,t4,50,C2,S,1
5,0,3,"Elm, Mr. E",male,35,0,0,t5,8.5,,Q,1
6,0,3,"Fir, Mr. F",male,,0,0,t6,7,,Q,1
7,1,1,"Gum, Mr. G",male,80,0,0,t7,30,C1,S,1
8,1,2,"Haw, H",male,0.5,3,1,t8,20,,C,1
9,0,3,"Ivy, Ms. I",female,29.5,0,2,t9,12,,,1
10,0,2,"Jay, Mr. J",male,25,0,0,t10,13,NA,S,1
11,0,2,"Koa, Mr. K",male,old
"""
TEST_CSV = 'sex,passenger_id,age,full_name\nfemale,21,,"Two\nlines"\nmale,x\nM,23,7\n'


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "train.csv").write_text(TRAIN_CSV)
    (tmp_path / "evaluation.csv").write_text(
        "sex,survived,age\nmale,0,30\nfemale,1,\nmale,x\n"
    )
    for name in "test.csv", "files.csv":
        (tmp_path / name).write_text(TEST_CSV)
    data = {
        "passenger_id": [1, 2],
        "survived": [0, 1],
        "sex": ["male", None],
        "age": [9.0, 5.0],
    }
    pq.write_table(pa.table(data), tmp_path / "table.parquet")
    updates = data | {"passenger_id": [2, 3], "record_id": [1, 2]}
    pq.write_table(pa.table(updates), tmp_path / "feed.parquet")
    return tmp_path


def read_csv_lines(path):
    """Return the header shared by all CSV part files, followed by their records."""
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(path.glob("*.csv"))
    ]
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def stored(path, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def test_reporting_writes_ordered_csv_and_overwrites_on_rerun(
    spark, folder, sample_dir
):
    output = folder / "new" / "reports"
    reporting.run(spark, f"{sample_dir}/train_csv.parquet", str(output))
    reporting.run(spark, str(folder / "train.csv"), str(output))

    header, *statistics = read_csv_lines(output / "basic_statistics")
    assert (
        ",".join(header) == "column,count,unique,top,freq,mean,std,min,25%,50%,75%,max"
    )
    assert [line[0] for line in statistics] == list(COLUMNS)
    assert statistics[4] == ["sex", "10", "2", "male", "6", *[""] * 7]
    assert statistics[5][7:] == ["0.5", "17.5", "27.25", "36.25", "80.0"]
    assert read_csv_lines(output / "missing_values")[11] == ["cabin", "7", "0.7"]
    assert [
        ",".join(line) for line in read_csv_lines(output / "survival_by_sex_class")
    ] == [
        "sex,pclass,total,survived,survival_rate",
        "female,1,2,2,1.0",
        "female,3,2,1,0.5",
        "male,1,1,1,1.0",
        "male,2,2,1,0.5",
        "male,3,3,0,0.0",
    ]
    header, *bins = read_csv_lines(output / "age_distribution")
    assert header == ["AgeBin", "total", "survived", "survival_rate"]
    assert [line[1] for line in bins] == list("11311000") and bins[-1] == [
        "70-80",
        "0",
        "0",
        "",
    ]
    survived_row = [
        "survived",
        "1.0",
        "-0.6882",
        "0.1171",
        "0.4364",
        "-0.1562",
        "0.6429",
    ]
    assert read_csv_lines(output / "correlation_matrix")[1] == survived_row
    assert stored(output / "rejected_lines", "line_no", "reason") == [
        (12, "bad_number")
    ]


def test_inspection_writes_output_tables(spark, folder):
    output = folder / "output"
    inspection.run(
        spark, str(folder / "train.csv"), str(folder / "test.csv"), str(output)
    )
    assert stored(output / "first_rows", "passenger_id") == [(i,) for i in range(1, 6)]
    assert stored(output / "last_rows", "passenger_id") == [(i,) for i in range(1, 11)]
    assert len(set(stored(output / "random_rows", "passenger_id"))) == 5
    assert stored(output / "age_frequencies", "freq_rank", "value")[:2] == [
        (1, 20.0),
        (2, 40.0),
    ]
    assert stored(output / "embarked_values", "value") == [
        ("S",),
        ("C",),
        ("Q",),
        (None,),
    ]
    incomplete = stored(
        output / "incomplete_columns", "column_name", "data_type", "n_unique"
    )
    assert incomplete == [
        ("age", "double", 8),
        ("cabin", "string", 2),
        ("embarked", "string", 3),
    ]
    assert stored(output / "rejected_records", "record_no", "bad_column") == [
        (1, "passenger_id")
    ]


def test_cleaning_reports_fill_values_and_output_shape(spark, folder):
    cleaning.run(spark, str(folder / "train.csv"), str(folder))
    columns = "column_name", "fill_value", "gaps_left", "n_rows", "n_columns"
    expected = [("age", "30.0", 0, 10, 13), ("embarked", "S", 0, 10, 13)]
    assert stored(folder / "cleaning_report", *columns) == expected
    assert (folder / "train.csv").read_text() == TRAIN_CSV


def test_cli_trains_and_scores(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    common_args = [
        "--train",
        str(folder / "train.csv"),
        "--output",
        str(folder / "output"),
    ]
    command_line.main(["train", *common_args])
    assert "Not Survived" in capsys.readouterr().out
    model = TreeModel.load(spark, str(folder / "output" / "model"))
    assert model.preparation.fill_values == {"age": 30.0}
    codes = stored(folder / "output" / "category_codes", "code", "category")
    assert codes == [(0, "female"), (1, "male")]

    command_line.main(["score", *common_args, "--test", str(folder / "test.csv")])
    header, *predictions = read_csv_lines(folder / "output" / "predictions")
    assert header == ["file_id", "record_no", "passenger_id", "prediction"]
    assert [line[:3] for line in predictions] == [["1", "0", "21"], ["1", "2", "23"]]


def test_scoring_maps_custom_headers_and_reports_missing_columns(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    records = [
        f"{age},{fields}" for age in range(9) for fields in ("male,0", "female,1")
    ]
    (folder / "train.csv").write_text("\n".join(["Age,Sex,Survived", *records]))
    (folder / "test.csv").write_text("PassengerId,Sex\n1,male\n2,female\n")
    path_args = [
        f"--train={folder}/train.csv",
        f"--test={folder}/test.csv",
        f"--output={folder}",
    ]
    headers = ["passenger_id=PassengerId", "survived=Survived", "sex=Sex", "age=Age"]
    command_line.main(["score", *path_args, "--headers", *headers])
    assert [line[2:] for line in read_csv_lines(folder / "predictions")[1:]] == [
        ["1", "0"],
        ["2", "1"],
    ]
    ((missing_columns,),) = stored(folder / "layouts", "absent_columns")
    assert "Age" in missing_columns.split(",") and "Sex" not in missing_columns.split(
        ","
    )


def test_cli_accepts_label_features_tree_limits_and_evaluation_input(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    common_args = [
        f"--train={folder}/train.csv",
        f"--output={folder}",
        "--label=pclass",
    ]
    common_args += ["--max-depth=2", "--min-leaf-rows=1", "--features", "fare"]
    command_line.main(["train", *common_args])
    nodes = stored(folder / "node_report", "node_path", "threshold", "prediction")
    leaves = {("L", None, 3), ("RL", None, 2), ("RR", None, 1)}
    assert set(nodes) == {("", 12.5, 3), ("R", 25.0, 1), *leaves}

    (folder / "other.csv").write_text(
        f"{','.join(COLUMNS)}\n1,,3,,,,,,,5\n2,,3,,,,,,,99\n"
    )
    command_line.main(["study", *common_args, f"--evaluate={folder}/other.csv"])
    study = stored(folder / "pruning_study", "train_accuracy", "test_accuracy")
    assert study == [(1.0, 0.5), (0.8, 0.5), (0.5, 1.0)]
    with pytest.raises(SystemExit):
        command_line.main(["train", *common_args, "height"])


def test_mapped_scoring_resolves_aliases_and_flags_missing_features(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    records = [
        f",{fields},{age}" for age in range(9) for fields in ("0,,,male", "1,,,female")
    ]
    (folder / "train.csv").write_text("\n".join([",".join(COLUMNS), *records]))
    (folder / "senders").mkdir()
    texts = [
        "Sex,age,sex\nfemale,,male",
        "age,Gender\nold,male\n3,male",
        "SEX,Years\nfemale,3",
    ]
    for file_index, text in enumerate(texts):
        (folder / "senders" / f"{file_index}.csv").write_text(text)
    path_args = [
        f"--train={folder}/train.csv",
        f"--test={folder}/senders",
        f"--output={folder}",
    ]
    command_line.main(
        ["score-mapped", *path_args, "--aliases", "sex=Sex", "sex=Gender"]
    )
    predictions = sorted(map("|".join, read_csv_lines(folder / "predictions")[1:]))
    assert predictions == ["1|0|||1", "2|1|||0", "3|0||age,sex|"]
    extra_columns = dict(stored(folder / "layouts", "layout", "extra_columns"))
    assert extra_columns == {
        "Sex,age,sex": "",
        "age,Gender": "",
        "SEX,Years": "SEX,Years",
    }
    assert stored(folder / "rejected_records", "file_id", "bad_column") == [(2, "age")]
    with pytest.raises(ValueError, match="height"):
        mapped_scoring.run(
            spark, *(a.split("=")[1] for a in path_args), mapping={"cm": "height"}
        )


def test_evaluation_input_matches_columns_by_name_and_requires_all_features(
    spark, folder
):
    def run_selection(eval_file):
        return selection.run(
            spark, f"{folder}/train.csv", f"{folder}/{eval_file}", str(folder)
        )

    study_df = run_selection("evaluation.csv").select(
        "test_rows", "test_correct", "is_best"
    )
    assert rows(study_df) == [(2, 2, False), (2, 2, True)]
    assert stored(folder / "evaluation" / "rejected_lines", "bad_column") == [
        ("survived",)
    ]
    run_selection("table.parquet")
    assert stored(folder / "evaluation" / "rejected_lines", "bad_column") == []

    (folder / "ageless.csv").write_text("survived,sex\n1,male\n")
    pq.write_table(
        pa.table({"survived": [1], "sex": ["male"]}), folder / "ageless.parquet"
    )
    for incomplete_file in "ageless.csv", "ageless.parquet":
        with pytest.raises(KeyError, match=r"\['age'\]"):
            run_selection(incomplete_file)


def test_intake_unions_schemaless_files_by_exact_column_name(spark, tmp_path):
    texts = [
        "n,code,ok,n\n1,x,TRUE,ignored\n2,007,false\n1,2,3,4,5\n",
        "ok,N,code,n,file_id\nFalse,1.5,007,NA,8\ntrue,2,x,6\n",
        "NA,\n",
        'broken\n"cut off',
    ]
    for file_index, text in enumerate(texts):
        (tmp_path / f"{file_index}.csv").write_text(text)
    output = tmp_path / "output"
    no_top = [None] * 3
    no_stats = [None] * 7
    expected = [
        ("n", "bigint", 1, 0.25, 3, *no_top, 3.0, 7**0.5, 1.0, 1.5, 2.0, 4.0, 6.0, "n"),
        ("code", "string", 0, 0.0, 4, 2, "x", 2, *no_stats, "code"),
        ("ok", "boolean", 0, 0.0, 4, 2, "true", 2, *no_stats, "ok"),
        (
            "N",
            "double",
            2,
            0.5,
            2,
            *no_top,
            1.75,
            0.125**0.5,
            1.5,
            1.625,
            1.75,
            1.875,
            2.0,
            "N.1",
        ),
        ("file_id", "bigint", 3, 0.75, 1, *no_top, 8.0, None, *[8.0] * 5, "file_id.1"),
        ("NA", "double", 4, 1.0, 0, *no_top, *no_stats, "NA"),
        ("", "double", 4, 1.0, 0, *no_top, *no_stats, "Unnamed: 6"),
    ]
    assert_rows(
        intake.run(spark, f"{tmp_path}/*.csv", str(output)), expected, ordered=True
    )
    union_rows = stored(output / "united_table", "file_id", "n", "code")
    assert_rows(union_rows, [(1, 1, "x"), (1, 2, "007"), (2, None, "007"), (2, 6, "x")])
    rejected = stored(output / "rejected_records", "file_id", "record_no", "reason")
    assert_rows(rejected, [(1, 2, "too_many_fields"), (4, None, "quoting")])
    assert read_csv_lines(output / "basic_statistics")[2][:5] == [
        "code",
        "4",
        "2",
        "x",
        "2",
    ]
    assert read_csv_lines(output / "missing_values")[1] == ["n", "1", "0.25"]


@pytest.mark.parametrize(
    "name", ["inspect", "intake", "report", "clean", *command_line.TREE_JOBS]
)
def test_rerun_after_interruption_matches_fresh_run(spark, folder, name):
    job = command_line.JOBS[name]
    inputs = [str(next(folder.glob(f"{input_name}.*"))) for input_name in job.inputs]

    def run_job(output):
        result = rows(job.run(spark, *inputs, str(folder / output)))
        return result, sorted(path.name for path in (folder / output).iterdir())

    def inject_failure(write):
        def failing_write(writer, path, **options):
            write(writer, path, **options)
            if "resumed" in path and not path.endswith(
                ("lines", "records", "headers", "layouts")
            ):
                (folder / path / "part-99999").write_text("left over from a task")
                raise Stopped

        return failing_write

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        for method in "parquet", "csv":
            patch.setattr(
                DataFrameWriter,
                method,
                inject_failure(getattr(DataFrameWriter, method)),
            )
        run_job("resumed")
    (rerun, rerun_outputs), (fresh, fresh_outputs) = run_job("resumed"), run_job(
        "fresh"
    )
    assert_rows(rerun, fresh)
    assert rerun_outputs == fresh_outputs


def test_category_dictionaries_round_trip(spark, awkward_dir, tmp_path):
    dictionary_df = preparing.category_dictionary(spark, awkward_dir, str(tmp_path))
    assert_rows(Preparation.load(spark, str(tmp_path)).dictionary(spark), dictionary_df)
    preparing.encode_tickets(spark, awkward_dir, str(tmp_path))
    tickets = sorted(
        {row["ticket"] for row in records(awkward_dir, "passengers")} - {None}
    )
    assert_rows(
        stored(tmp_path / "ticket_dictionary", "code", "category"), enumerate(tickets)
    )


def test_csv_read_typed_writes_mismatched_headers(spark, frame, tmp_path):
    lines = [(1, "usual", 1, ",".join(COLUMNS)), (2, "other", 1, "id,name")]
    schema = "line_id long, file_name string, line_no long, raw_line string"
    frame(schema, lines).write.parquet(str(tmp_path / "train_csv.parquet"))
    loading.csv_read_typed(spark, str(tmp_path), str(tmp_path))
    assert stored(tmp_path / "mismatched_headers", "file_name", "header") == [
        ("other", "id,name")
    ]


def test_intermediate_outputs_use_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.new_output_path(
        spark, "purpose"
    )


def test_checkpoint_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(storage, "CHECKPOINT_SETTING", "a.setting.that.is.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors can reach"):
        storage.checkpoint(spark.range(1))
