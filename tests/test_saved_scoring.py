"""Test scoring with a saved model and no training data. CSV inputs defined here are synthetic."""

import shutil

import pytest

from tallywood.__main__ import main
from tallywood.jobs import saved_scoring
from tallywood.plans import loading, runs
from tallywood.trees import branches, growth
from tallywood.trees.model import Target, TreeModel
from tallywood.trees.settings import TreeSettings
from tests import plain_cart as cart
from tests.support import assert_rows, query_duckdb_records, records
from tests.test_tree_plans import SEVEN_FEATURES


@pytest.fixture(scope="module")
def port_model(spark, tmp_path_factory):
    """Save a model that predicts a string label from the fare, and return its directory."""
    model_dir = tmp_path_factory.mktemp("port_model")
    df = spark.createDataFrame(
        [(1.0, "S"), (2.0, "S"), (9.0, "C")], "fare double, port string"
    )
    TreeModel.fit(df, Target("port", ("fare",))).save(str(model_dir))
    return model_dir


def expected_leaf(tree, values):
    path = cart.leaf_path(tree, values)
    return path, tree[path].counts.total(), tree[path].counts[1], tree[path].prediction


def test_full_tree_predictions_match_reference_cart(spark, data_dir):
    passengers = records(data_dir, "passengers")
    encoder = cart.FeatureEncoder(passengers, SEVEN_FEATURES)
    tree = cart.grow(encoder.examples(passengers))
    unlabelled = records(data_dir, "test_passengers")
    expected = [
        (row["passenger_id"], *expected_leaf(tree, encoder.values(row)))
        for row in unlabelled
    ]
    assert_rows(runs.saved_model_score_job(spark, data_dir), expected)


def test_saved_model_is_complete_when_branches_are_streamed_in_blocks(
    spark, frame, tmp_path, monkeypatch
):
    def stream_with_size_check(*args):
        for nodes in branches.stream_branch(*args):
            assert len(nodes) <= 4
            yield nodes

    monkeypatch.setattr(branches, "BLOCK_POINTS", 16)
    monkeypatch.setattr(branches, "BLOCK_NODES", 4)
    monkeypatch.setattr(growth, "stream_branch", stream_with_size_check)
    examples = [((float(i % 17), i * 37 % 401 / 3), i * i % 7 % 2) for i in range(400)]
    df = frame(
        "age double, fare double, survived int", [(*x, label) for x, label in examples]
    )
    model_dir = str(tmp_path / "model")
    input_path = str(tmp_path / "new.parquet")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        target = Target("survived", ("age", "fare"))
        TreeModel.fit(df, target, TreeSettings(task_points=400)).save(model_dir)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    df.drop("survived").write.parquet(input_path)
    tree = cart.grow(examples)
    scored_df = saved_scoring.run(
        spark, model_dir, input_path, str(tmp_path / "scored")
    )
    assert_rows(scored_df, [expected_leaf(tree, values) for values, _ in examples])


def test_model_from_training_job_scores_csv_files(spark, sample_dir, tmp_path):
    runs.train_tree_job(spark, sample_dir, str(tmp_path / "trained"))
    input_path = loading.unlabelled_input_path(sample_dir)
    scored_df = saved_scoring.run(
        spark, str(tmp_path / "trained"), input_path, str(tmp_path)
    )
    train_records = query_duckdb_records(sample_dir, loading.CSV_READ_TYPED_SQL)
    encoder = cart.FeatureEncoder(train_records, ("age", "sex"))
    tree = cart.grow_small(encoder.examples(train_records))
    expected = [
        (row["file_id"], row["record_no"], *expected_leaf(tree, encoder.values(row)))
        for row in query_duckdb_records(sample_dir, loading.CSV_READ_MULTILINE_SQL)
    ]
    assert_rows(scored_df.drop("passenger_id"), expected)


def test_rerun_overwrites_predictions_and_rejected_records(
    spark, frame, port_model, tmp_path
):
    (tmp_path / "new.csv").write_text("passenger_id,fare\n1,8\n2,cheap\n3,\n")
    scored_df = saved_scoring.run(
        spark, str(port_model), str(tmp_path / "new.csv"), str(tmp_path)
    )
    assert_rows(scored_df, [(1, 0, 1, "R", 1, "C"), (1, 2, 3, "L", 2, "S")])
    reject_path = str(tmp_path / "rejected_records")
    assert_rows(
        spark.read.parquet(reject_path).select("record_no", "reason"),
        [(1, "bad_number")],
    )

    frame("fare double", [20.0]).write.parquet(
        input_path := str(tmp_path / "new.parquet")
    )
    main(
        [
            "predict",
            "--model",
            str(port_model),
            "--input",
            input_path,
            "--output",
            str(tmp_path),
        ]
    )
    assert_rows(
        spark.read.csv(str(tmp_path / "predictions"), header=True), [("R", "1", "C")]
    )
    assert spark.read.parquet(reject_path).isEmpty()


def test_missing_feature_column_raises(spark, frame, port_model, tmp_path):
    (tmp_path / "1.csv").write_text("fare\n1\n")
    (tmp_path / "2.csv").write_text("price\n1\n")
    frame("price double", [1.0]).write.parquet(str(tmp_path / "new.parquet"))
    for source in "*.csv", "new.parquet":
        with pytest.raises(KeyError, match="fare"):
            saved_scoring.run(
                spark, str(port_model), f"{tmp_path}/{source}", f"{tmp_path}/out"
            )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("lost", ["model.json", "nodes/part-*", "preparation.json"])
def test_incomplete_model_raises(spark, port_model, tmp_path, lost):
    copy = shutil.copytree(
        port_model, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    assert TreeModel.load(spark, str(copy)).label == "port"
    next(copy.rglob(lost)).unlink()
    with pytest.raises(FileNotFoundError):
        saved_scoring.run(spark, str(copy), "unread.csv", str(tmp_path))
