"""Test that streaming results are independent of batching, failures and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tallywood.passengers import LABELLED_SCHEMA
from tallywood.plans import feeds, loading
from tallywood.sources.tables import stream_table
from tallywood.streaming import buckets, latest
from tallywood.streaming.ingest import CsvIngest
from tallywood.streaming.latest import UpsertTable
from tallywood.streaming.scoring import score_records, get_predictions_table
from tallywood.streaming.versions import Versions, get_report_table
from tallywood.trees import routing
from tallywood.trees.model import Target, TreeModel
from tallywood.trees.settings import TreeSettings
from tests.support import Stopped, assert_rows, run_duckdb, physical_plan, rows

STREAMED_TABLES = ("passenger_feed", "train_csv")
N_PARTS = 3


class StreamSimulator:
    """Simulate streaming sources by writing tables to a data directory one part at a time."""

    def __init__(self, source_dir: str, work_dir: Path):
        self._source = Path(source_dir)
        self.data_dir = work_dir / "data"
        self.output_dir = str(work_dir / "output")
        for name in STREAMED_TABLES:
            (self.data_dir / f"{name}.parquet").mkdir(parents=True)
        self.take_passengers_from(source_dir)

    def take_passengers_from(self, source: str) -> None:
        shutil.copyfile(
            Path(source) / "passengers.parquet", self.data_dir / "passengers.parquet"
        )

    def deliver(self, *parts: int) -> None:
        for name in STREAMED_TABLES:
            table = pq.read_table(self._source / f"{name}.parquet")
            for part in parts:
                chunk = table.take(list(range(part, len(table), N_PARTS)))
                pq.write_table(
                    chunk, self.data_dir / f"{name}.parquet" / f"{part}.parquet"
                )

    def run(self, spark, query):
        return query(spark, str(self.data_dir), self.output_dir)


@pytest.fixture
def arrivals(awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(latest, "MAX_SHARE_TO_PRUNE", 1000)
    return StreamSimulator(awkward_dir, tmp_path)


def crash_after_first_write(patch, crash_version):
    """Inject a failure after a batch's output is partially written but before it is committed."""
    original_write = Versions.write

    def write_then_crash(self, df, version, *args):
        original_write(self, df, version, *args)
        if version == crash_version:
            raise Stopped

    patch.setattr(Versions, "write", write_then_crash)


def run_with_crash_recovery(spark, simulator, query):
    simulator.deliver(1, 2)
    with pytest.MonkeyPatch.context() as patch:
        crash_after_first_write(patch, 2)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            simulator.run(spark, query)
    return simulator.run(spark, query)


EXPECTED_SQL = {
    feeds.stream_csv_ingest: feeds.LINE_COUNTS_SQL,
    feeds.stream_numeric_summary: feeds.FEED_SUMMARY_SQL,
    feeds.stream_correlation: feeds.FEED_CORRELATION_SQL,
    feeds.stream_daily_missing: feeds.DAILY_MISSING_SQL,
    feeds.stream_passenger_upsert: feeds.CURRENT_PASSENGERS_SQL,
    feeds.stream_survival_by_sex_class: feeds.FEED_SURVIVAL_SQL,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_stream_matches_batch_sql_before_and_after_crash_recovery(
    spark, arrivals, query
):
    def expected(sql):
        return run_duckdb(arrivals.data_dir, sql).fetchall()

    arrivals.deliver(0)
    assert_rows(arrivals.run(spark, query), expected(EXPECTED_SQL[query]))
    assert_rows(
        run_with_crash_recovery(spark, arrivals, query), expected(EXPECTED_SQL[query])
    )
    if query is feeds.stream_csv_ingest:
        ingest = CsvIngest(spark, arrivals.output_dir, LABELLED_SCHEMA)
        assert_rows(ingest.typed.all(), expected(loading.CSV_READ_TYPED_SQL))
        assert_rows(ingest.quarantine.all(), expected(loading.CSV_REJECTED_LINES_SQL))


@pytest.mark.parametrize(
    "query", [feeds.stream_score_passengers, feeds.stream_daily_accuracy]
)
def test_restarted_stream_reuses_saved_model(
    spark, arrivals, awkward_dir, sample_dir, query
):
    arrivals.deliver(0)
    arrivals.run(spark, query)
    arrivals.take_passengers_from(sample_dir)
    assert_rows(
        run_with_crash_recovery(spark, arrivals, query), query(spark, awkward_dir)
    )


def test_scores_stream_with_model_too_large_to_inline(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(routing, "MAX_INLINE_NODES", 3)
    df = frame(
        "id int, name string, y int", [(i, f"n{i:03}", i // 30 % 2) for i in range(300)]
    )
    model = TreeModel.fit(df, Target("y", ("name",)), TreeSettings(max_depth=12))
    assert model.preparation.categories["name"].inline is None
    df.union(df).write.parquet(str(tmp_path / "feed"))
    stream = stream_table(spark, str(tmp_path / "feed"), df.schema)
    score_records(stream, model, "id", [], str(tmp_path)).awaitTermination()
    expected = model.predict(df).select("id", "prediction")
    assert_rows(get_predictions_table(spark, str(tmp_path)).all(), expected)


@pytest.mark.parametrize(
    ("max_share", "snapshots", "folds"), [(0, [0, 2, 4], []), (1, [0], [2, 4])]
)
def test_late_records_do_not_overwrite_newer_compacted_records(
    spark, frame, tmp_path, monkeypatch, max_share, snapshots, folds
):
    monkeypatch.setattr(latest, "BATCHES_PER_FOLD", 2)
    monkeypatch.setattr(latest, "MAX_SHARE_OF_BATCHES", max_share)
    monkeypatch.setattr(latest, "BUCKET_BYTES", 300)
    schema = "name string, time int, note string"
    table_dir = tmp_path / "a table"
    table = UpsertTable(
        spark, str(table_dir), StructType.fromDDL(schema), "name", ["time"]
    )
    table.start_from(
        frame("name string, note string", [("a", "first"), ("z", "untouched")])
    )
    batches = [
        [("a", 5, None)],
        [("b", 1, "new")],
        [],
        [("a", 4, "late"), ("b", 2, "newer")],
    ]
    for version, batch in enumerate(batches, 1):
        for _ in range(2):
            table.merge(frame(schema, batch), version)
    assert Versions(spark, str(table_dir / "snapshots")).finished() == snapshots
    assert Versions(spark, str(table_dir / "folds")).finished() == folds
    assert_rows(
        table.read(), [("a", 5, None), ("b", 2, "newer"), ("z", None, "untouched")]
    )
    assert_rows(
        table.read(3), [("a", 5, None), ("b", 1, "new"), ("z", None, "untouched")]
    )
    assert_rows(table.effect_of(4), [("b", 1, "new", -1), ("b", 2, "newer", 1)])


def test_upsert_table_reads_do_not_shuffle(spark, frame, tmp_path):
    df = frame("id long, time int", [(n, n % 3) for n in range(100)])
    table = UpsertTable(spark, str(tmp_path), df.schema, "id", ["time"])
    table.start_from(df.select("id"))
    table.merge(df, 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in physical_plan(table.read()) + physical_plan(
            table.effect_of(1)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.catalog.listTables() == []


def test_small_batch_prunes_unrelated_files(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_FILE", 100)
    schema = "id long, time int"
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(schema), "id", ["time"]
    )
    table.start_from(spark.range(20_000))
    table.merge(frame(schema, [(n, 1) for n in range(19_900, 20_100)]), 1)
    table.merge(frame(schema, [(7, 2), (19_950, 2), (20_050, 0), (50_000, 2)]), 2)
    delta = table.effect_of(2)
    assert_rows(
        delta,
        [(7, None, -1), (7, 2, 1), (19_950, 1, -1), (19_950, 2, 1), (50_000, 2, 1)],
    )
    assert len(table.read(1).inputFiles()) > 200
    assert len([file for file in delta.inputFiles() if "/batches/v2/" not in file]) == 4
    assert "In(id, [" in physical_plan(delta)

    matched_df = table.find(frame("id int", [0, 7, 7, 20_099, -1, None]))
    assert_rows(matched_df, [(0, None), (7, 2), (20_099, 1)])
    assert len(matched_df.inputFiles()) <= 5
    no_match_df = table.find(frame("id long", [60_000]))
    assert no_match_df.inputFiles() == no_match_df.collect() == []


def test_lookup_skips_unrelated_batches_with_overlapping_key_ranges(spark, tmp_path):
    schema = StructType.fromDDL("id long, time int")
    table = UpsertTable(spark, str(tmp_path), schema, "id", ["time"])
    for version in 1, 2, 3:
        sparse_keys_df = spark.range(version, 20_000, 10)
        table.merge(sparse_keys_df.selectExpr("id", f"{version} AS time"), version)
    matched_df = table.find(spark.range(10_002, 12_000, 10))
    assert_rows(matched_df, [(n, 2) for n in range(10_002, 12_000, 10)])
    assert all("/batches/v2/" in file for file in matched_df.inputFiles())
    assert table.find(spark.range(10_005, 12_000, 10)).inputFiles() == []


def test_string_key_ranges_stay_valid_across_compactions(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_FILE", 3)
    monkeypatch.setattr(latest, "BATCHES_PER_FOLD", 2)
    monkeypatch.setattr(latest, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(latest, "MAX_PUSHED_KEYS", 5)
    schema, current = "name string, time int", {}
    names = [
        a + b for a in ("", "Z", "é", "'", "\U0001f6a2") for b in ("", " ", *"abcdef")
    ]
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL(schema), "name", ["time"]
    )
    for version in 1, 2, 3:
        batch = dict.fromkeys(names[version :: version + 1], version)
        table.merge(frame(schema, list(batch.items())), version)
        current |= batch
        lookup_keys = names[:: 3 * version]
        expected = [(name, current[name]) for name in lookup_keys if name in current]
        assert_rows(table.find(frame("name string", lookup_keys)), expected)


def test_age_report_includes_late_arriving_files_after_restart(
    spark, arrivals, awkward_dir
):
    feed = pq.read_table(f"{awkward_dir}/passenger_feed.parquet").sort_by("received_at")
    folder = arrivals.data_dir / "passenger_feed.parquet"
    query = feeds.incremental_age_distribution
    pq.write_table(feed[len(feed) // 2 :], folder / "later.parquet")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        crash_after_first_write(patch, 2)
        arrivals.run(spark, query)
    pq.write_table(feed[: len(feed) // 2], folder / "earlier [1].parquet")
    for _ in range(2):
        expected = run_duckdb(
            awkward_dir, feeds.CURRENT_AGE_DISTRIBUTION_SQL
        ).fetchall()
        assert_rows(arrivals.run(spark, query), expected)
        assert get_report_table(spark, arrivals.output_dir).finished() == list(range(7))


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (feeds.stream_csv_ingest, 0),
        (feeds.stream_numeric_summary, 6),
        (feeds.stream_daily_missing, 0),
        (feeds.stream_score_passengers, 0),
        (feeds.stream_survival_by_sex_class, 0),
        (feeds.incremental_age_distribution, 8),
    ],
)
def test_report_row_count_for_empty_source(spark, arrivals, query, n_rows):
    assert arrivals.run(spark, query).count() == n_rows


def test_ingests_new_csv_files_incrementally(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ingest = CsvIngest(spark, str(tmp_path / "output"), StructType.fromDDL("n bigint"))
    for name, text in (("1.csv", "n\n1\nx\n\n2\n"), ("2.csv", "n\r\n3")):
        (input_dir / name).write_text(text)
        ingest.start(str(input_dir)).awaitTermination()
    assert rows(ingest.typed.all().orderBy("line_id").select("n")) == [(1,), (2,), (3,)]
    assert rows(ingest.quarantine.all().select("line_no", "raw_line")) == [(3, "x")]
    assert_rows(ingest.line_counts().drop("file_name"), [(5, 2, 1, 2), (2, 1, 0, 1)])
