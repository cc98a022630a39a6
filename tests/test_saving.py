"""Test that saves are atomic and scratch tables are cleaned up when a job ends."""

from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallywood import storage
from tallywood.operators import preparation
from tallywood.trees import model as models
from tallywood.trees.model import Target, TreeModel
from tests.support import Stopped, assert_rows


def test_model_save_is_atomic_when_interrupted(spark, frame, tmp_path):
    schema = "name string, y int"
    target = Target("y", ("name",))
    old_model = TreeModel.fit(frame(schema, [("b", 0), ("c", 1)] * 9), target)
    new_model = TreeModel.fit(frame(schema, [("a", 1), ("b", 1), ("c", 0)] * 9), target)
    df = frame(schema, [("b", None), ("c", None)])
    old_model.save(str(tmp_path))

    def inject_failure(write, write_counter, max_writes):
        def failing_write(*args):
            if next(write_counter) >= max_writes:
                raise Stopped
            return write(*args)

        return failing_write

    for max_writes in range(4):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
            write_counter = count()
            for module in models, preparation:
                for name in "write_table", "write_manifest":
                    write = inject_failure(
                        getattr(module, name), write_counter, max_writes
                    )
                    patch.setattr(module, name, write)
            new_model.save(str(tmp_path))
        assert_rows(
            TreeModel.load(spark, str(tmp_path)).predict(df), old_model.predict(df)
        )

    (max(tmp_path.iterdir()) / models.MANIFEST).write_text('{"features": ["na')
    assert_rows(TreeModel.load(spark, str(tmp_path)).predict(df), old_model.predict(df))
    new_model.save(str(tmp_path))
    assert_rows(TreeModel.load(spark, str(tmp_path)).predict(df), new_model.predict(df))


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    shared_dir = Path(urlparse(storage.get_shared_folder(spark)).path)
    staged_df = storage.stage_as_parquet(spark.range(3))
    with pytest.raises(Stopped), storage.Scratch(spark) as scratch:
        first_df = scratch.table(staged_df)
        second_df = scratch.table(staged_df)
        scratch.release(first_df, staged_df)
        assert len(list(shared_dir.glob("scratch-*/*"))) == 1 and second_df.count() == 3
        raise Stopped
    assert not list(shared_dir.glob("scratch-*")) and staged_df.count() == 3
