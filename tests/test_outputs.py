"""Test that reruns overwrite previous output without deleting unrelated files."""

import pytest

from tallywood.sources.csv_export import write_csv
from tallywood.sources.tables import write_table
from tallywood.streaming.versions import Versions
from tests.support import rows


def write_version(df, folder, name):
    versioned_table = Versions(df.sparkSession, folder)
    versioned_table.write(df, int(name.removeprefix("v")))
    return versioned_table.latest()


@pytest.fixture(params=[write_table, write_csv, write_version])
def write(request, frame, tmp_path):
    """Return a function that writes a number to the output `v1` and reads the rows back."""
    return lambda n: rows(
        request.param(frame("n int", [n]), str(tmp_path / "out [1]"), "v1")
    )


def test_overwrites_previous_or_interrupted_write(write, tmp_path):
    assert write(1) == [(1,)]
    (tmp_path / "out [1]/v1/_temporary/0").mkdir(parents=True)
    assert write(2) == [(2,)]


@pytest.mark.parametrize(
    "name", ["v1", "v1/notes.txt", "v1/photos/part-1.jpg", "v1/.profile"]
)
def test_does_not_overwrite_unrelated_files(write, tmp_path, name):
    unrelated_file = tmp_path / "out [1]" / name
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="isn't replaced"):
        write(1)
    assert unrelated_file.read_text() == "keep me"
