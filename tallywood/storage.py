"""Storage helpers for intermediate results and manifests on any Hadoop-compatible file system."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from typing import Any
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"

_FOLDER_LOCK = threading.Lock()
_CHECKPOINTS: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's folder under `spark.checkpoint.dir`, which all executors can reach.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        folder = sc.getCheckpointDir()
        if folder is None:
            configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_folder or _create_temp_folder(sc.master))
            folder = sc.getCheckpointDir()
    return folder


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="tallywood-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` once to the shared folder so that it survives executor loss."""
    if df not in _CHECKPOINTS:
        get_shared_folder(df.sparkSession)
        _CHECKPOINTS.add(df := preserve_single_partition(df.checkpoint()))
    return df


def stage_as_parquet(df: DataFrame, rows_per_group: int | None = None) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared folder.

    Unlike a checkpoint, the table is compressed and supports column pruning, but it remains until
    the folder is cleared. Use `Scratch` for tables needed by only one step. Spark reads thousands
    of rows at a time, so set a small `rows_per_group` for tables with very large rows.
    """
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    return preserve_single_partition(
        _write_and_read_back(df, new_output_path(df.sparkSession, "staged"), **options)
    )


def _write_and_read_back(df: DataFrame, path: str, **options: Any) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


class Scratch:
    """Context manager for temporary tables in a dedicated folder that is deleted on exit.

    Useful for loops that join a result back to its own input. A checkpoint would retain Catalyst's
    size estimate, which each self-join squares, until planning takes longer than execution. Use
    `stage_as_parquet` or `checkpoint` to copy out any result that must outlive the `with` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_output_path(spark, "scratch")
        self._tables: dict[str, DataFrame] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        """Return a unique path in the scratch folder for temporary files of any format."""
        return join_path(self._folder, uuid.uuid4().hex)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary Parquet table that survives executor loss."""
        path = self.new_path()
        self._tables[path] = _write_and_read_back(df, path)
        return self._tables[path]

    def release(self, *tables: DataFrame) -> None:
        """Delete the given temporary tables, ignoring DataFrames not created by this instance."""
        for path, scratch_df in list(self._tables.items()):
            if any(scratch_df is table for table in tables):
                del self._tables[path]
                self._remove(path)

    def _remove(self, path: str) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        fs.delete(hadoop_path, True)


def is_single_partition(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame has exactly one partition."""
    return df.rdd.getNumPartitions() == 1


def preserve_single_partition(df: DataFrame) -> DataFrame:
    """If `df` has one partition, make that explicit in the plan so Spark can skip shuffles."""
    return df.coalesce(1) if is_single_partition(df) else df


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for runs without an explicit output folder."""
    return join_path(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def join_path(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a single path."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under `path`, or 0 if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    exists = fs.exists(hadoop_path)
    return fs.getContentSummary(hadoop_path).getLength() if exists else 0


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` holds anything other than Spark part files and markers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def count_matches(pattern: str) -> int:
        _, glob_path = _get_fs_and_path(spark, join_path(escape_glob(path), pattern))
        return len(fs.globStatus(glob_path) or [])

    if fs.exists(hadoop_path) and (
        fs.isFile(hadoop_path) or count_matches("*") > count_matches(_SPARK_OUTPUT_GLOB)
    ):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it isn't replaced"
        )


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches exactly `path`."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in str(path))


def write_manifest(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON manifest. Non-JSON types, such as dates, are serialized as strings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def new_snapshot_path(spark: SparkSession, folder: str) -> str:
    """Return a unique snapshot path under `folder` that sorts after all existing snapshots.

    Write each multi-part result to its own snapshot, with the manifest last. This makes the commit
    atomic: callers of `find_latest_snapshot` see either the complete old result or the complete new
    one, even if the writer is interrupted.
    """
    versions = (int(path.rsplit("-", 2)[1]) for path in _list_snapshots(spark, folder))
    return join_path(
        folder, f"edition-{max(versions, default=0) + 1:06}-{uuid.uuid4().hex[:8]}"
    )


def find_latest_snapshot(
    spark: SparkSession, folder: str, manifest: str
) -> tuple[str, dict] | None:
    """Return the path and manifest of the latest snapshot with a valid `manifest` file, or None."""
    for snapshot_path in sorted(_list_snapshots(spark, folder), reverse=True):
        if (
            content := read_manifest(spark, join_path(snapshot_path, manifest))
        ) is not None:
            return snapshot_path, content
    return None


def _list_snapshots(spark: SparkSession, folder: str) -> list[str]:
    return glob_paths(spark, join_path(escape_glob(folder), "edition-[0-9]*-*"))


def read_manifest(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a small JSON manifest, or return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
