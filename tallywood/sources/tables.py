"""Read and write Parquet tables identified by a folder and a name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywood.storage import join_path, escape_glob, is_file, require_safe_to_overwrite

PARQUET_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return join_path(folder, name + PARQUET_SUFFIX)


def is_parquet_table(path: str) -> bool:
    """Return whether `path` is a Parquet table rather than CSV input, based on its suffix."""
    return str(path).rstrip("/").endswith(PARQUET_SUFFIX)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table. Passing `schema` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def list_table_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of each file in a table."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.selectExpr(
        "path", "length", "unix_micros(modificationTime)"
    ).collect()
    return [tuple(file) for file in files]


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a folder or glob pattern, but not a single file's path.
    return reader.parquet(
        f"{escape_glob(path[:-1])}[{path[-1]}]" if is_file(spark, path) else path
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `df` to `folder/name`, overwriting any previous run's output, and read it back."""
    path = join_path(folder, name)
    require_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_quarantine(rejected_df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write rejected records. There are usually few, so rebalance to avoid many small files."""
    return write_table(rejected_df.hint("rebalance"), folder, name)
