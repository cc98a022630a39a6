"""Queries that select individual rows from the passenger table, ordered by passenger ID."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.operators import rows
from tallywood.passengers import ID_COLUMN, read_passengers
from tallywood.plans import duckdb_sql as duck

_INDEXED_PASSENGERS_SQL = f"""(
    SELECT row_number() OVER (ORDER BY passenger_id) - 1 AS row_index, *, count(*) OVER () AS n
    FROM {duck.PASSENGERS})"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows."""
    return rows.head(read_passengers(spark, data_dir), ID_COLUMN, 5)


HEAD_ROWS_SQL = f"SELECT * FROM {duck.PASSENGERS} ORDER BY passenger_id LIMIT 5"


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten rows."""
    return rows.tail(read_passengers(spark, data_dir), ID_COLUMN, 10)


TAIL_ROWS_SQL = f"SELECT * FROM {duck.PASSENGERS} ORDER BY passenger_id DESC LIMIT 10"


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows with their row indices."""
    return rows.preview(read_passengers(spark, data_dir), ID_COLUMN, 5)


PREVIEW_ROWS_SQL = f"""
SELECT * EXCLUDE (n) FROM {_INDEXED_PASSENGERS_SQL} WHERE row_index < 5 OR row_index >= n - 5"""


def sample_rows(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a random sample of five rows."""
    return rows.sample(read_passengers(spark, data_dir), ID_COLUMN, 5, seed)


def row_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sex of the first, middle and last passengers."""
    passengers_df = read_passengers(spark, data_dir).select(ID_COLUMN, "sex")
    n_rows = passengers_df.count()
    return rows.select_rows_by_position(
        passengers_df, ID_COLUMN, [0, n_rows // 2, n_rows - 1]
    )


ROW_AT_POSITION_SQL = f"""
SELECT row_index, passenger_id, sex FROM {_INDEXED_PASSENGERS_SQL} WHERE row_index IN (0, n // 2, n - 1)"""
