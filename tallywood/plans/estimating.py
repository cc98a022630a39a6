"""Approximate profiles of the passenger table, for when exact profiling is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from tallywood.operators import sketches
from tallywood.passengers import TEXT_COLUMNS, read_passengers
from tallywood.sources.tables import write_table
from tallywood.storage import new_output_path


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns in a single scan, with approximate quartiles."""
    return sketches.approx_describe(read_passengers(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.approx_distinct_counts(read_passengers(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values in text columns, such as placeholder tickets, at 1% minimum support."""
    return sketches.frequent_values(
        read_passengers(spark, data_dir), TEXT_COLUMNS, 0.01
    )


def approx_route_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-route sketches, then estimate distinct tickets and median fare per route and overall."""
    sketches_df = write_table(
        sketches.group_sketches(
            read_passengers(spark, data_dir), ["route_id"], "ticket", "fare"
        ),
        output_dir or new_output_path(spark, "route_profile"),
        "route_sketches",
    )
    keyed_df = sketches_df.selectExpr(
        "*", "coalesce(string(route_id), 'none') AS route_key"
    )
    overall_df = sketches.combine_sketches(sketches_df).selectExpr(
        "'all' AS route_key", "*"
    )
    estimates_df = sketches.combine_sketches(keyed_df, ["route_key"]).unionByName(
        overall_df
    )
    return estimates_df.toDF(
        "route_key", "n_rows", "n_fares", "approx_tickets", "approx_median_fare"
    )
