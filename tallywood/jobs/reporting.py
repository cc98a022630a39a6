"""Generate five CSV reports on the labelled passengers, without imputing missing values."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallywood.frames import is_numeric, union_all
from tallywood.functions.sql import column_list, literal, quoted, inline_rows
from tallywood.jobs.loading import ROW_ORDER, labelled_rows
from tallywood.jobs.options import Options
from tallywood.operators.correlation import correlation_matrix
from tallywood.operators.gaps import missing_report
from tallywood.operators.profile import describe
from tallywood.operators.rates import rate_by_bin, rate_by_group
from tallywood.passengers import AGE_BINS, COLUMNS, LABEL_COLUMN, MEASURE_COLUMNS
from tallywood.session import run_concurrently
from tallywood.sources.csv_export import write_csv

# Maps operator output columns to the headers that report consumers expect, where they differ.
HEADERS = {
    "column_name": "column",
    "n_values": "count",
    "n_unique": "unique",
    "top_value": "top",
    "top_freq": "freq",
    "min_value": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max_value": "max",
    "bin": "AgeBin",
    "positives": "survived",
    "rate": "survival_rate",
}


class Report(NamedTuple):
    """A report's compute function and its number of leading key columns."""

    compute: Callable[[DataFrame], DataFrame]
    n_keys: int = 1


REPORTS = {
    "basic_statistics": Report(
        lambda df: describe(df, COLUMNS, ROW_ORDER).drop("missing_count")
    ),
    "missing_values": Report(lambda df: missing_report(df.drop(ROW_ORDER))),
    "survival_by_sex_class": Report(
        lambda df: rate_by_group(df, ["sex", "pclass"], LABEL_COLUMN), 2
    ),
    "age_distribution": Report(
        lambda df: rate_by_bin(df, "age", AGE_BINS, LABEL_COLUMN).drop("bin_index")
    ),
    "correlation_matrix": Report(lambda df: correlation_matrix(df, MEASURE_COLUMNS)),
}


def run(
    spark: SparkSession, train_input: str, output_dir: str, options: Options = Options()
) -> DataFrame:
    """Write the five reports, then read them back and return one row per cell."""

    def write_report(df: DataFrame, name: str) -> DataFrame:
        return write_csv(
            REPORTS[name].compute(df).withColumnsRenamed(HEADERS), output_dir, name
        )

    with labelled_rows(spark, train_input, output_dir, options) as train_df:
        report_dfs = run_concurrently(
            spark, *(partial(write_report, train_df, name) for name in REPORTS)
        )
    return _unpivot_reports(dict(zip(REPORTS, report_dfs)))


def _unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    unpivoted_dfs = []
    for name, report in reports.items():
        n_keys = REPORTS[name].n_keys
        cells = inline_rows(
            {
                "field_name": literal(field.name),
                "number_value": f"double({quoted(field.name) if is_numeric(field) else 'NULL'})",
                "text_value": f"string({'NULL' if is_numeric(field) else quoted(field.name)})",
            }
            for field in report.schema[n_keys:]
        )
        row_key = f"concat_ws('|', {column_list(report.columns[:n_keys])}) AS row_key"
        unpivoted_dfs.append(
            report.selectExpr(f"{literal(name)} AS report", row_key, cells)
        )
    return union_all(unpivoted_dfs)
