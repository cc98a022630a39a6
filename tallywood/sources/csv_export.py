"""Export tables as RFC 4180 CSV files and read them back losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tallywood.functions.csv_text import unless_null_token
from tallywood.functions.sql import quoted
from tallywood.operators.gaps import nan_to_null
from tallywood.storage import join_path, escape_glob, require_safe_to_overwrite

# Multiline CSV files are not splittable on read, so cap the size of each file.
MAX_RECORDS_PER_FILE = 2_000_000

# Spark's defaults would escape with backslashes, trim whitespace, drop quoted NUL characters and
# truncate timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV part files to `folder/name`, overwriting previous output, and read them back.

    Every file has a header, and missing values are written as empty fields.
    """
    path = join_path(folder, name)
    require_safe_to_overwrite(df.sparkSession, path)
    writer = nan_to_null(df).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    # Quote single-column output, otherwise a null becomes a blank line, which readers skip.
    writer.csv(path, mode="overwrite", quoteAll=len(df.columns) == 1)
    return read_export(df.sparkSession, escape_glob(path), df.schema)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files of any size, failing fast on malformed records."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
    return reader.csv(path, schema).selectExpr(
        *(
            (
                f"{unless_null_token(quoted(field.name))} AS {quoted(field.name)}"
                if isinstance(field.dataType, StringType)
                else quoted(field.name)
            )
            for field in schema
        )
    )
