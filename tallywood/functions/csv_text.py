"""SQL expressions for strict RFC 4180 CSV parsing.

Spark's CSV reader is lenient about malformed quoting and supports only one null token. These
expressions validate the input so that invalid records can be quarantined with a reason. All regex
quantifiers are possessive, so matching takes linear time and constant stack space regardless of
field or file length.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from tallywood.functions.sql import Sql, literal

# The strings that pandas treats as missing values in CSV files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED = r'(?:"[^"]*+")++'
_FIELD_AND_COMMA = rf'\G({_QUOTED}|[^",]*+),'
_FIELD_IN_FILE = rf'(?:{_QUOTED}|[^",\n]*+)'
_WELL_QUOTED_FILE = rf"\A(?:{_FIELD_IN_FILE}(?:,|\r?\n))*+{_FIELD_IN_FILE}\z"
_RECORD_AND_ENDING = rf'\G((?:[^"\r\n]++|\r(?!\n)|{_QUOTED})*+)(?:\r?\n|\z)'
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_BOOLEAN = r"\A(?i:true|false)\z"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def is_blank(record: Sql) -> Sql:
    """Check whether a record is empty or contains only spaces."""
    return f"(ltrim({record}) = '')"


def split_raw_fields(record: Sql) -> Sql:
    """Split a record into fields, preserving quotes and stopping at the first malformed field."""
    return f"regexp_extract_all(concat({record}, ','), {literal(_FIELD_AND_COMMA)}, 1)"


def is_fully_parsed(fields: Sql, record: Sql) -> Sql:
    """Check whether `split_raw_fields` consumed the whole record, meaning its quoting is valid."""
    return f"(concat_ws(',', {fields}) = {record})"


def unquoted(field: Sql) -> Sql:
    """Strip a raw field's enclosing quotes, if any, and unescape doubled quotes."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unescaped}, {field})"""


def header_names(record: Sql) -> Sql:
    """Parse a header record into an array of column names."""
    return f"transform({split_raw_fields(record)}, field -> {unquoted('field')})"


def unless_null_token(text: Sql) -> Sql:
    """Return the text, or null if it is one of `NULL_TOKENS`."""
    return f"IF({text} IN ({', '.join(map(literal, NULL_TOKENS))}), NULL, {text})"


def typed(text: Sql, data_type: DataType) -> Sql:
    """Cast the text to `data_type`, returning null if it is invalid for that type."""
    if isinstance(data_type, StringType):
        return text
    cast_expr = f"try_cast({text} AS {data_type.simpleString()})"
    patterns_by_type = {
        IntegralType: _INTEGER,
        FractionalType: _NUMBER,
        BooleanType: _BOOLEAN,
    }
    for type_class, pattern in patterns_by_type.items():
        if isinstance(data_type, type_class):
            return f"IF({text} RLIKE {literal(pattern)}, {cast_expr}, NULL)"
    return cast_expr


def strip_byte_order_mark(text: Sql) -> Sql:
    """Remove the leading byte order mark (BOM) from a file's text, if present."""
    return f"IF(startswith({text}, {literal(_BYTE_ORDER_MARK)}), substr({text}, 2), {text})"


def is_well_quoted_file(text: Sql) -> Sql:
    """Check whether every field in a file has valid quoting."""
    return f"({text} RLIKE {literal(_WELL_QUOTED_FILE)})"


def file_records(text: Sql) -> Sql:
    """Split a file with valid quoting into non-blank records, preserving quoted line breaks."""
    records = f"regexp_extract_all({text}, {literal(_RECORD_AND_ENDING)}, 1)"
    return f"filter({records}, entry -> NOT {is_blank('entry')})"
