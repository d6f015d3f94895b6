"""Parse statement files, given as ``(file_path, content)`` rows, into statement rows.

Spark's CSV reader applies a single header to all files, but every statement has its own. Files are
therefore parsed with column expressions, in a single pass regardless of the number of layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    is_valid_utf8,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import strip
from tallyloom.schemas import ROW_ID, STATEMENT_FIELDS

OK = "ok"
IGNORED = "ignored"
UNREADABLE = "unreadable"
UNFINISHED = "unfinished"
EMPTY = "empty"
HEADER_ROW_NO = 1

INSIDE_QUOTES = r'(?:[^"]++|"")*+'
FIELD_END = r"(?=[ \t\r]*+(?:[|\n]|\z))"
# A quoted value may only span lines if its closing quote ends the field. Otherwise one unbalanced
# quote would consume the valid records that follow it.
FIELD = rf'(?>"(?:[^"\n]++|"")*+"|"{INSIDE_QUOTES}"{FIELD_END})?+[^|\n]*+'
_RECORD = rf"(?!\r?\n|\z){FIELD}(?:\|{FIELD})*+"


def is_statement_file(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def decode_utf8(content: Column) -> Column:
    """Decode content as UTF-8 and strip any byte order mark. Return null for invalid UTF-8."""
    text = content.cast("string")
    start = when(text.startswith("\ufeff"), 2).otherwise(1)
    return when(is_valid_utf8(text), substr(text, start))


def ends_with_complete_record(content: Column) -> Column:
    """Return whether a file ends with a line feed that is not inside a quoted field."""
    text = content.cast("string")
    return text.endswith("\n") & ~text.rlike(rf'[|\n]"{INSIDE_QUOTES}\z')


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({INSIDE_QUOTES})"(.*)'
    unescaped = replace(regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, quoted_pattern, 2))
    return when(field.rlike(quoted_pattern), unquoted).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit("|")), lit(rf"({FIELD})\|"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, r"\|")
    )


def inspect_files(
    files_df: DataFrame, is_unfinished: Column | bool = False
) -> DataFrame:
    """Return each file's ``text``, statement field ``positions`` and validation ``status``."""
    is_statement = is_statement_file(col("file_path"))
    decoded_df = with_columns_once(
        files_df, text=when(is_statement, strip(decode_utf8(col("content"))))
    )
    header = _split_fields(regexp_extract("text", _RECORD, 0))
    headers_df = with_columns_once(
        decoded_df, names=transform(header, lambda name: lower(strip(name)))
    )

    missing_columns = array_except(lit(sorted(STATEMENT_FIELDS)), "names")
    status = (
        when(~is_statement, IGNORED)
        .when(col("content").isNull(), UNREADABLE)
        .when(lit(is_unfinished), UNFINISHED)
        .when(col("text").isNull(), "bad_encoding")
        .when(col("text") == "", EMPTY)
        .when(size(missing_columns) > 0, "missing_columns")
        .otherwise(OK)
    )
    # Search from the end so that the last occurrence of a duplicate column name is used.
    positions = [
        (size("names") - array_position(reverse("names"), field))
        .cast("int")
        .alias(field)
        for field in STATEMENT_FIELDS
    ]
    return headers_df.select(
        "file_path",
        "text",
        struct(*positions).alias("positions"),
        status.alias("status"),
        when(status == "missing_columns", array_join(missing_columns, ",")).alias(
            "missing_columns"
        ),
    )


def check_files(files_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` (``ok`` or the skip reason) and any ``missing_columns``."""
    return inspect_files(files_df).select("file_path", "status", "missing_columns")


def get_column_positions(files_df: DataFrame) -> DataFrame:
    """Return the 1-based column position of each statement field for every valid file."""
    valid_df = inspect_files(files_df).filter(col("status") == OK)
    return valid_df.select(
        "file_path",
        *[(col("positions")[field] + 1).alias(field) for field in STATEMENT_FIELDS],
    )


def parse_files(files_df: DataFrame, is_unfinished: Column | bool = False) -> DataFrame:
    """Return one header row per file, even if it has no header, and one row per data record.

    :func:`select_file_statuses` and :func:`select_data_records` split the result, so a single read
    of the files serves both. Fields are untrimmed, and null where a record has too few fields.
    """
    records = when(col("status") == OK, regexp_extract_all("text", lit(_RECORD), 0))
    records_df = inspect_files(files_df, is_unfinished).select(
        "file_path",
        "status",
        "missing_columns",
        "positions",
        posexplode_outer(records).alias("index", "record"),
    )
    row_no = (coalesce("index", lit(0)) + HEADER_ROW_NO).cast("long")
    return extract_fields(records_df.withColumn("row_no", row_no))


def extract_fields(records_df: DataFrame) -> DataFrame:
    """Split each ``record`` and select the statement fields using its file's ``positions``."""
    return with_columns_once(records_df, fields=_split_fields(col("record"))).select(
        *ROW_ID,
        "status",
        "missing_columns",
        *[
            get("fields", col("positions")[field]).alias(field)
            for field in STATEMENT_FIELDS
        ],
    )


def select_file_statuses(parsed_df: DataFrame) -> DataFrame:
    headers_df = parsed_df.filter(col("row_no") == HEADER_ROW_NO)
    return headers_df.select("file_path", "status", "missing_columns")


def is_data_record() -> Column:
    return col("row_no") > HEADER_ROW_NO


def select_data_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(is_data_record()).select(*ROW_ID, *STATEMENT_FIELDS)
