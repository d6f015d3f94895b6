"""Clean raw statement rows into transactions. All transformations are row-wise, with no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, upper, when

from tallyloom.functions.amounts import parse_amount
from tallyloom.functions.dates import day_first, settlement_month, settlement_period
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.fields import clean_bank, clean_doc_type, clean_owner
from tallyloom.functions.text import base_name, clean_description, null_if_empty, strip
from tallyloom.schemas import (
    PENDING,
    ROW_ID,
    STATEMENT_FIELDS,
    STATUS,
    TRANSACTION_FIELDS,
)

# The extractor adds a line with this text when a statement's lines do not sum to its printed total.
RECONCILIATION_MARKER = "RECONCILIATION_DIFFERENCE"

SHORT_ROW = "short_row"
RECONCILIATION = "reconciliation"
BAD_AMOUNT = "bad_amount"
ACCEPTED = "accepted"

FIELD_CLEANERS: dict[str, Callable[[Column], Column]] = {
    "bank": clean_bank,
    "doc_type": clean_doc_type,
    "owner": clean_owner,
    "extraction_date": day_first,
    "payment_date": lambda date: null_if_empty(day_first(date)),
}


def trim_statement_fields(df: DataFrame) -> DataFrame:
    """Trim the ten statement fields and add the source file name."""
    return df.select(
        *ROW_ID,
        base_name(col("file_path")).alias("source_file"),
        *[strip(col(field)).alias(field) for field in STATEMENT_FIELDS],
    )


def validate_rows(df: DataFrame) -> DataFrame:
    """Add a ``grade`` column holding either ``accepted`` or the first rejection reason.

    Also adds the parsed ``value`` and ``clean_description`` columns used by the checks.
    """
    parsed = with_columns_once(
        df,
        value=parse_amount(col("amount")),
        clean_description=clean_description(col("description")),
    )
    has_missing_fields = greatest(*[col(field).isNull() for field in STATEMENT_FIELDS])
    validation_status = (
        when(has_missing_fields, SHORT_ROW)
        .when(
            upper("clean_description").contains(RECONCILIATION_MARKER), RECONCILIATION
        )
        .when(col("value").isNull(), BAD_AMOUNT)
        .otherwise(ACCEPTED)
    )
    return parsed.withColumn("grade", validation_status)


def validation_counts() -> list[Column]:
    """Return aggregates over validated rows: the total count and a count per rejection reason."""
    return [
        count("grade").alias("records"),
        count_if(col("grade") == SHORT_ROW).alias("short_rows"),
        count_if(col("grade") == RECONCILIATION).alias("reconciliation_rows"),
        count_if(col("grade") == BAD_AMOUNT).alias("bad_amounts"),
    ]


def with_clean_fields(df: DataFrame) -> DataFrame:
    """Normalise the bank, document type, owner, extraction date and payment date."""
    return df.withColumns(
        {name: clean(col(name)) for name, clean in FIELD_CLEANERS.items()}
    )


def with_settlement_period(
    df: DataFrame, installment_col: str, doc_type: Column
) -> DataFrame:
    """Set ``settlement_period`` from ``date``, an installment column and a cleaned ``doc_type``."""
    month = settlement_month(col("date"), col(installment_col), doc_type)
    with_month = df.withColumn("_month", month)
    return with_month.withColumn(
        "settlement_period", settlement_period(col("_month"))
    ).drop("_month")


def get_accepted_transactions(validated: DataFrame, *extra_columns: str) -> DataFrame:
    """Return accepted rows as pending transactions, even if the date or installment is invalid."""
    accepted = with_clean_fields(validated.filter(col("grade") == ACCEPTED))
    transactions = with_settlement_period(
        accepted, "installments", col("doc_type")
    ).withColumns(
        {
            "date": strip(col("date")),
            "description": col("clean_description"),
            "installment": strip(col("installments")),
            "category": strip(col("category")),
            "subcategory": lit(None).cast("string"),
            STATUS: lit(PENDING),
            "source_file": base_name(col("file_path")),
        }
    )
    return transactions.select(*ROW_ID, *TRANSACTION_FIELDS, *extra_columns)


def clean_transactions(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert statement rows to pending transactions, dropping rows that fail validation."""
    return get_accepted_transactions(validate_rows(df), *extra_columns)


def is_malformed() -> Column:
    """Check whether a validated row is malformed. Reconciliation lines are expected, not errors."""
    return col("grade").isin(SHORT_ROW, BAD_AMOUNT)


def get_malformed_rows(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine, each with its rejection ``reason``."""
    return validated.filter(is_malformed()).select(
        *ROW_ID,
        col("grade").alias("reason"),
        strip(col("amount")).alias("amount"),
        strip(col("description")).alias("description"),
    )
