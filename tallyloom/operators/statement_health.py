"""Data quality reports on incoming statements: dropped rows, duplicates and spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.amounts import (
    grouped_amount,
    grouped_decimal_mark,
    sum_or_zero,
)
from tallyloom.functions.dates import utc_day
from tallyloom.functions.fields import clean_bank
from tallyloom.operators.cleaning import (
    ACCEPTED,
    BAD_AMOUNT,
    FIELD_CLEANERS,
    RECONCILIATION,
    validation_counts,
    validate_rows,
)
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import SaltedGroups
from tallyloom.schemas import ROW_ID, TRANSACTION_KEY
from tallyloom.sources.scratch import materialize


def count_field_spellings(raw_rows: DataFrame, *fields: str) -> DataFrame:
    """Count rows per raw value (``written``) of each field, alongside its ``cleaned`` value."""
    by_raw_value = raw_rows.unpivot([], list(fields), "field", "written").groupBy(
        "field", "written"
    )
    cleaned_values = [
        when(col("field") == field, FIELD_CLEANERS[field](col("written")))
        for field in fields
    ]
    return by_raw_value.agg(count("*").alias("row_count")).select(
        "field", "written", coalesce(*cleaned_values).alias("cleaned"), "row_count"
    )


def daily_intake(raw_rows: DataFrame) -> DataFrame:
    """Count rows by validation result per upload day and bank. Supports streaming DataFrames."""
    return (
        validate_rows(raw_rows)
        .groupBy(
            utc_day(col("uploaded_at")).alias("upload_day"),
            clean_bank(col("bank")).alias("bank"),
        )
        .agg(*validation_counts(), count_if(col("grade") == ACCEPTED).alias("accepted"))
    )


def summarize_file_outcomes(
    files: DataFrame, validated: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Report each file's ``status`` and how many of its records an ingest would drop or insert."""
    combined = (
        files.select("file_path", "status")
        .unionByName(validated.select("file_path", "grade"), allowMissingColumns=True)
        .unionByName(outcomes.select("file_path", "outcome"), allowMissingColumns=True)
    )
    return combined.groupBy("file_path").agg(
        F.max("status").alias("status"),
        *validation_counts(),
        count_if(col("outcome") == "in_ledger").alias("already_stored"),
        count_if(col("outcome") == "repeat").alias("repeats"),
        count_if(col("outcome") == "new").alias("inserted"),
    )


def summarize_unreconciled_amounts(raw_rows: DataFrame) -> DataFrame:
    """For each file with reconciliation lines, compare their total to the accepted volume."""
    is_reconciliation = col("grade") == RECONCILIATION
    file_totals = (
        validate_rows(raw_rows)
        .groupBy("file_path")
        .agg(
            count_if(is_reconciliation).alias("markers"),
            count_if(is_reconciliation & col("value").isNull()).alias("unreadable"),
            sum_or_zero(when(is_reconciliation, F.abs("value"))).alias("gap"),
            sum_or_zero(when(col("grade") == ACCEPTED, F.abs("value"))).alias("volume"),
        )
    )
    return file_totals.filter(col("markers") > 0).withColumn(
        "gap_share", try_divide("gap", "volume")
    )


def find_recoverable_amounts(raw_rows: DataFrame) -> DataFrame:
    """Find rejected rows whose amount is valid apart from its thousands separators."""
    rejected = validate_rows(raw_rows).filter(col("grade") == BAD_AMOUNT)
    return rejected.select(
        *ROW_ID,
        grouped_amount(col("amount")).alias("value"),
        grouped_decimal_mark(col("amount")).alias("decimal_mark"),
    ).filter(col("decimal_mark").isNotNull())


def group_overlapping_files(transactions: DataFrame) -> DataFrame:
    """Group files that share transactions, directly or transitively, into connected components.

    Each file containing a transaction gets an edge to the first such file, rather than to every
    other one.
    """
    by_key = SaltedGroups(
        transactions.select(*ROW_ID, *TRANSACTION_KEY), TRANSACTION_KEY, ROW_ID
    )
    row_id = struct(*ROW_ID)
    edges = materialize(
        by_key.join_back(by_key.agg(F.min(row_id).alias("first")))
        .groupBy("file_path", col("first.file_path").alias("first_file"))
        .agg(count_if(col("first") == row_id).alias("first_copies"))
    )
    components = connected_components(edges.select("file_path", "first_file"))
    files = (
        edges.groupBy("file_path")
        .agg(F.sum("first_copies").alias("first_copies"))
        .join(components, col("file_path") == col("node"), "left")
        .withColumn("group_id", coalesce("root", "file_path"))
    )
    by_group = SaltedGroups(files, ["group_id"], ["file_path"])
    group_totals = by_group.agg(
        count("*").alias("group_files"),
        F.sum("first_copies").alias("group_transactions"),
    )
    members = by_group.join_back(group_totals)
    return members.select("file_path", "group_id", "group_files", "group_transactions")
