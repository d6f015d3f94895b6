"""Jobs that validate and parse the archived statement files."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.ingest import IngestRun, IngestTables
from tallyloom.operators.cleaning import (
    clean_transactions,
    validate_rows,
    trim_statement_fields,
)
from tallyloom.operators.dedup import TransactionBatch, get_dedup_outcomes
from tallyloom.operators.statement_health import summarize_file_outcomes
from tallyloom.plans.inputs import open_ledger
from tallyloom.sources.archive import parse_archive
from tallyloom.sources.scratch import materialize_as_table
from tallyloom.sources.statement_files import (
    check_files,
    get_column_positions,
    select_data_records,
)
from tallyloom.sources.statement_folder import ScanResult
from tallyloom.sources.warehouse import Warehouse, read_table


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file can be ingested and, if not, why it would be skipped."""
    return check_files(read_table(spark, data_dir, "statement_files"))


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column position of each statement field in every valid file."""
    return get_column_positions(read_table(spark, data_dir, "statement_files"))


def scan_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the statement folder as string columns, recording invalid files in ``skipped_files``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    scan = warehouse.statement_folder().scan()
    IngestRun(IngestTables.of(warehouse)).report_skipped(scan.files)
    return trim_statement_fields(scan.records)


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the transactions of all valid files into one ingest batch, keeping duplicates."""
    records_df = select_data_records(
        parse_archive(read_table(spark, data_dir, "statement_files"))
    )
    return clean_transactions(records_df)


def reject_malformed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write records with missing fields or an unparseable amount to ``quarantined_rows``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    records_df = select_data_records(parse_archive(warehouse.read("statement_files")))
    return IngestRun(IngestTables.of(warehouse)).quarantine(validate_rows(records_df))


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records by outcome, as a dry run of the ingest."""
    archive_df = read_table(spark, data_dir, "statement_files")
    scan = ScanResult.of(materialize_as_table(parse_archive(archive_df)))
    batch = TransactionBatch.of_keys(clean_transactions(scan.records))
    outcomes_df = get_dedup_outcomes(
        batch, open_ledger(spark, data_dir).read(batch.months)
    )
    return summarize_file_outcomes(scan.files, validate_rows(scan.records), outcomes_df)
