"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.cleaning import clean_transactions
from tallyloom.operators.rule_requests import RuleReplay
from tallyloom.schemas import LEDGER, RULES
from tallyloom.sources.stored_table import StoredTable
from tallyloom.sources.warehouse import existing_table, read_table


def open_ledger(spark: SparkSession, data_dir: str) -> StoredTable:
    """Open the ledger table, for jobs that read only a subset of its partitions."""
    return existing_table(spark, data_dir, LEDGER)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RULES)


def read_statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the *row feed*: statement rows that arrive already split into fields."""
    return read_table(spark, data_dir, "statement_rows")


def read_batch(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the row feed and return it as cleaned transactions."""
    return clean_transactions(read_statement_rows(spark, data_dir), *extra_columns)


def replay_requests(spark: SparkSession, data_dir: str) -> RuleReplay:
    return RuleReplay(
        read_rules(spark, data_dir), read_table(spark, data_dir, "rule_requests")
    )
