"""Jobs that compute approximate results using sketches."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import sketches
from tallyloom.operators.cleaning import clean_transactions
from tallyloom.plans.inputs import read_batch, read_ledger
from tallyloom.schemas import LEDGER
from tallyloom.sources.warehouse import Warehouse


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct transactions in the row feed, to size an ingestion run."""
    return sketches.estimate_distinct_counts(read_batch(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the charge amounts in each category."""
    return sketches.estimate_charge_quantiles(read_ledger(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that account for at least 0.1% of ledger rows."""
    return sketches.estimate_frequent_descriptions(read_ledger(spark, data_dir))


def approx_seen_before(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of ledger keys to ``ledger_key_filter`` and probe it with the row feed."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    bloom_filter_df = sketches.build_bloom_filter(warehouse.read(LEDGER))
    stored_filter_df = warehouse.table("ledger_key_filter").replace(bloom_filter_df)
    return sketches.probe_bloom_filter(
        clean_transactions(warehouse.read("statement_rows")), stored_filter_df
    )
