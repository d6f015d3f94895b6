"""Spending reports built from the ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import installments, merchants, spending
from tallyloom.plans.inputs import read_ledger
from tallyloom.schemas import LEDGER
from tallyloom.sources.exports import write_csv
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def period_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up amounts by month, category and subcategory, with subtotals and a grand total."""
    return spending.build_category_rollup(read_ledger(spark, data_dir))


def category_month_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each owner's spending by category and month as CSV under ``exports``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    pivot_df = materialize(spending.build_yearly_pivot(warehouse.read(LEDGER)))
    export_dir = warehouse.export_folder("category_month_sheet")
    write_csv(pivot_df, export_dir)
    log.info("wrote the sheet to %s", export_dir)
    return pivot_df


def account_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly outflows and inflows per account, with running totals."""
    return spending.compute_cash_flow(read_ledger(spark, data_dir))


def card_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total each credit card bill and the portion carried over from earlier purchases."""
    return spending.summarize_card_bills(read_ledger(spark, data_dir))


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct credit card purchases from their installments."""
    return installments.get_installment_plans(read_ledger(spark, data_dir))


def future_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the remaining installments due per card and month."""
    return installments.forecast_remaining_installments(
        installments.get_installment_plans(read_ledger(spark, data_dir))
    )


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: the same amount charged for at least three consecutive months."""
    return spending.detect_subscriptions(read_ledger(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to the charge it refunds within a 60-day lookback window."""
    return spending.match_refunds(read_ledger(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten merchants in each category by charge count."""
    return merchants.get_top_merchants_by_category(read_ledger(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier charges that exceed five times the merchant's median charge."""
    return merchants.find_outlier_charges(read_ledger(spark, data_dir))


def merchant_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map merchant name variants to a canonical name, their most frequent spelling."""
    return merchants.group_merchant_variants(read_ledger(spark, data_dir))
