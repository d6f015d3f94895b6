"""Jobs that train and evaluate models on ledger data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyloom.learning.categories import CategoryModel, is_labelled
from tallyloom.learning.duplicates import MAX_DAYS_APART, score_pairs
from tallyloom.learning.forecast import forecast_spending
from tallyloom.learning.merchant_names import learn_names
from tallyloom.learning.rescans import MAX_DAYS_LATE, latest_verdicts, link_rescans
from tallyloom.parallelism import repartition_small_input
from tallyloom.plans.inputs import read_batch, read_ledger
from tallyloom.sources.warehouse import read_table


def learn_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled transactions and predict categories for unreviewed or uncategorised ones."""
    ledger_df = read_ledger(spark, data_dir)
    model = CategoryModel(ledger_df.filter(is_labelled()))
    predictions_df = model.predict(ledger_df.filter(~is_labelled()))
    return predictions_df.select("txn_id", "predicted_category", "confidence")


def evaluate_category_model(
    spark: SparkSession,
    data_dir: str,
    held_out_periods: tuple[str, ...] = ("10-2024", "11-2024", "12-2024"),
) -> DataFrame:
    """Return actual and predicted categories for settlement periods held out from training."""
    labelled_df = read_ledger(spark, data_dir).filter(is_labelled())
    is_held_out = col("settlement_period").isin(*held_out_periods).eqNullSafe(True)
    predictions_df = CategoryModel(labelled_df.filter(~is_held_out)).predict(
        labelled_df.filter(is_held_out)
    )
    actual_category = col("category").alias("actual_category")
    return predictions_df.select("txn_id", actual_category, "predicted_category")


def forecast_category_spend(
    spark: SparkSession,
    data_dir: str,
    first_period: str = "01-2023",
    history_months: int = 21,
) -> DataFrame:
    """Return forecast and actual spending per category for the quarter after the training window."""
    ledger_df = read_ledger(spark, data_dir)
    return forecast_spending(ledger_df, first_period, history_months, horizon=3)


def learn_duplicate_pairs(
    spark: SparkSession, data_dir: str, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Score candidate pairs in the row feed and the ledger as duplicates or distinct purchases."""
    batch_df = read_batch(spark, data_dir)
    return score_pairs(
        batch_df, repartition_small_input(read_ledger(spark, data_dir)), max_days_apart
    )


def learn_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the merchant name from each description, for use as a per-merchant rule pattern."""
    return learn_names(read_ledger(spark, data_dir))


def match_rescans(
    spark: SparkSession, data_dir: str, max_days_late: int = MAX_DAYS_LATE
) -> DataFrame:
    """Link each rescanned entry to the transaction it duplicates, and mark unmatched ones as new."""
    rescans_df = read_table(spark, data_dir, "rescanned_entries")
    labels_df = latest_verdicts(read_table(spark, data_dir, "pair_reviews"))
    return link_rescans(
        rescans_df, read_ledger(spark, data_dir), labels_df, max_days_late
    )


def evaluate_rescan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted links with manual review labels on a 25% holdout of rescanned entries."""
    rescans_df = read_table(spark, data_dir, "rescanned_entries")
    labels_df = latest_verdicts(read_table(spark, data_dir, "pair_reviews"))
    is_held_out = xxhash64("rescan_id") % 4 == 0
    links_df = link_rescans(
        rescans_df, read_ledger(spark, data_dir), labels_df.filter(~is_held_out)
    )
    predictions_df = links_df.select("rescan_id", col("txn_id").alias("linked_id"))
    is_linked = col("txn_id").eqNullSafe(col("linked_id")).alias("is_linked")
    evaluation_df = labels_df.filter(is_held_out).join(predictions_df, "rescan_id")
    return evaluation_df.select("rescan_id", "txn_id", "is_same", is_linked)
