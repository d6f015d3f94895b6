"""Expected counters for an ingest run, and reconciliation of rows staged by interrupted runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tallyloom.operators.classification import Classifier, is_pending
from tallyloom.operators.dedup import (
    TransactionBatch,
    prefilter_by_batch_keys,
    get_new_transactions,
)
from tallyloom.schemas import TRANSACTION_KEY


def compute_expected_counters(
    batch: TransactionBatch,
    ledger: DataFrame,
    backlog: DataFrame,
    classifier: Classifier,
) -> DataFrame:
    """Return one row with the expected counters for ingesting the cleaned ``batch``.

    ``ledger`` only needs to cover the batch's months; ``backlog`` holds all pending ledger rows.
    """
    total_read = batch.size
    new_transactions = get_new_transactions(batch.rows, ledger, total_read)
    new_rows = new_transactions.select("txn_id", "description", lit(True).alias("new"))
    # A run with an empty batch does not reclassify the backlog.
    backlog = backlog.filter(lit(total_read > 0))
    pending = new_rows.union(backlog.select("txn_id", "description", lit(False)))
    return classifier.with_winner(pending).agg(
        lit(total_read).cast("long").alias("total_read"),
        count_if("new").alias("total_inserted"),
        (total_read - count_if("new")).alias("total_discarded"),
        count("rule").alias("total_reclassified"),
        lit("success").alias("status"),
    )


def build_leftover_report(ledger: DataFrame, leftovers: DataFrame) -> DataFrame:
    """Count ledger rows, staged leftovers and leftovers not in the ledger, per bank and period."""
    group_cols = ("bank", "settlement_period")
    existing_keys = prefilter_by_batch_keys(ledger, leftovers).select(*TRANSACTION_KEY)
    found_keys = existing_keys.distinct().withColumn("found", lit(True))
    staged = (
        leftovers.groupBy(*TRANSACTION_KEY, *group_cols)
        .agg(count("*").alias("copies"))
        .join(found_keys, list(TRANSACTION_KEY), "left")
        .select(*group_cols, "copies", "found")
    )
    ledger_rows = ledger.select(
        *group_cols, is_pending().eqNullSafe(True).alias("pending")
    )
    staged_count = zeroifnull("copies")
    return (
        ledger_rows.unionByName(staged, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            count("pending").alias("ledger_rows"),
            count_if("pending").alias("pending_rows"),
            F.sum(staged_count).alias("leftovers"),
            F.sum(when(col("found"), 0).otherwise(staged_count)).alias(
                "leftovers_lost"
            ),
        )
    )
