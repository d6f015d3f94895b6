"""Jobs that apply classification rules to transactions or measure rule coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lower

from tallyloom.operators import merchants, rule_analysis, rule_suggestions
from tallyloom.operators.classification import Classifier, classify_at_upload_time
from tallyloom.plans.inputs import (
    open_ledger,
    read_batch,
    read_ledger,
    read_rules,
    replay_requests,
)
from tallyloom.schemas import (
    LEDGER,
    PATCHABLE_FIELDS,
    ROW_ID,
    RULES,
    TRANSACTION_FIELDS,
)
from tallyloom.sources.warehouse import Warehouse
from tallyloom.updates import classify_pending_rows


def _read_unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Classifier(read_rules(spark, data_dir)).unmatched(
        read_ledger(spark, data_dir)
    )


def pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ledger transactions that are pending classification."""
    return (
        open_ledger(spark, data_dir)
        .read(pending=True)
        .select("txn_id", *TRANSACTION_FIELDS)
    )


def reclassify_pending(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify pending transactions, write the results, and return every row's classification.

    ``rule_id`` is the rule applied in this run; the stored ``classified_by`` column also retains
    the rules applied in earlier runs.
    """
    warehouse = Warehouse(spark, data_dir, out_dir)
    ledger_table = warehouse.existing_table(LEDGER)
    non_pending_df = ledger_table.read(pending=False).select(
        "txn_id", *PATCHABLE_FIELDS
    )
    reviewed_df = classify_pending_rows(ledger_table, Classifier(warehouse.read(RULES)))
    classified_df = reviewed_df.select(
        *non_pending_df.columns, col("classified_by").alias("rule_id")
    )
    return classified_df.unionByName(non_pending_df, allowMissingColumns=True)


def reclassify_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reclassify and overwrite the ledger using the current rules, and return the changed rows."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    ledger_df = warehouse.read(LEDGER).withColumns(
        {"old_category": col("category"), "old_subcategory": col("subcategory")}
    )
    classified_df = Classifier(warehouse.read(RULES)).classify(ledger_df)
    stored_df = warehouse.table(LEDGER).replace(
        classified_df.withColumn("classified_by", coalesce("rule_id", "classified_by"))
    )
    old_cols = ("old_category", "old_subcategory")
    new_cols = ("category", "subcategory")
    return stored_df.filter(array(*old_cols) != array(*new_cols)).select(
        "txn_id", "rule_id", *old_cols, *new_cols
    )


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the winning rule and the number of matching rules for each row in the row feed."""
    batch_df = read_batch(spark, data_dir)
    preview_df = Classifier(read_rules(spark, data_dir)).preview(batch_df)
    return preview_df.select(
        *ROW_ID, "rule_id", "matching_rules", "category", "subcategory"
    )


def apply_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row feed as full transactions, classified and marked reviewed, without writing."""
    batch_df = read_batch(spark, data_dir)
    return Classifier(read_rules(spark, data_dir)).review_pending(batch_df)


def classify_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row in the row feed using the rule versions in effect at its upload time."""
    batch_df = read_batch(spark, data_dir, "uploaded_at")
    replay = replay_requests(spark, data_dir)
    classified_df = classify_at_upload_time(batch_df, replay.versions())
    return classified_df.select(*ROW_ID, "rule_id", "category", "subcategory")


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending transactions that no rule matches."""
    pending_df = open_ledger(spark, data_dir).read(pending=True)
    unmatched_df = Classifier(read_rules(spark, data_dir)).unmatched(pending_df)
    lowercase_description = lower("description").alias("lowered")
    return unmatched_df.select(
        "txn_id", "description", lowercase_description, "category"
    )


def top_unmatched_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by number of unmatched transactions."""
    return merchants.get_top_merchants(_read_unmatched_transactions(spark, data_dir))


def suggest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to 20 single-word patterns by greedy set cover of the unmatched transactions."""
    return rule_suggestions.select_greedy_patterns(
        _read_unmatched_transactions(spark, data_dir)
    )


def approx_nearest_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched descriptions against rule patterns."""
    rules_df = read_rules(spark, data_dir)
    descriptions_df = read_ledger(spark, data_dir).select("description").distinct()
    return rule_suggestions.find_similar_rules(
        Classifier(rules_df).unmatched(descriptions_df), rules_df
    )


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions each rule matches and those for which it is the winning rule."""
    return rule_analysis.compute_rule_usage(
        read_ledger(spark, data_dir), read_rules(spark, data_dir)
    )


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions whose category depends on a tie-break between rules."""
    return rule_analysis.find_ambiguous_descriptions(
        read_ledger(spark, data_dir), read_rules(spark, data_dir)
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the category changes that applying the open rule requests would cause."""
    current_rules_df = read_rules(spark, data_dir)
    proposed_rules_df = replay_requests(spark, data_dir).final_rules()
    return rule_analysis.compute_change_impact(
        read_ledger(spark, data_dir), current_rules_df, proposed_rules_df
    )


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report classification progress and rule coverage per bank and settlement period."""
    return rule_analysis.coverage(
        read_ledger(spark, data_dir), read_rules(spark, data_dir)
    )
