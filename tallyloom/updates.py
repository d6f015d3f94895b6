"""Updates to stored tables: ledger reviews, ledger patches and rule table requests.

Each update is a single atomic write that leaves unaffected partitions untouched.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, struct, when

from tallyloom.operators.classification import Classifier
from tallyloom.operators.joins import prepare_lookup, estimate_row_bytes
from tallyloom.operators.patches import LEDGER_PATCH_SPEC
from tallyloom.operators.rule_requests import RuleReplay
from tallyloom.schemas import LEDGER, PATCHABLE_FIELDS, RULES
from tallyloom.settings import MAX_BROADCAST_BYTES
from tallyloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)
from tallyloom.sources.stored_table import StoredTable
from tallyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def classify_pending_rows(ledger: StoredTable, classifier: Classifier) -> DataFrame:
    """Classify the pending rows and return them as stored. No other row is read or written."""
    reviewed = classifier.review_pending(
        ledger.read(pending=True).drop("classified_by")
    )
    stored = ledger.replace_pending(
        reviewed.withColumnRenamed("rule_id", "classified_by")
    )
    counts = compute_metrics(stored, matched=count("classified_by"), pending=count("*"))
    log.info("a rule matched %(matched)d of %(pending)d pending transactions", counts)
    return stored


def patch_ledger(
    ledger: StoredTable,
    validated_patches: DataFrame,
    applied_patches: DataFrame | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Apply materialized, validated patches; return ``txn_id`` and ``patches_applied`` per target.

    The month cannot be derived from an id, so one column-pruned scan locates the target rows. Only
    months in which a value actually changes are then read in full and rewritten.
    ``applied_patches`` prevents older, late-arriving patches from overwriting newer field values.
    """
    txn_ids = prepare_lookup(
        validated_patches.filter(col("reason").isNull()).select("txn_id").distinct()
    )
    fields = struct(*PATCHABLE_FIELDS)
    targets = (
        ledger.read().join(txn_ids, "txn_id", "left_semi").withColumn("before", fields)
    )
    prior_patches = (
        None
        if applied_patches is None
        else applied_patches.join(txn_ids, "txn_id", "left_semi")
    )
    patched = LEDGER_PATCH_SPEC.apply(targets, validated_patches, prior_patches).select(
        "txn_id",
        "patches_applied",
        when(fields != col("before"), fields).alias("after"),
        when(fields != col("before"), ledger.month()).alias("changed_month"),
    )
    patched, metrics = materialize_with_metrics(
        patched, months=collect_set("changed_month"), size=F.sum(estimate_row_bytes())
    )
    can_broadcast = (metrics["size"] or 0) <= MAX_BROADCAST_BYTES.of(ledger.spark)
    patched = patched.hint("broadcast" if can_broadcast else "merge")
    if metrics["months"]:
        changes = patched.select("txn_id", "after")
        month_rows = ledger.read(metrics["months"]).join(changes, "txn_id", "left")
        new_values = {
            field: coalesce("after", fields)[field] for field in PATCHABLE_FIELDS
        }
        is_grouped = can_broadcast and ledger.is_partitioned()
        ledger.replace_months(
            month_rows.withColumns(new_values).drop("after"), tag, is_grouped
        )
    return patched.select("txn_id", "patches_applied")


def apply_patch_log(
    warehouse: Warehouse, patches: DataFrame, tag: str | None = None
) -> DataFrame:
    """Validate raw patches, apply them with :func:`patch_ledger` and quarantine rejects once."""
    validated_patches = materialize(LEDGER_PATCH_SPEC.check(patches))
    patched = patch_ledger(warehouse.table(LEDGER), validated_patches, tag=tag)
    rejected_table = warehouse.table("rejected_ledger_patches")
    rejected = LEDGER_PATCH_SPEC.rejected(validated_patches, patched)
    rejected_table.append(
        rejected.join(rejected_table.read(), "patch_id", "left_anti"), tag
    )
    return patched


def apply_request_log(
    warehouse: Warehouse, requests: DataFrame, tag: str | None = None
) -> DataFrame:
    """Apply rule requests in time order, quarantine the rejected ones, and return the rules."""
    replay = RuleReplay(warehouse.table(RULES).read(), requests)
    quarantine_requests(warehouse, requests, replay.rejected())
    return warehouse.table(RULES).replace(replay.final_rules(), tag)


def quarantine_requests(
    warehouse: Warehouse, requests: DataFrame, rejected: DataFrame
) -> None:
    """Record rejected requests. A request's first outcome is final, so reruns are idempotent."""
    rejected_table = warehouse.table("rejected_rule_requests")
    answered_table = warehouse.table("answered_rule_requests")
    processed_ids = answered_table.read().union(
        rejected_table.read().select("request_id")
    )
    rejected_table.append(rejected.join(processed_ids, "request_id", "left_anti"))
    answered_table.append(
        requests.select("request_id").join(
            answered_table.read(), "request_id", "left_anti"
        )
    )
