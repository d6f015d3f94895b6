"""Streaming updates to the rules and ledger, tolerating late, out-of-order and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.joins import prepare_lookup
from tallyloom.operators.patches import LEDGER_PATCH_SPEC
from tallyloom.operators.rule_requests import (
    REQUEST_COLUMNS,
    RuleReplay,
    validate_requests,
)
from tallyloom.parallelism import run_concurrently
from tallyloom.schemas import LEDGER, RULE_FIELDS, RULES
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.runner import Feed, start_stream, stream_of
from tallyloom.updates import patch_ledger


def follow_rule_requests(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Maintain the rule table as its initial state plus all requests, applied in event-time order.

    A late request can change the outcome of later ones. Valid requests are therefore logged, and
    the rules that a batch references are replayed from their baseline; other rules are unchanged.
    A rule edited outside the stream takes that edit as its new baseline, which supersedes all
    requests received for the rule up to that point.
    """
    rules = warehouse.table(RULES)
    initial_rules = warehouse.table("initial_rules")
    request_log = warehouse.table("seen_rule_requests")
    rejected_requests = warehouse.table("rejected_rule_requests")
    if not initial_rules.is_written():
        initial_rules.replace(rules.read())

    def merge_batch(requests: DataFrame, batch_name: str) -> None:
        validated = materialize(validate_requests(requests).drop("change"))
        rejected_requests.append(
            validated.filter(col("reason").isNotNull()), batch_name
        )
        valid_requests = validated.filter(col("reason").isNull()).select(
            *REQUEST_COLUMNS
        )
        new_requests = request_log.append(
            valid_requests.withColumn("run", lit(batch_name)), batch_name
        )
        if (last_tag := rules.last_tag()) is not None and stream_of(
            last_tag
        ) != stream_of(batch_name):
            prior_requests = request_log.read().filter(
                ~col("run").eqNullSafe(batch_name)
            )
            initial_rules.replace(
                _rebase_on_external_edits(
                    initial_rules.read(), prior_requests, rules.read()
                ),
                batch_name,
            )
        affected_ids = prepare_lookup(new_requests.select("rule_id").distinct())
        baselines = initial_rules.read().join(affected_ids, "rule_id", "left_semi")
        history = request_log.read().join(affected_ids, "rule_id", "left_semi")
        unaffected_rules = rules.read().join(affected_ids, "rule_id", "left_anti")
        rules.replace(
            unaffected_rules.unionByName(_replay_requests(baselines, history)),
            batch_name,
        )

    requests = feed.rows(warehouse, "rule_requests")
    return start_stream(
        requests, merge_batch, warehouse.path("progress/rule_requests"), feed.interval
    )


def _request_order() -> Column:
    return struct("requested_at", "request_id")


def _replay_requests(baselines: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the requests that are newer than each rule's baseline and return the final rules."""
    cutoffs = baselines.select("rule_id", "as_of").dropna()
    with_cutoffs = requests.join(cutoffs, "rule_id", "left")
    newer_requests = with_cutoffs.filter(
        col("as_of").isNull() | (_request_order() > col("as_of"))
    )
    existing_rules = baselines.filter(~col("is_absent").eqNullSafe(True))
    return RuleReplay(
        existing_rules, newer_requests.select(*REQUEST_COLUMNS)
    ).final_rules()


def _rebase_on_external_edits(
    baselines: DataFrame, requests: DataFrame, rules: DataFrame
) -> DataFrame:
    """Reset the baseline of each rule whose current state differs from its replayed state."""

    def select_state(df: DataFrame, alias: str) -> DataFrame:
        return df.select("rule_id", struct(*RULE_FIELDS).alias(alias))

    expected = select_state(_replay_requests(baselines, requests), "expected")
    compared = select_state(rules, "found").join(expected, "rule_id", "full")
    latest_requests = requests.groupBy("rule_id").agg(
        F.max(_request_order()).alias("as_of")
    )
    edited_rules = materialize(
        compared.filter(~col("found").eqNullSafe(col("expected")))
        .join(latest_requests, "rule_id", "left")
        .select("rule_id", "found.*", col("found").isNull().alias("is_absent"), "as_of")
    )
    return baselines.join(edited_rules, "rule_id", "left_anti").unionByName(
        edited_rules
    )


def follow_ledger_patches(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Merge patches into the ledger, keeping the latest value for each field.

    Each batch rewrites only the month partitions that it changes.
    """
    ledger = warehouse.table(LEDGER)
    applied_patches = warehouse.table("applied_ledger_patches")
    rejected_patches = warehouse.table("rejected_ledger_patches")

    def merge_batch(patches: DataFrame, batch_name: str) -> None:
        validated = materialize(LEDGER_PATCH_SPEC.check(patches))
        targets = patch_ledger(ledger, validated, applied_patches.read(), batch_name)
        # Log patches only after the ledger write, so none is recorded as applied prematurely.
        accepted = validated.filter(col("reason").isNull()).join(
            targets, "txn_id", "left_semi"
        )
        run_concurrently(
            warehouse.spark,
            lambda: applied_patches.append(accepted.drop("reason"), batch_name),
            lambda: rejected_patches.append(
                LEDGER_PATCH_SPEC.rejected(validated, targets), batch_name
            ),
        )

    patches = feed.rows(warehouse, "ledger_patches")
    return start_stream(
        patches, merge_batch, warehouse.path("progress/ledger_patches"), feed.interval
    )
