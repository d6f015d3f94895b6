"""Apply a log of add, patch and delete requests to the rule table.

Whether a request is accepted depends on earlier requests, but no sequential processing is needed.
A rule exists if its latest valid add or delete is an add, and each field holds the value from the
latest accepted request that set it. Both are running maxima, which can be computed in parallel
across any number of tasks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, when

from tallyloom.functions.changes import (
    names_field,
    get_new_value,
    patch_validation_error,
    with_parsed_change,
)
from tallyloom.operators.joins import SaltedGroups
from tallyloom.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
)
from tallyloom.operators.patches import RULE_PATCH_SPEC
from tallyloom.schemas import RULE_FIELDS
from tallyloom.sources.scratch import materialize

ADD, PATCH, DELETE = "add", "patch", "delete"
ACCEPTED_OUTCOMES = ("created", "updated", "deleted")
REQUEST_COLUMNS = ("request_id", "requested_at", "kind", "rule_id", "body")

_ORDER_COLUMNS = ("requested_at", "request_id")


def is_kind(kind: str) -> Column:
    return col("kind") == kind


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests, adding the parsed ``change`` and a ``reason`` for invalid ones."""
    parsed = with_parsed_change(
        requests.distinct(), RULE_FIELDS, RULE_PATCH_SPEC.nullable
    )
    has_required_fields = names_field("description") & names_field("manual_category")
    reason = (
        when(is_kind(DELETE) | (is_kind(ADD) & has_required_fields), None)
        .when(is_kind(PATCH), patch_validation_error(RULE_FIELDS))
        .otherwise("invalid")
    )
    return parsed.withColumn("reason", reason)


def _running_latest(value: Column, condition: Column) -> RunningAggregate:
    return running_max(when(condition, struct(*_ORDER_COLUMNS, value.alias("value"))))


def _has_outcome(*outcomes: str) -> Column:
    return col("outcome").isin(*outcomes)


class RuleReplay:
    """Replays requests against a rule table, ordered by timestamp and then request ID."""

    def __init__(self, rules: DataFrame, requests: DataFrame):
        # Treat existing rules as adds with a null timestamp, so they sort before every request.
        change_fields = [
            struct(col(field).alias("value")).alias(field) for field in RULE_FIELDS
        ]
        existing = rules.select(
            "rule_id", lit(ADD).alias("kind"), struct(*change_fields).alias("change")
        )
        events = validate_requests(requests).unionByName(
            existing, allowMissingColumns=True
        )
        self._groups = OrderedGroups(events, ["rule_id"], _ORDER_COLUMNS)
        self._events = self._with_fields(self._with_outcome(self._groups.rows))

    def _with_outcome(self, events: DataFrame) -> DataFrame:
        is_valid_add_or_delete = col("reason").isNull() & ~is_kind(PATCH)
        with_prior_state = self._groups.before(
            events, existed=_running_latest(is_kind(ADD), is_valid_add_or_delete)
        )
        existed = col("existed.value")
        outcome = (
            when(col("reason").isNotNull(), col("reason"))
            .when(is_kind(DELETE), "deleted")
            .when(is_kind(ADD), when(existed, "duplicate_id").otherwise("created"))
            .otherwise(when(existed, "updated").otherwise("not_found"))
        )
        return with_prior_state.withColumn("outcome", outcome)

    def _with_fields(self, events: DataFrame) -> DataFrame:
        """Add the full rule state after each accepted add or patch, and flag new versions."""
        is_set = {
            field: _has_outcome("created")
            | (_has_outcome("updated") & names_field(field))
            for field in RULE_FIELDS
        }
        with_prior_state = self._groups.before(
            events,
            **{
                f"old_{field}": _running_latest(get_new_value(field), is_set[field])
                for field in is_set
            },
        )
        old_values = {field: col(f"old_{field}.value") for field in RULE_FIELDS}
        new_values = {
            field: when(is_set[field], get_new_value(field)).when(
                _has_outcome("updated"), old_values[field]
            )
            for field in RULE_FIELDS
        }
        has_changed = array(*new_values.values()) != array(*old_values.values())
        is_new_version = _has_outcome("created") | (
            _has_outcome("updated") & has_changed
        )
        return with_prior_state.withColumns(
            {**new_values, "is_new_version": is_new_version}
        )

    def outcomes(self) -> DataFrame:
        """Return each request's outcome, with the resulting rule for accepted adds and patches."""
        requests = self._events.filter(col("request_id").isNotNull())
        return requests.select("request_id", "rule_id", "outcome", *RULE_FIELDS)

    def rejected(self) -> DataFrame:
        rejected_events = self._events.filter(~_has_outcome(*ACCEPTED_OUTCOMES))
        return rejected_events.select(*REQUEST_COLUMNS, col("outcome").alias("reason"))

    def final_rules(self) -> DataFrame:
        accepted = self._events.filter(_has_outcome(*ACCEPTED_OUTCOMES))
        latest_event = F.max(struct(*_ORDER_COLUMNS, "outcome", *RULE_FIELDS)).alias(
            "last"
        )
        states = (
            accepted.groupBy("rule_id").agg(latest_event).select("rule_id", "last.*")
        )
        return states.filter(~_has_outcome("deleted")).select("rule_id", *RULE_FIELDS)

    def versions(self) -> DataFrame:
        """Return each rule's version history (SCD Type 2) with ``valid_from`` and ``valid_to``.

        ``valid_from`` is null for the original rules, and ``valid_to`` for the current ones.
        """
        change_events = self._events.filter(
            col("is_new_version") | _has_outcome("deleted")
        )
        with_version_counts = self._groups.before(
            change_events,
            earlier_versions=running_sum(col("is_new_version").cast("long")),
        )
        with_valid_to = self._groups.after(
            with_version_counts, valid_to=running_min(col("requested_at"))
        )
        return with_valid_to.filter("is_new_version").select(
            "rule_id",
            (col("earlier_versions") + 1).alias("version_no"),
            *RULE_FIELDS,
            col("requested_at").alias("valid_from"),
            "valid_to",
        )


class RuleImportResult(NamedTuple):
    new_rules: DataFrame
    rejected: DataFrame


def import_rules(rules: DataFrame, add_requests: DataFrame) -> RuleImportResult:
    """Split add requests into rules to insert and rejected requests.

    For each rule ID not already in the table, the earliest valid request is accepted.
    """
    by_rule = SaltedGroups(validate_requests(add_requests), ["rule_id"], ["request_id"])
    # Existing rules have a null timestamp, so they sort before any request with the same rule ID.
    earliest_valid = F.min(when(col("reason").isNull(), struct(*_ORDER_COLUMNS))).alias(
        "first"
    )
    with_earliest = by_rule.join_back(
        by_rule.agg(earliest_valid, together_with=rules.select("rule_id"))
    )
    duplicate_reason = when(col("first") != struct(*_ORDER_COLUMNS), "duplicate_id")
    validated = materialize(
        with_earliest.withColumn("reason", coalesce("reason", duplicate_reason))
    )
    fields = [get_new_value(field).alias(field) for field in RULE_FIELDS]
    return RuleImportResult(
        new_rules=validated.filter(col("reason").isNull()).select("rule_id", *fields),
        rejected=validated.filter(col("reason").isNotNull()).select(
            *REQUEST_COLUMNS, "reason"
        ),
    )


def apply_rule_deletes(rules: DataFrame, delete_requests: DataFrame) -> DataFrame:
    """Remove the rules whose ID appears in a delete request. Unknown IDs are ignored."""
    return rules.join(
        delete_requests.select("rule_id").distinct(), "rule_id", "left_anti"
    )
