"""Ad hoc CRUD operations on individual rules, using the same operators as the batch jobs."""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from tallyloom.operators.rule_lookups import search_rules_by_substrings
from tallyloom.operators.rule_requests import (
    ACCEPTED_OUTCOMES,
    ADD,
    DELETE,
    PATCH,
    RuleReplay,
)
from tallyloom.schemas import TABLE_SPECS, RULE_FIELDS
from tallyloom.sources.stored_table import StoredTable


class RequestRejected(ValueError):
    """Raised when a request's outcome is ``invalid``, ``empty_patch`` or ``not_found``."""


def add_rule(rules_table: StoredTable, fields: Mapping[str, str | None]) -> Row:
    """Insert a rule with a generated ID and return it. Only the subcategory is optional."""
    return _submit_request(rules_table, ADD, uuid.uuid4().hex, fields)


def patch_rule(
    rules_table: StoredTable, rule_id: str, fields: Mapping[str, str | None]
) -> Row:
    """Update the given fields and return the full rule. ``None`` clears the subcategory."""
    return _submit_request(rules_table, PATCH, rule_id, fields)


def delete_rule(rules_table: StoredTable, rule_id: str) -> Row:
    """Delete a rule. Succeeds even if the rule does not exist."""
    return _submit_request(rules_table, DELETE, rule_id, {})


def find_rules(rules_df: DataFrame, fields: Mapping[str, str | None]) -> DataFrame:
    """Return the rules that match every given field as a case-insensitive substring."""
    filters = map(fields.get, RULE_FIELDS)
    search_df = rules_df.sparkSession.createDataFrame(
        [(1, "search", None, *filters)], TABLE_SPECS["rule_lookups"].columns
    )
    return search_rules_by_substrings(search_df, rules_df).drop("lookup_id")


def _submit_request(
    rules_table: StoredTable, kind: str, rule_id: str, fields: Mapping[str, str | None]
) -> Row:
    request = (1, datetime.now(UTC), kind, rule_id, json.dumps(dict(fields)))
    requests_df = rules_table.spark.createDataFrame(
        [request], TABLE_SPECS["rule_requests"].columns
    )
    replay = RuleReplay(rules_table.read(), requests_df)
    result = replay.outcomes().drop("request_id").first()
    if result.outcome not in ACCEPTED_OUTCOMES:
        raise RequestRejected(f"cannot {kind} rule: {result.outcome}")
    rules_table.replace(replay.final_rules())
    return result
