"""Jobs that update, list and search the rule table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.operators import rule_analysis, rule_lookups
from tallyloom.operators.patches import RULE_PATCH_SPEC
from tallyloom.operators.rule_requests import (
    ADD,
    DELETE,
    PATCH,
    import_rules,
    is_kind,
    apply_rule_deletes,
)
from tallyloom.plans.inputs import read_rules, replay_requests
from tallyloom.schemas import RULES
from tallyloom.sources.warehouse import Warehouse, read_table
from tallyloom.updates import apply_request_log, quarantine_requests


def _read_lookups(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_lookups").filter(is_kind(kind))


def apply_rule_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all requests chronologically and write the resulting rules and the rejected requests."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.existing_table(RULES)
    return apply_request_log(warehouse, warehouse.read("rule_requests"))


def add_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only the add requests, and return all rules with new ones flagged as ``added``."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    existing_df = warehouse.read(RULES)
    requests_df = warehouse.read("rule_requests").filter(is_kind(ADD))
    result = import_rules(existing_df, requests_df)
    quarantine_requests(warehouse, requests_df, result.rejected)
    added_df = (
        warehouse.table(RULES).append(result.new_rules).withColumn("added", lit(True))
    )
    return existing_df.withColumn("added", lit(False)).unionByName(added_df)


def patch_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only the patch requests, and return all rules with their applied patch counts."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    rules_df = warehouse.read(RULES)
    patches_df = RULE_PATCH_SPEC.check(
        warehouse.read("rule_requests").filter(is_kind(PATCH))
    )
    quarantine_requests(
        warehouse, patches_df, RULE_PATCH_SPEC.rejected(patches_df, rules_df)
    )
    return warehouse.table(RULES).replace(RULE_PATCH_SPEC.apply(rules_df, patches_df))


def delete_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only the delete requests, and return the remaining rules."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    deletes_df = warehouse.read("rule_requests").filter(is_kind(DELETE))
    return warehouse.table(RULES).replace(
        apply_rule_deletes(warehouse.read(RULES), deletes_df)
    )


def rule_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each request and the resulting state of its rule."""
    return replay_requests(spark, data_dir).outcomes()


def rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every rule with its validity interval."""
    return replay_requests(spark, data_dir).versions()


def list_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all rules, ranked by priority."""
    return rule_lookups.rank_rules_by_priority(read_rules(spark, data_dir))


def rank_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct patterns used for matching, ranked by priority, with their winning rules."""
    return rule_lookups.rank_patterns_by_priority(read_rules(spark, data_dir))


def search_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookups that search rules by substring of pattern, category and subcategory."""
    lookups_df = _read_lookups(spark, data_dir, "search")
    return rule_lookups.search_rules_by_substrings(
        lookups_df, read_rules(spark, data_dir)
    )


def get_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookups that fetch a rule by ID."""
    lookups_df = _read_lookups(spark, data_dir, "id")
    return rule_lookups.lookup_rules_by_id(lookups_df, read_rules(spark, data_dir))


def find_rules_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookups that fetch rules by exact pattern match."""
    lookups_df = _read_lookups(spark, data_dir, "exact")
    return rule_lookups.lookup_rules_by_pattern(lookups_df, read_rules(spark, data_dir))


def conflicting_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules with the same pattern that assign different categories."""
    return rule_analysis.find_rule_conflicts(read_rules(spark, data_dir))


def rule_override_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the more general rules that each rule overrides, and identify its fallback rule."""
    return rule_analysis.find_override_chains(read_rules(spark, data_dir))
