"""Batch lookups and searches against the rule table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
)

from tallyloom.operators.classification import rule_precedence, get_rule_patterns
from tallyloom.operators.joins import NUM_SALTS_COLUMN, LookupTable, SaltedGroups
from tallyloom.operators.ordered import with_global_row_number
from tallyloom.operators.substrings import PatternIndex
from tallyloom.schemas import RULE_FIELDS
from tallyloom.settings import get_shuffle_partitions
from tallyloom.sources.scratch import materialize

# Search filters and the rule fields they apply to, from the most to the least selective.
_FILTER_COLUMNS = {
    "description": "description",
    "subcategory": "manual_subcategory",
    "category": "manual_category",
}


def rank_rules_by_priority(rules: DataFrame) -> DataFrame:
    """Return all rules with a 1-based ``priority`` column giving their evaluation order."""
    ranked = rules.withColumn("precedence", rule_precedence())
    return with_global_row_number(ranked, ["precedence", "rule_id"], "priority").drop(
        "precedence"
    )


def rank_patterns_by_priority(rules: DataFrame) -> DataFrame:
    """Rank the distinct patterns in evaluation order, each with its highest-priority rule."""
    ranked = with_global_row_number(
        get_rule_patterns(rules), ["precedence", "rule_id"], "priority"
    )
    return ranked.select(
        "priority", "pattern", "rule_id", "category", "subcategory", "rule_count"
    )


def lookup_rules_by_id(lookups: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per lookup, with a ``found`` flag and the rule's fields if it exists."""
    rule_table = LookupTable(rules.withColumn("found", lit(True)), ["rule_id"])
    joined = rule_table.join(
        lookups.select("lookup_id", "rule_id"), ["lookup_id"], "left"
    )
    return joined.fillna({"found": False}).select(
        "lookup_id", "rule_id", "found", *RULE_FIELDS
    )


def lookup_rules_by_pattern(lookups: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rules whose pattern exactly equals each lookup's ``description``."""
    lookup_keys = lookups.select("lookup_id", "description")
    matches = LookupTable(rules, ["description"]).join(lookup_keys, ["lookup_id"])
    return matches.select("lookup_id", "rule_id", *RULE_FIELDS)


def _lower_or_empty(name: str) -> Column:
    return coalesce(lower(name), lit(""))


def search_rules_by_substrings(searches: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rules that contain all of each search's filter terms, ignoring case.

    To avoid a cross join, the most selective term of each search is added to a pattern index.
    The rule fields are matched against that index in a single pass, and only the resulting
    candidates are checked against the remaining filters.
    """
    term_cols = {field: f"{name}_term" for name, field in _FILTER_COLUMNS.items()}
    normalized = searches.select(
        "lookup_id",
        *[
            _lower_or_empty(name).alias(term_cols[field])
            for name, field in _FILTER_COLUMNS.items()
        ],
    )
    has_filter = concat(*term_cols.values()) != ""
    by_query = SaltedGroups(
        normalized.filter(has_filter), list(term_cols.values()), ["lookup_id"]
    )

    def make_join_key(field: Column, pattern: Column) -> Column:
        return struct(field.alias("field"), pattern.alias("pattern"))

    filter_keys = [
        when(col(t) != "", make_join_key(lit(field), col(t)))
        for field, t in term_cols.items()
    ]
    queries = materialize(by_query.agg().withColumn("lead", coalesce(*filter_keys)))

    index = PatternIndex(
        queries.select("lead.pattern").filter(col("pattern") != "").distinct()
    )
    rule_cols = ["rule_id", *RULE_FIELDS]
    field_map = map_from_arrays(lit(list(RULE_FIELDS)), array(*RULE_FIELDS))
    field_values = rules.select(*rule_cols, explode(field_map).alias("field", "text"))
    matches = index.with_all(field_values, lower("text"), "matches").select(
        *rule_cols, "field", explode("matches.pattern").alias("pattern")
    )
    keyed_rules = matches.select(
        *rule_cols, make_join_key(col("field"), col("pattern")).alias("lead")
    )
    candidates = queries.join(keyed_rules, "lead")

    for field, term_col in term_cols.items():
        candidates = candidates.filter(_lower_or_empty(field).contains(col(term_col)))
    query_results = candidates.select(
        *term_cols.values(), NUM_SALTS_COLUMN, "rule_id", *RULE_FIELDS
    )
    search_results = by_query.join_back(query_results).select(
        "lookup_id", "rule_id", *RULE_FIELDS
    )
    return search_results.unionByName(
        _match_all_rules(normalized.filter(~has_filter), rules)
    )


def _match_all_rules(searches: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each unfiltered search with every rule, salting the join to spread it across tasks."""
    num_salts = get_shuffle_partitions(rules.sparkSession)
    replicated_searches = searches.withColumn(
        "share", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted_rules = rules.withColumn("share", pmod(F.hash("rule_id"), lit(num_salts)))
    return replicated_searches.join(salted_rules.hint("merge"), "share").select(
        "lookup_id", "rule_id", *RULE_FIELDS
    )
