"""Usage, conflict, coverage and change impact reports for classification rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyloom.functions.amounts import total_spent
from tallyloom.functions.fields import is_uncategorised
from tallyloom.operators.classification import (
    Classifier,
    assigned_category,
    is_pending,
    get_usable_rules,
)
from tallyloom.operators.joins import SaltedGroups
from tallyloom.schemas import REVIEWED, STATUS
from tallyloom.sources.scratch import materialize


def _count_by_description(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("description").agg(count("*").alias("txn_count"))


def compute_rule_usage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Count each rule's ``matches`` and ``wins``, and label it active, unused or shadowed."""
    matched = Classifier(rules).with_matches(_count_by_description(ledger))
    pattern_counts = (
        matched.select("txn_count", posexplode("matches").alias("place", "match"))
        .groupBy("match.pattern", col("match.rule_id").alias("winner"))
        .agg(
            F.sum("txn_count").alias("matches"),
            F.sum(when(col("place") == 0, col("txn_count"))).alias("wins"),
        )
    )
    patterns = rules.select("rule_id", lower("description").alias("pattern"))
    rule_counts = patterns.join(pattern_counts, "pattern", "left").select(
        "rule_id",
        zeroifnull("matches").alias("matches"),
        zeroifnull(when(col("winner") == col("rule_id"), col("wins"))).alias("wins"),
    )
    state = when(col("matches") == 0, "unused").when(col("wins") == 0, "shadowed")
    return rule_counts.withColumn("state", state.otherwise("active"))


def find_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Find rules that map one pattern to different (category, subcategory) pairs, and the winner."""
    by_pattern = SaltedGroups(get_usable_rules(rules), ["pattern"], ["rule_id"])
    pattern_stats = by_pattern.agg(
        count_distinct(struct("category", "subcategory")).alias("targets"),
        min_by("rule_id", struct("precedence", "rule_id")).alias("winner_rule_id"),
    )
    conflicts = by_pattern.join_back(pattern_stats.filter(col("targets") > 1))
    return conflicts.select("rule_id", "pattern", "targets", "winner_rule_id")


def find_ambiguous_descriptions(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Find descriptions whose longest matches differ in category, so the rule id breaks the tie."""
    best_match = get("matches", 0)
    longest_matches = F.filter(
        "matches", lambda match: match["precedence"] == best_match["precedence"]
    )
    tied_matches = (
        Classifier(rules)
        .with_matches(_count_by_description(ledger))
        .select("description", "txn_count", explode(longest_matches).alias("match"))
        .select(
            "description",
            "txn_count",
            "match.pattern",
            "match.precedence",
            "match.rule_id",
        )
    )
    rule_counts = (
        get_usable_rules(rules).groupBy("pattern", "precedence", "category").count()
    )
    tie_stats = (
        tied_matches.join(rule_counts, ["pattern", "precedence"])
        .groupBy("description")
        .agg(
            F.min("rule_id").alias("rule_id"),
            F.sum("count").alias("tied_rules"),
            count_distinct(struct("category")).alias("categories"),
            F.max("txn_count").alias("txn_count"),
        )
    )
    return tie_stats.filter(col("categories") > 1)


def _longest_chain_length(patterns: Column) -> Column:
    """Return the length of the longest chain of patterns where each contains the previous one."""
    by_length = array_sort(
        transform(patterns, lambda p: struct(length(p), p.alias("p")))
    )

    def max_chain_length(chains: Column) -> Column:
        return coalesce(array_max(chains["links"]), lit(0))

    def append_chain(chains: Column, pattern: Column) -> Column:
        subchains = F.filter(chains, lambda chain: pattern.contains(chain["last"]))
        chain = struct(
            pattern.alias("last"), (max_chain_length(subchains) + 1).alias("links")
        )
        return array_append(chains, chain)

    empty_chains = array().cast("array<struct<last: string, links: int>>")
    return aggregate(by_length["p"], empty_chains, append_chain, max_chain_length)


def find_override_chains(rules: DataFrame) -> DataFrame:
    """For each rule, summarize the more general rules it overrides by containing their pattern.

    ``depth`` is the longest chain of overrides below a rule. Every pattern in such a chain is a
    substring of the rule's pattern, so its own matches suffice and no graph traversal is needed.
    """
    matched = Classifier(rules).with_matches(get_usable_rules(rules))
    general_matches = F.filter(
        "matches", lambda match: match["pattern"] != col("pattern")
    )
    rule_counts = col("general.rule_count")
    return matched.withColumn("general", general_matches).select(
        "rule_id",
        aggregate(rule_counts, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "overrides"
        ),
        _longest_chain_length(col("general.pattern")).alias("depth"),
        get("general", 0)["rule_id"].alias("fallback_rule_id"),
    )


def compute_change_impact(
    ledger: DataFrame, old_rules: DataFrame, new_rules: DataFrame
) -> DataFrame:
    """Compute the transaction count and spend that would change category under the new rules."""
    totals = ledger.groupBy("description", "category").agg(
        count("*").alias("txn_count"), total_spent(col("value")).alias("spent")
    )
    with_old_rule = Classifier(old_rules).with_winner(totals, "old")
    with_both_rules = Classifier(materialize(new_rules)).with_winner(
        with_old_rule, "new"
    )
    transitions = with_both_rules.groupBy(
        assigned_category(col("old")).alias("old_category"),
        assigned_category(col("new")).alias("new_category"),
    ).agg(F.sum("txn_count").alias("txn_count"), F.sum("spent").alias("spent"))
    return transitions.filter(~col("old_category").eqNullSafe(col("new_category")))


def coverage(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the rule match rate and pending, reviewed and uncategorised counts per bank and period."""
    counts = (
        Classifier(rules)
        .with_winner(ledger)
        .groupBy("bank", "settlement_period")
        .agg(
            count("*").alias("txn_count"),
            count_if(is_pending()).alias("pending"),
            count_if(col(STATUS) == REVIEWED).alias("reviewed"),
            count_if(is_uncategorised(col("category"))).alias("uncategorised"),
            count("rule").alias("matched"),
        )
    )
    return counts.withColumn("coverage", col("matched") / col("txn_count"))
