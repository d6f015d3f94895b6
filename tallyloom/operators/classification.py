"""Rule-based transaction categorisation.

A rule matches if its pattern is a literal, case-insensitive substring of the description. The rule
with the longest pattern wins, with ties broken by the smallest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    first,
    get,
    length,
    lit,
    lower,
    struct,
    when,
)

from tallyloom.functions.text import fingerprint, null_if_empty
from tallyloom.operators.intervals import find_best_active_entry
from tallyloom.operators.joins import NUM_SALTS_COLUMN, SaltedGroups
from tallyloom.operators.substrings import PatternIndex
from tallyloom.parallelism import coalesce_if_small
from tallyloom.schemas import PENDING, REVIEWED, ROW_ID, STATUS
from tallyloom.sources.scratch import materialize

# Fields of the rule struct used in matching. Order matters: the smallest struct wins.
_RULE_COLUMNS = ("precedence", "rule_id", "category", "subcategory")


def rule_precedence() -> Column:
    """Return a sort key that orders rules by stored pattern length, longest first."""
    return -length(coalesce("description", lit("")))


def get_usable_rules(rules: DataFrame) -> DataFrame:
    """Return the non-empty rules with their ``pattern``, precedence, category and subcategory."""
    return rules.filter(col("description") != "").withColumns(
        {
            "pattern": lower("description"),
            "precedence": rule_precedence(),
            "category": col("manual_category"),
            "subcategory": null_if_empty(col("manual_subcategory")),
        }
    )


def get_rule_patterns(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by pattern, keeping the winning rule and a ``rule_count`` per pattern."""
    by_pattern = get_usable_rules(rules).groupBy("pattern")
    best_rules = by_pattern.agg(
        F.min(struct(*_RULE_COLUMNS)).alias("rule"), F.count("*").alias("rule_count")
    )
    return best_rules.select("rule.*", "pattern", "rule_count")


def assigned_category(rule: Column) -> Column:
    """Return the rule's category, or the row's existing category if ``rule`` is null."""
    return when(rule.isNotNull(), rule["category"]).otherwise(col("category"))


def apply_rule(df: DataFrame) -> DataFrame:
    """Apply each row's winning ``rule``, keeping the existing subcategory if the rule has none."""
    rule = col("rule")
    return df.withColumns(
        {
            "category": assigned_category(rule),
            "subcategory": coalesce(rule["subcategory"], "subcategory"),
            "rule_id": rule["rule_id"],
        }
    ).drop("rule")


def is_pending() -> Column:
    return col(STATUS) == PENDING


class Classifier:
    """Indexes a rule table once, for matching any number of DataFrames with a ``description``."""

    def __init__(self, rules: DataFrame):
        self._index = PatternIndex(get_rule_patterns(coalesce_if_small(rules)))

    def with_winner(self, df: DataFrame, output_col: str = "rule") -> DataFrame:
        """Add the winning row of :func:`get_rule_patterns` as a struct, or null if none matches."""
        return self._index.with_best(df, lower("description"), output_col)

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Add ``matches``: all matching rows of :func:`get_rule_patterns`, best match first."""
        return self._index.with_all(df, lower("description"), "matches")

    def unmatched(self, df: DataFrame) -> DataFrame:
        return self.with_winner(df).filter(col("rule").isNull()).drop("rule")

    def classify(self, df: DataFrame) -> DataFrame:
        """Categorise every row regardless of status, and add the winning ``rule_id``."""
        return apply_rule(self.with_winner(df))

    def review_pending(self, df: DataFrame) -> DataFrame:
        """Categorise the pending rows and mark them reviewed, whether or not a rule matched."""
        pending_description = when(is_pending(), lower("description"))
        classified = apply_rule(self._index.with_best(df, pending_description, "rule"))
        return classified.withColumn(
            STATUS, when(is_pending(), REVIEWED).otherwise(col(STATUS))
        )

    def preview(self, df: DataFrame) -> DataFrame:
        """Like :meth:`classify`, but also add a ``matching_rules`` count to each row."""
        matched = self.with_matches(df)
        zero = lit(0).cast("long")
        match_count = aggregate(
            "matches.rule_count", zero, lambda total, count: total + count
        )
        return apply_rule(
            matched.withColumns(
                {
                    "rule": get("matches", 0),
                    "matching_rules": coalesce(match_count, zero),
                }
            ).drop("matches")
        )


def classify_at_upload_time(
    transactions: DataFrame, rule_versions: DataFrame
) -> DataFrame:
    """Categorise each row using the ``rule_versions`` that were valid as of its ``uploaded_at``.

    Each description is first matched against all historical patterns. A point-in-time lookup then
    picks the winning rule among the few that matched.
    """
    usable_rules = materialize(get_usable_rules(rule_versions))
    intervals = usable_rules.select(
        col("pattern").alias("key"),
        "valid_from",
        "valid_to",
        struct(*_RULE_COLUMNS, "version_no").alias("entry"),
    )
    group_keys = ("_text_id", "uploaded_at")
    fingerprinted = transactions.withColumn("_text_id", fingerprint(col("description")))
    salted_groups = SaltedGroups(fingerprinted, group_keys, ROW_ID)
    descriptions = salted_groups.agg(lower(first("description")).alias("text"))
    index = PatternIndex(usable_rules.select("pattern").distinct())
    points = index.with_all(descriptions, col("text"), "matches").select(
        explode("matches.pattern").alias("key"),
        col("uploaded_at").alias("at"),
        struct(*group_keys, NUM_SALTS_COLUMN).alias("point"),
    )
    best_rules = find_best_active_entry(points, intervals).select(
        "point.*", col("entry").alias("rule")
    )
    return apply_rule(salted_groups.join_back(best_rules, "left")).drop("_text_id")
