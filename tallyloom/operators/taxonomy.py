"""Migrations and usage reports for the category taxonomy.

The taxonomy is not enforced; it consists of the (category, subcategory) pairs that the rules
assign. Migrations take the two column names, so they work on both the rule table and the ledger.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    lower,
    struct,
    when,
)

from tallyloom.functions.fields import OTHER_SUBCATEGORY, taxonomy_label
from tallyloom.functions.text import strip
from tallyloom.operators.ordered import with_global_row_number
from tallyloom.schemas import REVIEWED, STATUS

RULE_CATEGORY_COLUMNS = ("manual_category", "manual_subcategory")
LEDGER_CATEGORY_COLUMNS = ("category", "subcategory")


class CategoryMapping(NamedTuple):
    """A mapping from an old (category, subcategory) pair to its replacement.

    An ``old_subcategory`` of ``ANY_SUBCATEGORY`` matches every subcategory, including null.
    """

    old_category: str
    old_subcategory: str | None
    category: str
    subcategory: str


ANY_SUBCATEGORY = None

# Legacy category pairs and their replacements.
CURRENT_CATEGORY_MAPPINGS = (
    CategoryMapping("Mercado", "Supermercado", "Compras", "Supermercado"),
    CategoryMapping("Viagem", ANY_SUBCATEGORY, "Entretenimento", "Viagem"),
    CategoryMapping("Transporte", "Pedágio", "Transporte", "Pedágio/Tag"),
    CategoryMapping("Saúde", "Consulta", "Saúde", "Consulta Médica"),
)
# The legacy English name of the catch-all subcategory.
OUTDATED_SUBCATEGORY = "others"

# The heading of the exported report.
REPORT_HEADING = ("Unique combinations of Category | Subcategory:", "-" * 45)

# Returns the new pair for a category and subcategory, or null if the migration does not apply.
Migration = Callable[[Column, Column], Column]


def _category_struct(category: Column, subcategory: Column) -> Column:
    return struct(category.alias("category"), subcategory.alias("subcategory"))


def make_remap_migration(
    mappings: Sequence[CategoryMapping] = CURRENT_CATEGORY_MAPPINGS,
) -> Migration:
    """Build a migration that applies the first exact match in ``mappings`` (must be non-empty)."""

    def migrate(category: Column, subcategory: Column) -> Column:
        def apply_mapping(mapping: CategoryMapping) -> Column:
            is_match = category == mapping.old_category
            if mapping.old_subcategory is not ANY_SUBCATEGORY:
                is_match &= subcategory == mapping.old_subcategory
            return when(
                is_match,
                _category_struct(lit(mapping.category), lit(mapping.subcategory)),
            )

        return coalesce(*map(apply_mapping, mappings))

    return migrate


def make_rename_migration(
    old_name: str = OUTDATED_SUBCATEGORY,
    new_name: str = OTHER_SUBCATEGORY,
    *,
    loose: bool = False
) -> Migration:
    """Build a migration that renames a subcategory.

    If ``loose`` is set, matching ignores case and surrounding whitespace.
    """

    def migrate(category: Column, subcategory: Column) -> Column:
        is_match = (
            lower(strip(subcategory)) == old_name.lower()
            if loose
            else subcategory == old_name
        )
        return when(is_match, _category_struct(category, lit(new_name)))

    return migrate


def apply_migrations(
    df: DataFrame, category_cols: tuple[str, str], *migrations: Migration
) -> DataFrame:
    """Apply migrations in order, adding the original values and a ``changed`` flag."""
    category, subcategory = map(col, category_cols)
    current = col("_pair")
    df = df.withColumn("_pair", _category_struct(category, subcategory))
    for migration in migrations:
        migrated = migration(current["category"], current["subcategory"])
        df = df.withColumn("_pair", coalesce(migrated, current))
    return df.withColumns(
        {
            "old_category": category,
            "old_subcategory": subcategory,
            "changed": current != _category_struct(category, subcategory),
            category_cols[0]: current["category"],
            category_cols[1]: current["subcategory"],
        }
    ).drop("_pair")


def _label(category_cols: tuple[str, str]) -> Column:
    return taxonomy_label(*map(col, category_cols)).alias("label")


def count_rules_by_label(rules: DataFrame) -> DataFrame:
    """Return the ``rule_count`` for each distinct ``label``."""
    return rules.groupBy(_label(RULE_CATEGORY_COLUMNS)).agg(
        count("*").alias("rule_count")
    )


def get_sorted_labels(rules: DataFrame) -> DataFrame:
    """Return the distinct labels with their 1-based ``position`` in code point order."""
    return with_global_row_number(
        count_rules_by_label(rules).select("label"), ["label"], "position"
    )


def build_report_lines(rules: DataFrame) -> DataFrame:
    """Build the taxonomy report as ``(line_no, line)`` rows: a heading, then the sorted labels."""
    heading = rules.sparkSession.range(
        1, len(REPORT_HEADING) + 1, numPartitions=1
    ).select(
        col("id").alias("line_no"),
        element_at(lit(list(REPORT_HEADING)), col("id").cast("int")).alias("line"),
    )
    body = get_sorted_labels(rules).select(
        col("position") + len(REPORT_HEADING), "label"
    )
    return heading.union(body)


def subcategory_audit(rules: DataFrame) -> DataFrame:
    """Flag null, empty and whitespace-padded subcategories, which look alike when printed."""
    subcategory = col("manual_subcategory")
    state = (
        when(subcategory.isNull(), "null")
        .when(subcategory == "", "empty")
        .when(strip(subcategory) != subcategory, "padded")
        .otherwise("ok")
    )
    total_rules = rules.select(count("*")).scalar()
    return rules.select(
        "rule_id",
        "description",
        subcategory,
        state.alias("state"),
        total_rules.alias("total_rules"),
    )


def detect_taxonomy_drift(ledger: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rules and reviewed transactions per label, flagging labels found on only one side."""
    rule_labels = rules.select(
        _label(RULE_CATEGORY_COLUMNS), lit(True).alias("is_rule")
    )
    reviewed = ledger.filter(col(STATUS) == REVIEWED)
    ledger_labels = reviewed.select(
        _label(LEDGER_CATEGORY_COLUMNS), lit(False).alias("is_rule")
    )
    counts = (
        rule_labels.unionByName(ledger_labels)
        .groupBy("label")
        .agg(
            count_if("is_rule").alias("rule_count"),
            count_if(~col("is_rule")).alias("txn_count"),
        )
    )
    state = (
        when(col("txn_count") == 0, "rules_only")
        .when(col("rule_count") == 0, "ledger_only")
        .otherwise("both")
    )
    return counts.withColumn("state", state)
