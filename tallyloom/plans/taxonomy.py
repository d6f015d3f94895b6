"""Jobs that migrate, export and audit the category taxonomy."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import taxonomy
from tallyloom.plans.inputs import read_ledger, read_rules
from tallyloom.schemas import LEDGER, RULE_FIELDS, RULES
from tallyloom.sources.exports import write_text_report
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _migrate_rules(warehouse: Warehouse, migration: taxonomy.Migration) -> DataFrame:
    """Migrate and overwrite the rules, appending old and new pairs to ``taxonomy_changes``."""
    migrated_df = taxonomy.apply_migrations(
        warehouse.read(RULES), taxonomy.RULE_CATEGORY_COLUMNS, migration
    )
    stored_df = warehouse.table(RULES).replace(migrated_df)
    changes_df = warehouse.table("taxonomy_changes").append(
        stored_df.filter("changed").drop("changed")
    )
    log.info("changed %d of %d rules", changes_df.count(), stored_df.count())
    return stored_df.select("rule_id", *RULE_FIELDS, "changed")


def remap_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remap deprecated category pairs in the rules to their replacements."""
    return _migrate_rules(
        Warehouse(spark, data_dir, out_dir), taxonomy.make_remap_migration()
    )


def rename_subcategory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rename the rule subcategory ``others`` to ``Outros``, using an exact match."""
    return _migrate_rules(
        Warehouse(spark, data_dir, out_dir), taxonomy.make_rename_migration()
    )


def rename_subcategory_loose(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rename the rule subcategory ``others`` to ``Outros``, ignoring case and padding."""
    return _migrate_rules(
        Warehouse(spark, data_dir, out_dir), taxonomy.make_rename_migration(loose=True)
    )


def migrate_ledger_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the ledger with the same migrations as the rules and return the changed rows."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    migrated_df = taxonomy.apply_migrations(
        warehouse.read(LEDGER),
        taxonomy.LEDGER_CATEGORY_COLUMNS,
        taxonomy.make_remap_migration(),
        taxonomy.make_rename_migration(loose=True),
    )
    changes_df = warehouse.table(LEDGER).replace(migrated_df).filter("changed")
    log.info("changed %d transactions", changes_df.count())
    return changes_df.select(
        "txn_id", "old_category", "old_subcategory", *taxonomy.LEDGER_CATEGORY_COLUMNS
    )


def distinct_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct category pairs assigned by the rules, with a rule count for each."""
    return taxonomy.count_rules_by_label(read_rules(spark, data_dir))


def sorted_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category pairs with their sort position in the exported report."""
    return taxonomy.get_sorted_labels(read_rules(spark, data_dir))


def export_taxonomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sorted category pairs to a text file under ``exports`` and return its lines."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    lines_df = materialize(taxonomy.build_report_lines(warehouse.read(RULES)))
    export_dir = warehouse.export_folder("taxonomy")
    write_text_report(lines_df, export_dir)
    log.info(
        "wrote %d labels to %s",
        lines_df.count() - len(taxonomy.REPORT_HEADING),
        export_dir,
    )
    return lines_df


def audit_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rule's subcategory is null, empty, whitespace-padded or valid."""
    return taxonomy.subcategory_audit(read_rules(spark, data_dir))


def taxonomy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag category pairs that appear only in the rules or only in reviewed transactions."""
    ledger_df = read_ledger(spark, data_dir)
    return taxonomy.detect_taxonomy_drift(ledger_df, read_rules(spark, data_dir))
