"""Tests for the tables and exports that jobs write in addition to the rows they return."""

import csv
import shutil

import pytest

from tallyloom.plans import classification, rules, rules_sql, spending, taxonomy
from tallyloom.sources.warehouse import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def data(awkward_data, tmp_path):
    return str(shutil.copytree(awkward_data, tmp_path / "data"))


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    "job",
    [
        taxonomy.remap_taxonomy,
        taxonomy.rename_subcategory,
        taxonomy.rename_subcategory_loose,
    ],
    ids=name_of,
)
def test_rule_migration_logs_changes_and_is_idempotent(spark, data, job, caplog):
    with caplog.at_level("INFO", "tallyloom"):
        first_run_df = job(spark, data, data)
    changed_df = first_run_df.filter("changed").select("rule_id")
    assert (
        f"changed {changed_df.count()} of {first_run_df.count()} rules" in caplog.text
    )
    assert job(spark, data, data).filter("changed").isEmpty()
    assert_same_rows(
        read_table(spark, data, "classification_rules"), first_run_df.drop("changed")
    )
    assert_same_rows(
        read_table(spark, data, "taxonomy_changes").select("rule_id"), changed_df
    )


def test_rejected_requests_are_stored_with_their_reason(spark, data):
    rejected_sql = f"""SELECT request_id, outcome FROM ({rules_sql.REQUEST_OUTCOMES})
        WHERE outcome NOT IN ('created', 'updated', 'deleted')"""
    result_df = rules.apply_rule_requests(spark, data, data)
    assert_same_rows(read_table(spark, data, "classification_rules"), result_df)
    rejected_df = read_table(spark, data, "rejected_rule_requests").select(
        "request_id", "reason"
    )
    assert_same_rows(rejected_df, run_sql(data, rejected_sql)[1])


def test_reclassify_rerun_matches_no_rules_and_preserves_ledger_classifications(
    spark, data
):
    first_run_df = classification.reclassify_pending(spark, data, data).select(
        "txn_id", "rule_id"
    )
    assert (
        classification.reclassify_pending(spark, data, data)
        .dropna(subset="rule_id")
        .isEmpty()
    )
    assert not first_run_df.dropna().isEmpty()
    assert_same_rows(
        read_table(spark, data, "ledger_entries")["txn_id", "classified_by"],
        first_run_df,
    )


def test_taxonomy_export_writes_single_sorted_file(spark, sample_data, tmp_path):
    lines = sorted(taxonomy.export_taxonomy(spark, sample_data, tmp_path).collect())
    [report_path] = tmp_path.glob("exports/taxonomy/*/*.txt")
    assert report_path.read_bytes().decode() == "".join(
        f"{line}\n" for _, line in lines
    )


def test_category_month_sheet_round_trips_through_csv(spark, awkward_data, tmp_path):
    sheet_df = spending.category_month_sheet(spark, awkward_data, tmp_path)
    exported_rows = []
    for part_file in tmp_path.glob("exports/category_month_sheet/*/*.csv"):
        header, *rows = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
        assert header == sheet_df.columns
        exported_rows += [
            (owner, int(year), category, *map(float, totals))
            for owner, year, category, *totals in rows
        ]
    assert_same_rows(sheet_df, exported_rows)
