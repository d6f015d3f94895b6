"""Tests that compare reports with hand-computed results, covering both sides of each boundary."""

import pytest

from tallyloom.plans import (
    classification,
    rules,
    spending,
    statements,
    taxonomy,
)
from tallyloom.schemas import STATUS
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_ledger_entry,
    line,
    make_request,
    rule,
    make_statement_file,
    write_tables,
)

CREDIT_CARD = "cartão de crédito"
ACCOUNT_HOLDER = ("Ana", "Examplebank")
ACCOUNT = (*ACCOUNT_HOLDER, "conta corrente")


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, ledger_rows=(), rule_rows=(), **tables):
        tables |= {
            "ledger_entries": list(ledger_rows),
            "classification_rules": list(rule_rows),
        }
        return job(spark, write_tables(tmp_path / job.__name__, **tables))

    return run_job


def entries(columns: str, *rows: tuple, **common) -> list[dict]:
    """Build ledger rows with IDs t0, t1, ..., overriding the defaults for the given columns."""
    return [
        make_ledger_entry(f"t{n}", **common | dict(zip(columns.split(), row)))
        for n, row in enumerate(rows)
    ]


def test_card_bills_carry_over_second_through_last_installments(run):
    charges = [
        ("1/3", 1.0),
        ("2/3", 2.0),
        ("03/003", 4.0),
        ("4/3", 8.0),
        ("2/3", -16.0),
    ]
    rows = entries(
        "installment value", *charges, doc_type=CREDIT_CARD, payment_date="10-06-2024"
    )
    rows += [
        make_ledger_entry("unbilled", doc_type=CREDIT_CARD),
        make_ledger_entry("no card", payment_date="10-06-2024"),
    ]
    assert_same_rows(
        run(spending.card_bills, rows),
        [(*ACCOUNT_HOLDER, "10-06-2024", 5, 15.0, 16.0, 6.0)],
    )


def test_plan_with_gap_is_projected_only_after_latest_installment(run):
    installments = [("1/5",), ("03/05",), ("3/5",), ("6/5",), ("1/1",)]
    rows = entries(
        "installment", *installments, doc_type=CREDIT_CARD, date="30-09-2024"
    )
    assert_same_rows(
        run(spending.installment_plans, rows),
        [(*ACCOUNT_HOLDER, "30-09-2024", "Corner Shop", 10.0, 5, 2, 3, "2", 20.0)],
    )
    assert_same_rows(
        run(spending.future_installments, rows),
        [(*ACCOUNT_HOLDER, "12-2024", 1, 10.0), (*ACCOUNT_HOLDER, "01-2025", 1, 10.0)],
    )


def test_recurring_charges_require_three_consecutive_months_and_can_span_years(run):
    periods = ["11-2023", "12-2023", "01-2024", "03-2024", "04-2024", "04-2024"]
    rows = entries(
        "settlement_period value", *[(p, 10.0) for p in periods], ("05-2024", 11.0)
    )
    assert_same_rows(
        run(spending.recurring_charges, rows),
        [(*ACCOUNT_HOLDER, "Corner Shop", 10.0, "11-2023", "01-2024", 3)],
    )


def test_refund_lookback_is_60_days_inclusive(run):
    charges = [("2024-01-01", 10.0), ("01-01-2024", 10.0)]
    credits = [("2024-03-01", -10.0), ("2024-03-02", -10.0), ("2023-12-31", -10.0)]
    assert_same_rows(
        run(spending.refund_matches, entries("date value", *charges, *credits)),
        [("t2", "t0", 60), ("t3", None, None), ("t4", None, None)],
    )


def test_top_ten_merchants_break_ties_by_ascending_name(run):
    purchases = [(name, "Ana") for name in "abcdefghij"] + [
        ("Z 12", "Ana"),
        ("*z*", "Bia"),
        ("7", "Ana"),
    ]
    tied_merchants = [
        ("outros", rank, name, 1, 10.0, 1) for rank, name in enumerate("abcdefghi", 2)
    ]
    assert_same_rows(
        run(spending.top_merchants, entries("description owner", *purchases)),
        [("outros", 1, "z", 2, 20.0, 2), *tied_merchants],
    )


def test_exactly_five_times_the_median_is_not_unusual(run, either_strategy):
    bar_charges = [("Bar", value) for value in (1.0, 2.0, 2.0, 3.0, 10.0, 10.5)]
    pub_charges = [("Pub", value) for value in (1.0, 1.0, 1.0, 900.0)]
    assert_same_rows(
        run(
            spending.unusual_amounts,
            entries("description value", *bar_charges, *pub_charges),
        ),
        [("t5", "bar", 10.5, 2.0, 5.25)],
    )


def test_ingest_report_counts_each_record_under_exactly_one_outcome(run):
    marker_record = line(description="reconciliation_difference", amount="?")
    new_record = line(amount="7")
    files = {
        "b.csv": make_statement_file(
            "1|2", marker_record, line(amount="?"), line(), new_record, line(amount="8")
        )
    }
    files |= {
        "a.csv": make_statement_file(new_record),
        "c.csv": make_statement_file(),
        "d.csv": None,
    }
    file_rows = [
        {"file_path": p, "uploaded_at": timestamp_at(0), "content": c}
        for p, c in files.items()
    ]
    assert_same_rows(
        run(
            statements.file_ingest_report,
            [make_ledger_entry("t0")],
            statement_files=file_rows,
        ),
        [
            ("a.csv", "ok", 1, 0, 0, 0, 0, 0, 1),
            ("b.csv", "ok", 6, 1, 1, 1, 1, 1, 1),
            ("c.csv", "ok", *[0] * 7),
            ("d.csv", "unreadable", *[0] * 7),
        ],
    )


def test_rule_lookups_are_case_sensitive_and_distinguish_empty_from_null(run):
    rule_rows = [
        rule("r1", "Bar", "A"),
        rule("r2", "Bar", "B"),
        rule("r3", "", "C"),
        rule("r4", None, "D"),
    ]
    criteria = [{"kind": "id", "rule_id": rule_id} for rule_id in ("r1", "R1", None)]
    criteria += [
        {"kind": "exact", "description": text} for text in ("Bar", "bar", "", None)
    ]
    lookups = [lookup | {"lookup_id": n} for n, lookup in enumerate(criteria)]
    not_found = (False, None, None, None)
    assert_same_rows(
        run(rules.get_rules, [], rule_rows, rule_lookups=lookups),
        [
            (0, "r1", True, "Bar", "A", None),
            (1, "R1", *not_found),
            (2, None, *not_found),
        ],
    )
    assert_same_rows(
        run(rules.find_rules_exact, [], rule_rows, rule_lookups=lookups),
        [
            (3, "r1", "Bar", "A", None),
            (3, "r2", "Bar", "B", None),
            (5, "r3", "", "C", None),
        ],
    )


def test_rule_history_continues_versions_after_delete_and_skips_noop_patches(run):
    requests = [
        make_request(1, 1, "patch", "r", manual_category="A"),
        make_request(2, 2, "patch", "r", manual_subcategory=""),
        make_request(3, 2, "delete", "r"),
        make_request(4, 3, "add", "r", description="pub", manual_category="B"),
    ]
    assert_same_rows(
        run(rules.rule_history, [], [rule("r", "bar", "A")], rule_requests=requests),
        [
            ("r", 1, "bar", "A", None, None, timestamp_at(2)),
            ("r", 2, "bar", "A", "", timestamp_at(2), timestamp_at(2)),
            ("r", 3, "pub", "B", None, timestamp_at(3), None),
        ],
    )


def test_equal_length_rules_are_reported_as_shadowed_ambiguous_or_conflicting(run):
    rule_rows = [
        rule("a", "bar", "Drink"),
        rule("B", "BAR", "Food"),
        rule("c", "pub", "Drink"),
    ]
    rule_rows += [rule("d", "Pub", "Drink", ""), rule("e", "", "Any")]
    rows = entries("description", ("Pub Bar bar",), ("Pub Bar bar",), ("The Pub",))
    shadowed = [("a", 2, 0, "shadowed"), ("d", 3, 0, "shadowed")]
    assert_same_rows(
        run(classification.rule_usage, rows, rule_rows),
        [
            ("B", 2, 2, "active"),
            ("c", 3, 1, "active"),
            *shadowed,
            ("e", 0, 0, "unused"),
        ],
    )
    assert_same_rows(
        run(classification.ambiguous_matches, rows, rule_rows),
        [("Pub Bar bar", "B", 4, 2, 2)],
    )
    assert_same_rows(
        run(rules.conflicting_rules, rows, rule_rows),
        [("a", "bar", 2, "B"), ("B", "bar", 2, "B")],
    )


def test_rule_deletion_falls_back_to_next_rule_or_stored_category(run):
    rule_rows = [rule("long", "shop", "Shopping"), rule("short", "pet", "Pets")]
    rows = entries(
        "description value", ("Pet Shop", 3.0), ("Pet Shop", -1.0), ("Shop", -5.0)
    )
    requests = [make_request(1, 0, "delete", "long")]
    assert_same_rows(
        run(classification.rule_change_impact, rows, rule_rows, rule_requests=requests),
        [("Shopping", "Pets", 2, 3.0), ("Shopping", "outros", 1, 0.0)],
    )


def test_nearest_rule_matches_on_six_of_eight_trigrams_but_not_five(run):
    rule_rows = [rule("eight", "ABCDEFGHIJ", "A"), rule("four", "abcdeX", "B")]
    rows = entries("description", ("abcdefgh",), ("abcdefg",), ("abcdefghij",))
    assert_same_rows(
        run(classification.approx_nearest_rule, rows, rule_rows),
        [("abcdefgh", "eight", 0.75)],
    )


def test_null_empty_and_blank_subcategories(run):
    states = {None: "null", "": "empty", "\xa0": "padded", "a b": "ok"}
    rule_rows = [rule(state, "x", "Food", text) for text, state in states.items()]
    assert_same_rows(
        run(taxonomy.audit_subcategories, [], rule_rows),
        [(state, "x", text, state, 4) for text, state in states.items()],
    )
    rows = entries(
        f"category {STATUS}",
        ("Food", "reviewed"),
        ("", "reviewed"),
        ("New", "Reviewed"),
    )
    assert_same_rows(
        run(taxonomy.taxonomy_drift, rows, rule_rows),
        [
            ("Food | Outros", 2, 1, "both"),
            ("Food | \xa0", 1, 0, "rules_only"),
            ("Food | a b", 1, 0, "rules_only"),
            ("Desconhecido | Outros", 0, 1, "ledger_only"),
        ],
    )
