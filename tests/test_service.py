"""Tests for service cycles that update rules, apply patches and ingest into one stored ledger."""

import json
from datetime import timedelta

import pytest

from tallyloom.cli import main
from tallyloom.schemas import LEDGER, RULES, STATUS
from tallyloom.service import CycleWindow, LedgerService
from tallyloom.sources.statement_folder import StatementFolder
from tallyloom.sources.stored_table import StoredTable
from tallyloom.sources.warehouse import Warehouse, open_table, read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_ledger_entry,
    line,
    make_patch,
    make_request,
    make_statement_file,
    write_files,
    write_tables,
)


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        ledger_entries=[make_ledger_entry("old")],
        rule_requests=[
            make_request(1, 1, "patch", "r1", manual_category="Too early"),
            make_request(
                2, 2, "add", "r1", description="shop", manual_category="First"
            ),
            make_request(3, 10, "patch", "r1", manual_category="Second"),
        ],
        ledger_patches=[
            make_patch(1, 15, "old", **{STATUS: "pending"}),
            make_patch(2, 15, "nobody"),
        ],
    )


@pytest.fixture
def inbox(tmp_path):
    write_files(
        tmp_path / "inbox",
        {"a.csv": make_statement_file(line(amount="1"))},
        modified=timestamp_at(8),
    )
    return tmp_path / "inbox"


@pytest.fixture
def open_service(spark, data, inbox):
    """Return a factory that creates a new service instance to simulate a job restart."""
    folder = StatementFolder(spark, inbox)
    return lambda: LedgerService(
        Warehouse(spark, data, data), folder, timedelta(hours=2)
    )


def test_applies_changes_and_uploads_in_matching_cycle_window(
    spark, data, inbox, open_service
):
    def advance(until) -> list[tuple]:
        return [summary[1:5] for summary in open_service().advance(until)]

    write_files(
        inbox,
        {"b.csv": make_statement_file(line(amount="2"))},
        modified=timestamp_at(9),
    )
    assert advance(timestamp_at(10)) == [(1, 1, 0, 1)]
    assert open_table(spark, data, LEDGER).is_partitioned()

    # The upload is still in progress, so the second cycle has no batch and the patched row stays pending.
    write_files(
        inbox,
        {"b.csv": make_statement_file(line(amount="25"), line(amount="1"))},
        modified=timestamp_at(19),
    )
    assert advance(timestamp_at(20)) == [(0, 0, 0, 0)]
    assert_same_rows(
        open_table(spark, data, LEDGER).read(pending=True)[["txn_id"]], [("old",)]
    )

    assert advance(timestamp_at(20)) == []
    assert advance(None) == [(2, 1, 1, 2)]
    expected = [(1.0, "First"), (10.0, "Second"), (25.0, "Second")]
    assert_same_rows(
        read_table(spark, data, LEDGER).select("value", "category"), expected
    )
    expected_windows = [
        (None, timestamp_at(10)),
        (timestamp_at(10), timestamp_at(20)),
        (timestamp_at(20), None),
    ]
    assert_same_rows(
        open_service().history().select("since", "until"), expected_windows
    )
    for table, reasons in {
        "rejected_rule_requests": ["not_found"],
        "rejected_ledger_patches": ["empty_patch"],
    }.items():
        assert_same_rows(read_table(spark, data, table).select("reason"), zip(reasons))


def test_failed_cycle_is_resumed_first_and_is_idempotent(
    spark, data, inbox, open_service, monkeypatch, capsys
):
    with monkeypatch.context() as patcher, pytest.raises(AttributeError):
        patcher.delattr(StoredTable, "clear")
        open_service().advance(timestamp_at(10))

    main(
        [
            "advance",
            str(inbox),
            "--data",
            data,
            "--until",
            timestamp_at(5).isoformat(),
            "--quiet",
            "7200",
        ]
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["run"], summary["total_inserted"]) == (
        CycleWindow(None, timestamp_at(10)).name,
        1,
    )
    assert_same_rows(read_table(spark, data, RULES), [("r1", "shop", "First", None)])
    assert_same_rows(read_table(spark, data, LEDGER).select("value"), [(1.0,), (10.0,)])
    assert read_table(spark, data, "staged_entries").isEmpty()
