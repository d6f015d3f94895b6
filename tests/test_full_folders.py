"""No listing of a very full folder is collected. The broken files are made up for the tests."""

import pytest
from tallyloom.service import LedgerService
from tallyloom.settings import overridden
from tallyloom.sources.statement_folder import StatementFolder, Uploads
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.transactions import follow_statement_files
from tests.support import (
    WRONG_CHECKSUM,
    assert_same_rows,
    timestamp_at,
    make_ledger_entry,
    line,
    make_statement_file,
    write_files,
    write_tables,
)

LOW_LISTING_LIMIT_SETTINGS = {"spark.tallyloom.maxListedFiles": 2}


def make_statement_files(*amounts: int) -> dict[str, bytes]:
    return {
        f"{amount}.csv": make_statement_file(line(amount=str(amount)))
        for amount in amounts
    }


def read_ledger_values(warehouse: Warehouse) -> list[float]:
    return sorted(row.value for row in warehouse.read("ledger_entries").collect())


@pytest.fixture
def data(tmp_path):
    files = [
        {"file_path": name, "uploaded_at": timestamp_at(0), "content": content}
        for name, content in make_statement_files(8, 9, 10).items()
    ]
    return write_tables(
        tmp_path / "data",
        statement_files=files,
        ledger_entries=[make_ledger_entry("old")],
    )


@pytest.fixture
def without_file_sources(spark, monkeypatch):
    """Lower the listing limit to two files and fail any statement read via Spark's file sources."""
    monkeypatch.delattr(StatementFolder, "_whole_folder")
    monkeypatch.delattr(StatementFolder, "_load_named")
    with overridden(spark, LOW_LISTING_LIMIT_SETTINGS):
        yield


def test_checksums_are_verified_in_large_folder(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(StatementFolder, "_whole_folder")
    files = make_statement_files(1, 2) | {
        ".2.csv.crc": WRONG_CHECKSUM,
        "3.csv": b"",
        "4.txt": b"?",
    }
    with overridden(spark, LOW_LISTING_LIMIT_SETTINGS):
        scan = StatementFolder(spark, write_files(tmp_path, files)).scan()
    expected_statuses = {
        "1.csv": "ok",
        "2.csv": "unreadable",
        "3.csv": "empty",
        "4.txt": "ignored",
    }
    assert_same_rows(
        scan.files.select("file_path", "status"), expected_statuses.items()
    )
    assert_same_rows(scan.records.select("file_path"), [("1.csv",)])


def test_service_cycles_ingest_large_folder_incrementally(
    spark, data, tmp_path, without_file_sources
):
    warehouse = Warehouse(spark, data, data)
    inbox = tmp_path / "inbox"
    write_files(inbox, make_statement_files(1, 2, 3), modified=timestamp_at(0))
    write_files(inbox, make_statement_files(4, 5, 6), modified=timestamp_at(20))
    service = LedgerService(warehouse, StatementFolder(spark, inbox))
    assert service.advance(timestamp_at(30))[0].total_read == 3
    assert read_ledger_values(warehouse) == [1, 2, 3, 10]
    assert service.advance(timestamp_at(60))[0].total_read == 3
    assert read_ledger_values(warehouse) == [1, 2, 3, 4, 5, 6, 10]


def test_small_incremental_scan_does_not_collect_full_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(StatementFolder, "_whole_folder")
    write_files(tmp_path, make_statement_files(1, 2, 3), modified=timestamp_at(0))
    folder = StatementFolder(
        spark, write_files(tmp_path, make_statement_files(4), modified=timestamp_at(2))
    )
    with overridden(spark, LOW_LISTING_LIMIT_SETTINGS):
        scan = folder.scan(Uploads(after=timestamp_at(1)))
    assert_same_rows(scan.records.select("file_path", "amount"), [("4.csv", "4")])


def test_small_statement_files_are_packed_into_few_tasks(spark, tmp_path):
    folder = StatementFolder(
        spark, write_files(tmp_path, make_statement_files(*range(640)))
    )
    with overridden(spark, {"spark.sql.files.minPartitionNum": 2}):
        records_df = folder.scan().records
    assert records_df.count() == 640
    assert len(records_df.inputFiles()) <= 3
