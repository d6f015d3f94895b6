"""Verify that jobs on a partitioned ledger read and write only the partitions they need.

Partitions that should be pruned are corrupted beforehand, so the job fails if it reads them.
"""

import re
from pathlib import Path

import pytest

from tallyloom.plans import classification
from tallyloom.schemas import LEDGER, STATUS
from tallyloom.sources.warehouse import open_table
from tests.support import (
    timestamp_at,
    make_ledger_entry,
    line,
    make_patch,
    rule,
    corrupt_parquet_files,
    make_statement_file,
    make_statement_row,
    list_stored_partitions,
    write_tables,
)

REVIEWED_PARTITION = "000001.replace/is_pending=false"


@pytest.fixture
def data(spark, tmp_path):
    """Create a March-May ledger with a pending March entry, a May batch and April/May patches."""
    entries = [
        make_ledger_entry(f"done {month}", date=f"2024-{month:02d}-06")
        for month in (3, 4, 5)
    ]
    content = make_statement_file(line(), line(amount="7"))
    data_dir = write_tables(
        tmp_path,
        ledger_entries=[
            *entries,
            make_ledger_entry("waiting", date="07-03-2024", **{STATUS: "pending"}),
        ],
        classification_rules=[rule("r1", "shop", "Shopping")],
        statement_rows=[make_statement_row(), make_statement_row(row_no=3, amount="7")],
        statement_files=[
            {"file_path": "a.csv", "uploaded_at": timestamp_at(0), "content": content}
        ],
        ledger_patches=[
            make_patch(1, 0, "done 4", category="Gifts", **{STATUS: "pending"}),
            make_patch(2, 0, "done 5", category="outros"),
        ],
    )
    open_table(spark, data_dir, LEDGER).compact()
    return data_dir


def list_written_partitions(data_dir: str) -> list[str]:
    """Return the partitions written after fixture setup, with run IDs removed."""
    partitions = list_stored_partitions(Path(data_dir, LEDGER))
    return [
        re.sub(r"\.[0-9a-f]{32}", "", name) for name in partitions if name > "000002"
    ]


def test_reclassify_pending_skips_reviewed_partitions(spark, data, either_strategy):
    corrupt_parquet_files(Path(data, LEDGER), f"{REVIEWED_PARTITION}/*")
    classification.reclassify_pending(spark, data, data)
    assert list_written_partitions(data) == [
        "000002.replace-pending/is_pending=false/month=202403"
    ]
    assert classification.pending_transactions(spark, data).isEmpty()
