"""Helpers for building test tables and comparing results. All people, banks and shops are fictional."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.schemas import TABLE_SPECS, STATEMENT_FIELDS

INPUT_TABLES = (
    "statement_files",
    "statement_rows",
    "ledger_entries",
    "staged_entries",
    "classification_rules",
    "rule_requests",
    "ledger_patches",
    "rule_lookups",
    "rescanned_entries",
    "pair_reviews",
)
HEADER = "|".join(STATEMENT_FIELDS)

# When written to ".NAME.crc" next to a file, this makes every read of that file fail.
WRONG_CHECKSUM = b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x00"

# File names that Spark's built-in file sources treat as hidden or cannot open.
EDGE_CASE_FILE_NAMES = ("_b.csv", ".d.csv", "_old/c.csv", "e 10:30.csv", ".f:g/_h.csv")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(hours: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_statement_row(file_path: str = "a.csv", row_no: int = 2, **fields) -> dict:
    return {
        "file_path": file_path,
        "row_no": row_no,
        "uploaded_at": timestamp_at(0),
        "amount": "10.00",
        "date": "2024-05-06",
        "description": "Corner Shop",
        "installments": "1/1",
        "category": "outros",
        "bank": "examplebank",
        "doc_type": "bank statement",
        "owner": "ana exemplo",
        "extraction_date": "2024-06-01",
        "payment_date": "",
    } | fields


def line(**fields) -> str:
    row = make_statement_row(**fields)
    return "|".join(row[name] for name in STATEMENT_FIELDS)


def make_statement_file(*lines: str) -> bytes:
    return "\n".join([HEADER, *lines]).encode()


def make_ledger_entry(txn_id: str, **fields) -> dict:
    """Build a reviewed ledger entry corresponding to the default :func:`make_statement_row`."""
    return {
        "txn_id": txn_id,
        "value": 10.0,
        "date": "2024-05-06",
        "description": "Corner Shop",
        "installment": "1/1",
        "bank": "Examplebank",
        "doc_type": "conta corrente",
        "owner": "Ana",
        "extraction_date": "01-06-2024",
        "settlement_period": "05-2024",
        "category": "outros",
        "classification_review_status": "reviewed",
        "source_file": "a.csv",
    } | fields


def rule(
    rule_id: str, pattern: str | None, category: str | None, subcategory=None
) -> dict:
    return {
        "rule_id": rule_id,
        "description": pattern,
        "manual_category": category,
        "manual_subcategory": subcategory,
    }


def make_request(request_id: int, hour: int, kind: str, rule_id: str, **body) -> dict:
    metadata = {
        "request_id": request_id,
        "requested_at": timestamp_at(hour),
        "kind": kind,
        "rule_id": rule_id,
    }
    return metadata | {"body": json.dumps(body)}


def make_patch(patch_id: int, hour: int, txn_id: str, **body) -> dict:
    metadata = {
        "patch_id": patch_id,
        "patched_at": timestamp_at(hour),
        "txn_id": txn_id,
    }
    return metadata | {"body": json.dumps(body)}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = [column.split() for column in TABLE_SPECS[table_name].columns.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(
    folder: Path, files: dict[str, bytes], modified: datetime | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        if modified:
            os.utime(folder / name, (modified.timestamp(),) * 2)
    return str(folder)


def list_stored_partitions(folder: Path) -> list[str]:
    """Return the partition directory of each Parquet file, relative to the table root."""
    return sorted(
        str(file.parent.relative_to(folder)) for file in folder.rglob("*.parquet")
    )


def corrupt_parquet_files(folder: Path, pattern: str) -> None:
    """Corrupt the Parquet files in matching directories so that any job reading them fails."""
    files = list(folder.glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoilt on purpose")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value + 0.0
    return value


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11)
    return one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, tolerating only float error due to summation order."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
