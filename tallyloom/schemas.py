"""Table names, keys, schemas and partitioning."""

from collections.abc import Iterable
from typing import NamedTuple

LEDGER = "ledger_entries"
RULES = "classification_rules"

# Required columns in a statement file's header.
STATEMENT_FIELDS = (
    "amount",
    "date",
    "description",
    "installments",
    "category",
    "bank",
    "doc_type",
    "owner",
    "extraction_date",
    "payment_date",
)

# Unique key of a statement row; also the tiebreaker for duplicate transactions within a batch.
ROW_ID = ("file_path", "row_no")

STATUS = "classification_review_status"
PENDING = "pending"
REVIEWED = "reviewed"

# Deduplication key: rows that match on these fields are the same transaction.
TRANSACTION_KEY = ("value", "date", "description", "installment")
TRANSACTION_FIELDS = (
    *TRANSACTION_KEY,
    "bank",
    "doc_type",
    "owner",
    "extraction_date",
    "payment_date",
    "settlement_period",
    "category",
    "subcategory",
    STATUS,
    "source_file",
)
ACCOUNT = ("owner", "bank", "doc_type")
PATCHABLE_FIELDS = ("category", "subcategory", STATUS)
RULE_FIELDS = ("description", "manual_category", "manual_subcategory")
RUN_COUNTERS = ("total_read", "total_inserted", "total_discarded", "total_reclassified")


class TableSpec(NamedTuple):
    """A table's DDL schema and, for large tables, its SQL partition expressions.

    Rows are partitioned by ``month``. If ``is_pending`` is also set, rows matching that predicate
    are stored in separate partitions.
    """

    columns: str
    month: str | None = None
    is_pending: str | None = None


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


_KEY_DDL = f"value double, {_string_columns_ddl(TRANSACTION_KEY[1:])}"
_TRANSACTION_DDL = f"value double, {_string_columns_ddl(TRANSACTION_FIELDS[1:])}"
_ROW_ID_DDL = "file_path string, row_no bigint"
_REQUEST_DDL = "request_id bigint, requested_at timestamp, kind string, rule_id string, body string"
_PATCH_DDL = "patch_id bigint, patched_at timestamp, txn_id string, body string"
_PATCH_CHANGE_DDL = ", ".join(
    f"{field}: struct<value: string>" for field in PATCHABLE_FIELDS
)

# Partition key: the month of a year-first or day-first ``date`` (e.g. 202405), otherwise 0.
# Duplicates of a transaction always share this value, while their settlement periods may differ.
MONTH_OF_DATE = """CAST(CASE
    WHEN date RLIKE '^(19|20)[0-9]{2}-(0[1-9]|1[0-2])' THEN left(date, 4) || substr(date, 6, 2)
    WHEN date RLIKE '^[0-9]{2}-(0[1-9]|1[0-2])-(19|20)[0-9]{2}'
        THEN substr(date, 7, 4) || substr(date, 4, 2)
    ELSE '0' END AS INT)"""

TABLE_SPECS = {
    # Input tables.
    "statement_files": TableSpec(
        "file_path string, uploaded_at timestamp, content binary"
    ),
    "statement_rows": TableSpec(
        f"{_ROW_ID_DDL}, uploaded_at timestamp, {_string_columns_ddl(STATEMENT_FIELDS)}"
    ),
    "rule_requests": TableSpec(_REQUEST_DDL),
    "ledger_patches": TableSpec(_PATCH_DDL),
    "rule_lookups": TableSpec(
        "lookup_id bigint, kind string, rule_id string, description string, category string,"
        " subcategory string"
    ),
    "rescanned_entries": TableSpec(
        f"rescan_id bigint, {_KEY_DDL}, {_string_columns_ddl(ACCOUNT)}, extraction_date string, source_file string"
    ),
    "pair_reviews": TableSpec(
        f"review_id bigint, reviewed_at timestamp, txn_id string, rescan_id bigint, {_ROW_ID_DDL},"
        " verdict string"
    ),
    # Core tables. The columns after the transaction fields record lineage;
    # they are null for externally loaded rows.
    LEDGER: TableSpec(
        f"txn_id string, {_TRANSACTION_DDL}, classified_by string, inserted_by string",
        month=MONTH_OF_DATE,
        is_pending=f"{STATUS} IS NOT NULL AND {STATUS} = '{PENDING}'",
    ),
    "staged_entries": TableSpec(
        f"stage_id string, {_TRANSACTION_DDL}, ingested_at timestamp, {_ROW_ID_DDL}"
    ),
    RULES: TableSpec(f"rule_id string, {_string_columns_ddl(RULE_FIELDS)}"),
    # Quarantine and audit tables.
    "skipped_files": TableSpec(
        "file_path string, status string, missing_columns string, run string"
    ),
    "quarantined_rows": TableSpec(
        f"{_ROW_ID_DDL}, reason string, amount string, description string, run string"
    ),
    "rejected_rule_requests": TableSpec(f"{_REQUEST_DDL}, reason string"),
    "answered_rule_requests": TableSpec("request_id bigint"),
    "rejected_ledger_patches": TableSpec(f"{_PATCH_DDL}, reason string"),
    "taxonomy_changes": TableSpec(
        "rule_id string, description string, old_category string, old_subcategory string,"
        " manual_category string, manual_subcategory string"
    ),
    # State persisted across service cycles and streaming micro-batches.
    "service_cycles": TableSpec(
        "run string, since timestamp, until timestamp, "
        + ", ".join(f"{name} bigint" for name in RUN_COUNTERS)
    ),
    "seen_files": TableSpec(
        "folder string, file_path string, length bigint, modified bigint, status string, run string"
    ),
    "seen_rule_requests": TableSpec(f"{_REQUEST_DDL}, run string"),
    "initial_rules": TableSpec(
        f"rule_id string, {_string_columns_ddl(RULE_FIELDS)}, is_absent boolean,"
        " as_of struct<requested_at: timestamp, request_id: bigint>"
    ),
    "applied_ledger_patches": TableSpec(
        f"{_PATCH_DDL}, change struct<{_PATCH_CHANGE_DDL}>"
    ),
    "daily_intake": TableSpec(
        "upload_day date, bank string, records bigint, short_rows bigint,"
        " reconciliation_rows bigint, bad_amounts bigint, accepted bigint"
    ),
    "counted_copies": TableSpec(
        f"{_KEY_DDL}, uploaded_at timestamp, {_ROW_ID_DDL}, settlement_period string, category string,"
        " weight int",
        month=MONTH_OF_DATE,
    ),
    "period_totals": TableSpec(
        "settlement_period string, category string, txn_count bigint, spent double,"
        " received double, bands array<struct<band: int, txn_count: bigint, value: double>>"
    ),
    # Tables derived from the ledger.
    "ledger_key_filter": TableSpec(
        "block bigint, block_count bigint, words array<bigint>"
    ),
}
