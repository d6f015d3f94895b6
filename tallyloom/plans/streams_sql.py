"""DuckDB reference queries for the expected final state of :mod:`tallyloom.plans.streams`."""

from tallyloom.plans.ledger_sql import PATCH_CTES
from tallyloom.plans.shared_sql import (
    KEY_COLUMNS,
    RECEIVED,
    ROW_FEED_CTES,
    SPENT,
    matching_ctes,
)
from tallyloom.plans.statements_sql import FILE_FEED_CTES

_NEW_ROWS_WITH_RULES = f"batch ANTI JOIN ledger_entries USING ({KEY_COLUMNS}) LEFT JOIN winners USING (description)"

# Select only the columns that do not depend on the arrival order of duplicate transactions.
NEW_FILE_TRANSACTION_KEYS = f"""
WITH {FILE_FEED_CTES}, {matching_ctes("batch")}
SELECT DISTINCT {KEY_COLUMNS}, rule_id, manual_subcategory AS subcategory,
    'reviewed' AS classification_review_status
FROM {_NEW_ROWS_WITH_RULES}"""

NEW_ROW_TRANSACTIONS = f"""
WITH {ROW_FEED_CTES}, {matching_ctes("batch")}
SELECT DISTINCT {KEY_COLUMNS}, rule_id, manual_category AS category, manual_subcategory AS subcategory
FROM {_NEW_ROWS_WITH_RULES}"""

DAILY_INGESTION_COUNTS = f"""
WITH {ROW_FEED_CTES}
SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day, bank, count(*) AS records,
    count(*) FILTER (grade = 'short_row') AS short_rows,
    count(*) FILTER (grade = 'reconciliation') AS reconciliation_rows,
    count(*) FILTER (grade = 'bad_amount') AS bad_amounts,
    count(*) FILTER (grade = 'accepted') AS accepted
FROM graded GROUP BY ALL"""

PERIOD_TOTALS = f"""
WITH {ROW_FEED_CTES}, {matching_ctes("batch")},
earliest AS (
    FROM batch
    QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY uploaded_at, file_path, row_no) = 1
)
SELECT settlement_period, if(rule_id IS NULL, category, manual_category) AS category,
    count(*) AS txn_count, {SPENT} AS spent, {RECEIVED} AS received
FROM earliest LEFT JOIN winners USING (description) GROUP BY 1, 2"""

PATCHED_TRANSACTIONS = f"""
WITH {PATCH_CTES}
SELECT * EXCLUDE (patches_applied) FROM patched WHERE patches_applied > 0"""
