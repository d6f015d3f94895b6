"""DuckDB cross-checks for :mod:`tallyloom.plans.ingest`.

Queries named ``..._WITHOUT_IDS`` omit the generated ID, whose value is unspecified.
"""

from tallyloom.plans.shared_sql import (
    DEDUP_CTES,
    KEY_COLUMNS,
    ROW_FEED_CTES,
    TRANSACTION_COLUMNS,
    matching_ctes,
)
from tallyloom.plans.statements_sql import FILE_FEED_CTES

# Computes the ledger state after an ingestion run. Must follow the cleaning CTEs.
_INGEST_CTES = f"""{DEDUP_CTES},
merged AS MATERIALIZED (
    SELECT *, coalesce(classification_review_status = 'pending', false)
        AND EXISTS (FROM batch) AS is_due
    FROM (
        SELECT {TRANSACTION_COLUMNS}, false AS is_new FROM ledger_entries
        UNION ALL
        SELECT {TRANSACTION_COLUMNS}, true FROM deduplicated WHERE outcome = 'new'
    )
), {matching_ctes("merged WHERE is_due")},
final_ledger AS (
    SELECT merged.* REPLACE (
            if(rule_id IS NULL, category, manual_category) AS category,
            coalesce(manual_subcategory, subcategory) AS subcategory,
            if(is_due, 'reviewed', classification_review_status) AS classification_review_status),
        rule_id
    FROM merged LEFT JOIN winners ON if(is_due, merged.description, NULL) = winners.description
),
counters AS (
    SELECT (SELECT count(*) FROM batch) AS total_read, count(*) FILTER (is_new) AS total_inserted,
        count(rule_id) AS total_reclassified
    FROM final_ledger
),
summary AS (
    SELECT total_read, total_inserted, total_read - total_inserted AS total_discarded,
        total_reclassified, 'success' AS status
    FROM counters
)"""

INGESTED_LEDGER_WITHOUT_IDS = f"""
WITH {FILE_FEED_CTES}, {_INGEST_CTES}
SELECT {TRANSACTION_COLUMNS}, is_new FROM final_ledger"""

COUNTERS_OF_TWO_RUNS = f"""
WITH {FILE_FEED_CTES}, {_INGEST_CTES}
SELECT 1 AS run_no, * FROM summary
UNION ALL
SELECT 2, total_read, 0, total_read, 0, status FROM summary"""

ROW_FEED_COUNTERS = f"WITH {ROW_FEED_CTES}, {_INGEST_CTES} SELECT * FROM summary"

LEFTOVERS_AFTER_RESTART = f"""
WITH {FILE_FEED_CTES}, {_INGEST_CTES},
facts AS (
    SELECT bank, settlement_period, 'stored' AS fact FROM final_ledger
    UNION ALL
    SELECT bank, settlement_period, 'pending' FROM final_ledger
    WHERE classification_review_status = 'pending'
    UNION ALL
    SELECT bank, settlement_period, 'staged' FROM staged_entries
    UNION ALL
    SELECT bank, settlement_period, 'lost' FROM staged_entries ANTI JOIN final_ledger USING ({KEY_COLUMNS})
)
SELECT bank, settlement_period, count(*) FILTER (fact = 'stored') AS ledger_rows,
    count(*) FILTER (fact = 'pending') AS pending_rows,
    count(*) FILTER (fact = 'staged') AS leftovers,
    count(*) FILTER (fact = 'lost') AS leftovers_lost
FROM facts GROUP BY ALL"""

STAGED_ROWS_WITHOUT_IDS = f"""
WITH {ROW_FEED_CTES}
SELECT {TRANSACTION_COLUMNS}, ingested_at FROM staged_entries
UNION ALL
SELECT {TRANSACTION_COLUMNS}, TIMESTAMPTZ '2026-02-01 00:00:00+00' FROM batch"""

APPENDED_ROWS_WITHOUT_IDS = f"""
WITH {ROW_FEED_CTES}, {DEDUP_CTES}
SELECT {TRANSACTION_COLUMNS} FROM deduplicated WHERE outcome = 'new'"""
