"""DuckDB cross-checks for :mod:`tallyloom.plans.duplicates`."""

from tallyloom.plans.shared_sql import (
    DAY,
    DEDUP_CTES,
    KEY_COLUMNS,
    ROW_FEED_CTES,
    WHITESPACE_PATTERN,
    fold_homoglyphs,
)

DEDUPLICATED_TRANSACTIONS = f"""
WITH {ROW_FEED_CTES}
SELECT file_path, row_no, {KEY_COLUMNS}, bank, doc_type, owner, settlement_period,
    count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies
FROM batch QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY file_path, row_no) = 1"""

DEDUP_OUTCOMES = f"""
WITH {ROW_FEED_CTES}, {DEDUP_CTES}
SELECT file_path, row_no, outcome, txn_id FROM deduplicated"""

KEY_COLLISIONS = f"""
WITH {ROW_FEED_CTES}
SELECT {KEY_COLUMNS}, count(DISTINCT (owner, bank)) AS holders,
    count(*) FILTER (side = 'batch') AS batch_rows, count(*) FILTER (side = 'ledger') AS ledger_rows
FROM (
    SELECT {KEY_COLUMNS}, owner, bank, 'batch' AS side FROM batch
    UNION ALL
    SELECT {KEY_COLUMNS}, owner, bank, 'ledger' FROM ledger_entries WHERE isfinite(value)
)
GROUP BY ALL HAVING holders > 1"""

NEAR_DUPLICATES = f"""
SELECT txn_id, min(txn_id) OVER alike AS group_id, count(*) OVER alike AS group_rows
FROM ledger_entries WHERE isfinite(value) AND {DAY} IS NOT NULL
WINDOW alike AS (
    PARTITION BY value, {DAY}, installment,
        regexp_replace(lower({fold_homoglyphs("description")}), '{WHITESPACE_PATTERN}', '', 'g')
)
QUALIFY count(DISTINCT (date, description)) OVER alike > 1"""

OVERLAPPING_FILE_GROUPS = f"""
WITH RECURSIVE {ROW_FEED_CTES},
held AS MATERIALIZED (SELECT DISTINCT {KEY_COLUMNS}, file_path FROM batch),
links AS MATERIALIZED (
    SELECT DISTINCT a.file_path, b.file_path AS other FROM held a JOIN held b USING ({KEY_COLUMNS})
),
reach AS (
    SELECT file_path, file_path AS origin FROM links GROUP BY ALL HAVING file_path = min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (file_path) WHERE other > origin
),
members AS (SELECT file_path, min(origin) AS group_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT file_path) AS group_files,
        count(DISTINCT ({KEY_COLUMNS})) AS group_transactions
    FROM members JOIN held USING (file_path) GROUP BY ALL
)
SELECT file_path, group_id, group_files, group_transactions
FROM members JOIN sizes USING (group_id)"""
