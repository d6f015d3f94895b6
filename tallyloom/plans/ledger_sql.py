"""DuckDB cross-checks for :mod:`tallyloom.plans.ledger`."""

from tallyloom.plans.shared_sql import (
    DAY,
    INSTALLMENT_M,
    INSTALLMENT_N,
    KEY_COLUMNS,
    MONTH,
    TRANSACTION_COLUMNS,
    body_is_valid,
    fold_homoglyphs,
    names,
    patched_value,
    format_period,
    derive_settlement_period,
    strip,
)

_PATCHABLE_FIELDS = ("category", "subcategory", "classification_review_status")

PATCH_CTES = f"""
patches AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS json FROM ledger_patches
),
accepted AS (
    FROM patches
    WHERE {body_is_valid(dict.fromkeys(_PATCHABLE_FIELDS, True))} AND ({" OR ".join(map(names, _PATCHABLE_FIELDS))})
),
patched AS (
    SELECT txn_id, {", ".join(patched_value(field, "patched_at, patch_id") for field in _PATCHABLE_FIELDS)},
        count(patch_id) AS patches_applied, max(patched_at) AS last_patched_at
    FROM ledger_entries LEFT JOIN accepted USING (txn_id) GROUP BY txn_id
)"""

PATCHED_LEDGER = f"WITH {PATCH_CTES} SELECT * EXCLUDE (last_patched_at) FROM patched"

COMPACTED_LEDGER = f"""
SELECT txn_id, {TRANSACTION_COLUMNS}, count(*) OVER copies - 1 AS removed
FROM ledger_entries WINDOW copies AS (PARTITION BY {KEY_COLUMNS})
QUALIFY txn_id = min(txn_id) OVER copies"""

RECLEANED_ROWS = f"""
SELECT txn_id, folded AS description, recomputed AS settlement_period,
    folded <> description AS description_changed,
    recomputed IS DISTINCT FROM settlement_period AS period_changed
FROM (
    SELECT *, {fold_homoglyphs(strip("description"))} AS folded,
        {derive_settlement_period(strip("date"), "installment", strip("doc_type"))} AS recomputed
    FROM ledger_entries
)
WHERE description_changed OR period_changed"""

DATA_QUALITY_BY_BANK = f"""
SELECT bank, count(*) AS txn_count, count(*) FILTER ({DAY} IS NULL) AS bad_dates,
    count(*) FILTER (settlement_period IS NULL) AS no_period,
    count(*) - count(*) FILTER (installment = '' OR {INSTALLMENT_N} BETWEEN 1 AND {INSTALLMENT_M})
        AS odd_installments,
    count(*) FILTER (description = '') AS empty_descriptions,
    count(*) FILTER (description <> {fold_homoglyphs("description")}) AS lookalikes,
    count(*) FILTER (copies > 1) AS duplicated
FROM (SELECT *, count(*) OVER (PARTITION BY {KEY_COLUMNS}) AS copies FROM ledger_entries)
GROUP BY bank"""

MISSING_MONTHS = f"""
SELECT owner, bank, doc_type, {format_period("month + 1")} AS first_missing,
    {format_period("resumed - 1")} AS last_missing, resumed - month - 1 AS months_missing
FROM (
    SELECT *, lead(month) OVER (PARTITION BY owner, bank, doc_type ORDER BY month) AS resumed
    FROM (SELECT DISTINCT owner, bank, doc_type, {MONTH} AS month FROM ledger_entries)
)
WHERE months_missing > 0"""
