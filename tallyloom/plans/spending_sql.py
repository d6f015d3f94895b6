"""DuckDB reference queries for :mod:`tallyloom.plans.spending`."""

from tallyloom.plans.shared_sql import (
    CREDIT_CARD_DOC_TYPE,
    DAY,
    INSTALLMENT_M,
    INSTALLMENT_N,
    IS_CHARGE,
    MERCHANT,
    MONTH,
    RECEIVED,
    SPENT,
    format_period,
)

_TOTALS = f"count(*) AS txn_count, {SPENT} AS spent, {RECEIVED} AS received"
_WITH_MONTH = (
    f"(SELECT *, {MONTH} AS month FROM ledger_entries WHERE month IS NOT NULL)"
)
_WITH_MERCHANT = (
    f"(SELECT *, {MERCHANT} AS merchant FROM ledger_entries WHERE merchant <> '')"
)
_MONTH_PIVOT_COLUMNS = ", ".join(
    f"coalesce(sum(value) FILTER (month % 12 + 1 = {m}), 0) AS m{m:02d}"
    for m in range(1, 13)
)

CATEGORY_ROLLUP = f"""
SELECT (3 - grouping(settlement_period) - grouping(category) - grouping(subcategory))::INT AS depth,
    settlement_period, category, subcategory, {_TOTALS}
FROM ledger_entries GROUP BY ROLLUP (settlement_period, category, subcategory)"""

YEARLY_PIVOT = f"""
SELECT owner, month // 12 AS year, coalesce(nullif(category, ''), 'Desconhecido') AS category,
    {_MONTH_PIVOT_COLUMNS}, sum(value) AS total
FROM {_WITH_MONTH} WHERE {IS_CHARGE} GROUP BY 1, 2, 3"""

CASH_FLOW = f"""
SELECT * EXCLUDE (month, txn_count), sum(spent) OVER history AS spent_to_date,
    sum(received) OVER history AS received_to_date,
    sum(spent) OVER (history RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_spent
FROM (
    SELECT owner, bank, doc_type, settlement_period, month, {_TOTALS}
    FROM {_WITH_MONTH} GROUP BY ALL
)
WINDOW history AS (PARTITION BY owner, bank, doc_type ORDER BY month)"""

CARD_BILLS = f"""
SELECT owner, bank, payment_date, {_TOTALS},
    coalesce(sum(value) FILTER ({IS_CHARGE} AND {INSTALLMENT_N} BETWEEN 2 AND {INSTALLMENT_M}), 0)
        AS carried
FROM ledger_entries WHERE doc_type = {CREDIT_CARD_DOC_TYPE} AND payment_date IS NOT NULL GROUP BY ALL"""

INSTALLMENT_PLANS = f"""
SELECT * EXCLUDE (numbers),
    array_to_string([i FOR i IN range(1, last_seen) IF NOT list_contains(numbers, i)], ',')
        AS missing,
    value * (installments - last_seen) AS remaining_value
FROM (
    SELECT owner, bank, date, description, value, m AS installments, count(DISTINCT n)::INT AS seen,
        max(n) AS last_seen, list(n) AS numbers
    FROM (SELECT *, {INSTALLMENT_N} AS n, {INSTALLMENT_M} AS m FROM ledger_entries)
    WHERE doc_type = {CREDIT_CARD_DOC_TYPE} AND {IS_CHARGE} AND n BETWEEN 1 AND m AND m >= 2 GROUP BY ALL
)"""

REMAINING_INSTALLMENTS = f"""
SELECT owner, bank, {format_period("year(day) * 12 + month(day) - 1 + n - 1")} AS settlement_period,
    count(*) AS installments_due, sum(value) AS value_due
FROM (
    SELECT *, {DAY} AS day, unnest(range(last_seen + 1, installments + 1)) AS n
    FROM ({INSTALLMENT_PLANS})
)
WHERE day IS NOT NULL GROUP BY ALL"""

SUBSCRIPTIONS = f"""
SELECT owner, bank, description, value, {format_period("min(month)")} AS first_period,
    {format_period("max(month)")} AS last_period, count(DISTINCT month)::INT AS months
FROM (
    SELECT *,
        month - dense_rank() OVER (PARTITION BY owner, bank, description, value ORDER BY month)
            AS run
    FROM {_WITH_MONTH} WHERE {IS_CHARGE} AND installment IN ('', '1/1')
)
GROUP BY owner, bank, description, value, run HAVING months >= 3"""

REFUNDED_CHARGES = f"""
WITH dated AS MATERIALIZED (
    SELECT *, {DAY} AS day FROM ledger_entries WHERE day IS NOT NULL AND isfinite(value)
)
SELECT credit.txn_id, charge.txn_id AS charge_txn_id, (credit.day - charge.day)::INT AS days_between
FROM dated credit LEFT JOIN dated charge
    ON charge.owner = credit.owner AND charge.bank = credit.bank
    AND charge.description = credit.description AND charge.value = -credit.value
    AND charge.day <= credit.day AND charge.day >= credit.day - 60
WHERE credit.value < 0
QUALIFY row_number()
    OVER (PARTITION BY credit.txn_id ORDER BY charge.day DESC, charge.txn_id) = 1"""

TOP_MERCHANTS_BY_CATEGORY = f"""
SELECT category,
    row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, merchant)::INT AS place,
    merchant, count(*) AS txn_count, sum(value) AS spent, count(DISTINCT owner) AS owners
FROM {_WITH_MERCHANT} WHERE {IS_CHARGE} GROUP BY category, merchant QUALIFY place <= 10"""

OUTLIER_CHARGES = f"""
WITH charges AS (FROM {_WITH_MERCHANT} WHERE {IS_CHARGE})
SELECT txn_id, merchant, value, median, value / median AS ratio
FROM charges JOIN (
    SELECT merchant, list(value ORDER BY value)[(count(*) + 1) // 2] AS median
    FROM charges GROUP BY merchant HAVING count(*) >= 5
) USING (merchant)
WHERE value > 5 * median"""

MERCHANT_VARIANT_GROUPS = f"""
WITH RECURSIVE merchants AS MATERIALIZED (
    SELECT merchant, count(*) AS txn_count,
        row_number() OVER (ORDER BY count(*) DESC, merchant) AS id
    FROM {_WITH_MERCHANT} GROUP BY merchant
),
shortened AS MATERIALIZED (
    SELECT id, i, md5(merchant[:i - 1] || merchant[i + 1:]) AS rest
    FROM (SELECT *, unnest(range(1, length(merchant) + 1)) AS i FROM merchants)
    WHERE length(merchant) >= 10
),
deletions AS (
    SELECT a.id, b.id AS other FROM shortened a JOIN merchants b ON rest = md5(merchant)
    WHERE length(merchant) >= 10
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM shortened a JOIN shortened b USING (i, rest)
    UNION SELECT id, other FROM deletions
    UNION SELECT other, id FROM deletions
),
reach AS (
    SELECT id, id AS origin FROM merchants
    UNION
    SELECT other, origin FROM reach JOIN links USING (id) WHERE other > origin
)
SELECT member.merchant, member.txn_count, best.merchant AS canonical,
    count(*) OVER (PARTITION BY origin) AS variants
FROM (SELECT id, min(origin) AS origin FROM reach GROUP BY id)
JOIN merchants member USING (id) JOIN merchants best ON best.id = origin"""
