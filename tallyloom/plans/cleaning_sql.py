"""DuckDB cross-checks for :mod:`tallyloom.plans.cleaning`."""

from tallyloom.plans.shared_sql import (
    ROW_FEED_CTES,
    STATEMENT_FIELDS,
    TRANSACTION_COLUMNS,
    fold_homoglyphs,
    strip,
)


def _build_spellings_query(*fields: str) -> str:
    selects = [
        f"""SELECT '{field}' AS field, raw.{field} AS written, graded.{field} AS cleaned,
            count(*) AS row_count
        FROM statement_rows raw JOIN graded USING (file_path, row_no) GROUP BY ALL"""
        for field in fields
    ]
    return f"WITH {ROW_FEED_CTES} {' UNION ALL '.join(selects)}"


AMOUNT_VALUES = f"WITH {ROW_FEED_CTES} SELECT file_path, row_no, value FROM graded"

FOLDED_DESCRIPTIONS = f"""
WITH {ROW_FEED_CTES}
SELECT file_path, row_no, {fold_homoglyphs("description")} AS description,
    len([c FOR c IN string_split(description, '') IF {fold_homoglyphs("c")} <> c])::INT AS folded_chars
FROM trimmed"""

NORMALIZED_FIELDS = f"""
WITH {ROW_FEED_CTES}
SELECT file_path, row_no, bank, doc_type, owner, extraction_date, payment_date FROM graded"""

BANK_SPELLINGS = _build_spellings_query("bank")
DOC_TYPE_SPELLINGS = _build_spellings_query("doc_type")
OWNER_SPELLINGS = _build_spellings_query("owner")
DATE_SPELLINGS = _build_spellings_query("extraction_date", "payment_date")

SETTLEMENT_PERIODS = (
    f"WITH {ROW_FEED_CTES} SELECT file_path, row_no, settlement_period FROM graded"
)

ROWS_WITHOUT_RECONCILIATION = f"""
WITH {ROW_FEED_CTES}
SELECT file_path, row_no, source_file, {", ".join(STATEMENT_FIELDS)}
FROM trimmed ANTI JOIN (FROM graded WHERE grade = 'reconciliation') USING (file_path, row_no)"""

ROW_TRANSACTIONS = (
    f"WITH {ROW_FEED_CTES} SELECT file_path, row_no, {TRANSACTION_COLUMNS} FROM batch"
)

RECONCILIATION_GAPS = f"""
WITH {ROW_FEED_CTES}
SELECT file_path, count(*) FILTER (grade = 'reconciliation') AS markers,
    count(*) FILTER (grade = 'reconciliation' AND value IS NULL) AS unreadable,
    coalesce(sum(abs(value)) FILTER (grade = 'reconciliation'), 0) AS gap,
    coalesce(sum(abs(value)) FILTER (grade = 'accepted'), 0) AS volume,
    gap / nullif(volume, 0) AS gap_share
FROM graded GROUP BY file_path HAVING markers > 0"""

RECOVERABLE_AMOUNTS = rf"""
WITH {ROW_FEED_CTES},
rejected AS (
    SELECT file_path, row_no, {strip("replace(replace(amount, ' ', ''), 'R$', '')")} AS bare
    FROM graded WHERE grade = 'bad_amount'
)
SELECT file_path, row_no,
    (regexp_replace(bare[:-4], '[.,]', '', 'g') || '.' || bare[-2:])::DOUBLE AS value,
    bare[-3] AS decimal_mark
FROM rejected
WHERE regexp_full_match(bare, '[+-]?[0-9]{{1,3}}((\.[0-9]{{3}})+,|(,[0-9]{{3}})+\.)[0-9]{{2}}')"""
