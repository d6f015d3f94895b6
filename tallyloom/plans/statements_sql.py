"""DuckDB reference queries for :mod:`tallyloom.plans.statements`."""

from tallyloom.plans.shared_sql import (
    DEDUP_CTES,
    STATEMENT_FIELDS,
    TRANSACTION_COLUMNS,
    cleaning_ctes,
    strip,
)

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?[^|\n]*'
_QUOTED_FIELD_PATTERN = r"""'(?s)^"((?:[^"]|"")*)"(.*)'"""


def _fields(record: str) -> str:
    return rf"""[
        CASE WHEN regexp_matches(f, {_QUOTED_FIELD_PATTERN})
            THEN replace(regexp_extract(f, {_QUOTED_FIELD_PATTERN}, 1), '""', '"')
                || regexp_extract(f, {_QUOTED_FIELD_PATTERN}, 2)
            ELSE f END
        FOR f IN regexp_extract_all({record} || '|', '({_FIELD_PATTERN})\|', 1)]"""


def _header_position(field: str) -> str:
    return f"len(header) + 1 - list_position(list_reverse(header), '{field}')"


_FILE_CTES = rf"""
texts AS MATERIALIZED (
    SELECT *, {strip("regexp_replace(try(decode(content)), '^' || chr(65279), '')")} AS text
    FROM statement_files
),
split AS MATERIALIZED (
    SELECT *, [r FOR r IN regexp_extract_all(text, '{_FIELD_PATTERN}(?:\|{_FIELD_PATTERN})*')
        IF r NOT IN ('', chr(13))] AS lines
    FROM texts
),
headers AS MATERIALIZED (
    SELECT *, [lower({strip("name")}) FOR name IN {_fields("lines[1]")}] AS header FROM split
),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
        WHEN content IS NULL THEN 'unreadable' WHEN text IS NULL THEN 'bad_encoding'
        WHEN text = '' THEN 'empty' WHEN len(absent) > 0 THEN 'missing_columns'
        ELSE 'ok' END AS status
    FROM (
        SELECT *, [n FOR n IN {sorted(STATEMENT_FIELDS)} IF NOT list_contains(header, n)] AS absent
        FROM headers
    )
)"""

# Validate the files, parse the valid ones into ``records``, then apply the cleaning CTEs.
FILE_FEED_CTES = f"""{_FILE_CTES},
records AS MATERIALIZED (
    SELECT file_path, row_no,
        {", ".join(f"fields[{_header_position(name)}] AS {name}" for name in STATEMENT_FIELDS)}
    FROM (
        SELECT *, {_fields("line")} AS fields
        FROM (
            SELECT file_path, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS row_no
            FROM checked WHERE status = 'ok'
        )
    )
    WHERE row_no > 1
), {cleaning_ctes("records")}"""

FILE_STATUSES = f"""
WITH {_FILE_CTES}
SELECT file_path, status,
    CASE WHEN status = 'missing_columns' THEN array_to_string(absent, ',') END AS missing_columns
FROM checked"""

COLUMN_POSITIONS = f"""
WITH {_FILE_CTES}
SELECT file_path, {", ".join(f"({_header_position(name)})::INT AS {name}" for name in STATEMENT_FIELDS)}
FROM checked WHERE status = 'ok'"""

SCANNED_RECORDS = f"""
WITH {FILE_FEED_CTES}
SELECT file_path, row_no, source_file, {", ".join(STATEMENT_FIELDS)} FROM trimmed"""

FILE_TRANSACTIONS = (
    f"WITH {FILE_FEED_CTES} SELECT file_path, row_no, {TRANSACTION_COLUMNS} FROM batch"
)

MALFORMED_RECORDS = f"""
WITH {FILE_FEED_CTES}
SELECT file_path, row_no, grade AS reason, trimmed.amount, trimmed.description
FROM graded JOIN trimmed USING (file_path, row_no)
WHERE grade IN ('short_row', 'bad_amount')"""

RECORD_STATUS_COUNTS_BY_FILE = f"""
WITH {FILE_FEED_CTES}, {DEDUP_CTES}
SELECT file_path, status, count(graded.grade) AS records,
    count(*) FILTER (graded.grade = 'short_row') AS short_rows,
    count(*) FILTER (graded.grade = 'reconciliation') AS reconciliation_rows,
    count(*) FILTER (graded.grade = 'bad_amount') AS bad_amounts,
    count(*) FILTER (outcome = 'in_ledger') AS already_stored,
    count(*) FILTER (outcome = 'repeat') AS repeats,
    count(*) FILTER (outcome = 'new') AS inserted
FROM checked
LEFT JOIN graded USING (file_path)
LEFT JOIN deduplicated USING (file_path, row_no)
GROUP BY ALL"""
