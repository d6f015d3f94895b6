"""Pieces of DuckDB SQL that several cross-checks share.

The cross-checks state each result in the plainest way, whatever it costs, and deliberately share
no code with the jobs. Constants that end in ``_CTES`` are lists of common table expressions.
"""

KEY_COLUMNS = "value, date, description, installment"
TRANSACTION_COLUMNS = f"""{KEY_COLUMNS}, bank, doc_type, owner, extraction_date, payment_date, settlement_period,
    category, subcategory, classification_review_status, source_file"""
RULE_COLUMNS = "description, manual_category, manual_subcategory"
STATEMENT_FIELDS = (
    "amount date description installments category bank doc_type owner extraction_date payment_date"
).split()

WHITESPACE_PATTERN = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"
CREDIT_CARD_DOC_TYPE = "'cartão de crédito'"
IS_CHARGE = "isfinite(value) AND value > 0"
SPENT = f"coalesce(sum(value) FILTER ({IS_CHARGE}), 0)"
RECEIVED = "coalesce(sum(-value) FILTER (isfinite(value) AND value < 0), 0)"
MERCHANT = r"trim(regexp_replace(lower(description), '\PL+', ' ', 'g'))"
DAY = """CASE WHEN regexp_matches(date, '^0000-|-0000$') THEN NULL
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN try_strptime(date, '%Y-%m-%d')::DATE
    WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
        THEN try_strptime(date, '%d-%m-%Y')::DATE END"""
MONTH = """CASE WHEN regexp_full_match(settlement_period, '(0[1-9]|1[0-2])-[0-9]{4}')
    THEN settlement_period[4:]::INT * 12 + settlement_period[:2]::INT - 1 END"""
INSTALLMENT_N = (
    "try_cast(regexp_extract(installment, '^([0-9]{1,3})/[0-9]{1,3}$', 1) AS INT)"
)
INSTALLMENT_M = (
    "try_cast(regexp_extract(installment, '^[0-9]{1,3}/([0-9]{1,3})$', 1) AS INT)"
)


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def fold_homoglyphs(text: str) -> str:
    # Greek and Cyrillic look-alikes, then their Latin twins.
    return f"""translate({text},
        'ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχАВЕКМНОРСТХУаеорсх',
        'ABEZHIKMNOPTYXaeikvoptuxABEKMHOPCTXYaeopcx')"""


def title(text: str) -> str:
    runs = rf"regexp_extract_all({text}, '[\p{{Lu}}\p{{Ll}}]+|[^\p{{Lu}}\p{{Ll}}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {runs}], '')"


def extract_first_name(text: str) -> str:
    return title(f"regexp_split_to_array({text}, '{WHITESPACE_PATTERN}')[1]")


def doc_type(text: str) -> str:
    return f"""CASE lower({text}) WHEN 'bank statement' THEN 'conta corrente'
        WHEN 'credit card statement' THEN {CREDIT_CARD_DOC_TYPE} ELSE {text} END"""


def to_day_first(text: str) -> str:
    pieces = f"string_split({text}, '-')"
    return f"""CASE WHEN len({pieces}) = 3 AND length({pieces}[1]) = 4
        THEN array_to_string(list_reverse({pieces}), '-') ELSE {text} END"""


def format_period(month: str) -> str:
    return f"printf('%02d-%04d', ({month}) % 12 + 1, ({month}) // 12)"


def format_label(category: str, subcategory: str) -> str:
    return f"""coalesce(nullif({category}, ''), 'Desconhecido') || ' | '
        || coalesce(nullif({subcategory}, ''), 'Outros')"""


def derive_settlement_period(date: str, installment: str, kind: str) -> str:
    def integer(text: str) -> str:
        return f"try_cast(regexp_extract({strip(text)}, '^[+-]?[0-9]+$') AS BIGINT)"

    pieces = f"string_split({date}, '-')"
    parts = f"string_split({installment}, '/')"
    year = integer(
        f"CASE WHEN length({pieces}[1]) = 4 THEN {pieces}[1] ELSE {pieces}[3] END"
    )
    offset = f"""coalesce(CASE WHEN {doc_type(kind)} = {CREDIT_CARD_DOC_TYPE} AND len({parts}) = 2
        THEN {integer(f"{parts}[1]")} - 1 END, 0)"""
    months = f"{year} * 12 + {integer(f'{pieces}[2]')} - 1 + {offset}"
    return f"""[printf('%02d-%d', (t % 12 + 12) % 12 + 1, floor(t / 12)::BIGINT)
        FOR t IN [{months}]][1]"""


def cleaning_ctes(source: str) -> str:
    """``trimmed``, ``graded`` and the accepted ``batch`` of a table of statement rows."""
    bare = strip("replace(replace(replace(amount, ',', '.'), ' ', ''), 'R$', '')")
    return rf"""
trimmed AS MATERIALIZED (
    SELECT * REPLACE ({", ".join(f"{strip(name)} AS {name}" for name in STATEMENT_FIELDS)}),
        string_split(file_path, '/')[-1] AS source_file
    FROM {source}
),
numbers AS (
    SELECT *,
        CASE WHEN regexp_full_match({bare}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast({bare} AS DOUBLE) END AS number
    FROM trimmed
),
graded AS MATERIALIZED (
    SELECT * REPLACE (
            {fold_homoglyphs("description")} AS description, {title("bank")} AS bank,
            {doc_type("doc_type")} AS doc_type, {extract_first_name("owner")} AS owner,
            {to_day_first("extraction_date")} AS extraction_date,
            nullif({to_day_first("payment_date")}, '') AS payment_date),
        CASE WHEN isfinite(number) THEN number END AS value,
        {derive_settlement_period("date", "installments", "doc_type")} AS settlement_period,
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in STATEMENT_FIELDS)} THEN 'short_row'
            WHEN contains(upper({fold_homoglyphs("description")}), 'RECONCILIATION_DIFFERENCE')
                THEN 'reconciliation'
            WHEN isfinite(number) THEN 'accepted' ELSE 'bad_amount' END AS grade
    FROM numbers
),
batch AS MATERIALIZED (
    SELECT *, installments AS installment, NULL::VARCHAR AS subcategory,
        'pending' AS classification_review_status
    FROM graded WHERE grade = 'accepted'
)"""


ROW_FEED_CTES = cleaning_ctes("statement_rows")

# Follows the cleaning: each batch row with its outcome against the ledger.
DEDUP_CTES = f"""
deduplicated AS (
    SELECT batch.*, stored.txn_id,
        CASE WHEN stored.txn_id IS NOT NULL THEN 'in_ledger'
            WHEN row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY file_path, row_no) = 1 THEN 'new'
            ELSE 'repeat' END AS outcome
    FROM batch
    LEFT JOIN (SELECT {KEY_COLUMNS}, min(txn_id) AS txn_id FROM ledger_entries GROUP BY ALL) stored
        USING ({KEY_COLUMNS})
)"""


def matching_ctes(
    texts: str, rules: str = "classification_rules", prefix: str = ""
) -> str:
    """All ``hits`` of the distinct descriptions of a table, and their ``winners``."""
    return f"""
{prefix}patterns AS MATERIALIZED (
    SELECT rule_id, lower(description) AS pattern, length(description) AS size, manual_category,
        nullif(manual_subcategory, '') AS manual_subcategory
    FROM {rules} WHERE description <> ''
),
{prefix}lowered AS MATERIALIZED (
    SELECT DISTINCT description, lower(description) AS text FROM {texts}
),
{prefix}hits AS MATERIALIZED (
    SELECT * EXCLUDE (text) FROM {prefix}lowered JOIN {prefix}patterns ON contains(text, pattern)
),
{prefix}winners AS (
    SELECT * FROM {prefix}hits
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY size DESC, rule_id) = 1
)"""


def body_is_valid(fields: dict[str, bool]) -> str:
    """Whether ``json`` is an object whose fields are absent, text or, if flagged, null."""
    checks = ["json_type(json) = 'OBJECT'"]
    for name, may_be_null in fields.items():
        types = "'VARCHAR', 'NULL'" if may_be_null else "'VARCHAR'"
        checks.append(f"coalesce(json_type(json, '$.{name}'), 'VARCHAR') IN ({types})")
    return f"coalesce({' AND '.join(checks)}, false)"


def names(field: str) -> str:
    return f"json_type(json, '$.{field}') IS NOT NULL"


def patched_value(field: str, order: str) -> str:
    """Aggregate over a row joined with its accepted patches: the field after all of them."""
    newest = f"last(json ->> '$.{field}' ORDER BY {order}) FILTER ({names(field)})"
    return f"CASE WHEN bool_or({names(field)}) THEN {newest} ELSE first({field}) END AS {field}"


_RULE_FIELDS = {
    "description": False,
    "manual_category": False,
    "manual_subcategory": True,
}
_NEXT_RULE_STATE = ", ".join(
    f"""CASE WHEN result = 'created' OR result = 'updated' AND {names(field)}
        THEN json ->> '$.{field}' ELSE {field} END""" for field in _RULE_FIELDS
)

REQUEST_CTES = f"""
requests AS MATERIALIZED (
    SELECT *, {body_is_valid(_RULE_FIELDS)} AS is_valid,
        {names("description")} AND {names("manual_category")} AS is_complete,
        {" OR ".join(map(names, _RULE_FIELDS))} AS names_any,
        row_number() OVER (PARTITION BY rule_id ORDER BY requested_at, request_id) AS step
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS json FROM rule_requests)
)"""

# Needs WITH RECURSIVE: walks each rule's requests one at a time.
REPLAY_CTES = f"""{REQUEST_CTES},
walk AS (
    SELECT rule_id, 0::BIGINT AS step, NULL::VARCHAR AS outcome,
        known IS NOT NULL AS present, {RULE_COLUMNS}
    FROM (SELECT DISTINCT rule_id FROM requests)
    FULL JOIN (SELECT *, true AS known FROM classification_rules) USING (rule_id)
    UNION ALL
    SELECT rule_id, step, result, result = 'created' OR present AND result <> 'deleted',
        {_NEXT_RULE_STATE}
    FROM (
        SELECT requests.rule_id, requests.step, present, json, {RULE_COLUMNS},
            CASE WHEN kind = 'delete' THEN 'deleted'
                WHEN NOT is_valid OR NOT (kind = 'patch' OR kind = 'add' AND is_complete)
                    THEN 'invalid'
                WHEN kind = 'add' THEN if(present, 'duplicate_id', 'created')
                WHEN NOT names_any THEN 'empty_patch'
                ELSE if(present, 'updated', 'not_found') END AS result
        FROM walk JOIN requests ON requests.rule_id = walk.rule_id AND requests.step = walk.step + 1
    )
),
turns AS (
    SELECT walk.*, requested_at FROM walk LEFT JOIN requests USING (rule_id, step)
    QUALIFY (present, {RULE_COLUMNS}) IS DISTINCT FROM
        lag((present, {RULE_COLUMNS})) OVER (PARTITION BY rule_id ORDER BY step)
),
versions AS MATERIALIZED (
    SELECT rule_id, count(*) FILTER (present) OVER life AS version_no, {RULE_COLUMNS},
        requested_at AS valid_from, lead(requested_at) OVER life AS valid_to
    FROM turns WINDOW life AS (PARTITION BY rule_id ORDER BY step)
    QUALIFY present
),
final_rules AS (
    SELECT rule_id, {RULE_COLUMNS} FROM walk
    QUALIFY step = max(step) OVER (PARTITION BY rule_id) AND present
)"""
