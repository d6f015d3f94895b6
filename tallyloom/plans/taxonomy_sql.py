"""DuckDB reference queries for :mod:`tallyloom.plans.taxonomy`."""

from tallyloom.plans.shared_sql import format_label, strip

_RULE_LABEL = format_label("manual_category", "manual_subcategory")


def _remap_category_sql(category: str, subcategory: str) -> str:
    """Return SQL for the ``[category, subcategory]`` list, with deprecated pairs remapped."""
    return f"""CASE
        WHEN {category} = 'Mercado' AND {subcategory} = 'Supermercado'
            THEN ['Compras', 'Supermercado']
        WHEN {category} = 'Viagem' THEN ['Entretenimento', 'Viagem']
        WHEN {category} = 'Transporte' AND {subcategory} = 'Pedágio'
            THEN ['Transporte', 'Pedágio/Tag']
        WHEN {category} = 'Saúde' AND {subcategory} = 'Consulta' THEN ['Saúde', 'Consulta Médica']
        ELSE [{category}, {subcategory}] END"""


def _rename_subcategory_sql(match_expr: str) -> str:
    return f"""
SELECT rule_id, description, manual_category,
    if({match_expr} = 'others', 'Outros', manual_subcategory) AS manual_subcategory,
    coalesce({match_expr} = 'others', false) AS changed
FROM classification_rules"""


REMAPPED_RULES = f"""
SELECT rule_id, description, pair[1] AS manual_category, pair[2] AS manual_subcategory,
    pair IS DISTINCT FROM [manual_category, manual_subcategory] AS changed
FROM (
    SELECT *, {_remap_category_sql("manual_category", "manual_subcategory")} AS pair FROM classification_rules
)"""

EXACT_MATCH_RENAMED_RULES = _rename_subcategory_sql("manual_subcategory")

NORMALIZED_MATCH_RENAMED_RULES = _rename_subcategory_sql(
    f"lower({strip('manual_subcategory')})"
)

MIGRATED_TRANSACTIONS = f"""
FROM (
    SELECT txn_id, category AS old_category, subcategory AS old_subcategory, pair[1] AS category,
        if(lower({strip("pair[2]")}) = 'others', 'Outros', pair[2]) AS subcategory
    FROM (SELECT *, {_remap_category_sql("category", "subcategory")} AS pair FROM ledger_entries)
)
WHERE [old_category, old_subcategory] IS DISTINCT FROM [category, subcategory]"""

RULE_LABELS = f"""
SELECT {_RULE_LABEL} AS label, count(*) AS rule_count FROM classification_rules GROUP BY ALL"""

SORTED_LABELS = (
    f"SELECT label, row_number() OVER (ORDER BY label) AS position FROM ({RULE_LABELS})"
)

REPORT_LINES = f"""
SELECT 1::BIGINT AS line_no, 'Unique combinations of Category | Subcategory:' AS line
UNION ALL SELECT 2, repeat('-', 45)
UNION ALL SELECT position + 2, label FROM ({SORTED_LABELS})"""

SUBCATEGORY_STATES = f"""
SELECT rule_id, description, manual_subcategory,
    CASE WHEN manual_subcategory IS NULL THEN 'null' WHEN manual_subcategory = '' THEN 'empty'
        WHEN manual_subcategory <> {strip("manual_subcategory")} THEN 'padded'
        ELSE 'ok' END AS state,
    count(*) OVER () AS total_rules
FROM classification_rules"""

TAXONOMY_DRIFT = f"""
SELECT label, coalesce(rule_count, 0) AS rule_count, coalesce(txn_count, 0) AS txn_count,
    CASE WHEN txn_count IS NULL THEN 'rules_only' WHEN rule_count IS NULL THEN 'ledger_only'
        ELSE 'both' END AS state
FROM ({RULE_LABELS})
FULL JOIN (
    SELECT {format_label("category", "subcategory")} AS label, count(*) AS txn_count
    FROM ledger_entries WHERE classification_review_status = 'reviewed' GROUP BY ALL
) USING (label)"""
