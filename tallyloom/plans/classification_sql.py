"""DuckDB cross-checks for :mod:`tallyloom.plans.classification`."""

from tallyloom.plans.shared_sql import (
    MERCHANT,
    REPLAY_CTES,
    ROW_FEED_CTES,
    SPENT,
    TRANSACTION_COLUMNS,
    matching_ctes,
)

_IS_PENDING = "classification_review_status = 'pending'"
_NEW_CATEGORY = "if(rule_id IS NULL, category, manual_category)"
_NEW_SUBCATEGORY = "coalesce(manual_subcategory, subcategory)"
_LEDGER_CTES = f"""{matching_ctes("ledger_entries")},
unmatched AS MATERIALIZED (FROM ledger_entries ANTI JOIN winners USING (description))"""

PENDING_ROWS = (
    f"SELECT txn_id, {TRANSACTION_COLUMNS} FROM ledger_entries WHERE {_IS_PENDING}"
)

REVIEWED_LEDGER = f"""
WITH {_LEDGER_CTES}
SELECT txn_id, {_NEW_CATEGORY} AS category, {_NEW_SUBCATEGORY} AS subcategory,
    if({_IS_PENDING}, 'reviewed', classification_review_status) AS classification_review_status,
    rule_id
FROM ledger_entries entry
LEFT JOIN winners ON if({_IS_PENDING}, entry.description, NULL) = winners.description"""

CHANGES_UNDER_CURRENT_RULES = f"""
WITH {_LEDGER_CTES}
FROM (
    SELECT txn_id, rule_id, category AS old_category, subcategory AS old_subcategory,
        manual_category AS category, {_NEW_SUBCATEGORY} AS subcategory
    FROM ledger_entries JOIN winners USING (description)
)
WHERE old_category IS DISTINCT FROM category OR old_subcategory IS DISTINCT FROM subcategory"""

MATCH_PREVIEW = f"""
WITH {ROW_FEED_CTES}, {matching_ctes("batch")}
SELECT file_path, row_no, rule_id,
    (SELECT count(*) FROM hits WHERE hits.description = batch.description) AS matching_rules,
    {_NEW_CATEGORY} AS category, manual_subcategory AS subcategory
FROM batch LEFT JOIN winners USING (description)"""

CLASSIFIED_BATCH = f"""
WITH {ROW_FEED_CTES}, {matching_ctes("batch")}
SELECT file_path, row_no, {TRANSACTION_COLUMNS}, rule_id
FROM (
    SELECT * REPLACE ({_NEW_CATEGORY} AS category, manual_subcategory AS subcategory,
        'reviewed' AS classification_review_status)
    FROM batch LEFT JOIN winners USING (description)
)"""

CLASSIFICATION_AT_UPLOAD = f"""
WITH RECURSIVE {ROW_FEED_CTES}, {REPLAY_CTES},
patterns AS MATERIALIZED (
    SELECT * EXCLUDE (description), lower(description) AS pattern, length(description) AS size
    FROM versions WHERE description <> ''
),
lowered AS MATERIALIZED (SELECT *, lower(description) AS text FROM batch)
SELECT file_path, row_no, rule_id, {_NEW_CATEGORY} AS category,
    nullif(manual_subcategory, '') AS subcategory
FROM lowered LEFT JOIN patterns ON contains(text, pattern)
    AND coalesce(valid_from <= uploaded_at, true) AND coalesce(uploaded_at < valid_to, true)
QUALIFY row_number() OVER (PARTITION BY file_path, row_no ORDER BY size DESC, rule_id) = 1"""

UNMATCHED_PENDING_ROWS = f"""
WITH {_LEDGER_CTES}
SELECT txn_id, description, lower(description) AS lowered, category
FROM unmatched WHERE {_IS_PENDING}"""

TOP_UNMATCHED_MERCHANTS = f"""
WITH {_LEDGER_CTES}
SELECT row_number() OVER (ORDER BY txn_count DESC, merchant)::INT AS place, *
FROM (
    SELECT {MERCHANT} AS merchant, count(*) AS txn_count, {SPENT} AS spent
    FROM unmatched WHERE merchant <> '' GROUP BY ALL
)
QUALIFY place <= 100"""

GREEDY_PATTERNS = rf"""
WITH RECURSIVE {_LEDGER_CTES},
worded AS MATERIALIZED (
    SELECT list_distinct(regexp_extract_all(lower(description), '\pL{{4,}}')) AS words
    FROM unmatched
),
occurrences AS MATERIALIZED (SELECT words, unnest(words) AS word FROM worded),
picks AS (
    SELECT []::VARCHAR[] AS chosen, 0::BIGINT AS newly_covered, count(*) AS still_uncovered
    FROM worded
    UNION ALL (
        SELECT list_append(chosen, word), count(*), still_uncovered - count(*)
        FROM picks JOIN occurrences ON NOT list_has_any(words, chosen)
        WHERE len(chosen) < 20
        GROUP BY chosen, still_uncovered, word ORDER BY count(*) DESC, word LIMIT 1
    )
)
SELECT len(chosen)::INT AS round_no, chosen[-1] AS pattern, newly_covered, still_uncovered
FROM picks WHERE len(chosen) > 0"""

NEARLY_MATCHING_RULES = f"""
WITH {_LEDGER_CTES},
held AS (
    SELECT DISTINCT description, unnest([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS gram
    FROM lowered SEMI JOIN unmatched USING (description)
),
needed AS (
    SELECT *, count(*) OVER (PARTITION BY rule_id) AS grams
    FROM (
        SELECT DISTINCT rule_id,
            unnest([pattern[i:i + 2] FOR i IN range(1, length(pattern) - 1)]) AS gram
        FROM patterns
    )
)
SELECT description, rule_id, count(*) / grams AS similarity
FROM held JOIN needed USING (gram) WHERE grams >= 5
GROUP BY description, rule_id, grams HAVING similarity >= 0.75"""

RULE_USAGE = f"""
WITH {_LEDGER_CTES},
matched AS (
    SELECT rule_id, count(*) AS n FROM ledger_entries JOIN hits USING (description) GROUP BY 1
),
won AS (
    SELECT rule_id, count(*) AS n FROM ledger_entries JOIN winners USING (description) GROUP BY 1
)
SELECT rule_id, coalesce(matched.n, 0) AS matches, coalesce(won.n, 0) AS wins,
    CASE WHEN matches = 0 THEN 'unused' WHEN wins = 0 THEN 'shadowed' ELSE 'active' END AS state
FROM classification_rules LEFT JOIN matched USING (rule_id) LEFT JOIN won USING (rule_id)"""

AMBIGUOUS_DESCRIPTIONS = f"""
WITH {_LEDGER_CTES},
tied AS (FROM hits QUALIFY size = max(size) OVER (PARTITION BY description))
SELECT description, min(rule_id) AS rule_id, count(*) AS tied_rules,
    count(DISTINCT [manual_category]) AS categories, txn_count
FROM tied
JOIN (SELECT description, count(*) AS txn_count FROM ledger_entries GROUP BY 1) USING (description)
GROUP BY ALL HAVING categories > 1"""

RULE_CHANGE_IMPACT = f"""
WITH RECURSIVE {REPLAY_CTES}, {matching_ctes("ledger_entries")},
{matching_ctes("ledger_entries", "final_rules", "new_")}
SELECT if(winners.rule_id IS NULL, category, winners.manual_category) AS old_category,
    if(new_winners.rule_id IS NULL, category, new_winners.manual_category) AS new_category,
    count(*) AS txn_count, {SPENT} AS spent
FROM ledger_entries LEFT JOIN winners USING (description) LEFT JOIN new_winners USING (description)
WHERE old_category IS DISTINCT FROM new_category GROUP BY ALL"""

RULE_COVERAGE = f"""
WITH {_LEDGER_CTES}
SELECT bank, settlement_period, count(*) AS txn_count, count(*) FILTER ({_IS_PENDING}) AS pending,
    count(*) FILTER (classification_review_status = 'reviewed') AS reviewed,
    count(*) FILTER (lower(coalesce(category, '')) IN ('', 'outros')) AS uncategorised,
    count(rule_id) AS matched, count(rule_id) / count(*) AS coverage
FROM ledger_entries LEFT JOIN winners USING (description) GROUP BY ALL"""
