"""DuckDB cross-checks for :mod:`tallyloom.plans.rules`."""

from tallyloom.plans.shared_sql import (
    REPLAY_CTES,
    REQUEST_CTES,
    RULE_COLUMNS,
    matching_ctes,
    patched_value,
)

_RULE_FIELD_NAMES = RULE_COLUMNS.split(", ")
_ORDER_COLUMNS = "requested_at, request_id"

RULES_AFTER_REQUESTS = f"WITH RECURSIVE {REPLAY_CTES} FROM final_rules"

RULE_VERSIONS = f"WITH RECURSIVE {REPLAY_CTES} FROM versions"

REQUEST_OUTCOMES = f"""
WITH RECURSIVE {REPLAY_CTES}
SELECT request_id, rule_id, outcome,
    {", ".join(f"if(outcome IN ('created', 'updated'), {f}, NULL) AS {f}" for f in _RULE_FIELD_NAMES)}
FROM requests JOIN walk USING (rule_id, step)"""

RULES_AFTER_ADDS = f"""
WITH {REQUEST_CTES}
SELECT rule_id, {RULE_COLUMNS}, false AS added FROM classification_rules
UNION ALL
SELECT rule_id, {", ".join(f"json ->> '$.{field}'" for field in _RULE_FIELD_NAMES)}, true
FROM requests ANTI JOIN classification_rules USING (rule_id)
WHERE kind = 'add' AND is_valid AND is_complete
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY {_ORDER_COLUMNS}) = 1"""

RULES_AFTER_PATCHES = f"""
WITH {REQUEST_CTES}
SELECT rule_id, {", ".join(patched_value(field, _ORDER_COLUMNS) for field in _RULE_FIELD_NAMES)},
    count(request_id) AS patches_applied
FROM classification_rules
LEFT JOIN (FROM requests WHERE kind = 'patch' AND is_valid AND names_any) USING (rule_id)
GROUP BY rule_id"""

RULES_AFTER_DELETES = f"""
SELECT rule_id, {RULE_COLUMNS} FROM classification_rules
WHERE rule_id NOT IN (SELECT rule_id FROM rule_requests WHERE kind = 'delete')"""

RULES_BY_PRIORITY = f"""
SELECT rule_id, {RULE_COLUMNS},
    row_number() OVER (ORDER BY length(coalesce(description, '')) DESC, rule_id) AS priority
FROM classification_rules"""

PATTERNS_BY_PRIORITY = f"""
WITH {matching_ctes("classification_rules")}
SELECT row_number() OVER (ORDER BY size DESC, rule_id) AS priority, pattern, rule_id,
    manual_category AS category, manual_subcategory AS subcategory, rule_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY pattern) AS rule_count FROM patterns
    QUALIFY row_number() OVER (PARTITION BY pattern ORDER BY size DESC, rule_id) = 1
)"""

SEARCH_HITS = """
SELECT lookup_id, r.*
FROM rule_lookups q JOIN classification_rules r
    ON contains(lower(coalesce(r.description, '')), lower(coalesce(q.description, '')))
    AND contains(lower(coalesce(manual_category, '')), lower(coalesce(category, '')))
    AND contains(lower(coalesce(manual_subcategory, '')), lower(coalesce(subcategory, '')))
WHERE kind = 'search'"""

RULES_BY_ID = """
SELECT lookup_id, q.rule_id, r.rule_id IS NOT NULL AS found, r.* EXCLUDE (rule_id)
FROM rule_lookups q LEFT JOIN classification_rules r ON q.rule_id = r.rule_id
WHERE kind = 'id'"""

RULES_BY_PATTERN = """
SELECT lookup_id, r.*
FROM rule_lookups q JOIN classification_rules r ON q.description = r.description
WHERE kind = 'exact'"""

RULE_CONFLICTS = f"""
WITH {matching_ctes("classification_rules")}
SELECT rule_id, pattern,
    count(DISTINCT [manual_category, manual_subcategory]) OVER (PARTITION BY pattern) AS targets,
    first(rule_id) OVER (PARTITION BY pattern ORDER BY size DESC, rule_id) AS winner_rule_id
FROM patterns QUALIFY targets > 1"""

OVERRIDE_CHAINS = f"""
WITH RECURSIVE {matching_ctes("classification_rules")},
overridden AS MATERIALIZED (
    SELECT a.rule_id, b.rule_id AS below, b.size
    FROM patterns a JOIN patterns b ON contains(a.pattern, b.pattern) AND a.pattern <> b.pattern
),
chains AS (
    SELECT rule_id, 0 AS depth FROM patterns
    UNION
    SELECT overridden.rule_id, depth + 1 FROM chains JOIN overridden ON below = chains.rule_id
)
SELECT rule_id, count(below) AS overrides, depth,
    first(below ORDER BY size DESC, below) AS fallback_rule_id
FROM (SELECT rule_id, max(depth) AS depth FROM chains GROUP BY ALL)
LEFT JOIN overridden USING (rule_id) GROUP BY ALL"""
