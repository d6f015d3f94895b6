"""Brute-force DuckDB reference queries that independently compute some corpus jobs' results."""

# Arguments to translate() for ASCII-only lowercasing; DuckDB's lower() also changes non-ASCII text.
_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_TO_LOWER}), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM common c JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * c.n >= 80 * (a.n + b.n - c.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""
_WINDOWS = """unnest(
    [{'at': i, 'run': array_to_string(words[i:i + n - 1], ' ')}
        FOR i IN range(1, len(words) - n + 2)],
    recursive := true
)"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), occurrences AS (
    SELECT doc_id, item_id, unnest(range(d."at", d."at" + d.n)) AS word
    FROM (SELECT doc_id, n, {_WINDOWS} FROM texts, (SELECT DISTINCT n FROM items WHERE n > 0)) d
    JOIN (SELECT item_id, {_WINDOWS} FROM items WHERE n > 0) USING (run)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '') AS listed
    FROM documents LEFT JOIN occurrences USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(listed) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts JOIN hits USING (doc_id)
"""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
