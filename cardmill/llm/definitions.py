"""DuckDB reference implementations of the corpus queries expressible in SQL, used to validate the Spark jobs."""

_NORMALISED = """
SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
"""

EXACT_COPY_GROUPS = f"""
WITH normalised AS ({_NORMALISED})
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
normalised AS ({_NORMALISED}),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM normalised),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM pairs JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 80 * (l.n + r.n - shared)
),
degrees AS (SELECT doc_id, count(b) AS n_links FROM sizes LEFT JOIN links ON a = doc_id AND a <> b GROUP BY doc_id),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, n_links
FROM sizes JOIN reached USING (doc_id) JOIN degrees USING (doc_id) GROUP BY ALL
"""
