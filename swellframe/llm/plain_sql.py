"""Brute-force DuckDB SQL reference implementations used to validate some of the corpus queries."""

EXACT_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

CONTAMINATION_SQL = r"""
WITH item_words AS (
    SELECT item_id, text, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words,
           least(len(words), 5) AS width
    FROM benchmark
    WHERE len(words) > 0
),
item_shingles AS (
    SELECT DISTINCT item_id, text, words[i:i + width - 1] AS shingle
    FROM item_words, unnest(range(1, len(words) - width + 2)) AS starts(i)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, text) AS n_shingles FROM item_shingles
),
doc_words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents
),
doc_shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM doc_words, (SELECT DISTINCT width FROM item_words)
)
SELECT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM doc_shingles JOIN sized USING (shingle)
GROUP BY doc_id, item_id, text, n_shingles
HAVING 100 * count(*) >= 80 * n_shingles
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n_shared >= 80 * (x.n_shingles + y.n_shingles - n_shared)
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other_id = a
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""
