"""Brute-force (all-pairs) DuckDB reference SQL for the near-duplicate queries."""

_REACHABILITY_CTE = """
reached (id, lowest) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, lowest FROM reached JOIN links ON one = id WHERE lowest < other
), components AS (SELECT id, min(lowest) AS lowest FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(size - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), {_REACHABILITY_CTE}
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    coalesce(lowest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN components ON id = doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), {_REACHABILITY_CTE}
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    coalesce(lowest, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""
