"""Brute-force reference implementations of the two similarity joins in DuckDB SQL."""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), comparable AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other, a.v AS x, b.v AS y
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
), links AS (
    SELECT one, other FROM comparable WHERE one != other AND list_cosine_similarity(x, y) >= 0.93
), reached(vec_id, target) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, target FROM reached JOIN links ON vec_id = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(target) AS component_id, vec_id = min(target) AS kept
FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, target FROM reached JOIN links ON doc_id = one
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
    min(target) AS component_id
FROM reached GROUP BY doc_id
"""
