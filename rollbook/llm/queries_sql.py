"""DuckDB reference SQL for the queries fully expressible in SQL. Tests compare against it."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       row_number() OVER best_first = 1 AS kept, sha256(normal) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY normal ORDER BY chars DESC, doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id != q.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""
