"""Brute-force DuckDB reference queries that define the expected output of the exact corpus jobs."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
    ), scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON v.vec_id != q.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""

SIMILARITY_GROUPS = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
        FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM words)
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 0 OR place + 5 <= n
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), intersections AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT i.doc_id, other_id, shared = a.n AND shared = b.n AS is_copy
        FROM intersections i JOIN sizes a ON a.doc_id = i.doc_id JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * shared >= 75 * (a.n + b.n - shared)
    ), reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.reached
    )
    SELECT doc_id, n AS n_shingles,
        (SELECT min(reached) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
        least(doc_id, (SELECT min(other_id) FROM links l WHERE l.doc_id = s.doc_id AND is_copy)) AS representative_id,
        (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
    FROM sizes s
"""
