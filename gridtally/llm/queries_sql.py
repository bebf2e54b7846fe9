"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

LINE_DEDUP_REPORT = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
), common AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(owner, doc_id) = doc_id AS stays FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (stays), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

# Compares all pairs, so it is only suitable for small tables.
EMBEDDING_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
      AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b
      ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reachable AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT other, reached FROM reachable JOIN links USING (vec_id) WHERE reached < other
), degrees AS (
    SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id
)
SELECT vec_id, coalesce(max(n_links), 0) AS n_links, min(reached) AS component_id,
       vec_id = min(reached) AS kept
FROM reachable LEFT JOIN degrees USING (vec_id) GROUP BY vec_id"""
