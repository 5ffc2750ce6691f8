"""Brute-force DuckDB references for testing the corpus queries that can be expressed in SQL."""

WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
ASCII_LOWER = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
FINITE_VECTOR = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)

# Requires a preceding ``links(id, other)`` CTE that contains each edge in both directions.
CONNECTED_COMPONENTS = """
reached(id, other) AS (
    FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE id = r.id) AS n_links
    FROM reached r GROUP BY id
)
"""

TOP_INNER_PRODUCTS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS weights
    FROM embeddings WHERE {FINITE_VECTOR}
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {FINITE_VECTOR} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.98
),
{CONNECTED_COMPONENTS}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(c.component_id, vec_id) AS component_id,
       vec_id = coalesce(c.component_id, vec_id) AS kept
FROM embeddings LEFT JOIN classes c ON id = vec_id
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {WORDS.format(text=ASCII_LOWER.format(text="text"))} AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT id, other FROM shared JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
{CONNECTED_COMPONENTS}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN classes ON id = doc_id
"""

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS own FROM documents),
lines AS (SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS line_no FROM split),
keyed AS (
    SELECT *, regexp_replace(
        {ASCII_LOWER.format(text="line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
    ) AS key
    FROM lines
),
keepers AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN keepers USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
