"""Reference implementations of the three deduplication queries in DuckDB SQL.

These queries compare every pair or window by brute force, with no hashing or index, so they only suit small tables.
The tests use them to compute the expected results of the distributed implementations.
"""

SIMILAR_VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT a.row_no, a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.row_no != b.row_no
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), degrees AS (
    SELECT DISTINCT vec_id, vector, count(*) AS n_links
    FROM usable JOIN links USING (row_no, vec_id)
    GROUP BY row_no, vec_id, vector
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
), components AS (
    SELECT vec_id, min(origin) AS component_id FROM reached GROUP BY vec_id
)
SELECT e.vec_id, coalesce(n_links, 0) AS n_links, component_id, e.vec_id IS NOT DISTINCT FROM component_id AS kept
FROM embeddings e
LEFT JOIN degrees d ON d.vec_id = e.vec_id AND d.vector = e.embedding::DOUBLE[]
LEFT JOIN components c ON c.vec_id = e.vec_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4], words[i + 5])
    )) AS shingles
    FROM worded
), entries AS (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.row_no, a.doc_id, a.size, b.row_no, b.doc_id, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
), components AS (
    SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN components USING (doc_id)
"""

REPEATED_PASSAGES_SQL = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS data FROM documents
), bytes AS (
    SELECT row_no, place, data[place:place] AS byte, data[place:place + 199] AS passage
    FROM (SELECT row_no, data, unnest(generate_series(1, octet_length(data))) AS place FROM texts)
), repeated AS (
    SELECT passage, true AS repeats FROM bytes WHERE octet_length(passage) = 200 GROUP BY passage HAVING count(*) > 1
), judged AS (
    SELECT row_no, place, byte, count(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 199 PRECEDING) > 0 AS gone
    FROM bytes LEFT JOIN repeated USING (passage)
), edged AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS opens FROM judged
), totals AS (
    SELECT row_no, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
           string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone) AS remaining
    FROM edged GROUP BY row_no
)
SELECT doc_id, octet_length(data) AS n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(remaining, ''))) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""
