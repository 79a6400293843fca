"""Reference SQL queries for validating the output of selected jobs against DuckDB."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

_SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + {width} - 1], ' ')
         FOR i IN range(1, greatest(len(words) - {width} + 2, 2))]
    ) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = one
    JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= {percent} * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAR_DUPLICATES_SQL = _SHINGLE_COMPONENTS_SQL.format(width=5, percent=85)

SIMILAR_DOCUMENTS_SQL = f"SELECT * EXCLUDE (kept) FROM ({_SHINGLE_COMPONENTS_SQL.format(width=3, percent=90)})"

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS a, string_split(phrase, ' ') AS words
    FROM (
        SELECT lang, unnest(flatten([
            [array_to_string(words[i:i + k], ' ') FOR i IN range(1, len(words) - k + 1)]
            FOR k IN range(4)])) AS phrase
        FROM pieces
    )
    GROUP BY lang, phrase
    HAVING a >= 30
), contained AS (
    SELECT lang, a AS longer, unnest(flatten([
        [array_to_string(words[i:i + k], ' ') FOR i IN range(1, len(words) - k + 1)]
        FOR k IN range(len(words) - 1)])) AS phrase
    FROM counts
), scored AS (
    SELECT c.lang, c.phrase, c.a, x.a AS l, y.a AS r,
           (2000000 * c.a::HUGEINT // (x.a + y.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(c.words[k + 1:], ' ')
    ANTI JOIN contained z ON z.lang = c.lang AND z.phrase = c.phrase AND 100 * longer >= 80 * c.a
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
