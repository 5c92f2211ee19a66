"""DuckDB SQL reference implementations of the corpus queries, where they can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Exact nearest neighbours. The approximate index recalls nearly all of them.
EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# All quality filter columns that do not depend on the fitted estimates.
TEXT_STATISTICS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
