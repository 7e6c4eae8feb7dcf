"""Reference DuckDB queries defining the expected output of some corpus jobs. Written for clarity, not scale."""

_WORDS_CTE = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
)"""


def _windows_cte(n: int) -> str:
    """Build the CTEs listing each sliding window of up to ``n`` words, with its text and start position."""
    return f"""{_WORDS_CTE}, windows AS (
    SELECT doc_id, n_words, place, place + {n - 1} <= n_words AS is_whole,
           string_agg(word, ' ') OVER ahead AS spelled
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING)
)"""


BASE_MEASURES_SQL = rf"""{_windows_cte(8)}, repeated AS (
    SELECT doc_id, place FROM windows WHERE is_whole QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

SUBSTRING_DEDUP_SQL = f"""{_windows_cte(13)}, repeated AS (
    SELECT doc_id, place FROM windows WHERE is_whole QUALIFY doc_id > min(doc_id) OVER (PARTITION BY spelled)
), covered AS (
    SELECT DISTINCT doc_id, place + step AS place FROM repeated, range(13) AS steps(step)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

SHINGLE_COMPONENTS_SQL = f"""{_windows_cte(5)}, shingles AS (
    SELECT DISTINCT doc_id, translate(spelled, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM windows WHERE is_whole OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS one FROM sizes UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, component_id,
       if(n_shingles > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS first_copy_id
FROM sizes JOIN worded USING (doc_id)
JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
