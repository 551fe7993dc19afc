"""DuckDB versions of the corpus reports expressible in SQL, written for clarity over speed."""

_WORDS_SQL = r"""
SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
FROM documents
"""


def _build_windows_sql(size: int) -> str:
    """Build SQL for each word, its index ``place``, and the ``size``-word ``passage`` it starts."""
    return f"""
    SELECT *, if(count(*) OVER ahead = {size}, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM ({_WORDS_SQL}))
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )
    """


def _covered(size: int, condition: str) -> str:
    """Build SQL that flags each word as ``covered`` if it is in a window matching ``condition``."""
    return f"""
    SELECT *, bool_or(met) OVER (PARTITION BY doc_id ORDER BY place ROWS {size - 1} PRECEDING)
              AS covered
    FROM (SELECT *, passage IS NOT NULL AND {condition} AS met FROM ({_build_windows_sql(size)}))
    """


QUALITY_MEASURES_SQL = rf"""
WITH repeats AS (
    SELECT doc_id, count(*) FILTER (covered) AS n
    FROM ({_covered(8, "count(*) OVER (PARTITION BY doc_id, passage) > 1")}) GROUP BY doc_id
),
lined AS (
    SELECT *, regexp_extract_all(whole, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM ({_WORDS_SQL})
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
    FROM documents
)
WINDOW equal AS (PARTITION BY normalised)
"""

REPEATED_PASSAGES_SQL = f"""
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), ''))
       AS kept_sha256
FROM documents
LEFT JOIN ({_covered(50, "doc_id > min(doc_id) OVER (PARTITION BY passage)")}) USING (doc_id)
GROUP BY doc_id
"""
