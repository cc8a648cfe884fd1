"""Reference SQL for the corpus queries, where they can be expressed in plain SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

QUALITY_RULES = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
), windows AS (
    SELECT row_no, start, count(*) OVER (PARTITION BY row_no, three) AS n
    FROM (
        SELECT row_no, start,
            word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS three
        FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
        WINDOW own AS (PARTITION BY row_no ORDER BY start)
    )
    WHERE three IS NOT NULL
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT row_no, unnest([start, start + 1, start + 2]) AS place FROM windows WHERE n > 1)
    GROUP BY row_no
), lines AS (
    SELECT *,
        regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), {_WORD_PATTERN}) AS normal
    FROM (
        SELECT row_no, source, (doc_id, md5(body)) AS doc, unnest(split(body, chr(10))) AS line
        FROM docs
    )
    WHERE len(normal) > 0
), judged AS (
    SELECT *, count(DISTINCT doc) OVER (PARTITION BY source, normal) AS n_docs,
        count(DISTINCT doc) OVER (PARTITION BY source) AS host_docs,
        n_docs > 20 OR (n_docs >= 3 AND 100 * n_docs > 5 * host_docs) AS goes
    FROM lines
), by_doc AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (goes) AS n_removed_lines, sum(len(normal)) FILTER (goes) AS n_removed_words
    FROM judged GROUP BY row_no
), counted AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_removed_lines, 0) AS n_removed_lines,
        coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN repeats USING (row_no) LEFT JOIN by_doc USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= greatest(20, n_words / 2) AS kept,
    n_removed_lines, n_removed_words
FROM counted
"""
