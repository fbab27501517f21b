"""DuckDB reference queries, without pruning, for the `jobs` that can be expressed in SQL."""

from termkin.llm.quality import STOP_WORDS
from termkin.llm.texts import WORD_PATTERN

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

QUALITY_VERDICTS = rf"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(whole, '{WORD_PATTERN}') AS words,
               [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '{WORD_PATTERN}')] AS lines,
               len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols
        FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
        FROM placed),
    repeats AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM (FROM windows WHERE len(words) = 8
              QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(8) steps(step)
        GROUP BY doc_id),
    counts AS (
        SELECT doc_id, len(words) AS n_words,
               coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
               len([w FOR w IN words IF lower(w) IN {tuple(sorted(STOP_WORDS))}]) AS n_stop_words,
               len([l FOR l IN lines IF regexp_matches(l, '^{_WHITESPACE_PATTERN}*[-*•‣◦]{_WHITESPACE_PATTERN}')]) AS bullets,
               len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…){_WHITESPACE_PATTERN}*$')]) AS ellipses
        FROM split LEFT JOIN repeats USING (doc_id)),
    verdicts AS (
        SELECT *, concat_ws(',',
            if(n_words < 20, 'n_words', NULL),
            if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
            if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
            if(50 * n_stop_words < greatest(n_words, 1), 'stop_word_ratio', NULL),
            if(10 * n_repeat_words > 3 * n_words, 'repeat_word_ratio', NULL),
            if(10 * n_dup_lines > 3 * n_lines, 'dup_line_ratio', NULL),
            if(10 * bullets > 9 * n_lines, 'bullet_line_ratio', NULL),
            if(10 * ellipses > 3 * n_lines, 'ellipsis_line_ratio', NULL)) AS failed_rules
        FROM counts)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           failed_rules = '' AS kept, failed_rules
    FROM verdicts"""

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WORD_PATTERN}') AS words FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n_words - 4, 1)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other, 2 * count(*) = a.n + b.n AS is_equal
        FROM sized a JOIN sized b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.n, b.n
        HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
           min(origin) AS component_id,
           coalesce((SELECT min(other) FROM links l WHERE l.doc_id = r.doc_id AND is_equal), doc_id)
               AS original_id
    FROM reached r GROUP BY doc_id"""
