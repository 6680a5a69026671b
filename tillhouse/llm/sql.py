"""DuckDB reference SQL for testing the fixed-rule parts of the corpus queries.

The statements are written for clarity and correctness rather than performance.
"""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

BASE_QUALITY_MEASURES = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS.format("body")} AS words,
        list_filter(string_split(body, chr(10)), lambda line: len({_WORDS.format("line")}) > 0)
            AS lines
    FROM documents),
numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM numbered),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered_words
    FROM repeated, range(8) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', one, other) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS one, unnest(words[2:]) AS other FROM split)
    WHERE other IS NOT NULL OR n = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reachable JOIN links ON reachable.other = links.one)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reachable.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = component_id AS kept
FROM reachable GROUP BY doc_id
"""
