"""DuckDB reference SQL for the exact corpus queries, without prefilters, hash keys or sketches."""

_SPACED_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = r"regexp_extract_all({}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS nth
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS gone
    FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (gone) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY nth) FILTER (NOT gone), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_BARE_WORDS.format(_LOWERED)} AS words FROM documents),
items AS (SELECT item_id, {_BARE_WORDS.format(_LOWERED)} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 13) AS width, words[start:start + 12] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 11, 2))) AS start FROM items)
    WHERE len(words) > 0
), ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM (SELECT doc_id, start, words[1:width] AS phrase
          FROM ahead, (SELECT DISTINCT width FROM phrases))
    JOIN phrases USING (phrase)
), counted AS (
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY ALL
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""

REPEATED_PASSAGES = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS n
    FROM (SELECT doc_id, {_SPACED_WORDS.format(_TEXT)} AS words FROM documents)
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), copies AS (
    SELECT doc_id, start, word, start + 19 <= n
           AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1 AS copied
    FROM passages
), judged AS (
    SELECT *, bool_or(copied) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS gone
    FROM copies
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start, len(words) AS n
    FROM (SELECT doc_id, {_SPACED_WORDS.format(_LOWERED)} AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS shingle
    FROM placed QUALIFY start <= greatest(n - 2, 1)
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = documents.doc_id) AS n_links
FROM documents
"""
