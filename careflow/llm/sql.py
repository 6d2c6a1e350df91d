"""DuckDB reference queries for the corpus jobs that have an exact, deterministic result."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 4, 1) + 1)]
    ) AS shingle
    FROM words WHERE len(w) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION
    SELECT links.doc_id, found FROM links JOIN reach ON reach.doc_id = other
)
SELECT doc_id,
       (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(found) FROM reach r WHERE r.doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d
"""

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), fitted AS (
    SELECT parts.*, site || prefix AS rule, verdict,
           [word FOR word IN ['ads', 'adult', 'bets', 'casino', 'pills', 'porn', 'spam', 'xxx']
            IF regexp_matches(host, '(^|[.-])' || word || '[.-]')][1] AS spam_word
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(spam_word IS NULL, 'allow', 'block')) AS verdict,
       coalesce(rule, 'host:' || spam_word) AS decided_by
FROM fitted
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT doc_id, source, md5(text) AS page, string_split(text, chr(10)) AS parts,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT doc_id, source, page, site_pages, unnest(parts) AS line,
           generate_subscripts(parts, 1) AS position
    FROM split
), judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare,
           count(DISTINCT page) OVER (PARTITION BY source, bare) AS pages,
           bare <> '' AND pages >= 5 AND pages / site_pages > 0.01 AS goes
    FROM lines
)
SELECT d.doc_id, d.source, count(line) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')
       END AS text
FROM documents d LEFT JOIN judged USING (doc_id)
GROUP BY d.doc_id, d.source
"""

_WORDS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS w, least(len(w), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]
    ) AS passage
    FROM items WHERE width > 0
), docs AS (
    SELECT doc_id, {_WORDS_EXPR} AS w FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(w) - width + 2)) AS start, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]
    ) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM runs JOIN windows USING (passage)
)
SELECT doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, len(w)
"""
