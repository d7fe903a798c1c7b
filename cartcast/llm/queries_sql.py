"""Brute-force DuckDB reference queries for the corpus results that can be computed exactly in SQL."""

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL})"
_LOWERCASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_MEASURES = f"""
    WITH texts AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS list,
            list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN_SQL})) AS lines
        FROM documents
    ), windows AS (
        SELECT doc_id, place, CASE WHEN count(*) OVER ahead = 5 THEN string_agg(word, ' ') OVER ahead END AS run
        FROM (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), marked AS (
        SELECT doc_id, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeated
        FROM (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS repeats FROM windows)
    ), counted AS (
        SELECT doc_id, count(*) FILTER (repeated) AS n_repeat_words
        FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
    )
    SELECT doc_id, len(list) AS n_words, length(coalesce(array_to_string(list, ''), '')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        n_repeat_words, len(list) < 10 OR 100 * n_repeat_words > 20 * len(list) AS base_failed
    FROM texts JOIN counted USING (doc_id)
"""

PAGE_VERDICTS = f"""
    WITH rules(rule_host, rule_path, action) AS (
        VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
            ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    ), addresses AS (
        SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
        FROM pages
    ), trimmed AS (
        SELECT page_id, split_part(split_part(rest, '?', 1), '#', 1) AS address FROM addresses
    ), parts AS (
        SELECT page_id, {_LOWERCASE_SQL.format("split_part(address, '/', 1)")} AS host,
            substr(address, length(split_part(address, '/', 1)) + 1) AS path
        FROM trimmed
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

REPEATED_PASSAGES = f"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM documents)
    ), windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
        FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    ), repeats AS (
        SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM windows
    ), marked AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE lists AS (
        SELECT doc_id, {_WORDS_SQL} AS list FROM (SELECT doc_id, {_LOWERCASE_SQL.format("text")} AS text FROM documents)
    ), windows AS (
        SELECT doc_id, string_agg(word, ' ') OVER ahead AS shingle, place = 1 OR count(*) OVER ahead = 4 AS whole
        FROM (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM lists)
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, shingle FROM windows WHERE whole
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
    ), reached(doc_id, target) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = target
    )
    SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
