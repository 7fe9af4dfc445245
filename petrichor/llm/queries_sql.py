"""DuckDB SQL equivalents of the jobs in ``queries`` that do not depend on a fitted model."""


def _words_sql(pattern: str) -> str:
    lower = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lower}, ''), '{pattern}')"


def _windows_sql(from_clause: str, id_column: str, width: str) -> str:
    """Build a query for every n-gram of ``width`` words, with its 1-based ``start`` position."""
    return f"""
    SELECT {id_column}, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, {width} AS width FROM {from_clause}) WHERE width > 0
    """


_ALPHANUMERIC_WORDS = _words_sql(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_SPLIT_WORDS = _words_sql(r"[^\x20\x09-\x0D]+")

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
wanted AS ({_windows_sql("items", "item_id", "least(10, len(words))")}),
present AS ({_windows_sql("texts, (SELECT DISTINCT width AS size FROM wanted)", "doc_id", "size")}),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(present.start, present.start + width)) AS word
        FROM present JOIN wanted USING (phrase, width))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       item_ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
triples AS ({_windows_sql("texts", "doc_id", "least(3, len(words))")}),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, phrase FROM triples)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.phrase = b.phrase AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS source FROM texts
    UNION
    SELECT other, source FROM reached JOIN links USING (doc_id) WHERE source < other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(source) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""

ARCHIVED_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
           FOR i IN range(1, 160, 5)], '') AS payload_digest,
       CASE page_id WHEN original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
           unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
