"""DuckDB reference queries for the exact results of corpus jobs. They read views and share no logic with the jobs."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _ngrams_sql(table: str, key: str, width: int) -> str:
    """Build SQL for each word's 1-based ``place``, its text's ``n_words`` and a ``phrase`` of up to ``width`` words."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER reading" for offset in range(width)
    )
    return f"""
    SELECT {key}, place, n_words, concat_ws(' ', {lead_exprs}) AS phrase
    FROM (SELECT {key}, row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, row_number() OVER () AS row_no, {_WORDS_SQL} AS words FROM {table}))
    WINDOW reading AS (PARTITION BY row_no ORDER BY place)"""


BENCHMARK_CONTAMINATION_SQL = f"""
WITH windows AS (
    SELECT DISTINCT item_id, least(n_words, 10) AS width, phrase
    FROM ({_ngrams_sql("benchmark", "item_id", 10)}) WHERE place <= greatest(n_words - 9, 1)
),
runs AS (
    SELECT doc_id, place, width, skipped, array_to_string(run[1:skipped] || run[skipped + 2:width + 1], ' ') AS phrase
    FROM (SELECT *, string_split(phrase, ' ') AS run FROM ({_ngrams_sql("documents", "doc_id", 11)})),
         (SELECT width, unnest(range(1, width + 1)) AS skipped FROM (SELECT DISTINCT width FROM windows))
),
occurrences AS (
    SELECT doc_id, item_id, phrase, place, width, max(skipped) AS skipped
    FROM runs JOIN windows USING (phrase, width) WHERE len(string_split(phrase, ' ')) = width GROUP BY ALL
),
hit AS (
    SELECT doc_id, item_id, skipped = width AS exact,
           unnest(range(place, place + skipped) || range(place + skipped + 1, place + width + 1)) AS place
    FROM occurrences
)
SELECT doc_id, n_words, count(DISTINCT place) FILTER (exact) AS n_hit,
       count(DISTINCT item_id) FILTER (exact) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) FILTER (exact), ''))
           AS items_sha256,
       n_hit > 0 AS contaminated, count(DISTINCT place) AS n_near_hit, count(DISTINCT item_id) AS n_near_items
FROM (SELECT doc_id, len({_WORDS_SQL}) AS n_words FROM documents) LEFT JOIN hit USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT doc_id, phrase FROM ({_ngrams_sql("documents", "doc_id", 5)}) WHERE place <= greatest(n_words - 4, 1)
    UNION SELECT doc_id, text FROM documents WHERE text IS NOT NULL AND len({_WORDS_SQL}) = 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM sized a JOIN sized b ON a.phrase = b.phrase AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, min(other_id) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

CHAT_READ_BACK_SQL = """
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(masked) AS loss_chars, sha256(masked) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS whole,
           coalesce(string_agg(text, '' ORDER BY turn NULLS LAST, text) FILTER (role = 'assistant'), '') AS masked
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    GROUP BY conv_id
)
"""
