"""Join-based DuckDB reference implementations of the two deduplication queries, used to verify results in tests."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
        unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
    FROM texts
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT doc_id, unnest(range(start, start + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words) + 1, 2)))
    ]) AS shingles
    FROM texts
),
elements AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM elements one JOIN elements other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
