"""Brute-force DuckDB SQL reference implementations of two deduplication queries."""

REPEATED_SUBSTRINGS = """
    WITH texts AS (
        SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
        FROM documents
    ), places AS (
        SELECT doc_id, place, hex(bytes[place:place]) AS byte,
               if(place + 199 <= n_bytes, md5_number(bytes[place:place + 199]), NULL) AS ahead
        FROM (SELECT *, unnest(generate_series(1, n_bytes)) AS place FROM texts)
    ), marked AS (
        SELECT doc_id, place, byte,
               count(repeated.ahead) OVER (
                   PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING
               ) > 0 AS removed
        FROM places LEFT JOIN (SELECT ahead FROM places GROUP BY ahead HAVING count(*) > 1) repeated
          ON repeated.ahead = places.ahead
    ), runs AS (
        SELECT *,
               removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
        FROM marked
    )
    SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
           count(*) FILTER (opens) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
               AS kept_sha256
    FROM texts LEFT JOIN runs USING (doc_id)
    GROUP BY doc_id, n_bytes
"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), sets AS (
        SELECT doc_id,
               if(len(words) < 2, words, list_distinct(
                   [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words[:-2], words[2:])]
               )) AS shingles,
               len(shingles) AS n_shingles
        FROM worded
    ), postings AS (
        SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM postings a JOIN postings b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
    ), reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON one = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
    FROM sets JOIN reachable USING (doc_id)
    GROUP BY doc_id, n_shingles
"""
