"""DuckDB SQL reference implementations of selected corpus queries, used by the tests."""

# The columns of ``queries.license_findings`` that are derived from license name matches.
LICENSE_MENTIONS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words,
           [CASE WHEN three[2] = 'license' AND three[1] IN ('mit', 'apache') THEN three[1]
                 WHEN three[1] = 'general' AND three[2] = 'public' AND three[3] = 'license'
                     THEN 'gpl' END
            FOR three IN list_zip(words, words[2:], words[3:])] AS found
    FROM split
), placed AS (
    SELECT *, [place - 1 FOR label, place IN found IF label IS NOT NULL] AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base,
       list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM placed
"""

ARCHIVED_PAGES = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to
FROM described
"""
