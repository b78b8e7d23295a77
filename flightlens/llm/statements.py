"""Reference SQL in the DuckDB dialect that defines the expected query results for the tests."""

# Expected output of ``archived_pages``, computed directly from the pages without an archive.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS last_id,
        payload_bytes >= 1000 AND page_id < last_id AS revisits
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, last_id, NULL) AS refers_to
FROM payloads
"""
