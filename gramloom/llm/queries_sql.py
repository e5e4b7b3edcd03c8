"""DuckDB queries for the reports in :mod:`gramloom.llm.queries` that can be expressed entirely in SQL."""

EXACT_COPIES = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""

# Base32-encode the 160-bit SHA-1 digest, five bits per character.
ARCHIVED_PAGES = """
    WITH ranked AS (
        SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
               row_number() OVER copies = 1 AS is_response, first(page_id) OVER copies AS response_id
        FROM pages WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST))
    SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, 5 * place + 1, 5)::BIT::INT + 1] FOR place IN range(32)
           ], '') AS payload_digest,
           IF(is_response, 'response', 'revisit') AS record_type, IF(is_response, NULL, response_id) AS refers_to
    FROM ranked"""
