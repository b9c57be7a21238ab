"""DuckDB SQL reference implementations of the corpus queries."""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY content)
"""

# Covers only the input sizes for source mixing; the sample itself depends on the sampling hashes.
SOURCE_SIZES = r"""
WITH sized AS (
    SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""
