"""DuckDB reference queries for the lifecycle plans."""

from txfeatures.plans.shared_sql import SENT_CTE, TRANSACTION_FIELDS

STREAM_SCHEMA_UPGRADE = f"""
WITH RECURSIVE {SENT_CTE}
SELECT {TRANSACTION_FIELDS}, if(version_no > 1, channel, NULL) AS channel, memo, bucket,
       count(*) OVER (PARTITION BY user_id) AS live_count
FROM sent
"""

USER_ERASURE = """
WITH erased AS (
    SELECT record_key AS user_key, true AS is_erased
    FROM live_topic
    QUALIFY record_value IS NULL AND row_number() OVER (
        PARTITION BY record_key ORDER BY record_offset DESC, partition_id DESC) = 1
),
held AS (
    SELECT user_id::VARCHAR AS user_key, 'archive' AS place, NULL AS store_value FROM txn_archive
    UNION ALL SELECT user_id::VARCHAR, 'history', NULL FROM history_files
    UNION ALL SELECT store_key, 'store', store_value FROM kv_snapshot
)
SELECT user_key, count(is_erased) AS removed_rows,
       count(*) FILTER (is_erased IS NULL AND place = 'archive') AS archived_rows,
       count(*) FILTER (is_erased IS NULL AND place = 'history') AS history_rows,
       max(store_value) FILTER (is_erased IS NULL) AS store_value
FROM held LEFT JOIN erased USING (user_key)
GROUP BY user_key
"""
