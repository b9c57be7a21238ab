"""DuckDB reference queries for the live feature plans."""

from txfeatures.plans.shared_sql import SENT_CTE

_SERVED_COUNT = "CASE WHEN regexp_full_match(store_value, '[0-9]{1,18}') THEN store_value::BIGINT END"

LIVE_FEATURE_JOB = f"""
WITH RECURSIVE {SENT_CTE}
SELECT user_id::VARCHAR AS user_id, count(*)::VARCHAR AS total_transactions_count
FROM sent
GROUP BY user_id
"""

LIVE_CHANGELOG = f"""
WITH RECURSIVE {SENT_CTE}
SELECT DISTINCT batch AS batch_start_millis, user_id::VARCHAR AS record_key,
       (count(*) OVER (PARTITION BY user_id ORDER BY batch))::VARCHAR AS record_value
FROM sent
"""

LIVE_STORE_SINK = """
WITH deciding AS (
    SELECT record_key AS store_key, record_value AS store_value
    FROM live_topic
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY record_key ORDER BY record_offset DESC, partition_id DESC) = 1
)
SELECT store_key, store_value FROM kv_snapshot ANTI JOIN deciding USING (store_key)
UNION ALL
SELECT store_key, store_value FROM deciding WHERE store_value IS NOT NULL
"""

SEEDED_LIVE_COUNT = f"""
WITH RECURSIVE {SENT_CTE}
SELECT user_id::VARCHAR AS user_id,
       (count(*) + (SELECT count(*) FROM txn_archive AS a
                    WHERE a.user_id = sent.user_id
                      AND a.transaction_timestamp_millis <= 1735669800000)
       )::VARCHAR AS total_transactions_count
FROM sent
WHERE transaction_timestamp_millis > 1735669800000
GROUP BY sent.user_id
"""

STREAM_FEATURE_LOOKUP = f"""
WITH RECURSIVE {SENT_CTE}
SELECT partition_id, record_offset, user_id, coalesce({_SERVED_COUNT}, 0) AS served_count,
       {_SERVED_COUNT} IS NOT NULL AS is_found
FROM sent LEFT JOIN kv_snapshot ON store_key = user_id::VARCHAR
"""

LIVE_COUNT_REGRESSIONS = f"""
SELECT partition_id, record_offset, store_key, {_SERVED_COUNT} AS served_count,
       lag(record_offset) OVER series AS previous_offset,
       lag(served_count) OVER series AS previous_count
FROM (SELECT *, record_key AS store_key, record_value AS store_value FROM live_topic)
WHERE store_key IS NOT NULL AND served_count IS NOT NULL
WINDOW series AS (PARTITION BY store_key, partition_id ORDER BY record_offset)
QUALIFY served_count < previous_count
"""

SERVING_SKEW_AUDIT = f"""
WITH users AS (
    SELECT user_id::VARCHAR AS store_key, count(*) AS archive_count
    FROM txn_archive
    WHERE transaction_timestamp_millis < 1735666200000
    GROUP BY user_id
)
SELECT store_key, {_SERVED_COUNT} AS served_count, archive_count,
       CASE WHEN store_value IS NULL THEN 'missing'
            WHEN archive_count IS NULL THEN 'unknown_key'
            WHEN served_count IS NULL THEN 'unreadable'
            WHEN served_count < archive_count THEN 'too_low'
            WHEN served_count > archive_count THEN 'too_high'
            ELSE 'equal'
       END AS status
FROM kv_snapshot FULL JOIN users USING (store_key)
"""
