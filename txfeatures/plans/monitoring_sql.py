"""DuckDB reference queries for the topic monitoring plans."""

from txfeatures.plans.shared_sql import (
    BATCHED_CTE,
    SCHEMA_ID,
    SENT_CTE,
    floor_to_multiple,
    epoch_millis,
)

CONSUMER_LAG = f"""
WITH offered AS (
    SELECT *, unnest((SELECT list(DISTINCT group_name) FROM consumer_offsets)) AS group_name
    FROM txn_topic
),
judged AS (
    SELECT *, coalesce(record_offset >= next_offset, true) AS is_pending
    FROM offered LEFT JOIN consumer_offsets USING (group_name, partition_id)
)
SELECT group_name, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (is_pending) AS pending_records,
       min({epoch_millis("record_ts")}) FILTER (is_pending) AS oldest_pending_millis,
       coalesce(next_offset < min(record_offset), false) AS overtaken
FROM judged
GROUP BY group_name, partition_id, next_offset
"""

OFFSET_GAPS = """
SELECT partition_id, record_offset + 1 AS first_missing,
       lead(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) - 1
           AS last_missing,
       last_missing - record_offset AS missing_count
FROM txn_topic
QUALIFY missing_count > 0
"""

PARTITION_BALANCE = """
WITH busiest AS (
    SELECT partition_id, lower(hex(record_key)) AS top_key_hex, count(*) AS top_key_records
    FROM txn_topic
    WHERE record_key IS NOT NULL
    GROUP BY partition_id, top_key_hex
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY count(*) DESC, top_key_hex) = 1
)
SELECT partition_id, count(*) AS record_count,
       count(*) / (SELECT count(*) FROM txn_topic) AS record_share,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT record_key) AS key_count, top_key_hex, top_key_records
FROM txn_topic LEFT JOIN busiest USING (partition_id)
GROUP BY partition_id, top_key_hex, top_key_records
"""

RECORD_KEY_AUDIT = f"""
WITH RECURSIVE {SENT_CTE}
SELECT user_id, count(*) AS record_count, count(*) FILTER (record_key IS NULL) AS null_keys,
       count(*) FILTER (record_key <> encode(printf('%02d', user_id))) AS wrong_keys,
       count(DISTINCT partition_id) AS partition_count
FROM sent
GROUP BY user_id
HAVING null_keys + wrong_keys + partition_count > 1
"""

SCHEMA_VERSION_USAGE = f"""
WITH headers AS (
    SELECT {floor_to_multiple(epoch_millis("record_ts"), 3_600_000)} AS hour_start_millis, {SCHEMA_ID} AS schema_id
    FROM txn_topic
)
SELECT hour_start_millis, schema_id, version_no, count(*) AS record_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start_millis) AS hour_share
FROM headers
LEFT JOIN (FROM schema_versions WHERE subject_name = 'transactions-value') USING (schema_id)
GROUP BY hour_start_millis, schema_id, version_no
"""

INGESTION_DELAY_REPORT = f"""
WITH RECURSIVE {SENT_CTE},
hours AS (
    SELECT {floor_to_multiple("arrived", 3_600_000)} AS hour_start_millis, partition_id, count(*) AS n,
           list_sort(list(arrived - transaction_timestamp_millis)) AS delays
    FROM sent
    GROUP BY ALL
)
SELECT hour_start_millis, partition_id, n AS record_count, delays[1] AS min_delay,
       delays[(n + 1) // 2] AS median_delay, delays[(99 * n + 99) // 100] AS p99_delay,
       delays[n] AS max_delay
FROM hours
"""

WATERMARK_DELAY_TUNING = f"""
WITH RECURSIVE {BATCHED_CTE}
SELECT delay_millis, count(user_id) AS late_records, count(DISTINCT user_id) AS affected_users,
       count(user_id) / (SELECT greatest(count(*), 1) FROM sent) AS late_share
FROM unnest([0, 1000, 60000, 600000, 3600000, 86400000]::BIGINT[]) AS delays(delay_millis)
LEFT JOIN batched ON delay_millis <= newest_before - transaction_timestamp_millis
GROUP BY delay_millis
"""
