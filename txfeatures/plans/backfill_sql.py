"""DuckDB reference queries for the backfill plans."""

from txfeatures.plans.shared_sql import (
    ARCHIVED_CTE,
    BATCHED_CTE,
    EVENT_DAY,
    FACTS_CTE,
    HISTORY_FIELDS,
    SENT_CTE,
    RUNNING_WINDOW,
    varint_hex,
)

BACKFILL_HISTORY = f"WITH {ARCHIVED_CTE} SELECT {HISTORY_FIELDS}, bucket FROM archived"

BACKFILL_TARGETS = f"""
WITH {ARCHIVED_CTE}
SELECT bucket, 'topics/ml-features-historical/' || bucket || '/backfill.parquet' AS target_path,
       count(DISTINCT source_file) AS source_files, count(*) AS row_count
FROM archived
GROUP BY bucket
"""

BACKFILL_LINEAGE = rf"""
WITH {ARCHIVED_CTE}
SELECT {HISTORY_FIELDS}, source_file,
       CASE WHEN len(segments) >= 5 THEN regexp_replace(
           source_file,
           '[^/]*(/[^/]*/[^/]*/[^/]*/)[^/]*$', 'ml-features-historical\1backfill.parquet'
       ) END AS target_path
FROM archived
"""

HISTORY_MERGE = f"""
WITH {ARCHIVED_CTE}
SELECT {HISTORY_FIELDS}, 'backfill' AS origin FROM archived
UNION ALL
SELECT {HISTORY_FIELDS}, 'stream'
FROM history_files ANTI JOIN txn_archive USING (user_id, transaction_timestamp_millis)
"""

RANGE_BACKFILL = f"""
WITH {ARCHIVED_CTE}
SELECT {HISTORY_FIELDS}, event_day
FROM archived
WHERE event_day BETWEEN DATE '2024-12-28' AND DATE '2024-12-29'
UNION ALL
SELECT {HISTORY_FIELDS}, {EVENT_DAY} AS event_day
FROM history_files
WHERE event_day NOT BETWEEN DATE '2024-12-28' AND DATE '2024-12-29'
"""

INCREMENTAL_BACKFILL = f"""
WITH {ARCHIVED_CTE},
moments AS (
    SELECT user_id, transaction_timestamp_millis, total_transactions_count AS new_count,
           count(*) FILTER (folder_day <> '2024-12-31') AS old_rows
    FROM archived
    GROUP BY ALL
)
SELECT user_id, transaction_timestamp_millis,
       if(old_rows > 0, sum(old_rows) {RUNNING_WINDOW}, NULL)::BIGINT AS old_count, new_count
FROM moments
QUALIFY transaction_timestamp_millis >= (
    SELECT min(transaction_timestamp_millis) FROM archived
    WHERE folder_day = '2024-12-31' AND user_id = moments.user_id)
"""

ARCHIVE_REPLAY = f"""
WITH {ARCHIVED_CTE}
SELECT user_id::VARCHAR AS record_key, transaction_timestamp_millis, total_transactions_count,
       (SELECT printf('%010x', arg_max(schema_id, version_no))
        FROM schema_versions WHERE subject_name = 'ml-features-historical-value')
       || {varint_hex("user_id")} || {varint_hex("transaction_timestamp_millis")}
       || {varint_hex("total_transactions_count")} AS value_hex
FROM archived
"""

STREAM_THEN_BACKFILL = f"""
WITH RECURSIVE {BATCHED_CTE}
SELECT user_id, transaction_timestamp_millis, count(*) {RUNNING_WINDOW} AS total_transactions_count,
       CASE WHEN bool_or(NOT is_late) OVER (PARTITION BY user_id, transaction_timestamp_millis)
            THEN count(*) FILTER (NOT is_late) {RUNNING_WINDOW} END AS streamed_count
FROM batched
"""

HISTORY_RECONCILIATION = f"""
WITH {ARCHIVED_CTE},
truth AS (
    SELECT user_id, transaction_timestamp_millis, count(*) AS copies,
           max(total_transactions_count) AS true_count
    FROM archived
    GROUP BY ALL
),
kept AS (
    SELECT user_id, transaction_timestamp_millis, list(total_transactions_count) AS counts
    FROM history_files
    GROUP BY ALL
),
pairs AS (
    SELECT *, list_max([abs(n - true_count) FOR n IN counts]) AS error
    FROM truth FULL JOIN kept USING (user_id, transaction_timestamp_millis)
)
SELECT {EVENT_DAY} AS event_day,
       CASE WHEN counts IS NULL THEN 'missing'
            WHEN copies IS NULL THEN 'orphan'
            WHEN error > 0 THEN 'wrong_count'
            WHEN len(counts) <> copies THEN 'wrong_copies'
            ELSE 'ok'
       END AS status,
       count(*) AS pair_count, count(DISTINCT user_id) AS user_count, max(error) AS max_error
FROM pairs
GROUP BY ALL
"""

COUNT_RESET_AUDIT = f"""
WITH points AS (
    SELECT user_id, transaction_timestamp_millis,
           max(total_transactions_count) AS total_transactions_count
    FROM history_files
    GROUP BY ALL
)
SELECT *, lag(transaction_timestamp_millis) {RUNNING_WINDOW} AS previous_millis,
       lag(total_transactions_count) {RUNNING_WINDOW} AS previous_count
FROM points
QUALIFY total_transactions_count <= previous_count
"""

BACKFILL_TO_PRESENT = f"""
WITH RECURSIVE {SENT_CTE},
known AS (
    SELECT user_id, transaction_timestamp_millis, 'archive' AS origin FROM txn_archive
    UNION ALL
    SELECT user_id, transaction_timestamp_millis, 'topic'
    FROM sent LEFT JOIN (FROM consumer_offsets WHERE group_name = 'backup') USING (partition_id)
    WHERE next_offset IS NULL OR record_offset >= next_offset
)
SELECT user_id, transaction_timestamp_millis, count(*) {RUNNING_WINDOW} AS total_transactions_count, origin
FROM known
"""

_IS_REPLACED = f"{EVENT_DAY} BETWEEN DATE '2024-12-28' AND DATE '2024-12-29'"

UNIFIED_HISTORY = f"""
WITH RECURSIVE {FACTS_CTE}, {ARCHIVED_CTE},
streamed AS (
    SELECT {HISTORY_FIELDS} FROM history_files WHERE NOT {_IS_REPLACED}
    UNION ALL SELECT {HISTORY_FIELDS} FROM facts
)
SELECT {HISTORY_FIELDS}, if({_IS_REPLACED}, 'backfill', 'replay') AS origin FROM archived
UNION ALL
SELECT {HISTORY_FIELDS}, 'stream'
FROM streamed ANTI JOIN txn_archive USING (user_id, transaction_timestamp_millis)
"""
