"""DuckDB reference queries for the archive plans."""

from txfeatures.plans.shared_sql import ARCHIVED_CTE, SENT_CTE, TRANSACTION_FIELDS

ARCHIVE_TRANSACTIONS = (
    f"WITH RECURSIVE {SENT_CTE} SELECT {TRANSACTION_FIELDS}, bucket FROM sent"
)

# Record counts per rotation and hourly partition. The split into files depends on parallelism.
ROTATED_RECORDS = f"""
WITH RECURSIVE {SENT_CTE},
ends AS (SELECT partition_id, max(record_offset) AS last_offset FROM txn_topic GROUP BY ALL)
SELECT if(record_offset = last_offset, 2, 1)::BIGINT AS rotation, bucket[:13] AS bucket,
       count(*) AS record_count
FROM sent JOIN ends USING (partition_id)
GROUP BY 1, 2
"""

FILE_ROLLING = f"""
WITH RECURSIVE {SENT_CTE},
filed AS (
    SELECT *, (row_number() OVER (PARTITION BY bucket, partition_id ORDER BY record_offset) - 1)
              // 20 AS file_no
    FROM sent
)
SELECT partition_id, min(record_offset) AS first_offset, bucket,
       max(record_offset) AS last_offset, count(*)::INT AS record_count
FROM filed
GROUP BY bucket, partition_id, file_no
"""

STREAM_DEDUPE = (
    f"WITH RECURSIVE {SENT_CTE} SELECT DISTINCT {TRANSACTION_FIELDS} FROM sent"
)

BUCKET_SCAN = f"""
WITH {ARCHIVED_CTE}
SELECT {TRANSACTION_FIELDS}, source_file, bucket
FROM archived
WHERE bucket BETWEEN '2024-12-24/22/00' AND '2024-12-25/01/59'
"""

USER_TRANSACTION_COUNTS = """
SELECT user_id, count(*) AS total_transactions_count FROM txn_archive GROUP BY user_id
"""

# Omits ``output_files``, which depends on the target file size.
ARCHIVE_COMPACTION = f"""
WITH {ARCHIVED_CTE}
SELECT folder_day, count(DISTINCT source_file) AS source_files, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, min(transaction_timestamp_millis) AS first_millis,
       max(transaction_timestamp_millis) AS last_millis
FROM archived
GROUP BY folder_day
"""

ARCHIVE_DEDUPE = f"""
SELECT {TRANSACTION_FIELDS}, count(*) AS copies, min(source_file) AS first_file,
       count(*) OVER (PARTITION BY user_id, transaction_timestamp_millis) > 1 AS shares_millisecond
FROM txn_archive
GROUP BY {TRANSACTION_FIELDS}
"""

DUPLICATE_AUDIT = """
SELECT DISTINCT user_id, transaction_timestamp_millis,
       count(*) OVER (PARTITION BY user_id, transaction_timestamp_millis) AS txn_count
FROM txn_archive
QUALIFY txn_count >= 2
"""

ARCHIVE_QUALITY_REPORT = f"""
WITH {ARCHIVED_CTE},
judged AS (
    SELECT folder_day, NOT regexp_full_match(currency, '[A-Z][A-Z][A-Z]') AS bad_currency,
           NOT isfinite(amount) AS bad_amount,
           transaction_timestamp_millis < 946684800000 AS bad_time
    FROM archived
)
SELECT folder_day, count(*) AS row_count,
       count(*) FILTER (bad_currency) AS bad_currency_rows,
       count(*) FILTER (bad_amount) AS bad_amount_rows,
       count(*) FILTER (bad_time) AS bad_time_rows,
       count(*) FILTER (NOT (bad_currency OR bad_amount OR bad_time)) AS clean_rows
FROM judged
GROUP BY folder_day
"""

_COPY_NO = f"row_number() OVER (PARTITION BY bucket, {TRANSACTION_FIELDS}) AS copy_no"

ARCHIVE_COMPLETENESS = f"""
WITH RECURSIVE {SENT_CTE}, {ARCHIVED_CTE}
SELECT bucket, count(*) AS topic_records, count(*) FILTER (source_file IS NULL) AS missing_records
FROM (SELECT *, {_COPY_NO} FROM sent)
LEFT JOIN (SELECT *, {_COPY_NO} FROM archived) USING (bucket, {TRANSACTION_FIELDS}, copy_no)
GROUP BY bucket
"""

ARCHIVE_REPAIR = f"""
WITH RECURSIVE {SENT_CTE}, {ARCHIVED_CTE}
SELECT {TRANSACTION_FIELDS}, bucket FROM sent
EXCEPT ALL
SELECT {TRANSACTION_FIELDS}, bucket FROM archived
"""

RESEND_DELAY_REPORT = f"""
WITH {ARCHIVED_CTE},
copies AS (
    SELECT arrived - min(arrived) OVER equal AS delay
    FROM archived
    WHERE arrived IS NOT NULL
    WINDOW equal AS (PARTITION BY {TRANSACTION_FIELDS} ORDER BY arrived)
    QUALIFY row_number() OVER equal > 1
)
SELECT limit_millis,
       (SELECT count(*) FROM copies WHERE delay <= limit_millis) AS copies_within,
       (SELECT count(*) FROM copies WHERE delay > limit_millis) AS copies_beyond
FROM unnest([0, 60000, 600000, 3600000, 86400000, 172800000]::BIGINT[]) AS limits(limit_millis)
"""

ARCHIVE_LATENESS = f"""
WITH {ARCHIVED_CTE}
SELECT try_cast(folder_day AS DATE) AS arrival_day, event_day,
       (arrival_day - event_day)::INT AS days_late, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count
FROM archived
WHERE days_late > 0
GROUP BY arrival_day, event_day
"""

ARCHIVE_SILENCES = f"""
WITH {ARCHIVED_CTE},
minutes AS (SELECT DISTINCT arrived AS began FROM archived)
SELECT began + 60000 AS start_millis,
       (lead(began) OVER (ORDER BY began) - began) // 60000 - 1 AS silent_minutes
FROM minutes
QUALIFY silent_minutes >= 5
"""

ARCHIVE_BY_LOCAL_TIME = f"""
WITH clocked AS (
    SELECT *, if(transaction_timestamp_millis BETWEEN 0 AND 253402300799999,
                 transaction_timestamp_millis // 1000, NULL) AS seconds,
           timezone('Europe/London', to_timestamp(seconds)) AS clock
    FROM txn_archive
)
SELECT {TRANSACTION_FIELDS}, source_file,
       coalesce(strftime(clock, '%Y-%m-%d/%H/%M'), 'unknown') AS bucket,
       (epoch(clock) - seconds)::INT AS utc_offset_seconds
FROM clocked
"""
