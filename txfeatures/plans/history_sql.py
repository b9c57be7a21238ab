"""DuckDB reference queries for the streaming history plans."""

from txfeatures.plans.ingestion_sql import REJECTED_SUBMISSIONS
from txfeatures.plans.shared_sql import (
    BATCHED_CTE,
    FACTS_CTE,
    HISTORY_FIELDS,
    RUNNING_WINDOW,
)

HISTORICAL_FEATURE_JOB = f"""
WITH RECURSIVE {BATCHED_CTE}
SELECT user_id, transaction_timestamp_millis, count(*) {RUNNING_WINDOW} AS total_transactions_count
FROM batched
WHERE NOT is_late
"""

HISTORY_FILE_SINK = (
    f"WITH RECURSIVE {FACTS_CTE} SELECT {HISTORY_FIELDS}, bucket FROM facts"
)

DELAYED_HISTORICAL_FEATURE = f"""
WITH RECURSIVE {BATCHED_CTE}
SELECT user_id, transaction_timestamp_millis, count(*) {RUNNING_WINDOW} AS total_transactions_count
FROM batched
WHERE (newest_before IS NULL OR transaction_timestamp_millis > newest_before - 600000)
  AND transaction_timestamp_millis <= (SELECT max(transaction_timestamp_millis) - 600000 FROM sent)
"""

SEEDED_RUNNING_COUNT = f"""
WITH RECURSIVE {BATCHED_CTE},
seeds AS (
    SELECT user_id, count(*) AS seed
    FROM txn_archive
    WHERE transaction_timestamp_millis <= 1735669800000
    GROUP BY user_id
)
SELECT user_id, transaction_timestamp_millis,
       coalesce(seed, 0) + count(*) {RUNNING_WINDOW} AS total_transactions_count
FROM batched LEFT JOIN seeds USING (user_id)
WHERE NOT is_late AND transaction_timestamp_millis > 1735669800000
"""

LATE_TRANSACTIONS = f"""
WITH RECURSIVE {BATCHED_CTE}
SELECT partition_id, record_offset, user_id, transaction_timestamp_millis,
       newest_before AS watermark_millis,
       newest_before - transaction_timestamp_millis AS behind_millis
FROM batched
WHERE is_late
"""

FAN_OUT_CONSUMERS = f"""
WITH RECURSIVE {BATCHED_CTE}
SELECT user_id, count(*) AS archived_rows, count(*) AS live_count,
       count(*) FILTER (NOT is_late) AS history_rows, count(*) FILTER (NOT is_late) AS history_count
FROM batched
GROUP BY user_id
"""

SUBMISSIONS_TO_STORES = f"""
SELECT user_id::INT AS user_id, count(*) AS archived_rows, count(*) AS live_count,
       count(*) AS history_rows, count(*) AS history_count
FROM txn_submissions ANTI JOIN ({REJECTED_SUBMISSIONS}) USING (submission_id)
GROUP BY ALL
"""
