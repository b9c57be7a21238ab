"""DuckDB reference queries for the additional streaming plans."""

from txfeatures.plans.shared_sql import (
    FACTS_CTE,
    SENT_CTE,
    RUNNING_WINDOW,
    floor_to_multiple,
)

STREAM_MINUTE_VOLUME = f"""
SELECT {floor_to_multiple("transaction_timestamp_millis", 60_000)} AS minute_start_millis,
       count(*) AS transaction_count, count(*) FILTER (amount < 0) AS debit_count,
       count(*) FILTER (amount > 0 AND NOT isnan(amount)) AS credit_count
FROM txn_archive
GROUP BY ALL
"""

STREAM_BURST_ALERTS = f"""
WITH windows AS (
    SELECT user_id,
           {floor_to_multiple("transaction_timestamp_millis", 900_000)} - 900000 * unnest(range(4))
               AS window_start_millis
    FROM txn_archive
)
SELECT *, count(*) AS transaction_count FROM windows GROUP BY ALL HAVING count(*) >= 5
"""

# The exact counts that ``approx_live_counterparts`` estimates.
EXACT_LIVE_COUNTERPARTS = f"""
WITH RECURSIVE {SENT_CTE}
SELECT user_id, count(*) AS total_transactions_count, count(DISTINCT counterpart_id) AS counterparts
FROM sent
GROUP BY user_id
"""

STREAM_USER_SESSIONS = f"""
WITH RECURSIVE {SENT_CTE},
paused AS (
    SELECT *, transaction_timestamp_millis - lag(transaction_timestamp_millis) {RUNNING_WINDOW} AS pause
    FROM sent
),
numbered AS (SELECT *, count(*) FILTER (pause > 1800000) {RUNNING_WINDOW} AS session_no FROM paused)
SELECT user_id, min(transaction_timestamp_millis) AS start_millis,
       max(transaction_timestamp_millis) AS end_millis, count(*) AS transaction_count
FROM numbered
GROUP BY user_id, session_no
"""

STREAM_FEATURE_LATENCY = f"""
WITH RECURSIVE {SENT_CTE}, {FACTS_CTE}
SELECT s.partition_id, s.record_offset, s.user_id, count(f.user_id) AS match_count,
       min(f.arrived - s.arrived) AS latency_millis
FROM sent AS s
LEFT JOIN facts AS f
    ON f.user_id = s.user_id AND f.transaction_timestamp_millis = s.transaction_timestamp_millis
   AND f.arrived BETWEEN s.arrived AND s.arrived + 600000
GROUP BY ALL
"""
