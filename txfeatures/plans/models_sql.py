"""DuckDB reference queries for the model inputs. Model outputs cannot be reproduced in SQL."""

from txfeatures.plans.shared_sql import ARCHIVED_CTE, SENT_CTE

FRAUD_EXAMPLES = """
SELECT DISTINCT *,
       (SELECT count(*) FROM txn_archive AS a
        WHERE a.user_id = r.user_id AND transaction_timestamp_millis <= request_timestamp_millis
       ) AS total_transactions_count
FROM score_requests AS r
WHERE user_id IS NOT NULL AND request_timestamp_millis IS NOT NULL AND isfinite(amount)
"""

FRAUD_MODEL = f"""
SELECT request_id, total_transactions_count
FROM ({FRAUD_EXAMPLES})
WHERE request_timestamp_millis >= 1735324200000
"""

SCORING_INPUTS = f"""
WITH RECURSIVE {SENT_CTE}
SELECT partition_id, record_offset, user_id, amount,
       (SELECT count(*) FROM txn_archive AS a
        WHERE a.user_id = sent.user_id AND a.transaction_timestamp_millis <= 1735669800000)
       + count(*) FILTER (transaction_timestamp_millis > 1735669800000)
             OVER (PARTITION BY user_id ORDER BY batch) AS live_count
FROM sent
"""

STREAM_FRAUD_SCORING = f"SELECT * EXCLUDE (amount) FROM ({SCORING_INPUTS})"

ACTIVITY_FORECAST = f"""
WITH {ARCHIVED_CTE}
SELECT user_id, count(*) FILTER (event_day = DATE '2024-12-30') AS previous_count
FROM archived
WHERE event_day < DATE '2024-12-31'
GROUP BY user_id
"""
