"""DuckDB reference queries for the feature plans."""

from txfeatures.plans.shared_sql import ARCHIVED_CTE, EVENT_DAY, RUNNING_WINDOW

POINT_IN_TIME_JOIN = """
SELECT request_id, r.user_id, h.transaction_timestamp_millis AS feature_timestamp_millis,
       coalesce(h.total_transactions_count, 0) AS total_transactions_count
FROM score_requests AS r
LEFT JOIN history_files AS h
    ON h.user_id = r.user_id AND h.transaction_timestamp_millis <= r.request_timestamp_millis
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY h.transaction_timestamp_millis DESC, h.total_transactions_count DESC) = 1
"""

REQUEST_FEATURES = """
SELECT request_id, r.user_id, count(a.user_id) AS total_transactions_count,
       count(*) FILTER (transaction_timestamp_millis > request_timestamp_millis - 86400000)
           AS count_24h,
       min(request_timestamp_millis - transaction_timestamp_millis) AS millis_since_last, is_fraud
FROM (SELECT DISTINCT * FROM score_requests) AS r
LEFT JOIN txn_archive AS a
    ON a.user_id = r.user_id AND transaction_timestamp_millis <= request_timestamp_millis
GROUP BY request_id, r.user_id, is_fraud
"""

REQUEST_LEAKAGE_AUDIT = f"""
WITH {ARCHIVED_CTE}
SELECT request_id, r.user_id, count(a.user_id) AS total_transactions_count,
       count(*) FILTER (arrived > request_timestamp_millis) AS leaked_count
FROM (SELECT DISTINCT * FROM score_requests) AS r
LEFT JOIN archived AS a
    ON a.user_id = r.user_id AND transaction_timestamp_millis <= request_timestamp_millis
GROUP BY request_id, r.user_id
"""

HISTORY_INTERVALS = f"""
WITH {ARCHIVED_CTE}
SELECT user_id, transaction_timestamp_millis AS valid_from_millis,
       lead(transaction_timestamp_millis) {RUNNING_WINDOW} AS valid_to_millis, total_transactions_count
FROM (SELECT DISTINCT user_id, transaction_timestamp_millis, total_transactions_count FROM archived)
"""

TRAILING_COUNTS = """
SELECT user_id, transaction_timestamp_millis,
       count(*) OVER (own RANGE 3599999 PRECEDING) AS count_1h,
       count(*) OVER (own RANGE 86399999 PRECEDING) AS count_24h,
       count(*) OVER (own RANGE 604799999 PRECEDING) AS count_7d,
       transaction_timestamp_millis - max(transaction_timestamp_millis) OVER (
           own RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS millis_since_previous
FROM txn_archive
WINDOW own AS (PARTITION BY user_id ORDER BY transaction_timestamp_millis)
"""

RUNNING_BALANCE = """
WITH changes AS (
    SELECT user_id, currency, transaction_timestamp_millis,
           sum(if(abs(amount::DOUBLE) < 1e12, round_even(amount::DOUBLE * 100, 0), 0)::BIGINT)
               ::BIGINT AS change_cents
    FROM txn_archive
    GROUP BY ALL
)
SELECT *, sum(change_cents) OVER (
           PARTITION BY user_id, currency ORDER BY transaction_timestamp_millis
       )::BIGINT AS balance_cents
FROM changes
"""

COUNTERPART_NOVELTY = f"""
SELECT DISTINCT user_id, transaction_timestamp_millis, counterpart_id,
       count(*) OVER pair AS pair_count, rank() OVER pair = 1 AS is_new,
       count(DISTINCT counterpart_id) {RUNNING_WINDOW} AS counterpart_count
FROM txn_archive
WINDOW pair AS (PARTITION BY user_id, counterpart_id ORDER BY transaction_timestamp_millis)
"""

USER_PROFILE_FEATURES = f"""
SELECT user_id, count(*) AS total_transactions_count,
       min(transaction_timestamp_millis) AS first_millis,
       max(transaction_timestamp_millis) AS last_millis,
       count(DISTINCT {EVENT_DAY}) AS active_days,
       count(DISTINCT counterpart_id) AS counterpart_count,
       count(*) FILTER (amount < 0) / count(*) AS debit_share,
       first(currency ORDER BY uses DESC, currency) AS main_currency
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, currency) AS uses FROM txn_archive)
GROUP BY user_id
"""
