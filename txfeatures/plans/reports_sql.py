"""DuckDB reference queries for the report plans."""

from txfeatures.plans.shared_sql import ARCHIVED_CTE

DAILY_FEATURE_SNAPSHOT = f"""
WITH {ARCHIVED_CTE}
SELECT days.event_day, user_id, count(*) FILTER (a.event_day = days.event_day) AS day_count,
       count(*) AS total_transactions_count
FROM (SELECT DISTINCT event_day FROM archived) AS days
JOIN archived AS a ON a.event_day <= days.event_day
GROUP BY days.event_day, user_id
"""

DAILY_CURRENCY_REPORT = f"""
WITH {ARCHIVED_CTE}
SELECT report_day, currency, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
       sum(if(isfinite(amount) AND amount < 0, -amount::DOUBLE, 0)) AS debit_total,
       sum(if(isfinite(amount) AND amount > 0, amount::DOUBLE, 0)) AS credit_total
FROM (SELECT *, unnest([event_day::VARCHAR, 'all']) AS report_day FROM archived)
GROUP BY report_day, currency
"""

TOP_USERS_DAILY = f"""
WITH {ARCHIVED_CTE}
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, user_id)::INT AS rank_no,
       user_id, count(*) AS transaction_count,
       count(*) / sum(count(*)) OVER (PARTITION BY event_day) AS day_share
FROM archived
GROUP BY event_day, user_id
QUALIFY rank_no <= 10
"""

COHORT_RETENTION = f"""
WITH {ARCHIVED_CTE},
cohorts AS (
    SELECT user_id, min(event_day) AS cohort_day,
           count(*) OVER (PARTITION BY min(event_day)) AS cohort_users
    FROM archived
    GROUP BY user_id
)
SELECT cohort_day, (event_day - cohort_day)::INT AS days_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM archived JOIN cohorts USING (user_id)
GROUP BY cohort_day, days_since, cohort_users
"""

FEATURE_DRIFT = f"""
WITH {ARCHIVED_CTE},
bands AS (
    SELECT event_day, band, count(*) AS row_count, avg(total_transactions_count) AS mean_count,
           (count(*) FILTER (least(total_transactions_count, 32768) >> band = 1) + 1)
               / (count(*) + 16) AS share
    FROM (SELECT *, unnest(range(16)) AS band FROM archived)
    GROUP BY event_day, band
)
SELECT p.event_day, max(p.row_count) AS row_count, max(p.mean_count) AS mean_count,
       sum((p.share - q.share) * ln(p.share / q.share)) AS drift
FROM bands AS p LEFT JOIN bands AS q ON q.event_day = p.event_day - 1 AND q.band = p.band
GROUP BY p.event_day
"""

# The exact counts that ``approx_active_users`` estimates.
EXACT_ACTIVE_USERS = f"""
WITH {ARCHIVED_CTE}
SELECT days.event_day, count(*) FILTER (a.event_day = days.event_day) AS transaction_count,
       count(DISTINCT user_id) FILTER (a.event_day = days.event_day) AS daily_users,
       count(DISTINCT user_id) AS weekly_users
FROM (SELECT DISTINCT event_day FROM archived) AS days
JOIN archived AS a ON a.event_day BETWEEN days.event_day - 6 AND days.event_day
GROUP BY days.event_day
"""

APPROX_HEAVY_USERS = """
SELECT user_id, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM txn_archive
GROUP BY user_id
QUALIFY 100 * estimated_count >= total_rows
"""

PAYMENT_COMPONENTS = """
WITH RECURSIVE links AS (
    SELECT user_id, counterpart_id
    FROM txn_archive
    GROUP BY user_id, counterpart_id
    HAVING count(*) >= 3
    QUALIFY count(*) OVER (PARTITION BY counterpart_id) <= 20
),
reached AS (
    SELECT user_id, user_id AS other FROM txn_archive
    UNION
    SELECT reached.user_id, far.user_id
    FROM reached
    JOIN links AS near ON near.user_id = reached.other
    JOIN links AS far USING (counterpart_id)
)
SELECT user_id, min(other) AS component_id, count(*) AS component_users
FROM reached
GROUP BY user_id
"""

MONEY_FLOW_RANK = """
WITH RECURSIVE payments AS (
    SELECT 'user ' || user_id AS person, 'counterpart ' || counterpart_id AS party, amount
    FROM txn_archive
),
nodes AS (SELECT person AS node FROM payments UNION SELECT party FROM payments),
edges AS (
    SELECT if(amount < 0, person, party) AS node, if(amount < 0, party, person) AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY node) AS share
    FROM payments
    WHERE amount <> 0 AND NOT isnan(amount)
    GROUP BY node, target
),
scores AS (
    SELECT 0 AS step, node, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT step + 1, node,
           0.85 * coalesce(received, 0)
           + (0.15 + 0.85 * (SELECT coalesce(sum(score), 0)
                             FROM scores ANTI JOIN edges USING (node)))
             / (SELECT count(*) FROM nodes)
    FROM scores
    LEFT JOIN (SELECT target AS node, sum(score * share) AS received
               FROM scores JOIN edges USING (node) GROUP BY target) USING (node)
    WHERE step < 10
)
SELECT split_part(node, ' ', 1) AS node_kind, split_part(node, ' ', 2)::INT AS node_id, score
FROM scores
WHERE step = 10
"""
