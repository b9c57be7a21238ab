"""Exact reports by local day. Each first aggregates to one row per user and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.features.counts import with_running_counts
from txfeatures.features.profiles import compute_daily_counts
from txfeatures.functions.clock import local_day
from txfeatures.functions.values import is_credit, is_debit, is_finite, abs_amount
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.running import running_over_points, total
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, USER, USER_TIME_KEYS
from txfeatures.workspace import materialize

# Counts are compared in log2 bins; the last bin is open-ended.
DRIFT_BANDS = 16


def build_feature_snapshots(transactions: DataFrame) -> DataFrame:
    """Return each user's cumulative count at the end of each report day since their first transaction.

    Report days are days with at least one transaction from any user. Each of a user's active days
    is forward-filled up to their next one, so only the rows needed in the output are generated.
    """
    days = (
        transactions.select(local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day"))
        .dropna()
        .distinct()
    )
    epoch_days = days.withColumn("number", F.unix_date("event_day"))
    day_index = running_over_points(
        epoch_days, [], "number", {"place": total(F.lit(1))}
    )
    day_index = broadcast_if_small(materialize(day_index.drop("number"), "report-days"))

    user_window = Window.partitionBy(USER).orderBy("place")
    next_active_index = F.lead("place", default=day_index.count() + 1).over(user_window)
    active_days = (
        compute_daily_counts(transactions)
        .join(day_index, "event_day")
        .select(
            USER,
            "day_count",
            F.sum("day_count").over(user_window).alias(COUNT),
            F.sequence("place", next_active_index - 1).alias("covered"),
        )
    )
    forward_filled = active_days.select(
        "*", F.posexplode("covered").alias("quiet_days", "place")
    )
    day_count = F.when(F.col("quiet_days") == 0, F.col("day_count")).otherwise(0)
    return forward_filled.join(day_index, "place").select(
        "event_day", USER, day_count.alias("day_count"), COUNT
    )


def build_currency_report(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions, users, debits and credits per currency, by day and as an ``all`` rollup.

    Non-finite amounts count as transactions but are excluded from both sums.
    """
    amount = F.col("amount")
    magnitude = F.when(is_finite(amount), abs_amount(amount))
    per_user = transactions.groupBy(
        local_day(F.col(TIMESTAMP_MILLIS)).alias("day"), "currency", USER
    ).agg(
        F.count("*").alias("rows"),
        F.sum(F.when(is_debit(amount), magnitude)).alias("debits"),
        F.sum(F.when(is_credit(amount), magnitude)).alias("credits"),
    )
    unsigned_day = F.ltrim(F.col("day").cast("string"), F.lit("+"))
    day_label = F.when(F.grouping("day") == 1, "all").otherwise(unsigned_day)
    report = per_user.groupingSets(
        [["day", "currency"], ["currency"]], "day", "currency"
    ).agg(
        day_label.alias("report_day"),
        F.sum("rows").alias("transaction_count"),
        F.count_distinct(USER).alias("user_count"),
        F.zeroifnull(F.sum("debits")).alias("debit_total"),
        F.zeroifnull(F.sum("credits")).alias("credit_total"),
    )
    return report.select(
        "report_day",
        "currency",
        "transaction_count",
        "user_count",
        "debit_total",
        "credit_total",
    )


def find_top_users(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` most active users and their share of its transactions.

    Ties go to the lower user ID. Spark applies the limit within each task before shuffling by day.
    """
    daily_counts = compute_daily_counts(transactions)
    rank_window = Window.partitionBy("event_day").orderBy(F.desc("day_count"), USER)
    ranked = daily_counts.withColumn("rank_no", F.row_number().over(rank_window))
    daily_totals = daily_counts.groupBy("event_day").agg(
        F.sum("day_count").alias("day_total")
    )
    return (
        ranked.filter(F.col("rank_no") <= top_n)
        .join(daily_totals, "event_day")
        .select(
            "event_day",
            "rank_no",
            USER,
            F.col("day_count").alias("transaction_count"),
            (F.col("day_count") / F.col("day_total")).alias("day_share"),
        )
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of users grouped by their first active day."""
    cohort_day = F.min("event_day").over(Window.partitionBy(USER))
    cohort_activity = (
        compute_daily_counts(transactions)
        .withColumn("cohort_day", cohort_day)
        .groupBy(
            "cohort_day", F.datediff("event_day", "cohort_day").alias("days_since")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every user in a cohort is active on day 0, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return cohort_activity.withColumns(
        {"cohort_users": cohort_size, "retention": F.col("active_users") / cohort_size}
    )


def feature_drift(transactions: DataFrame) -> DataFrame:
    """Compute the day-over-day population stability index (PSI) of the historical count.

    Add-one smoothing keeps every bin's share above zero. ``drift`` is null when the previous day
    has no rows.
    """
    facts = with_running_counts(transactions.select(*USER_TIME_KEYS))
    bin_index = F.least(F.length(F.bin(COUNT)) - 1, F.lit(DRIFT_BANDS - 1))
    binned = facts.select(
        local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day"),
        COUNT,
        bin_index.alias("band"),
    )
    bin_shares = (
        (F.count_if(F.col("band") == index) + 1) / (F.count("*") + DRIFT_BANDS)
        for index in range(DRIFT_BANDS)
    )
    daily_stats = binned.groupBy("event_day").agg(
        F.count("*").alias("row_count"),
        F.avg(COUNT).alias("mean_count"),
        F.array(*bin_shares).alias("shares"),
    )

    # Emit each day twice: once for its own date and once as the next day's baseline.
    exploded = daily_stats.withColumn("age", F.explode(F.lit([0, 1])))
    current_shares, baseline_shares = (
        F.max(F.when(F.col("age") == age, F.col("shares"))) for age in (0, 1)
    )
    psi_terms = F.zip_with(
        current_shares, baseline_shares, lambda p, q: (p - q) * F.log(p / q)
    )
    daily_drift = exploded.groupBy(
        F.date_add("event_day", "age").alias("event_day")
    ).agg(
        F.min("age").alias("age"),
        F.min_by("row_count", "age").alias("row_count"),
        F.min_by("mean_count", "age").alias("mean_count"),
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias("drift"),
    )
    return daily_drift.filter(F.col("age") == 0).drop("age")
