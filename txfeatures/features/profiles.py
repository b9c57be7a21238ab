"""Lifetime features, one row per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.clock import local_day
from txfeatures.functions.values import is_debit
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, USER


def compute_daily_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per user and ``event_day`` as ``day_count``, omitting inactive days."""
    event_day = local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day")
    return transactions.groupBy(USER, event_day).agg(F.count("*").alias("day_count"))


def build_transaction_profiles(transactions: DataFrame) -> DataFrame:
    """Compute each user's transaction count, distinct counterpart count and debit share."""
    pair_counts = transactions.groupBy(USER, "counterpart_id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_debit(F.col("amount"))).alias("debits"),
    )
    return pair_counts.groupBy(USER).agg(
        F.sum("rows").alias(COUNT),
        F.count("*").alias("counterpart_count"),
        (F.sum("debits") / F.sum("rows")).alias("debit_share"),
    )


def build_user_profiles(transactions: DataFrame) -> DataFrame:
    """Extend ``build_transaction_profiles`` with the time range, active days and main currency.

    The main currency is the most frequent, with ties broken by ascending byte order. Each
    aggregation reads only the columns it needs and produces one row per user before the joins.
    """
    time_ranges = transactions.groupBy(USER).agg(
        F.min(TIMESTAMP_MILLIS).alias("first_millis"),
        F.max(TIMESTAMP_MILLIS).alias("last_millis"),
        F.count_distinct(local_day(F.col(TIMESTAMP_MILLIS))).alias("active_days"),
    )
    main_currency = F.min_by("currency", F.struct(-F.col("count"), "currency")).alias(
        "main_currency"
    )
    currencies = (
        transactions.groupBy(USER, "currency").count().groupBy(USER).agg(main_currency)
    )
    profiles = (
        build_transaction_profiles(transactions)
        .join(time_ranges, USER)
        .join(currencies, USER)
    )
    return profiles.select(
        USER,
        COUNT,
        "first_millis",
        "last_millis",
        "active_days",
        "counterpart_count",
        "debit_share",
        "main_currency",
    )
