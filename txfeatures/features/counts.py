"""The core feature: current and point-in-time transaction counts per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.operators.running import (
    MIN_POSITION,
    Skew,
    detect_skew,
    greatest,
    running_over_points,
    add_running_aggregates,
    total,
)
from txfeatures.operators.skew import count_by_key_with_skew, find_hot_keys_by_level
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, USER, USER_TIME_KEYS

# Sentinel timestamp that sorts a user's initial count row before all of their transactions.
MIN_TIMESTAMP_MILLIS = MIN_POSITION

_OPENING = "_opening"


def count_by_user(transactions: DataFrame) -> DataFrame:
    """Count transactions per user. Supports batch and streaming DataFrames."""
    return transactions.groupBy(USER).agg(F.count(USER).alias(COUNT))


def count_by_user_as_of(transactions: DataFrame, cutoff_millis: int) -> DataFrame:
    """Count each user's transactions at or before the cutoff."""
    return count_by_user(transactions.filter(F.col(TIMESTAMP_MILLIS) <= cutoff_millis))


def with_running_counts(
    transactions: DataFrame,
    initial_counts: DataFrame | None = None,
    skew: Skew | None = None,
) -> DataFrame:
    """Add the user's running transaction count, up to and including each row's timestamp.

    Rows with equal timestamps share a count: timestamps 1, 2, 2, 5 give 1, 3, 3, 4.

    ``initial_counts`` holds per-user counts from before these transactions. They are unioned into
    the window input as one row per user, avoiding a join that hot keys would skew.
    """
    skew = skew or detect_skew(transactions, [USER], TIMESTAMP_MILLIS)
    if initial_counts is None:
        return add_running_aggregates(
            transactions, [USER], TIMESTAMP_MILLIS, {COUNT: total(F.lit(1))}, skew
        )
    initial_rows = initial_counts.select(
        USER,
        F.lit(MIN_TIMESTAMP_MILLIS).alias(TIMESTAMP_MILLIS),
        F.col(COUNT).alias(_OPENING),
    )
    combined = transactions.unionByName(initial_rows, allowMissingColumns=True)
    weight = F.coalesce(_OPENING, F.lit(1))
    running_counts = add_running_aggregates(
        combined, [USER], TIMESTAMP_MILLIS, {COUNT: total(weight)}, skew
    )
    return running_counts.filter(F.col(_OPENING).isNull()).drop(_OPENING)


def build_count_intervals(transactions: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows of user counts, from ``valid_from_millis`` to ``valid_to_millis``.

    The end is exclusive, and null for the current count, so a point-in-time snapshot only needs a
    filter. Transactions with a null timestamp are counted first, and get their own interval only
    if the user has no other transactions.
    """
    aggregates = {COUNT: total(F.col("count"))}
    valid_to_col = "valid_to_millis"
    hot_users, hot_user_times = find_hot_keys_by_level(
        transactions, [[USER], USER_TIME_KEYS]
    )
    timestamp_counts = count_by_key_with_skew(transactions, hot_user_times)
    running_counts = running_over_points(
        timestamp_counts,
        [USER],
        TIMESTAMP_MILLIS,
        aggregates,
        hot_users,
        until=valid_to_col,
    )
    return running_counts.filter(
        F.isnotnull(TIMESTAMP_MILLIS) | F.isnull(valid_to_col)
    ).select(
        USER, F.col(TIMESTAMP_MILLIS).alias("valid_from_millis"), valid_to_col, COUNT
    )
