"""Point-in-time transaction features: recent activity, balances and new counterparts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.functions.clock import DAY, HOUR
from txfeatures.functions.values import cents
from txfeatures.operators.running import (
    detect_skew,
    greatest,
    running_over_points,
    add_running_aggregates,
    total,
)
from txfeatures.operators.skew import find_hot_keys
from txfeatures.schemas import TIMESTAMP_MILLIS, USER, USER_TIME_KEYS
from txfeatures.workspace import materialize

TRAILING_WINDOWS = {"count_1h": HOUR, "count_24h": DAY, "count_7d": 7 * DAY}


def compute_trailing_counts(
    transactions: DataFrame, windows: Mapping[str, int] = TRAILING_WINDOWS
) -> DataFrame:
    """Compute the user's trailing counts at each transaction, and the time since the previous one.

    Windows exclude their start and include their end. Each count is the difference of two running
    counts, because Spark would re-aggregate a sliding frame for every row.
    """
    one = F.lit(1)
    event_time = F.col(TIMESTAMP_MILLIS)
    expired_counts = {
        name: total(one, lag=duration) for name, duration in windows.items()
    }
    aggregates = {
        "so_far": total(one),
        "previous": greatest(event_time, lag=1),
        **expired_counts,
    }
    return add_running_aggregates(
        transactions.select(*USER_TIME_KEYS), [USER], TIMESTAMP_MILLIS, aggregates
    ).select(
        *USER_TIME_KEYS,
        *((F.col("so_far") - F.zeroifnull(name)).alias(name) for name in windows),
        F.try_subtract(event_time, "previous").alias("millis_since_previous"),
    )


def running_balance(transactions: DataFrame) -> DataFrame:
    """Compute the net change and running balance in cents per user, currency and timestamp."""
    account_keys = [USER, "currency"]
    changes = transactions.groupBy(*account_keys, TIMESTAMP_MILLIS).agg(
        F.sum(cents(F.col("amount"))).alias("change_cents")
    )
    aggregates = {"balance_cents": total(F.col("change_cents"))}
    hot_keys = find_hot_keys(transactions, account_keys)
    return running_over_points(
        changes, account_keys, TIMESTAMP_MILLIS, aggregates, hot_keys
    )


def counterpart_novelty(transactions: DataFrame) -> DataFrame:
    """Compute each user's running counts of transactions per counterpart and distinct counterparts.

    Returns one row per user, timestamp and counterpart. The distinct count is a running sum of
    first-occurrence flags, which avoids holding a set of counterparts in memory.
    """
    pair_keys = [USER, "counterpart_id"]
    pair_counts = running_over_points(
        transactions.groupBy(*pair_keys, TIMESTAMP_MILLIS).count(),
        pair_keys,
        TIMESTAMP_MILLIS,
        {"pair_count": total(F.col("count"))},
        find_hot_keys(transactions, pair_keys),
    )
    flagged_pairs = pair_counts.select(
        *USER_TIME_KEYS,
        "counterpart_id",
        "pair_count",
        (F.col("pair_count") == F.col("count")).alias("is_new"),
    )
    aggregates = {"counterpart_count": total(F.col("is_new").cast("int"))}
    skew = detect_skew(transactions, [USER], TIMESTAMP_MILLIS)
    if skew.hot:
        # Splitting a hot key rereads the rows, so materialize to avoid recomputing the first window.
        flagged_pairs = materialize(flagged_pairs, "dealings")
    return add_running_aggregates(
        flagged_pairs, [USER], TIMESTAMP_MILLIS, aggregates, skew
    )
