"""Reconcile the stored and served counts against the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txfeatures.features.counts import count_by_user_as_of
from txfeatures.functions.clock import local_day
from txfeatures.functions.values import served_count
from txfeatures.operators.running import greatest, running_over_points, total
from txfeatures.operators.skew import find_hot_keys
from txfeatures.schemas import (
    COUNT,
    HISTORY_SCHEMA,
    TIMESTAMP_MILLIS,
    RECORD_ID_COLUMNS,
    USER,
    USER_TIME_KEYS,
)


def reconcile_history(archive_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare the history with the archive, counting keys per local day and status.

    Each (user, timestamp) key gets the first status that applies: ``missing`` (not in the
    history), ``orphan`` (not in the archive), ``wrong_count`` (incorrect stored count),
    ``wrong_copies`` (incorrect number of rows) or ``ok``.
    """
    combined_df = archive_df.select(*USER_TIME_KEYS).unionByName(
        history_df.select(*HISTORY_SCHEMA.names), allowMissingColumns=True
    )
    key_stats_df = combined_df.groupBy(*USER_TIME_KEYS).agg(
        F.count_if(F.col(COUNT).isNull()).alias("archived"),
        F.count(COUNT).alias("stored"),
        F.min(COUNT).alias("lowest"),
        F.max(COUNT).alias("highest"),
    )
    archive_rows = F.col("archived")
    history_rows = F.col("stored")
    true_count = F.col("true_count")
    hot_keys = find_hot_keys(combined_df, [USER])
    running_counts_df = running_over_points(
        key_stats_df,
        [USER],
        TIMESTAMP_MILLIS,
        {"true_count": total(archive_rows)},
        hot_keys,
    )

    abs_error = F.greatest(
        F.try_subtract("highest", true_count), F.try_subtract(true_count, "lowest")
    )
    status = (
        F.when(history_rows == 0, "missing")
        .when(archive_rows == 0, "orphan")
        .when(
            (F.col("lowest") != true_count) | (F.col("highest") != true_count),
            "wrong_count",
        )
        .when(history_rows != archive_rows, "wrong_copies")
        .otherwise("ok")
    )
    return running_counts_df.groupBy(
        local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day"), status.alias("status")
    ).agg(
        F.count("*").alias("pair_count"),
        F.count_distinct(USER).alias("user_count"),
        F.max(F.when(archive_rows > 0, abs_error)).alias("max_error"),
    )


def find_count_resets(history_df: DataFrame) -> DataFrame:
    """Return entries where a user's stored count does not increase, with the previous entry."""
    counts_df = history_df.groupBy(*USER_TIME_KEYS).agg(F.max(COUNT).alias(COUNT))
    lag_aggs = {"previous": greatest(F.struct(TIMESTAMP_MILLIS, COUNT), lag=1)}
    lagged_df = running_over_points(
        counts_df, [USER], TIMESTAMP_MILLIS, lag_aggs, find_hot_keys(history_df, [USER])
    )
    return lagged_df.select(
        *HISTORY_SCHEMA.names,
        F.col("previous")[TIMESTAMP_MILLIS].alias("previous_millis"),
        F.col("previous")[COUNT].alias("previous_count"),
    ).filter(F.col(COUNT) <= F.col("previous_count"))


def find_changelog_regressions(changelog_df: DataFrame) -> DataFrame:
    """Return live records whose count is below the key's previous count in the same partition.

    From such a record onward, the model was served an undercount. Records with a null key or an
    unparseable count are skipped.
    """
    count = served_count(F.col("record_value").cast("string")).alias("served_count")
    key = F.col("record_key").cast("string").alias("store_key")
    entries_df = changelog_df.select(*RECORD_ID_COLUMNS, key, count).dropna()
    group_keys = ["store_key", "partition_id"]
    lag_aggs = {"previous": greatest(F.struct("record_offset", "served_count"), lag=1)}
    hot_keys = find_hot_keys(entries_df, group_keys)
    lagged_df = running_over_points(
        entries_df, group_keys, "record_offset", lag_aggs, hot_keys
    ).select(
        *entries_df.columns,
        F.col("previous.record_offset").alias("previous_offset"),
        F.col("previous.served_count").alias("previous_count"),
    )
    return lagged_df.filter(F.col("served_count") < F.col("previous_count"))


def check_serving_skew(
    snapshot_df: DataFrame, archive_df: DataFrame, snapshot_millis: int
) -> DataFrame:
    """Return the served count, archive count and ``status`` for each snapshot key or archive user.

    Archive counts include only transactions before the snapshot time. Keys must match exactly.
    """
    served = F.col("served_count")
    expected = F.col("archive_count")
    expected_df = count_by_user_as_of(archive_df, snapshot_millis - 1).select(
        F.col(USER).cast("string").alias("store_key"),
        F.col(COUNT).alias("archive_count"),
    )
    served_df = snapshot_df.withColumn(
        "served_count", served_count(F.col("store_value"))
    )
    status = (
        F.when(F.col("store_value").isNull(), "missing")
        .when(expected.isNull(), "unknown_key")
        .when(served.isNull(), "unreadable")
        .when(served < expected, "too_low")
        .when(served > expected, "too_high")
        .otherwise("equal")
    )
    joined_df = served_df.join(expected_df, "store_key", "full")
    return joined_df.select("store_key", served, expected, status.alias("status"))


def summarize_stored_counts(
    archive_df: DataFrame, store_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return each user's archive and history row counts, live count and max historical count."""
    archive_counts_df = archive_df.groupBy(USER).agg(
        F.count("*").alias("archived_rows")
    )
    live_counts_df = store_df.select(
        F.col("store_key").try_cast("int").alias(USER),
        served_count(F.col("store_value")).alias("live_count"),
    )
    history_counts_df = history_df.groupBy(USER).agg(
        F.count("*").alias("history_rows"), F.max(COUNT).alias("history_count")
    )
    joined_df = archive_counts_df.join(live_counts_df, USER, "full").join(
        history_counts_df, USER, "full"
    )
    return joined_df.fillna(0, joined_df.columns[1:])
