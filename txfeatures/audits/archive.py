"""Completeness, duplicate and data quality checks for the archive."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.functions.buckets import (
    MAX_PUSHDOWN_DAYS,
    bucket_at,
    bucket_of,
    bucket_start,
    folder_day_of,
    build_day_prefilter,
)
from txfeatures.functions.clock import DAY, HOUR, MINUTE, floor_div, local_day
from txfeatures.functions.values import is_finite, is_full_match
from txfeatures.operators.gaps import find_missing_ranges
from txfeatures.operators.records import decode
from txfeatures.schemas import (
    TIMESTAMP_MILLIS,
    TRANSACTION_SCHEMA,
    USER,
    USER_TIME_KEYS,
)
from txfeatures.sources.registry import Subject

log = logging.getLogger(__name__)

# 2000-01-01 UTC. Earlier timestamps are zeros, or seconds mistaken for milliseconds.
EARLIEST_PLAUSIBLE_MILLIS = 946_684_800_000

RESEND_DELAY_THRESHOLDS = (0, MINUTE, 10 * MINUTE, HOUR, DAY, 2 * DAY)


def preview_archive(archive_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Log the schema and return up to ``num_rows`` rows, each with the archive's ``total_rows``."""
    total_rows = archive_df.count()
    log.info(
        "the archive has %d rows of this schema:\n%s",
        total_rows,
        archive_df.schema.treeString(),
    )
    return archive_df.limit(num_rows).withColumn(
        "total_rows", F.lit(total_rows).cast("long")
    )


def find_duplicates(archive_df: DataFrame) -> DataFrame:
    """Return the duplicate (user, timestamp) keys with their ``txn_count``."""
    key_counts_df = archive_df.groupBy(*USER_TIME_KEYS).agg(
        F.count("*").alias("txn_count")
    )
    return key_counts_df.filter(F.col("txn_count") > 1)


def check_data_quality(archive_df: DataFrame) -> DataFrame:
    """Count rows with a well-typed but invalid currency, amount or timestamp, per arrival day."""
    invalid_currency = ~is_full_match(F.col("currency"), "[A-Z]{3}")
    invalid_amount = ~is_finite(F.col("amount"))
    invalid_time = F.col(TIMESTAMP_MILLIS) < EARLIEST_PLAUSIBLE_MILLIS
    file_stats_df = archive_df.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(invalid_currency).alias("bad_currency_rows"),
        F.count_if(invalid_amount).alias("bad_amount_rows"),
        F.count_if(invalid_time).alias("bad_time_rows"),
        F.count_if(~(invalid_currency | invalid_amount | invalid_time)).alias(
            "clean_rows"
        ),
    )
    grouped_by_day = file_stats_df.groupBy(
        folder_day_of(F.col("source_file")).alias("folder_day")
    )
    return grouped_by_day.agg(
        *(F.sum(name).alias(name) for name in file_stats_df.columns[1:])
    )


def check_completeness(
    records_df: DataFrame, subject: Subject, archive_df: DataFrame
) -> DataFrame:
    """Count the topic's records per bucket, and how many are missing from the archive."""
    return (
        count_missing_transactions(records_df, subject, archive_df)
        .groupBy("bucket")
        .agg(
            F.sum("sent").alias("topic_records"),
            F.sum("missing").alias("missing_records"),
        )
    )


def count_missing_transactions(
    records_df: DataFrame, subject: Subject, archive_df: DataFrame
) -> DataFrame:
    """Return the ``sent`` and ``missing`` counts for each bucket and transaction.

    Identical transactions are counted on both sides, so three topic records against two archive
    rows give one missing. Only archive rows within the topic's bucket range are shuffled.
    """
    arrival_bucket = bucket_at(F.unix_millis("record_ts"))
    first_bucket, last_bucket = records_df.agg(
        F.min(arrival_bucket), F.max(arrival_bucket)
    ).first()
    days = (
        records_df.select(F.substring(arrival_bucket, 1, 10))
        .distinct()
        .take(MAX_PUSHDOWN_DAYS + 1)
    )
    pruned_df = archive_df.filter(
        build_day_prefilter(F.col("source_file"), [day for (day,) in days])
    )

    topic_txns_df = decode(records_df, subject, TRANSACTION_SCHEMA.names).select(
        arrival_bucket.alias("bucket"),
        *TRANSACTION_SCHEMA.names,
        F.lit(True).alias("on_topic"),
    )
    archive_txns_df = pruned_df.select(
        bucket_of(F.col("source_file")).alias("bucket"),
        *TRANSACTION_SCHEMA.names,
        F.lit(False).alias("on_topic"),
    ).filter(F.col("bucket").between(first_bucket, last_bucket))
    counts_df = (
        topic_txns_df.unionByName(archive_txns_df)
        .groupBy("bucket", *TRANSACTION_SCHEMA.names)
        .agg(
            F.count_if("on_topic").alias("sent"),
            F.count_if(~F.col("on_topic")).alias("kept"),
        )
    )
    missing_count = F.greatest(F.col("sent") - F.col("kept"), F.lit(0))
    return (
        counts_df.filter(F.col("sent") > 0)
        .withColumn("missing", missing_count)
        .drop("kept")
    )


def summarize_resend_delays(
    archive_df: DataFrame, thresholds: Sequence[int] = RESEND_DELAY_THRESHOLDS
) -> DataFrame:
    """Count the duplicates whose delay after the original is within and beyond each threshold.

    Use this to size the state retention for streaming deduplication. Arrival times have minute
    precision, and rows without an arrival time in their folder path are excluded.
    """
    arrival_millis = bucket_start(F.col("bucket")).alias("arrived")
    arrivals_df = (
        archive_df.groupBy(
            *TRANSACTION_SCHEMA.names, bucket_of(F.col("source_file")).alias("bucket")
        )
        .agg(F.count("*").alias("rows"))
        .select(*TRANSACTION_SCHEMA.names, arrival_millis, "rows")
    )
    delay = F.col("arrived") - F.min("arrived").over(
        Window.partitionBy(*TRANSACTION_SCHEMA.names)
    )
    delays_df = arrivals_df.select("rows", delay.alias("delay"))
    duplicate_count = F.col("rows") - (F.col("delay") == 0).cast("int")
    threshold_stats = (
        F.struct(
            F.lit(threshold).cast("long").alias("limit_millis"),
            F.zeroifnull(
                F.sum(F.when(F.col("delay") <= threshold, duplicate_count))
            ).alias("copies_within"),
            F.zeroifnull(
                F.sum(F.when(F.col("delay") > threshold, duplicate_count))
            ).alias("copies_beyond"),
        )
        for threshold in thresholds
    )
    return delays_df.agg(F.array(*threshold_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )


def summarize_late_arrivals(archive_df: DataFrame) -> DataFrame:
    """Summarize late rows by arrival day and event day, to show which days need a backfill.

    Rows without a date in their folder path are excluded.
    """
    arrival_day = (
        folder_day_of(F.col("source_file")).try_cast("date").alias("arrival_day")
    )
    dated_df = archive_df.select(
        USER, arrival_day, local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day")
    )
    return (
        dated_df.filter(F.col("event_day") < F.col("arrival_day"))
        .groupBy("arrival_day", "event_day")
        .agg(
            F.datediff("arrival_day", "event_day").alias("days_late"),
            F.count("*").alias("row_count"),
            F.count_distinct(USER).alias("user_count"),
        )
    )


def find_time_gaps(archive_df: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Return the gaps of at least ``min_minutes`` between non-empty minute buckets."""
    buckets_df = archive_df.select(
        bucket_of(F.col("source_file")).alias("bucket")
    ).distinct()
    minutes_df = buckets_df.select(
        floor_div(bucket_start(F.col("bucket")), MINUTE).alias("minute")
    )
    gaps_df = find_missing_ranges(minutes_df, [], "minute").filter(
        F.col("missing_count") >= min_minutes
    )
    return gaps_df.select(
        (F.col("first_missing") * MINUTE).alias("start_millis"),
        F.col("missing_count").alias("silent_minutes"),
    )
