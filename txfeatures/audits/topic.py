"""Transactions topic health checks: lag, data loss, partition skew, keys, latency and late data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.functions.avro import extract_schema_id
from txfeatures.functions.clock import DAY, HOUR, MINUTE, SECOND, floor_div, floor_to
from txfeatures.functions.values import to_lower_hex, padded_key
from txfeatures.operators.bounded import broadcast_if_small, collect_small
from txfeatures.operators.gaps import find_missing_ranges
from txfeatures.operators.quantiles import exact_percentiles
from txfeatures.operators.records import decode
from txfeatures.operators.running import greatest, running_over_points
from txfeatures.schemas import TIMESTAMP_MILLIS, USER, USER_TIME_KEYS
from txfeatures.sources.registry import Subject
from txfeatures.workspace import materialize

CANDIDATE_WATERMARK_DELAYS = (0, SECOND, MINUTE, 10 * MINUTE, HOUR, DAY)


def consumer_lag(records_df: DataFrame, consumer_offsets_df: DataFrame) -> DataFrame:
    """Return the lag per consumer group and partition, flagging unread records lost to retention.

    Offsets have gaps, so lag is computed by counting records rather than subtracting offsets. If a
    group has no committed offset for a partition, all of that partition's records are pending.
    """
    offset = F.col("record_offset")
    committed_offset = F.col("next_offset")
    oldest_millis = F.unix_millis(F.min("record_ts"))
    groups = collect_small(
        consumer_offsets_df.select("group_name").distinct(), "consumer groups"
    )
    exploded_groups = F.explode(
        F.lit([group for (group,) in groups]).cast("array<string>")
    )
    partition_stats_df = records_df.groupBy("partition_id").agg(
        F.min(offset).alias("first_offset"),
        (F.max(offset) + 1).alias("end_offset"),
        F.count("*").alias("all_records"),
        oldest_millis.alias("all_oldest"),
    )
    # Count each record once, under the highest offset at or before it that any group committed.
    committed_df = consumer_offsets_df.groupBy("partition_id").agg(
        F.collect_set(committed_offset).alias("saved")
    )
    preceding_commit = F.array_max(F.filter("saved", lambda x: x <= offset)).alias(
        "passed"
    )
    unread_df = (
        records_df.join(broadcast_if_small(committed_df), "partition_id")
        .groupBy("partition_id", preceding_commit)
        .agg(F.count("*").alias("records"), F.min("record_ts").alias("record_ts"))
        .join(consumer_offsets_df, "partition_id")
        .filter(F.col("passed") >= committed_offset)
        .groupBy("group_name", "partition_id")
        .agg(
            F.sum("records").alias("unread_records"),
            oldest_millis.alias("unread_oldest"),
        )
    )
    join_keys = ["group_name", "partition_id"]
    pending_count = F.nvl2(
        committed_offset, F.zeroifnull("unread_records"), F.col("all_records")
    )
    return (
        partition_stats_df.withColumn("group_name", exploded_groups)
        .join(consumer_offsets_df, join_keys, "left")
        .join(unread_df, join_keys, "left")
        .select(
            *join_keys,
            committed_offset,
            "end_offset",
            pending_count.alias("pending_records"),
            F.nvl2(committed_offset, "unread_oldest", "all_oldest").alias(
                "oldest_pending_millis"
            ),
            F.coalesce(committed_offset < F.col("first_offset"), F.lit(False)).alias(
                "overtaken"
            ),
        )
    )


def find_offset_gaps(records_df: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the records of each partition."""
    return find_missing_ranges(records_df, ["partition_id"], "record_offset")


def partition_balance(records_df: DataFrame) -> DataFrame:
    """Return each partition's load and most frequent key. Keys are compared as bytes."""
    key = F.col("record_key")
    row_count = F.col("rows")
    key_stats_df = records_df.groupBy("partition_id", key).agg(
        F.count("*").alias("rows"),
        F.sum(F.zeroifnull(F.length("record_value"))).alias("bytes"),
    )
    keyed_row_count = F.when(key.isNotNull(), row_count)
    top_key_order = F.when(key.isNotNull(), F.struct(-row_count, key))
    return key_stats_df.groupBy("partition_id").agg(
        F.sum(row_count).alias("record_count"),
        (F.sum(row_count) / max(records_df.count(), 1)).alias("record_share"),
        F.sum("bytes").alias("value_bytes"),
        F.count(key).alias("key_count"),
        to_lower_hex(F.min_by(key, top_key_order)).alias("top_key_hex"),
        F.max(keyed_row_count).alias("top_key_records"),
    )


def find_partition_key_issues(records_df: DataFrame, subject: Subject) -> DataFrame:
    """Return users whose ordering is at risk from null keys, wrong keys or multiple partitions."""
    key = F.col("record_key")
    user_stats_df = (
        decode(records_df, subject, [USER])
        .groupBy(USER)
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(key.isNull()).alias("null_keys"),
            F.count_if(key != padded_key(F.col(USER)).cast("binary")).alias(
                "wrong_keys"
            ),
            F.count_distinct("partition_id").alias("partition_count"),
        )
    )
    return user_stats_df.filter(
        "null_keys > 0 OR wrong_keys > 0 OR partition_count > 1"
    )


def summarize_schema_usage(records_df: DataFrame, subject: Subject) -> DataFrame:
    """Count records per UTC hour and schema id, to show when an old version can be retired.

    Only headers are read. ``version_no`` is null for an id not registered under the subject, and
    ``schema_id`` is also null for values without a header.
    """
    version_by_schema_id = F.map_from_arrays(
        F.lit([version.schema_id for version in subject.versions]).cast("array<long>"),
        F.lit([version.version_no for version in subject.versions]),
    )
    hour = floor_to(F.unix_millis("record_ts"), HOUR).alias("hour_start_millis")
    usage_df = records_df.groupBy(
        hour, extract_schema_id(F.col("record_value")).alias("schema_id")
    ).count()
    hourly_total = F.sum("count").over(Window.partitionBy("hour_start_millis"))
    return usage_df.select(
        "hour_start_millis",
        "schema_id",
        F.try_element_at(version_by_schema_id, "schema_id").alias("version_no"),
        F.col("count").alias("record_count"),
        (F.col("count") / hourly_total).alias("hour_share"),
    )


def compute_ingestion_delays(records_df: DataFrame, subject: Subject) -> DataFrame:
    """Compute exact percentiles of record time minus event time, per UTC hour and partition."""
    arrival_millis = F.unix_millis("record_ts")
    delays_df = decode(records_df, subject, [TIMESTAMP_MILLIS]).select(
        floor_to(arrival_millis, HOUR).alias("hour_start_millis"),
        "partition_id",
        F.try_subtract(arrival_millis, TIMESTAMP_MILLIS).alias("delay"),
    )
    percentiles = {
        "min_delay": 0,
        "median_delay": 50,
        "p99_delay": 99,
        "max_delay": 100,
    }
    report_df = exact_percentiles(
        delays_df, ["hour_start_millis", "partition_id"], "delay", percentiles
    )
    return report_df.withColumnRenamed("count", "record_count")


def evaluate_watermark_delays(
    records_df: DataFrame,
    subject: Subject,
    batch_millis: int,
    delays: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
) -> DataFrame:
    """Count the late records that the historical feature would drop under each watermark delay.

    All delays are evaluated together. Each ``batch_millis`` interval of record time is treated as
    one micro-batch.
    """
    batch_id = floor_div(F.unix_millis("record_ts"), batch_millis).alias("batch")
    transactions_df = decode(records_df, subject, USER_TIME_KEYS).select(
        *USER_TIME_KEYS, batch_id
    )
    batches_df = transactions_df.groupBy("batch").agg(
        F.max(TIMESTAMP_MILLIS).alias("newest")
    )
    lag_aggs = {"newest_before": greatest(F.col("newest"), lag=1)}
    watermarks_df = materialize(
        running_over_points(batches_df, [], "batch", lag_aggs), "watermarks"
    )

    late_columns = {delay: f"late_{index}" for index, delay in enumerate(delays)}
    late_counts = (
        F.count_if(
            F.col(TIMESTAMP_MILLIS) <= F.try_subtract("newest_before", F.lit(delay))
        ).alias(name)
        for delay, name in late_columns.items()
    )
    user_stats_df = (
        transactions_df.join(broadcast_if_small(watermarks_df), "batch")
        .groupBy(USER)
        .agg(F.count("*").alias("records"), *late_counts)
    )
    delay_stats = (
        F.struct(
            F.lit(delay).cast("long").alias("delay_millis"),
            F.zeroifnull(F.sum(name)).alias("late_records"),
            F.count_if(F.col(name) > 0).alias("affected_users"),
            F.zeroifnull(F.sum(name) / F.sum("records")).alias("late_share"),
        )
        for delay, name in late_columns.items()
    )
    return user_stats_df.agg(F.array(*delay_stats).alias("outcomes")).select(
        F.inline("outcomes")
    )
