"""Monitoring plans for the transactions topic."""

from pyspark.sql import DataFrame, SparkSession

from txfeatures.audits import topic
from txfeatures.sources.tables import Tables
from txfeatures.streaming.replay import BLOCK_MILLIS


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag and whether retention has deleted unconsumed records."""
    tables = Tables(spark, data_dir)
    return topic.consumer_lag(tables.read("txn_topic"), tables.read("consumer_offsets"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each partition to detect data loss."""
    return topic.find_offset_gaps(Tables(spark, data_dir).read("txn_topic"))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load and hottest key to assess skew from partitioning by user."""
    return topic.partition_balance(Tables(spark, data_dir).read("txn_topic"))


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose records have null or incorrect keys, or span multiple partitions."""
    tables = Tables(spark, data_dir)
    return topic.find_partition_key_issues(tables.read("txn_topic"), tables.subject())


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schema versions the producers write in each hour."""
    tables = Tables(spark, data_dir)
    return topic.summarize_schema_usage(tables.read("txn_topic"), tables.subject())


def ingestion_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between event time and ingestion time, per hour and partition."""
    tables = Tables(spark, data_dir)
    return topic.compute_ingestion_delays(tables.read("txn_topic"), tables.subject())


def watermark_delay_tuning(
    spark: SparkSession, data_dir: str, batch_millis: int = BLOCK_MILLIS
) -> DataFrame:
    """Count late records the historical feature would drop at each candidate watermark delay."""
    tables = Tables(spark, data_dir)
    return topic.evaluate_watermark_delays(
        tables.read("txn_topic"), tables.subject(), batch_millis
    )
