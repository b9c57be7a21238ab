"""Plans that write, query, audit and maintain the transaction archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.audits import archive as audits
from txfeatures.functions.buckets import bucket_of
from txfeatures.jobs.upkeep import (
    compact,
    repartition_by_local_time,
    restore_missing,
    write_clean_archive,
)
from txfeatures.operators.bounded import collect_small
from txfeatures.plans.settings import (
    FIRST_SCANNED_BUCKET,
    LAST_SCANNED_BUCKET,
    RECORDS_PER_FILE,
    REPORT_ZONE,
)
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, TRANSACTION_SCHEMA, USER
from txfeatures.sinks.folders import FileLayout, read_partitioned, write_partitioned
from txfeatures.sinks.tables import save_catalog_table
from txfeatures.sources.archive import scan_buckets
from txfeatures.sources.tables import Tables, read_parquet_recursive
from txfeatures.sources.topics import is_at_or_after_offset
from txfeatures.streaming.dedupe import start_dedupe
from txfeatures.streaming.files import ROTATION_INTERVAL, list_files, start_archive
from txfeatures.streaming.replay import Replay
from txfeatures.streaming.runner import Run, await_termination
from txfeatures.workspace import get_job_folder


def archive_transactions(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Stream the topic into minute partitions, quarantining bad records, and return the archive."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "archive_transactions")
    records = tables.stream("txn_topic")
    subject = tables.subject()
    run = Run(f"{out}/checkpoint")
    path = f"{out}/archive"
    quarantine_path = f"{out}/quarantine"
    await_termination(
        start_archive(records, subject, path, run, quarantine=quarantine_path)
    )
    return read_partitioned(spark, path, TRANSACTION_SCHEMA)


def scheduled_file_rotation(
    spark: SparkSession, data_dir: str, every: str = ROTATION_INTERVAL, root: str = ""
) -> DataFrame:
    """Archive the topic on a wall-clock schedule and list which rotation committed each file.

    The last record of each partition arrives after the first rotation. The next rotation commits
    it even though no further records arrive, so this plan blocks for up to one interval.
    """
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "scheduled_file_rotation")
    records = tables.read("txn_topic")
    path = f"{out}/archive"
    layout = FileLayout("hour")
    last_offsets = collect_small(
        records.groupBy("partition_id").max("record_offset"), "partitions"
    )
    replay = Replay(records, is_at_or_after_offset(dict(last_offsets)), f"{out}/replay")
    start_query = partial(
        start_archive, replay.stream, tables.subject(), path, layout=layout
    )
    replay.feed_on_schedule(start_query, every)
    return list_files(spark, path, layout).select(
        "rotation", "bucket", "file_name", "record_count"
    )


def file_rolling(
    spark: SparkSession,
    data_dir: str,
    max_records: int = RECORDS_PER_FILE,
    root: str = "",
) -> DataFrame:
    """Archive the topic, rolling to a new file at ``max_records``, and list the output files."""
    if max_records < 1:
        raise ValueError("a file must hold at least one record")
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "file_rolling")
    path = f"{out}/archive"
    run = Run(f"{out}/checkpoint")
    layout = FileLayout("minute", max_records)
    await_termination(
        start_archive(tables.stream("txn_topic"), tables.subject(), path, run, layout)
    )
    return list_files(spark, path, layout).select(
        F.explode("partitions").alias("partition_id"),
        "first_offset",
        "bucket",
        "last_offset",
        F.col("record_count").cast("int").alias("record_count"),
    )


def stream_dedupe(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Deduplicate the transaction stream, write it to Parquet and return the written rows."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "stream_dedupe")
    path = f"{out}/transactions"
    run = Run(f"{out}/checkpoint")
    await_termination(
        start_dedupe(tables.stream("txn_topic"), tables.subject(), path, run)
    )
    return read_parquet_recursive(spark, path, TRANSACTION_SCHEMA)


def bucket_scan(
    spark: SparkSession,
    data_dir: str,
    first: str = FIRST_SCANNED_BUCKET,
    last: str = LAST_SCANNED_BUCKET,
    root: str = "",
) -> DataFrame:
    """Write the archive partitioned by day and scan only the buckets ``first`` to ``last``."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "bucket_scan")
    archive = tables.read("txn_archive")
    with_bucket = archive.withColumn("bucket", bucket_of(F.col("source_file")))
    path = write_partitioned(with_bucket, out, "archive", FileLayout("day"))
    return scan_buckets(spark, path, first, last)


def user_transaction_counts(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Count transactions per user with Spark SQL and save the result as a catalog table."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "user_transaction_counts")
    tables.read("txn_archive").createOrReplaceTempView("archived_transactions")
    counts = spark.sql(
        f"SELECT {USER}, count({USER}) AS {COUNT} FROM archived_transactions GROUP BY {USER}"
    )
    return save_catalog_table(counts, out, "user_transaction_counts")


def archive_compaction(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Compact the archive and return daily statistics for the compacted files."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "archive_compaction")
    archive = tables.read("txn_archive")
    return (
        compact(archive, out)
        .groupBy("folder_day")
        .agg(
            F.count_distinct("source_file").alias("source_files"),
            F.count("*").alias("row_count"),
            F.count_distinct(USER).alias("user_count"),
            F.min(TIMESTAMP_MILLIS).alias("first_millis"),
            F.max(TIMESTAMP_MILLIS).alias("last_millis"),
            F.count_distinct("output_file").alias("output_files"),
        )
    )


def archive_dedupe(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Write a deduplicated copy of the archive and return it."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "archive_dedupe")
    archive = tables.read("txn_archive")
    deduped = write_clean_archive(archive, out)
    first_file = F.col("source_file").alias("first_file")
    return deduped.select(
        *TRANSACTION_SCHEMA.names, "copies", first_file, "shares_millisecond"
    )


def archive_by_local_time(
    spark: SparkSession,
    data_dir: str,
    zone: str = REPORT_ZONE,
    depth: str = "day",
    root: str = "",
) -> DataFrame:
    """Repartition the archive by local event time in ``zone`` and return the written rows."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "archive_by_local_time")
    return repartition_by_local_time(
        tables.read("txn_archive"), out, FileLayout(depth, zone=zone)
    )


def archive_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the archive's size, schema and sample rows."""
    return audits.preview_archive(Tables(spark, data_dir).read("txn_archive"), rows)


def duplicate_audit(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Save the archive as a catalog table and report duplicate (user, timestamp) keys."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "duplicate_audit")
    archive = tables.read("txn_archive")
    return audits.find_duplicates(save_catalog_table(archive, out, "audited_archive"))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid currencies, amounts and timestamps per archive day."""
    return audits.check_data_quality(Tables(spark, data_dir).read("txn_archive"))


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic records missing from the archive in each minute bucket."""
    tables = Tables(spark, data_dir)
    records = tables.read("txn_topic")
    archive = tables.read("txn_archive")
    return audits.check_completeness(records, tables.subject(), archive)


def archive_repair(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Write the topic's transactions that are missing from the archive and return them."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "archive_repair")
    records = tables.read("txn_topic")
    archive = tables.read("txn_archive")
    return restore_missing(records, tables.subject(), archive, out)


def resend_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delays between originals and their duplicates, to size the deduplication window."""
    return audits.summarize_resend_delays(Tables(spark, data_dir).read("txn_archive"))


def archive_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late data by arrival day and event day to identify days that need a backfill."""
    return audits.summarize_late_arrivals(Tables(spark, data_dir).read("txn_archive"))


def archive_silences(
    spark: SparkSession, data_dir: str, min_minutes: int = 5
) -> DataFrame:
    """Find time gaps with no archived records, which may indicate an outage."""
    return audits.find_time_gaps(
        Tables(spark, data_dir).read("txn_archive"), min_minutes
    )
