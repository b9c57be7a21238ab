"""Plans that publish transactions to the topic and consume its records."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.functions.values import to_lower_hex
from txfeatures.jobs.intake import split_submissions
from txfeatures.jobs.versions import read_versions, write_versions
from txfeatures.operators.bounded import collect_small
from txfeatures.operators.submissions import find_validation_errors
from txfeatures.plans.settings import CONSUMER_GROUP
from txfeatures.schemas import RECORD_ID_COLUMNS, SUBMISSION_SCHEMA, TRANSACTIONS_TOPIC
from txfeatures.sinks.commits import CommitLog
from txfeatures.sources.tables import Tables, read_parquet
from txfeatures.sources.topics import FolderTopic, is_at_or_after_offset
from txfeatures.streaming.files import read_quarantine, start_quarantine
from txfeatures.streaming.publish import start_publisher
from txfeatures.streaming.replay import Replay
from txfeatures.streaming.runner import Run, start_file_sink, await_termination
from txfeatures.streaming.takeover import get_committed_offsets
from txfeatures.streaming.view import register_transactions
from txfeatures.workspace import get_job_folder


def publish_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False, root: str = ""
) -> DataFrame:
    """Publish the valid submissions to a four-partition topic and read its records back."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "publish_transactions")
    topic = FolderTopic(spark, f"{job_dir}/topic", TRANSACTIONS_TOPIC)
    rejected_sink = (
        None
        if strict
        else CommitLog(spark, f"{job_dir}/rejected", SUBMISSION_SCHEMA).append
    )
    submissions = tables.stream("txn_submissions")
    run = Run(f"{job_dir}/checkpoint")
    await_termination(
        start_publisher(submissions, tables.subject(), topic, run, rejected_sink)
    )
    return topic.read().select(
        F.col("record_offset").alias("submission_id"),
        F.col("record_key").cast("string").alias("record_key"),
        to_lower_hex(F.col("record_value")).alias("value_hex"),
        "partition_id",
    )


def rejected_submissions(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Split submissions into valid and rejected rows and return the per-field validation errors."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "rejected_submissions")
    submissions = tables.read("txn_submissions")
    _, rejected = split_submissions(submissions, job_dir)
    return find_validation_errors(rejected)


def transactions_view(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Query the topic with SQL, as a typed stream with event time and ingestion time."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "transactions_view")
    register_transactions(
        tables.stream("txn_topic"), tables.subject(), "transaction_stream"
    )
    transactions = spark.sql("SELECT * FROM transaction_stream")
    await_termination(
        start_file_sink(transactions, f"{job_dir}/rows", Run(f"{job_dir}/checkpoint"))
    )
    return read_parquet(spark, f"{job_dir}/rows", transactions.schema)


def dead_letter_records(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Quarantine records that fail to decode and return them with the failure reason."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "dead_letter_records")
    path = f"{job_dir}/quarantine"
    run = Run(f"{job_dir}/checkpoint")
    await_termination(
        start_quarantine(tables.stream("txn_topic"), tables.subject(), path, run)
    )
    value_bytes = F.length("record_value").alias("value_bytes")
    return read_quarantine(spark, path).select(
        *RECORD_ID_COLUMNS, "reason", "schema_id", value_bytes
    )


def schema_evolution(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Store each record with its writer schema, then read all records with the latest schema."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "schema_evolution")
    subject = tables.subject()
    write_versions(tables.read("txn_topic"), subject, job_dir)
    return read_versions(spark, subject, job_dir)


def resume_from_saved_offsets(
    spark: SparkSession, data_dir: str, group: str = CONSUMER_GROUP, root: str = ""
) -> DataFrame:
    """Resume from a consumer group's committed offsets, in runs that share a checkpoint.

    The first run stops halfway through each partition's pending records, the second consumes the
    rest, and the final run has no new input. ``run_no`` identifies the run that wrote each record.
    """
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "resume_from_saved_offsets")
    topic = FolderTopic(spark, tables.path("txn_topic"), TRANSACTIONS_TOPIC)
    value_bytes = F.length("record_value").alias("value_bytes")
    committed_offsets = get_committed_offsets(tables.read("consumer_offsets"), group)
    pending = topic.read(committed_offsets).select(*RECORD_ID_COLUMNS, value_bytes)
    split_offsets = pending.groupBy("partition_id").agg(
        F.percentile_approx("record_offset", 0.5, 100) + 1
    )
    is_second_half = is_at_or_after_offset(
        dict(collect_small(split_offsets, "partitions"))
    )
    replay = Replay(pending, is_second_half, f"{job_dir}/replay")

    for run_no, _ in enumerate(chain(replay.arrivals(), [None]), start=1):
        delivered = replay.stream.withColumn("run_no", F.lit(run_no))
        await_termination(
            start_file_sink(
                delivered, f"{job_dir}/delivered", Run(f"{job_dir}/checkpoint")
            )
        )
    return read_parquet(spark, f"{job_dir}/delivered", delivered.schema)
