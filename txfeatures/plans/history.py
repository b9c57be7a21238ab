"""Streaming plans for the historical feature. The topic is replayed in six-hour batches."""

from pyspark.sql import DataFrame, SparkSession

from txfeatures.audits.counts import summarize_stored_counts
from txfeatures.operators.records import decode
from txfeatures.plans.settings import WATERMARK_DELAY_MILLIS, SEED_CUTOFF_MILLIS
from txfeatures.schemas import (
    HISTORY_SCHEMA,
    HISTORY_TOPIC,
    LIVE_TOPIC,
    SUBMISSION_SCHEMA,
    TRANSACTIONS_TOPIC,
)
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.folders import FileLayout, read_partitioned
from txfeatures.sinks.history import History
from txfeatures.sinks.store import TableStore
from txfeatures.sources.archive import read_archive
from txfeatures.sources.tables import Tables
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming import live
from txfeatures.streaming.consumers import Consumers
from txfeatures.streaming.files import start_archive
from txfeatures.streaming.history import (
    LATE_RECORD,
    make_topic_sink,
    start_history,
    start_late_capture,
)
from txfeatures.streaming.publish import start_publisher
from txfeatures.streaming.replay import replay_by_arrival
from txfeatures.streaming.runner import Run, process_all_available, await_termination
from txfeatures.streaming.seed import Seed
from txfeatures.workspace import get_job_folder


def historical_feature_job(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Publish each on-time transaction's count to the history topic and return the decoded rows."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "historical_feature_job")
    subject = tables.subject()
    history_subject = tables.subject(HISTORY_TOPIC)
    topic = FolderTopic(spark, f"{out}/topic", HISTORY_TOPIC)
    sink = make_topic_sink(topic, history_subject)
    replay = replay_by_arrival(tables.read("txn_topic"), f"{out}/replay")
    replay.feed(start_history(replay.stream, subject, sink, replay.run))
    return decode(topic.read(), history_subject, HISTORY_SCHEMA.names).select(
        *HISTORY_SCHEMA.names
    )


def history_file_sink(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Stream the history topic into minute partitions and return the written rows.

    Bad records are quarantined.
    """
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "history_file_sink")
    records = tables.stream("history_topic")
    subject = tables.subject(HISTORY_TOPIC)
    path = f"{out}/history"
    run = Run(f"{out}/checkpoint")
    await_termination(
        start_archive(records, subject, path, run, quarantine=f"{out}/quarantine")
    )
    return read_partitioned(spark, path, HISTORY_SCHEMA)


def delayed_historical_feature(
    spark: SparkSession,
    data_dir: str,
    delay_millis: int = WATERMARK_DELAY_MILLIS,
    root: str = "",
) -> DataFrame:
    """Stream the history with a watermark delay for out-of-order data and return finalized rows."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "delayed_historical_feature")
    return _run_history_stream(tables, out, delay_millis, None)


def seeded_running_count(
    spark: SparkSession,
    data_dir: str,
    cutoff_millis: int = SEED_CUTOFF_MILLIS,
    root: str = "",
) -> DataFrame:
    """Stream the history after the cutoff, seeded with the archive's counts as of that time."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "seeded_running_count")
    return _run_history_stream(
        tables, out, 0, Seed(tables.read("txn_archive"), cutoff_millis)
    )


def _run_history_stream(
    tables: Tables, out: str, delay_millis: int, seed: Seed | None
) -> DataFrame:
    subject = tables.subject()
    history = History(tables.spark, f"{out}/history", FileLayout("day"))
    replay = replay_by_arrival(tables.read("txn_topic"), f"{out}/replay")
    query = start_history(
        replay.stream, subject, history.append, replay.run, delay_millis, seed
    )
    replay.feed(query)
    return history.streamed()


def late_transactions(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Capture the late records that the history stream drops and their lag behind the watermark."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "late_transactions")
    late_log = CommitLog(spark, f"{out}/late", LATE_RECORD)
    replay = replay_by_arrival(tables.read("txn_topic"), f"{out}/replay")
    replay.feed(
        start_late_capture(replay.stream, tables.subject(), late_log.append, replay.run)
    )
    return late_log.read()


def fan_out_consumers(
    spark: SparkSession, data_dir: str, restarted: str = "archive", root: str = ""
) -> DataFrame:
    """Run the archive, history and live consumers concurrently and return their per-user counts.

    The ``restarted`` consumer is stopped after the first batch to simulate a deployment. It resumes
    from its own checkpoint while the other two keep running.
    """
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "fan_out_consumers")
    layout = FileLayout("day")
    archive_path = f"{out}/archive"
    history = History(spark, f"{out}/history", layout)
    store = TableStore(spark, f"{out}/store")
    subject = tables.subject()
    replay = replay_by_arrival(tables.read("txn_topic"), f"{out}/replay")
    consumers = Consumers(
        replay.stream, subject, archive_path, history, store, replay.run, layout
    )
    with consumers:
        for batch_index, _ in enumerate(replay.arrivals()):
            process_all_available(*consumers.start())
            if batch_index == 0:
                consumers.stop(restarted)
    return summarize_stored_counts(
        read_archive(spark, archive_path), store.read(), history.streamed()
    )


def submissions_to_stores(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Stream submissions through all three topics into the archive, history and live store.

    Returns the per-user counts in each sink. The counts match because no records arrive late.
    """
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "submissions_to_stores")
    subject = tables.subject()
    history_subject = tables.subject(HISTORY_TOPIC)
    txn_topic, history_topic, changelog_topic = (
        FolderTopic(spark, f"{out}/topics/{name}", name)
        for name in (TRANSACTIONS_TOPIC, HISTORY_TOPIC, LIVE_TOPIC)
    )
    layout = FileLayout("day")
    make_run = Run(f"{out}/checkpoint").part
    history = History(spark, f"{out}/history")
    store = TableStore(spark, f"{out}/store")
    rejected_log = CommitLog(spark, f"{out}/rejected", SUBMISSION_SCHEMA)

    submissions = tables.stream("txn_submissions")
    await_termination(
        start_publisher(
            submissions, subject, txn_topic, make_run("publish"), rejected_log.append
        )
    )
    records = txn_topic.stream()
    await_termination(
        start_archive(records, subject, f"{out}/archive", make_run("archive"), layout),
        start_history(
            records,
            subject,
            make_topic_sink(history_topic, history_subject),
            make_run("history"),
        ),
        live.start_changelog(records, subject, changelog_topic, make_run("live")),
    )
    await_termination(
        start_archive(
            history_topic.stream(),
            history_subject,
            history.topic_path,
            make_run("files"),
            layout,
        ),
        live.start_store_sink(changelog_topic.stream(), store, make_run("store")),
    )
    return summarize_stored_counts(
        read_archive(spark, f"{out}/archive"), store.read(), history.streamed()
    )
