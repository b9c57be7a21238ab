"""Plans that audit the stored feature history and backfill it from the archive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.audits.counts import find_count_resets, reconcile_history
from txfeatures.functions.clock import local_day
from txfeatures.functions.values import to_lower_hex
from txfeatures.jobs import backfill
from txfeatures.operators.records import decode
from txfeatures.operators.skew import find_hot_keys, lookup_join
from txfeatures.plans.settings import (
    ARCHIVER_GROUP,
    FIRST_REPLACED_DAY,
    LAST_ARCHIVED_DAY,
    LAST_REPLACED_DAY,
)
from txfeatures.schemas import (
    COUNT,
    HISTORY_SCHEMA,
    HISTORY_TOPIC,
    TIMESTAMP_MILLIS,
    TRANSACTIONS_TOPIC,
    USER_TIME_KEYS,
)
from txfeatures.sinks.folders import FileLayout
from txfeatures.sinks.history import REPLAY, History
from txfeatures.sources.archive import read_archive
from txfeatures.sources.tables import Tables
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming.files import start_archive
from txfeatures.streaming.history import (
    REPLAY_BATCH_ROWS,
    make_topic_sink,
    replay_archive,
    start_fact_consumer,
    start_history,
)
from txfeatures.streaming.replay import replay_by_arrival
from txfeatures.streaming.runner import Run, await_termination
from txfeatures.streaming.takeover import get_committed_offsets
from txfeatures.workspace import get_job_folder


def backfill_history(
    spark: SparkSession, data_dir: str, depth: str = "day", root: str = ""
) -> DataFrame:
    """Backfill the full history into partitions that mirror the archive's and return the result."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "backfill_history")
    history = History(spark, out, FileLayout(depth))
    backfill.backfill_all(read_archive(spark, tables.path("txn_archive")), history)
    return history.backfilled()


def backfill_to_present(
    spark: SparkSession, data_dir: str, group: str = ARCHIVER_GROUP, root: str = ""
) -> DataFrame:
    """Backfill from the archive plus topic records not yet consumed by the archiver's ``group``."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "backfill_to_present")
    topic = FolderTopic(spark, tables.path("txn_topic"), TRANSACTIONS_TOPIC)
    unconsumed = topic.read(
        get_committed_offsets(tables.read("consumer_offsets"), group)
    )
    history = History(spark, out, FileLayout("day"))
    backfill.backfill_with_tail(
        tables.read("txn_archive"), unconsumed, tables.subject(), history
    )
    return history.read()


def backfill_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history paths that a backfill would overwrite."""
    return backfill.list_backfill_targets(Tables(spark, data_dir).read("txn_archive"))


def backfill_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a backfill and return each history row with its source file and target path."""
    return backfill.build_lineage(
        read_archive(spark, Tables(spark, data_dir).path("txn_archive"))
    )


def history_merge(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Merge a full backfill into the stored history and return each row with its origin."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "history_merge")
    history = _init_stored_history(tables, out)
    backfill.merge_backfill(tables.read("txn_archive"), history)
    return history.read()


def range_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_REPLACED_DAY,
    last: date = LAST_REPLACED_DAY,
    root: str = "",
) -> DataFrame:
    """Backfill the date range ``first`` to ``last`` and return the full stored history."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "range_backfill")
    history = _init_stored_history(tables, out)
    backfill.backfill_days(tables.read("txn_archive"), history, first, last)
    return history.read().select(
        *HISTORY_SCHEMA.names, local_day(F.col(TIMESTAMP_MILLIS)).alias("event_day")
    )


def _init_stored_history(tables: Tables, root: str, view: str = "") -> History:
    """Create a history partitioned by day and load a previous consumer's files into it."""
    history = History(tables.spark, root, FileLayout("day"), view)
    history.take_in(tables.read("history_files"))
    return history


def incremental_backfill(
    spark: SparkSession,
    data_dir: str,
    folder_day: date = LAST_ARCHIVED_DAY,
    root: str = "",
) -> DataFrame:
    """Backfill all days except ``folder_day``, add it incrementally and return the changed rows."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "incremental_backfill")
    archive = tables.read("txn_archive")
    history = History(spark, out, FileLayout("day"))
    backfill.merge_backfill(
        archive.filter(~backfill.is_archived_on(folder_day)), history
    )
    return backfill.backfill_new_day(archive, history, folder_day)


def archive_replay(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int = REPLAY_BATCH_ROWS,
    root: str = "",
) -> DataFrame:
    """Stream the archive's running counts to the history topic and return the decoded records."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "archive_replay")
    topic = FolderTopic(spark, f"{out}/topic", HISTORY_TOPIC)
    subject = tables.subject(HISTORY_TOPIC)
    sink = make_topic_sink(topic, subject)
    replay_archive(tables.read("txn_archive"), sink, f"{out}/checkpoint", batch_rows)
    published = topic.read().withColumn(
        "value_hex", to_lower_hex(F.col("record_value"))
    )
    key = F.col("record_key").cast("string").alias("record_key")
    return decode(published, subject, [TIMESTAMP_MILLIS, COUNT]).select(
        key, TIMESTAMP_MILLIS, COUNT, "value_hex"
    )


def stream_then_backfill(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Stream to the archive and history, backfill from that archive, and compare the counts.

    Returns one row per merged history record. ``streamed_count`` is null where the stream emitted
    no count for that user and timestamp.
    """
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "stream_then_backfill")
    subject = tables.subject()
    layout = FileLayout("day")
    history = History(spark, f"{out}/history", layout)
    replay = replay_by_arrival(tables.read("txn_topic"), f"{out}/replay")
    replay.feed(
        start_archive(
            replay.stream, subject, f"{out}/archive", replay.run.part("files"), layout
        ),
        start_history(
            replay.stream, subject, history.append, replay.run.part("history")
        ),
    )
    backfill.backfill_all(read_archive(spark, f"{out}/archive"), history)

    streamed_counts = (
        history.streamed()
        .groupBy(*USER_TIME_KEYS)
        .agg(F.max(COUNT).alias("streamed_count"))
    )
    hot_keys = find_hot_keys(history.backfilled(), USER_TIME_KEYS)
    return lookup_join(
        history.read().drop("origin"), streamed_counts, USER_TIME_KEYS, hot=hot_keys
    )


def unified_history(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_REPLACED_DAY,
    last: date = LAST_REPLACED_DAY,
    root: str = "",
) -> DataFrame:
    """Merge existing files, a replay, a backfill and a stream into one history and query it."""
    tables = Tables(spark, data_dir)
    out = get_job_folder(spark, root, "unified_history")
    archive = tables.read("txn_archive")
    subject = tables.subject(HISTORY_TOPIC)
    history = _init_stored_history(tables, f"{out}/history", view="unified_history")
    topic = FolderTopic(spark, f"{out}/replayed", HISTORY_TOPIC)
    run = Run(f"{out}/checkpoint")

    replay_archive(
        archive, make_topic_sink(topic, subject), run.part("replay").checkpoint
    )
    correction_sink = partial(history.correct, origin=REPLAY)
    await_termination(
        start_fact_consumer(
            topic.stream(), subject, correction_sink, run.part("replayed")
        )
    )
    backfill.backfill_days(archive, history, first, last, label="planned")
    history_stream = tables.stream("history_topic")
    await_termination(
        start_fact_consumer(
            history_stream, subject, history.append, run.part("streamed")
        )
    )
    return spark.sql(f"SELECT * FROM {history.view}")


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored history against counts recomputed from the archive, by event day."""
    tables = Tables(spark, data_dir)
    return reconcile_history(tables.read("txn_archive"), tables.read("history_files"))


def count_reset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored running counts that fail to increase, which indicates consumer state loss."""
    return find_count_resets(Tables(spark, data_dir).read("history_files"))
