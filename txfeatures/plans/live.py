"""Plans that compute the live feature from the topic and serve it from the key-value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.audits.counts import find_changelog_regressions, check_serving_skew
from txfeatures.plans.settings import SEED_CUTOFF_MILLIS, SNAPSHOT_MILLIS
from txfeatures.schemas import COUNT, LIVE_TOPIC, USER
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.store import TableStore
from txfeatures.sources.tables import Tables
from txfeatures.sources.topics import FolderTopic
from txfeatures.streaming import live
from txfeatures.streaming.replay import arrival_block, replay_by_arrival
from txfeatures.streaming.runner import Run, await_termination
from txfeatures.streaming.seed import Seed
from txfeatures.streaming.serving import SERVED, start_lookup
from txfeatures.workspace import get_job_folder


def live_feature_job(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Publish the live counts as a text changelog and return the latest entry for each user."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "live_feature_job")
    changelog = FolderTopic(spark, f"{job_dir}/changelog", LIVE_TOPIC)
    run = Run(f"{job_dir}/checkpoint")
    await_termination(
        live.start_changelog(
            tables.stream("txn_topic"), tables.subject(), changelog, run
        )
    )
    return live.get_latest_entries(changelog.read()).toDF(USER, COUNT)


def live_changelog(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Replay the topic in six-hour batches and return every published changelog entry."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "live_changelog")
    changelog = FolderTopic(spark, f"{job_dir}/changelog", LIVE_TOPIC)
    replay = replay_by_arrival(tables.read("txn_topic"), f"{job_dir}/replay")
    replay.feed(
        live.start_changelog(replay.stream, tables.subject(), changelog, replay.run)
    )
    return changelog.read().select(
        arrival_block().alias("batch_start_millis"),
        F.col("record_key").cast("string").alias("record_key"),
        F.col("record_value").cast("string").alias("record_value"),
    )


def live_store_sink(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Load the store from its snapshot, apply the live topic's changes and return its contents."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "live_store_sink")
    store = TableStore(spark, f"{job_dir}/store")
    store.load(tables.read("kv_snapshot"))
    await_termination(
        live.start_store_sink(
            tables.stream("live_topic"), store, Run(f"{job_dir}/checkpoint")
        )
    )
    return store.read()


def seeded_live_count(
    spark: SparkSession,
    data_dir: str,
    cutoff_millis: int = SEED_CUTOFF_MILLIS,
    root: str = "",
) -> DataFrame:
    """Serve lifetime counts, seeded from the archive up to the cutoff and streamed after it."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "seeded_live_count")
    store = TableStore(spark, f"{job_dir}/store")
    run = Run(f"{job_dir}/checkpoint")
    seed = Seed(tables.read("txn_archive"), cutoff_millis)
    await_termination(
        live.start_counts(
            tables.stream("txn_topic"), tables.subject(), store, run, seed
        )
    )
    return store.read().toDF(USER, COUNT)


def stream_feature_lookup(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Enrich each transaction on the topic with its user's count from the store."""
    tables = Tables(spark, data_dir)
    job_dir = get_job_folder(spark, root, "stream_feature_lookup")
    store = TableStore(spark, f"{job_dir}/store")
    run = Run(f"{job_dir}/checkpoint")
    store.load(tables.read("kv_snapshot"))
    lookup_log = CommitLog(spark, f"{job_dir}/served", SERVED)
    await_termination(
        start_lookup(
            tables.stream("txn_topic"), tables.subject(), store, lookup_log.append, run
        )
    )
    return lookup_log.read()


def live_count_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live topic records that decreased a served count."""
    return find_changelog_regressions(Tables(spark, data_dir).read("live_topic"))


def serving_skew_audit(
    spark: SparkSession, data_dir: str, taken_at_millis: int = SNAPSHOT_MILLIS
) -> DataFrame:
    """Check for training-serving skew by comparing served counts with archive counts."""
    tables = Tables(spark, data_dir)
    return check_serving_skew(
        tables.read("kv_snapshot"), tables.read("txn_archive"), taken_at_millis
    )
