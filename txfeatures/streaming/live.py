"""Live feature: streams each user's current count to the key-value store.

Counts use Spark's streaming aggregation, which partially aggregates a hot user's records before
the shuffle. They are published as absolute values, so redelivering a batch is idempotent.
With a ``Seed`` they are lifetime counts; otherwise they start at zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txfeatures.operators.records import decode
from txfeatures.schemas import (
    COUNT,
    STORE_ENTRY_SCHEMA,
    USER,
    USER_COUNT_SCHEMA,
    USER_TIME_KEYS,
)
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.store import Store
from txfeatures.sources.registry import Subject
from txfeatures.sources.tables import stream_parquet
from txfeatures.sources.topics import Topic
from txfeatures.streaming.runner import BatchSink, Run, start_batch_sink
from txfeatures.streaming.seed import Seed, is_after_cutoff, pin_cutoff


def compute_live_counts(
    transactions: DataFrame, run: Run, seed: Seed | None
) -> DataFrame:
    """Return an update-mode stream of the count and latest ``record_ts`` of each user in a batch.

    The seed is persisted on first start and read as a second stream. The checkpoint therefore
    ensures it is added to the state exactly once, and no later batch has to join it.
    """
    spark = transactions.sparkSession
    pin_cutoff(spark, run, seed)
    increments = transactions.select(
        USER, is_after_cutoff(seed).cast("long").alias(COUNT), "record_ts"
    )
    if seed:
        seed_log = CommitLog(spark, run.table("seed"), USER_COUNT_SCHEMA)
        if seed_log.is_new():
            seed_log.append(seed.counts(), "archive")
        initial_counts = stream_parquet(spark, seed_log.root, USER_COUNT_SCHEMA)
        increments = increments.unionByName(initial_counts, allowMissingColumns=True)
    counts = increments.groupBy(USER).agg(
        F.sum(COUNT).alias(COUNT), F.max("record_ts").alias("record_ts")
    )
    return counts.filter(F.col("record_ts").isNotNull())


def start_changelog(
    records: DataFrame,
    subject: Subject,
    changelog: Topic,
    run: Run,
    seed: Seed | None = None,
) -> StreamingQuery:
    """Publish each batch's updated counts, with the user as key and the count as value.

    Each entry carries the record timestamp of the latest transaction it includes.
    """

    def publish(entries: DataFrame, label: str) -> None:
        key, value = (F.col(name).cast("binary") for name in STORE_ENTRY_SCHEMA.names)
        changelog.append(
            entries.withColumns({"record_key": key, "record_value": value}), label
        )

    return _start_counting(records, subject, publish, run, seed)


def start_counts(
    records: DataFrame,
    subject: Subject,
    store: Store,
    run: Run,
    seed: Seed | None = None,
) -> StreamingQuery:
    """Upsert changed counts directly into the store, bypassing the changelog topic."""
    return _start_counting(records, subject, store.apply, run, seed)


def _start_counting(
    records: DataFrame, subject: Subject, sink: BatchSink, run: Run, seed: Seed | None
) -> StreamingQuery:
    transactions = decode(records, subject, USER_TIME_KEYS).filter(
        is_after_cutoff(seed)
    )
    entries = compute_live_counts(transactions, run, seed).select(
        F.col(USER).cast("string").alias("store_key"),
        F.col(COUNT).cast("string").alias("store_value"),
        "record_ts",
    )
    return start_batch_sink(entries, sink, run, "update")


def get_latest_entries(changelog: DataFrame) -> DataFrame:
    """Return the latest value per key, or null for a deleted key. Also works on a stream.

    The highest offset wins regardless of read order, with ties broken by the highest partition.
    """
    sort_key = F.struct("record_offset", "partition_id")
    return (
        changelog.filter(F.col("record_key").isNotNull())
        .groupBy(F.col("record_key").cast("string").alias("store_key"))
        .agg(F.max_by("record_value", sort_key).cast("string").alias("store_value"))
    )


def start_store_sink(changelog: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Apply a changelog stream to the store, upserting and deleting keys per micro-batch."""
    return start_batch_sink(get_latest_entries(changelog), store.apply, run, "update")
