"""Streaming historical feature: each transaction's point-in-time count.

Spark's per-key stateful functions would send all of a hot user's rows to a single Python call.
Instead, every micro-batch uses the same skew-aware window as a backfill.

The only state is the watermark and the running counts, both stored alongside the checkpoint.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from txfeatures.features.counts import with_running_counts
from txfeatures.operators.bounded import (
    MAX_PROBED_KEYS,
    build_semi_join_keys,
    prefilter_by_keys,
)
from txfeatures.operators.records import decode, encode
from txfeatures.operators.running import detect_skew
from txfeatures.schemas import (
    HISTORY_SCHEMA,
    TIMESTAMP_MILLIS,
    RECORD_ID_COLUMNS,
    USER,
    USER_TIME_KEYS,
    build_schema,
)
from txfeatures.session import run_concurrently
from txfeatures.sources.registry import Subject
from txfeatures.sources.topics import Topic
from txfeatures.streaming.replay import Replay
from txfeatures.streaming.runner import BatchSink, Run, start_batch_sink
from txfeatures.streaming.seed import Seed, is_after_cutoff
from txfeatures.streaming.tally import RunningCountState
from txfeatures.streaming.watermark import Progress, Watermark
from txfeatures.workspace import cached

LATE_RECORD = build_schema(
    partition_id=IntegerType(),
    record_offset=LongType(),
    user_id=IntegerType(),
    transaction_timestamp_millis=LongType(),
    watermark_millis=LongType(),
    behind_millis=LongType(),
)

REPLAY_BATCH_ROWS = 100_000_000

# Larger batches skip the key prefilter, which probes for a small set of distinct users.
_SMALL_BATCH_ROWS = 4 * MAX_PROBED_KEYS

_WAS_BUFFERED = "_was_held"


def start_history(
    records: DataFrame,
    subject: Subject,
    sink: BatchSink,
    run: Run,
    delay_millis: int = 0,
    seed: Seed | None = None,
    late: BatchSink | None = None,
) -> StreamingQuery:
    """Write one finalized fact per on-time transaction to ``sink`` and late records to ``late``.

    A transaction is late, and never counted, if the watermark has passed its event time when its
    batch starts. The rest are buffered until the watermark passes them, whether or not their user
    is still active. With no delay, they are finalized in the batch they arrive in.
    """
    id_columns = RECORD_ID_COLUMNS if late else ()
    transactions = decode(records, subject, USER_TIME_KEYS).select(
        *id_columns, *USER_TIME_KEYS
    )
    return _start_counting(transactions, sink, run, delay_millis, seed, late)


def make_topic_sink(topic: Topic, subject: Subject) -> BatchSink:
    """Return a sink that appends facts to the history topic, keyed by the unpadded user id."""

    def publish(facts: DataFrame, label: str) -> None:
        topic.append(encode(facts, subject.latest, F.col(USER)), label)

    return publish


def start_fact_consumer(
    records: DataFrame, subject: Subject, sink: BatchSink, run: Run
) -> StreamingQuery:
    """Decode facts from a history topic and write each micro-batch to ``sink``."""
    return start_batch_sink(
        decode(records, subject, HISTORY_SCHEMA.names).select(*HISTORY_SCHEMA.names),
        sink,
        run,
    )


def start_late_capture(
    records: DataFrame,
    subject: Subject,
    sink: BatchSink,
    run: Run,
    delay_millis: int = 0,
) -> StreamingQuery:
    """Write only the ``late`` output of ``start_history``, without computing counts."""
    watermark = Watermark(records.sparkSession, run, delay_millis)

    def write_late_records(batch: DataFrame, label: str) -> None:
        with cached(batch):
            watermark.advance(batch, label)
            sink(_get_late_records(batch, watermark.before(label)), label)

    transactions = decode(records, subject, USER_TIME_KEYS).select(
        *RECORD_ID_COLUMNS, *USER_TIME_KEYS
    )
    return start_batch_sink(transactions, write_late_records, run)


def replay_archive(
    archive: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    batch_rows: int = REPLAY_BATCH_ROWS,
) -> None:
    """Stream the whole archive through the historical feature job, then stop.

    The archive is split by event time into batches of about ``batch_rows``, so no row is late even
    if the files are out of order. An interruption loses at most the work of the in-flight batch.
    """
    if batch_rows < 1:
        raise ValueError("a batch holds at least one row")
    num_batches = max(math.ceil(archive.count() / batch_rows), 1)
    replay = Replay(
        archive.select(*USER_TIME_KEYS),
        _event_time_batch_id(archive, num_batches),
        checkpoint,
    )
    replay.feed(_start_counting(replay.stream, sink, replay.run))


def _event_time_batch_id(archive: DataFrame, num_batches: int) -> Column:
    """Assign batch ids by event-time quantile. A single batch skips the extra quantile scan."""
    if num_batches == 1:
        return F.lit(0)
    probabilities = [i / num_batches for i in range(num_batches)]
    quantiles = archive.approxQuantile(
        TIMESTAMP_MILLIS, probabilities, 0.1 / num_batches
    )[1:]
    bounds = F.lit([int(quantile) for quantile in quantiles]).cast("array<long>")
    return F.size(F.filter(bounds, lambda bound: bound < F.col(TIMESTAMP_MILLIS)))


def _start_counting(
    transactions: DataFrame,
    sink: BatchSink,
    run: Run,
    delay_millis: int = 0,
    seed: Seed | None = None,
    late: BatchSink | None = None,
) -> StreamingQuery:
    spark = transactions.sparkSession
    watermark = Watermark(spark, run, delay_millis)
    state = RunningCountState(spark, run, seed)

    def process_batch(batch: DataFrame, label: str) -> None:
        prev_progress = watermark.before(label)
        counts, buffered = state.recall(label, prev_progress)
        flagged = buffered.withColumn(_WAS_BUFFERED, F.lit(True))
        with cached(batch.unionByName(flagged, allowMissingColumns=True)) as combined:
            progress = watermark.advance(combined, label)
            accepted = combined.filter(
                is_after_cutoff(seed) & ~prev_progress.has_passed
            )
            writes = [
                partial(
                    sink, _build_finalized_facts(accepted, counts, progress), label
                ),
                partial(
                    state.add, accepted.filter(F.isnull(_WAS_BUFFERED)), label, progress
                ),
            ]
            if late:
                writes.append(
                    partial(late, _get_late_records(combined, prev_progress), label)
                )
            run_concurrently(spark, *writes)

    return start_batch_sink(transactions, process_batch, run)


def _build_finalized_facts(
    accepted: DataFrame, counts: DataFrame, progress: Progress
) -> DataFrame:
    """Return rows the watermark has passed, with running counts that continue from ``counts``."""
    finalized = accepted.filter(~progress.holds_back).select(*USER_TIME_KEYS)
    if progress.rows <= _SMALL_BATCH_ROWS:
        counts = prefilter_by_keys(counts, finalized, USER)
    initial_counts = counts.join(
        build_semi_join_keys(finalized, USER, progress.rows), USER, "left_semi"
    )
    return with_running_counts(
        finalized,
        initial_counts,
        detect_skew(finalized, [USER], TIMESTAMP_MILLIS, progress.rows),
    )


def _get_late_records(batch: DataFrame, prev_progress: Progress) -> DataFrame:
    watermark = F.lit(prev_progress.watermark).cast("long")
    lateness = {
        "watermark_millis": watermark,
        "behind_millis": F.try_subtract(watermark, TIMESTAMP_MILLIS),
    }
    return (
        batch.filter(prev_progress.has_passed)
        .withColumns(lateness)
        .select(*LATE_RECORD.names)
    )
