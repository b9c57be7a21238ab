"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txfeatures import fs

# Default config for every streaming query. Values set on the session take precedence.
STREAM_DEFAULTS = {
    # Lets a small cached batch be written as one file rather than one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Use RocksDB because lifetime state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Defaults for checkpoints on local disk, where Hadoop already writes checksums and Spark's default
# file rename spawns several subprocesses.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_QUERY_START_LOCK = Lock()

# Called with a micro-batch and its label. A retried batch has the same label.
BatchSink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    With a trigger interval ``every``, such as ``"60 seconds"``, the job runs until stopped.
    Otherwise it processes all available data and terminates.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> "Run":
        """Return settings with a separate checkpoint for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def table(self, name: str) -> str:
        """Return the path of one of the job's state tables."""
        return f"{self.checkpoint}/tables/{name}"


def start_file_sink(df: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Append a stream to Parquet files with exactly-once semantics."""
    return _start(
        df.sparkSession, df.writeStream.format("parquet").option("path", path), run
    )


def start_batch_sink(
    df: DataFrame, sink: BatchSink, run: Run, output_mode: str = "append"
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink``.

    The label combines the checkpoint's query id with the batch id, so batches from a job restarted
    with a new checkpoint are not mistaken for retries of earlier ones.
    """
    spark = df.sparkSession

    @cache
    def get_query_id() -> str:
        return fs.read_json(spark, f"{run.checkpoint}/metadata")["id"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sink(batch, f"{get_query_id()}.{batch_id}")

    return _start(
        spark, df.writeStream.outputMode(output_mode).foreachBatch(write_batch), run
    )


def parse_batch_id(label: str) -> int:
    """Return the zero-based micro-batch id from a batch label."""
    return int(label.rpartition(".")[2])


def await_termination(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def process_all_available(*queries: StreamingQuery) -> None:
    """Wait until the queries have committed all available data. Raise if one has terminated."""
    for query in queries:
        query.processAllAvailable()
        if not query.isActive:
            raise RuntimeError(
                f"the streaming query {query.id} ended before it had caught up"
            )


def _start(spark: SparkSession, writer: DataStreamWriter, run: Run) -> StreamingQuery:
    trigger = {"processingTime": run.every} if run.every else {"availableNow": True}
    writer = writer.option("checkpointLocation", run.checkpoint).trigger(**trigger)
    is_local = fs.is_local(spark, run.checkpoint)
    defaults = STREAM_DEFAULTS | (LOCAL_DISK_DEFAULTS if is_local else {})
    # A query copies the session config on start, so the config can be restored immediately.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
