"""Replay stored rows to streaming jobs in deterministic micro-batches.

Which rows are late depends on the batch boundaries. A replay fixes those boundaries, so a run is
reproducible and a backlog can be processed in an order that produces no late rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txfeatures import fs
from txfeatures.functions.clock import HOUR, floor_to
from txfeatures.sources.tables import stream_parquet
from txfeatures.streaming.runner import Run, process_all_available

BLOCK_MILLIS = 6 * HOUR


def arrival_block(block_millis: int = BLOCK_MILLIS) -> Column:
    """Return the start of the UTC time block in which a record was ingested into its topic."""
    return floor_to(F.unix_millis("record_ts"), block_millis)


class Replay:
    """Replays ``rows`` as one micro-batch per integer ``block`` value, in ascending order.

    Start queries on ``stream`` with ``run``, then pass them to ``feed``. A block may span any
    number of files. A new replay on the same ``base_dir`` resumes where the previous one stopped.
    """

    def __init__(self, rows: DataFrame, block: Column, base_dir: str):
        self._spark = rows.sparkSession
        self._waiting = f"{base_dir}/waiting"
        self._arrived = f"{base_dir}/arrived"
        if not fs.exists(self._spark, self._arrived):
            writer = rows.withColumn("block", block.cast("long")).write.partitionBy(
                "block"
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.parquet(self._waiting)
            fs.make_dirs(self._spark, self._arrived)
        self.stream = stream_parquet(self._spark, self._arrived, rows.schema)
        self.run = Run(f"{base_dir}/checkpoint", every="0 seconds")

    def arrivals(self, announce: Callable[[int], None] | None = None) -> Iterator[None]:
        """Release one block to the stream per iteration. Queries must catch up between iterations.

        ``announce`` is called with each block's id just before the block is released.
        """
        pending_blocks = [
            n for n in fs.list_dir(self._spark, self._waiting) if n.startswith("block=")
        ]
        if not pending_blocks or fs.list_dir(self._spark, self._arrived):
            yield
        for block_id in sorted(
            int(name.removeprefix("block=")) for name in pending_blocks
        ):
            if announce:
                announce(block_id)
            name = f"block={block_id}"
            fs.move(self._spark, f"{self._waiting}/{name}", f"{self._arrived}/{name}")
            yield

    def feed(
        self, *queries: StreamingQuery, announce: Callable[[int], None] | None = None
    ) -> None:
        """Replay all remaining blocks to the running queries in lockstep, then stop them."""
        try:
            for _ in self.arrivals(announce):
                process_all_available(*queries)
        finally:
            for query in queries:
                query.stop()

    def feed_on_schedule(
        self, start_query: Callable[[Run], StreamingQuery], every: str
    ) -> None:
        """Start a query with trigger interval ``every``, replay a block per trigger, then stop."""
        query, run = None, replace(self.run, every=every)
        try:
            for _ in self.arrivals():
                query = query or start_query(run)
                num_blocks = len(fs.list_dir(self._spark, self._arrived))
                commit_path = f"{run.checkpoint}/commits/{num_blocks - 1}"
                while num_blocks and not fs.exists(self._spark, commit_path):
                    if query.awaitTermination(0.1):
                        raise RuntimeError(
                            f"the streaming query {query.id} ended too early"
                        )
        finally:
            if query:
                query.stop()


def replay_by_arrival(records: DataFrame, base_dir: str) -> Replay:
    """Build a topic replay in six-hour batches, dropping columns unused by decoding consumers."""
    return Replay(records.drop("record_key", "topic_name"), arrival_block(), base_dir)
