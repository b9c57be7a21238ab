"""State of the streaming historical feature, stored as a table alongside its checkpoint."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures.schemas import COUNT, HISTORY_SCHEMA, USER, USER_TIME_KEYS
from txfeatures.sinks.keyed import MergeOnReadTable
from txfeatures.streaming.runner import Run
from txfeatures.streaming.seed import Seed, pin_cutoff
from txfeatures.streaming.watermark import Progress


class RunningCountState:
    """Per-user running counts, plus the transactions buffered until the watermark passes them.

    Each batch appends one count per user for its finalized rows and one timestamped entry per
    buffered row. Once the watermark passes a buffered entry, it is read as a count of 1, so
    entries never need updating.
    """

    def __init__(self, spark: SparkSession, run: Run, seed: Seed | None):
        self._entries = MergeOnReadTable(
            spark, run.table("tally"), HISTORY_SCHEMA, USER
        )
        pin_cutoff(spark, run, seed)
        if seed:
            self._entries.load(seed.counts())

    def recall(
        self, label: str, prev_progress: Progress
    ) -> tuple[DataFrame, DataFrame]:
        """Return the partial counts per user and the buffered rows as of the start of the batch."""
        entries = self._entries.read(self._entries.commits(before=label))
        counts = entries.filter(~prev_progress.holds_back).select(USER, COUNT)
        return counts, entries.filter(prev_progress.holds_back).select(*USER_TIME_KEYS)

    def add(self, transactions: DataFrame, label: str, progress: Progress) -> None:
        """Append a batch's accepted transactions, given the ``progress`` after that batch."""
        compact = partial(_compact_entries, progress=progress)
        entries = transactions.withColumn(COUNT, F.lit(1).cast("long"))
        self._entries.append(compact(entries), label, fold=compact)


def _compact_entries(entries: DataFrame, progress: Progress) -> DataFrame:
    """Sum finalized entries per user, leaving buffered entries unchanged."""
    counts = (
        entries.filter(~progress.holds_back)
        .groupBy(USER)
        .agg(F.sum(COUNT).alias(COUNT))
    )
    buffered = entries.filter(progress.holds_back).select(*HISTORY_SCHEMA.names)
    return buffered.unionByName(counts, allowMissingColumns=True)
