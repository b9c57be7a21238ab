"""Watermark tracking: the event time up to which a stream is considered complete.

Spark's built-in watermark cannot be read from a batch sink, starts at the Unix epoch, and gives no
access to the rows it drops. This one is a value per micro-batch, stored alongside the checkpoint.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.schemas import TIMESTAMP_MILLIS
from txfeatures.streaming.runner import Run, parse_batch_id


class Progress(NamedTuple):
    """A batch's row count, max event time and resulting watermark. Defaults to the initial state."""

    rows: int = 0
    newest: int | None = None
    watermark: int | None = None

    @property
    def has_passed(self) -> Column:
        """Whether a row's event time is at or before the watermark."""
        return (
            F.lit(False)
            if self.watermark is None
            else F.col(TIMESTAMP_MILLIS) <= self.watermark
        )

    @property
    def holds_back(self) -> Column:
        """Whether a row of this batch is not yet finalized and must be buffered.

        A literal false if no row needs buffering, so the optimizer prunes all work on such rows.
        """
        if self.newest is None or (
            self.watermark is not None and self.newest <= self.watermark
        ):
            return F.lit(False)
        return F.col(TIMESTAMP_MILLIS).isNotNull() & ~self.has_passed


class Watermark:
    """The maximum event time a job has seen, minus ``delay_millis``. It never decreases."""

    def __init__(self, spark: SparkSession, run: Run, delay_millis: int):
        if delay_millis < 0:
            raise ValueError("the delay must not be negative")
        self._spark = spark
        self._folder = run.table("watermark")
        self._delay_millis = delay_millis
        self._saved: list[str] = []

    def before(self, label: str) -> Progress:
        """Return the progress as of the start of the batch with this label."""
        batch_id = parse_batch_id(label)
        return self._load(f"{self._folder}/{batch_id - 1}") if batch_id else Progress()

    def advance(self, batch: DataFrame, label: str) -> Progress:
        """Advance and persist the watermark, returning the progress after the batch.

        A retried batch reuses its original watermark, even if the delay has since changed,
        because some of its output may already have been written.
        """
        path = f"{self._folder}/{parse_batch_id(label)}"
        if fs.exists(self._spark, path):
            return self._load(path)

        watermark_expr = F.try_subtract(
            F.max(TIMESTAMP_MILLIS), F.lit(self._delay_millis)
        )
        row_count, max_event_time, batch_watermark = batch.agg(
            F.count("*"), F.max(TIMESTAMP_MILLIS), watermark_expr
        ).first()
        candidates = [
            value
            for value in (self.before(label).watermark, batch_watermark)
            if value is not None
        ]
        progress = Progress(row_count, max_event_time, max(candidates, default=None))

        fs.write_json_atomic(self._spark, path, progress._asdict())
        self._saved.append(path)
        if len(self._saved) > 2:
            fs.delete_path(self._spark, self._saved.pop(0))
        return progress

    def _load(self, path: str) -> Progress:
        return Progress(**fs.read_json(self._spark, path))
