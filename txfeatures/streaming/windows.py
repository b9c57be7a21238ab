"""Streaming aggregates upserted into keyed tables.

They use Spark's streaming aggregation, which partially aggregates before the shuffle and emits
only the rows a batch changed. Window boundaries use integer arithmetic, because a transaction's
event time may be outside the range of the timestamp type.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txfeatures.functions.clock import HOUR, MINUTE, floor_div, floor_to, instant
from txfeatures.functions.values import is_credit, is_debit
from txfeatures.schemas import COUNT, TIMESTAMP_MILLIS, USER
from txfeatures.sinks.keyed import KeyedTable
from txfeatures.streaming.runner import Run, start_batch_sink

_WINDOWS_PER_CHUNK = 16


class KeyedAggregate(NamedTuple):
    """A streaming aggregate and its key columns."""

    rows: DataFrame
    keys: Sequence[str]

    def table(self, path: str) -> KeyedTable:
        return KeyedTable(self.rows.sparkSession, path, self.rows.schema, self.keys)

    def start(self, path: str, run: Run) -> StreamingQuery:
        """Upsert each batch's changed rows into the table at ``path``."""
        return start_batch_sink(self.rows, self.table(path).upsert, run, "update")


def minute_volume(
    transactions: DataFrame, close_after: str | None = None
) -> KeyedAggregate:
    """Count transactions, debits and credits per minute of event time.

    By default, windows never close. ``close_after``, such as ``"3 days"``, sets a watermark delay
    that bounds the state by dropping rows that arrive later than that.
    """
    keys = ["minute_start_millis"]
    bucketed = transactions.withColumn(
        keys[0], floor_to(F.col(TIMESTAMP_MILLIS), MINUTE)
    )
    volume = _group_by_window(bucketed, keys, F.col(keys[0]), MINUTE, close_after).agg(
        F.count("*").alias("transaction_count"),
        F.count_if(is_debit(F.col("amount"))).alias("debit_count"),
        F.count_if(is_credit(F.col("amount"))).alias("credit_count"),
    )
    return KeyedAggregate(volume.drop("window"), keys)


def burst_alerts(
    transactions: DataFrame,
    min_transactions: int = 5,
    length: int = HOUR,
    slide: int = 15 * MINUTE,
    close_after: str | None = None,
) -> KeyedAggregate:
    """Return the sliding windows in which a user has at least ``min_transactions`` transactions.

    Each state row holds the counts for a chunk of a user's consecutive windows, so a transaction
    usually updates one row rather than one per window. See ``minute_volume`` for ``close_after``.
    """
    windows_per_event, remainder = divmod(length, slide)
    if remainder or not 0 < windows_per_event <= _WINDOWS_PER_CHUNK:
        raise ValueError(
            f"the window's length must be 1 to {_WINDOWS_PER_CHUNK} times its slide"
        )
    last_window = F.col("last_window")
    first_window = F.col("first_window")
    chunks = F.array(
        *(
            floor_to(bound, _WINDOWS_PER_CHUNK)
            for bound in (last_window, last_window - windows_per_event + 1)
        )
    )
    chunked = transactions.withColumn(
        "last_window", floor_div(F.col(TIMESTAMP_MILLIS), slide)
    ).withColumn("first_window", F.explode(F.array_distinct(chunks)))
    window_offset = last_window - first_window
    counts = (
        F.count_if(window_offset.between(n, n + windows_per_event - 1))
        for n in range(_WINDOWS_PER_CHUNK)
    )
    chunk_length = (_WINDOWS_PER_CHUNK - 1) * slide + length
    chunk_start = F.try_multiply(first_window, F.lit(slide))
    state = _group_by_window(
        chunked, [USER, "first_window"], chunk_start, chunk_length, close_after
    ).agg(F.array(*counts).alias("counts"))
    alerts = (
        state.select(
            USER, first_window, F.posexplode("counts").alias("nth", "transaction_count")
        )
        .filter(F.col("transaction_count") >= max(min_transactions, 1))
        .withColumn(
            "window_start_millis",
            F.try_multiply(first_window + F.col("nth"), F.lit(slide)),
        )
    )
    keys = [USER, "window_start_millis"]
    return KeyedAggregate(alerts.select(*keys, "transaction_count"), keys)


def aggregate_live_counterparts(
    transactions: DataFrame, lg_k: int = 12
) -> KeyedAggregate:
    """Compute each user's exact transaction count and approximate distinct counterpart count.

    The state is one HyperLogLog sketch of at most ``2 ** lg_k`` bytes per user, and only a few
    bytes for a user with few counterparts. The standard error is 1.6% at the default size.
    """
    count = F.count("*")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("counterpart_id", lg_k))
    user_stats = transactions.groupBy(USER).agg(
        count.alias(COUNT), F.least(estimate, count).alias("counterpart_estimate")
    )
    return KeyedAggregate(user_stats, [USER])


def _group_by_window(
    df: DataFrame,
    keys: Sequence[str],
    window_start: Column,
    length: int,
    close_after: str | None,
) -> GroupedData:
    """Group rows into windows of ``length`` milliseconds beginning at ``window_start``.

    The watermark tracks the window starts, which are never later than the rows' event times.
    """
    if close_after is None:
        return df.groupBy(*keys)
    timestamped = df.withColumn("window", instant(window_start))
    watermarked = timestamped.withWatermark(
        "window", f"{close_after} {length} milliseconds"
    )
    return watermarked.groupBy(*keys, "window")
