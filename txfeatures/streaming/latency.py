"""Publish latency of each transaction's historical feature, measured by streaming both topics.

A stream-stream join would drop late records and pair every duplicate of a transaction with every
duplicate of its feature. Instead, both streams go to one event log and are matched by counting.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from txfeatures.functions.clock import HOUR, MINUTE, floor_div
from txfeatures.operators.running import (
    Skew,
    detect_skew,
    greatest,
    add_running_aggregates,
    total,
)
from txfeatures.operators.skew import lookup_join
from txfeatures.schemas import RECORD_ID_COLUMNS, USER, USER_TIME_KEYS, build_schema
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.keyed import KeyedTable
from txfeatures.streaming.runner import Run, start_batch_sink
from txfeatures.workspace import cached

LATENCY = build_schema(
    partition_id=IntegerType(),
    record_offset=LongType(),
    user_id=IntegerType(),
    match_count=LongType(),
    latency_millis=LongType(),
)

TimeRange = tuple[int, int]
_MAX_TIME_RANGES = 64


def open_latency_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, LATENCY, RECORD_ID_COLUMNS)


def start_latency(
    transactions: DataFrame,
    facts: DataFrame,
    path: str,
    run: Run,
    window_millis: int = 10 * MINUTE,
) -> StreamingQuery:
    """Upsert one row per transaction record into the table at ``path``. Inputs must be decoded.

    A fact matches a transaction with the same user and event time if it was published at most
    ``window_millis`` after it. A row is updated on every new match, however late it is read.
    """
    events = _to_events(transactions, is_fact=False).unionByName(
        _to_events(facts, is_fact=True)
    )
    log = CommitLog(events.sparkSession, run.table("events"), events.schema)
    latency_table = open_latency_table(events.sparkSession, path)

    def upsert_latencies(batch: DataFrame, label: str) -> None:
        with cached(batch):
            if not (spans := _get_time_ranges(batch, window_millis)):
                return
            range_label = f"{label}_{spans[0][0]}_{spans[-1][1]}"
            log.append(batch.sortWithinPartitions("published"), range_label)
            scan_ranges = [
                (start - window_millis, end + window_millis) for start, end in spans
            ]
            candidates = log.read(
                log.labelled(partial(_batch_overlaps_ranges, scan_ranges))
            ).filter(_in_time_ranges(scan_ranges))
            skew = detect_skew(candidates, USER_TIME_KEYS, "published")
            batch_keys = batch.select(*USER_TIME_KEYS).distinct()
            related_events = lookup_join(
                candidates, batch_keys, USER_TIME_KEYS, "left_semi", skew.hot
            )
            matched = _match_facts_to_transactions(related_events, window_millis, skew)
            # Skip newer transactions: they are unaffected, and not all of their matches were read.
            is_affected = _in_time_ranges(
                [(start - window_millis, end) for start, end in spans]
            )
            latency_table.upsert(matched.filter(is_affected), label)

    return start_batch_sink(events, upsert_latencies, run)


def _to_events(decoded: DataFrame, is_fact: bool) -> DataFrame:
    published = F.unix_millis("record_ts").alias("published")
    return decoded.select(
        *USER_TIME_KEYS, *RECORD_ID_COLUMNS, published, F.lit(is_fact).alias("is_fact")
    )


def _get_time_ranges(batch: DataFrame, window_millis: int) -> list[TimeRange]:
    """Return a few time ranges covering the batch, so one old record does not force a wide scan."""
    bounds = F.min("published"), F.max("published")
    buckets = batch.groupBy(
        floor_div(F.col("published"), max(window_millis, HOUR))
    ).agg(*bounds)
    spans = sorted(bucket[1:] for bucket in buckets.take(_MAX_TIME_RANGES + 1))
    return (
        spans if len(spans) <= _MAX_TIME_RANGES else [tuple(batch.agg(*bounds).first())]
    )


def _in_time_ranges(spans: list[TimeRange]) -> Column:
    return reduce(or_, (F.col("published").between(*span) for span in spans))


def _batch_overlaps_ranges(spans: list[TimeRange], label: str) -> bool:
    """Check overlap using the label's min/max record time suffix, pruning most batches unread."""
    _, min_millis, max_millis = label.rsplit("_", 2)
    return any(
        int(min_millis) <= end and int(max_millis) >= start for start, end in spans
    )


def _match_facts_to_transactions(
    events: DataFrame, window_millis: int, skew: Skew
) -> DataFrame:
    """Count facts at or after each transaction, minus those past the window, in a reverse scan."""
    is_fact = F.col("is_fact")
    negated_time = F.col("backwards")
    aggregated = add_running_aggregates(
        events.withColumn("backwards", -F.col("published")),
        USER_TIME_KEYS,
        "backwards",
        {
            "later": total(is_fact.cast("int")),
            "too_late": total(is_fact.cast("int"), lag=window_millis + 1),
            "nearest": greatest(F.when(is_fact, negated_time)),
        },
        skew,
    )
    match_count = F.col("later") - F.zeroifnull("too_late")
    return aggregated.filter(~is_fact).select(
        *RECORD_ID_COLUMNS,
        USER,
        "published",
        match_count.alias("match_count"),
        F.when(match_count > 0, negated_time - F.col("nearest")).alias(
            "latency_millis"
        ),
    )
