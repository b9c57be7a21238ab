"""Backfill the historical feature from the archive: in full, by date range, or incrementally.

Backfills only write files. They have no access to the key-value store, so a stale count can
never overwrite one that is being served.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfeatures.features.counts import (
    MIN_TIMESTAMP_MILLIS,
    count_by_user_as_of,
    with_running_counts,
)
from txfeatures.functions.buckets import (
    bucket_at,
    bucket_of,
    folder_day_of,
    build_day_prefilter,
    build_mirror_path,
)
from txfeatures.functions.clock import DAY, day_start_millis
from txfeatures.operators.records import decode
from txfeatures.operators.repeat import replicate_rows
from txfeatures.operators.running import detect_skew, running_over_points, total
from txfeatures.operators.skew import find_hot_keys, lookup_stored
from txfeatures.schemas import (
    COUNT,
    HISTORY_TOPIC,
    TIMESTAMP_MILLIS,
    USER,
    USER_TIME_KEYS,
)
from txfeatures.sinks.history import History
from txfeatures.sources.registry import Subject
from txfeatures.workspace import materialize

log = logging.getLogger(__name__)

TARGET_FILE_NAME = "backfill.parquet"


class RowCounts(NamedTuple):
    """A job's input and output row counts, used for reconciliation."""

    read: int
    written: int

    def checked(self, job_name: str) -> "RowCounts":
        if self.read != self.written:
            raise RuntimeError(
                f"{job_name} read {self.read} rows but left {self.written}"
            )
        log.info("%s read %d rows and wrote %d", job_name, self.read, self.written)
        return self


def backfill_all(archive_df: DataFrame, history: History) -> RowCounts:
    """Replace the previous backfill with one fact per archive row, preserving each row's bucket.

    The previous backfill stays active until the new one is written and its row count is validated.
    """
    return _replace_backfill(_select_keys_with_bucket(archive_df), history)


def backfill_with_tail(
    archive_df: DataFrame, tail_df: DataFrame, subject: Subject, history: History
) -> RowCounts:
    """Run a full backfill over the archive plus ``tail_df``, the topic records not yet archived.

    Each fact's ``origin`` is ``archive`` or ``topic``. Tail records are assigned to the bucket
    they will be archived in.
    """
    bucket = bucket_at(F.unix_millis("record_ts"), history.layout.zone).alias("bucket")
    # Materialize the tail because the topic may grow between reads.
    decoded_tail_df = materialize(
        decode(tail_df, subject, USER_TIME_KEYS).select(*USER_TIME_KEYS, bucket), "tail"
    )
    archive_keys_df = _select_keys_with_bucket(archive_df).withColumn(
        "origin", F.lit("archive")
    )
    return _replace_backfill(
        archive_keys_df.union(decoded_tail_df.withColumn("origin", F.lit("topic"))),
        history,
    )


def _select_keys_with_bucket(archive_df: DataFrame) -> DataFrame:
    return archive_df.select(
        *USER_TIME_KEYS, bucket_of(F.col("source_file")).alias("bucket")
    )


def _replace_backfill(df: DataFrame, history: History) -> RowCounts:
    input_count = df.count()
    facts_df = with_running_counts(
        df, skew=detect_skew(df, [USER], TIMESTAMP_MILLIS, input_count)
    )
    history.replace_backfill(
        facts_df,
        lambda written_df: RowCounts(input_count, written_df.count()).checked(
            "backfill"
        ),
    )
    return RowCounts(input_count, input_count)


def list_backfill_targets(
    archive_df: DataFrame, root: str = f"topics/{HISTORY_TOPIC}"
) -> DataFrame:
    """Return each archive bucket's target history path under ``root``, file count and row count."""
    file_counts_df = archive_df.groupBy("source_file").count()
    bucket_stats_df = file_counts_df.groupBy(
        bucket_of(F.col("source_file")).alias("bucket")
    ).agg(F.count("*").alias("source_files"), F.sum("count").alias("row_count"))
    target_path = F.concat_ws(
        "/", F.lit(root), "bucket", F.lit(TARGET_FILE_NAME)
    ).alias("target_path")
    return bucket_stats_df.select("bucket", target_path, "source_files", "row_count")


def build_lineage(archive_df: DataFrame) -> DataFrame:
    """Return each recomputed fact with its source archive file and target history path."""
    facts_df = with_running_counts(archive_df.select(*USER_TIME_KEYS, "source_file"))
    target_path = build_mirror_path(
        F.col("source_file"), HISTORY_TOPIC, TARGET_FILE_NAME
    )
    return facts_df.select(
        *USER_TIME_KEYS, COUNT, "source_file", target_path.alias("target_path")
    )


def merge_backfill(archive_df: DataFrame, history: History) -> None:
    """Upsert facts recomputed from the archive into the history, keeping unmatched facts."""
    history.merge(with_running_counts(archive_df.select(*USER_TIME_KEYS)))


def backfill_days(
    archive_df: DataFrame,
    history: History,
    start_date: date,
    end_date: date,
    label: str = "",
) -> None:
    """Overwrite only the local days from ``start_date`` to ``end_date``, inclusive.

    Earlier transactions still count, but are pre-aggregated per user before any sort. Retrying
    a completed run with the same ``label`` is a no-op.
    """
    if end_date < start_date:
        raise ValueError(
            f"the last day, {end_date}, lies before the first, {start_date}"
        )
    start_millis = day_start_millis(start_date)
    end_millis = day_start_millis(end_date) + DAY
    in_range_df = archive_df.filter(
        F.col(TIMESTAMP_MILLIS).between(start_millis, end_millis - 1)
    ).select(*USER_TIME_KEYS)
    initial_counts_df = materialize(
        count_by_user_as_of(archive_df, start_millis - 1), "opening-counts"
    )
    history.replace_days(
        with_running_counts(in_range_df, initial_counts_df), start_date, end_date, label
    )


def backfill_new_day(
    archive_df: DataFrame, history: History, partition_date: date
) -> DataFrame:
    """Incrementally update a backfill with the files archived on ``partition_date``.

    A late-arriving transaction increments all later counts for its user. Only the affected entries
    are written, as corrections, and returned with their ``old_count`` and ``new_count``.
    """
    changed_df = materialize(
        _find_affected_entries(archive_df, partition_date), "changed-entries"
    )
    history.correct(
        replicate_rows(changed_df.withColumnRenamed("new_count", COUNT), "rows")
    )
    return changed_df.drop("rows")


def is_archived_on(partition_date: date) -> Column:
    """Return a predicate for archive rows whose source file is in the given date partition."""
    source_file = F.col("source_file")
    iso_date = partition_date.isoformat()
    return build_day_prefilter(source_file, [iso_date]) & (
        folder_day_of(source_file) == iso_date
    )


def _find_affected_entries(archive_df: DataFrame, partition_date: date) -> DataFrame:
    """Return each (user, timestamp) and its ``rows``, from the user's earliest new transaction on.

    Scans two columns of the full archive once. A user's earlier rows are aggregated map-side and
    never sorted, and users with no new rows are filtered out.
    """
    timestamp = F.col(TIMESTAMP_MILLIS)
    new_entries = archive_df.filter(is_archived_on(partition_date)).groupBy(
        *USER_TIME_KEYS
    )
    new_entries = materialize(new_entries.agg(F.count("*").alias("new")), "added")
    earliest_new_df = new_entries.groupBy(USER).agg(F.min(timestamp).alias("reach"))
    user_rows_df = lookup_stored(
        archive_df.select(*USER_TIME_KEYS), earliest_new_df, [USER], "inner"
    )
    group_timestamp = F.when(timestamp >= F.col("reach"), timestamp).otherwise(
        MIN_TIMESTAMP_MILLIS
    )
    timestamp_counts_df = (
        user_rows_df.select(
            USER, group_timestamp.alias(TIMESTAMP_MILLIS), F.lit(0).alias("new")
        )
        .unionByName(new_entries)
        .groupBy(*USER_TIME_KEYS)
        .agg(F.count_if(F.col("new") == 0).alias("rows"), F.sum("new").alias("new"))
    )
    timestamp_counts_df = materialize(timestamp_counts_df, "moments")
    running_sums = {"new_count": total(F.col("rows")), "added": total(F.col("new"))}
    running_df = running_over_points(
        timestamp_counts_df,
        [USER],
        TIMESTAMP_MILLIS,
        running_sums,
        find_hot_keys(timestamp_counts_df, [USER]),
    )
    old_count = F.when(
        F.col("rows") > F.col("new"), F.col("new_count") - F.col("added")
    )
    changed_df = running_df.filter(F.col("added") > 0)
    return changed_df.select(
        *USER_TIME_KEYS, old_count.alias("old_count"), "new_count", "rows"
    )
