"""Storage for the historical feature, updated by streams, replays and backfills."""

import uuid
from collections.abc import Callable
from datetime import date
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from txfeatures import fs
from txfeatures.functions.buckets import bucket_at
from txfeatures.functions.clock import DAY, day_start_millis
from txfeatures.operators.bounded import broadcast_if_small
from txfeatures.operators.skew import lookup_join, lookup_stored
from txfeatures.schemas import (
    HISTORY_SCHEMA,
    TIMESTAMP_MILLIS,
    USER_TIME_KEYS,
    build_schema,
)
from txfeatures.sinks.commits import Commit, CommitLog
from txfeatures.sinks.folders import (
    PARTITION_SCHEMA,
    FileLayout,
    append_batch,
    get_stream_id,
    write_partitioned,
)
from txfeatures.sources.tables import empty_table, read_parquet

STREAM = "stream"
BACKFILL = "backfill"
REPLAY = "replay"

_RECOMPUTED = build_schema(HISTORY_SCHEMA, origin=StringType())
_CORRECTION = build_schema(_RECOMPUTED, PARTITION_SCHEMA, version=LongType())
_CLEARED = build_schema(cleared_file=StringType(), first=LongType(), last=LongType())

# Commit label prefixes, by what is replaced: the full backfill, a date range or user/timestamp keys.
_WHOLE = "whole_"
_DAYS = "days_"
_PAIRS = "pairs_"
_COPIES, _NO_COPY = ("a", "b"), "none"
_EARLIER = "earlier"


class History:
    """Feature history combining streamed facts, the latest full backfill and later corrections.

    A recomputed fact supersedes all streamed and previously recomputed facts with the same user and
    timestamp. Each write adds its own files and commits with a single rename, so an interrupted
    write leaves the history unchanged and a backfill can run concurrently with streams. Backfills
    and replays must run serially. If ``view`` is set, that temp view is refreshed after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: FileLayout = FileLayout(),
        view: str = "",
    ):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.view = view
        self.topic_path = f"{root}/topic"
        self._streamed_paths = (
            f"{root}/{STREAM}",
            f"{root}/{_EARLIER}",
            self.topic_path,
        )

    def read(self) -> DataFrame:
        """Read the history without superseded facts, including each row's ``origin``."""
        versions, superseding = self._versions()
        recomputed = _get_current_rows(versions, superseding).drop("bucket")
        streamed = self.streamed().withColumn("origin", F.lit(STREAM))
        # Any recomputed version supersedes a streamed fact, so there is no need to resolve the latest.
        return recomputed.unionByName(_drop_superseded(streamed, versions))

    def streamed(self) -> DataFrame:
        """Read appended, imported and ``topic_path`` facts, excluding those cleared by ``replace_days``."""
        rows = self._streamed_with_files()
        if range_commits := self._commits().labelled(
            lambda label: label.startswith(_DAYS)
        ):
            tombstones = self.spark.read.schema(_CLEARED).parquet(
                *map(self._cleared_path, range_commits)
            )
            in_range = F.col(TIMESTAMP_MILLIS).between(F.col("first"), F.col("last"))
            is_cleared = (F.col("file") == F.col("cleared_file")) & in_range
            rows = rows.join(broadcast_if_small(tombstones), is_cleared, "left_anti")
        return rows.select(*HISTORY_SCHEMA.names)

    def backfilled(self) -> DataFrame:
        """Read the current recomputed facts, including their ``bucket``."""
        return self._recomputed().drop("origin")

    def append(self, facts: DataFrame, label: str) -> None:
        """Append a micro-batch of streamed facts, partitioned by transaction time."""
        self._append(facts, STREAM, label)

    def take_in(self, facts: DataFrame) -> None:
        """Import the facts stored by a previous consumer, unless already imported."""
        self._append(facts, _EARLIER, _EARLIER)

    def replace_backfill(
        self, facts: DataFrame, validate: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Replace all recomputed facts with ``facts``, partitioned by ``bucket``.

        Writes alternate between two snapshots. Readers switch to the new one only after ``validate``
        has run on its rows without raising. An existing ``origin`` column is preserved.
        """
        origin = F.col("origin") if "origin" in facts.columns else F.lit(BACKFILL)
        self._rewrite(facts.withColumn("origin", origin), validate)

    def merge(self, facts: DataFrame) -> None:
        """Upsert ``facts`` by user and timestamp into a new snapshot of the recomputed facts."""
        snapshot_df = self._bucketed(
            facts.select(*HISTORY_SCHEMA.names, F.lit(BACKFILL).alias("origin"))
        )
        if not self._commits().is_new():
            snapshot_df = snapshot_df.unionByName(
                _drop_superseded(self._recomputed(), facts)
            )
        self._rewrite(snapshot_df)

    def fold(self) -> None:
        """Compact the corrections into a new snapshot so readers no longer need to merge them."""
        self._rewrite(self._recomputed())

    def correct(
        self, facts: DataFrame, label: str = "", origin: str = BACKFILL
    ) -> None:
        """Supersede stored facts with the same user and timestamp, writing only ``facts``.

        Batches from one stream share a version, so they accumulate. Reusing a ``label`` is a no-op.
        """
        commit = self._commits().commit_for(f"{_PAIRS}{label or uuid.uuid4().hex}")
        batches = self._commits().labelled(
            lambda batch_label: get_stream_id(batch_label)
            == get_stream_id(commit.label)
        )
        self._commit(commit, facts, origin, min([commit, *batches]).number)

    def replace_days(
        self, facts: DataFrame, first: date, last: date, label: str = ""
    ) -> None:
        """Overwrite the local days from ``first`` to ``last``, inclusive, with backfilled ``facts``.

        Reusing a ``label`` for the same date range is a no-op.
        """
        time_range = day_start_millis(first), day_start_millis(last) + DAY - 1
        label = f"{_DAYS}{time_range[0]}_{time_range[1]}_{label or uuid.uuid4().hex}"
        if self._commits().has(label):
            return
        commit = self._commits().commit_for(label)
        files = (
            self._streamed_with_files()
            .filter(F.col(TIMESTAMP_MILLIS).between(*time_range))
            .select("file")
        )
        tombstones = files.distinct().select(
            "file", *(F.lit(bound).cast("long") for bound in time_range)
        )
        tombstones.toDF(*_CLEARED.names).write.parquet(
            self._cleared_path(commit), "overwrite"
        )
        self._commit(commit, facts, BACKFILL, commit.number)

    def copy(self, root: str, filter_fn: Callable[[DataFrame], DataFrame]) -> "History":
        """Copy the facts retained by ``filter_fn`` to a new history under ``root``."""
        target = History(self.spark, root, self.layout)
        write_partitioned(
            self._bucketed(filter_fn(self.streamed())), root, _EARLIER, self.layout
        )
        if not self._commits().is_new():
            target.replace_backfill(filter_fn(self._recomputed()))
        return target

    def refresh_view(self) -> None:
        if self.view:
            self.read().createOrReplaceTempView(self.view)

    def _append(self, facts: DataFrame, dataset: str, label: str) -> None:
        rows = self.layout.arrange(self._bucketed(facts.select(*HISTORY_SCHEMA.names)))
        append_batch(rows, f"{self.root}/{dataset}", label, self.layout)
        self.refresh_view()

    def _rewrite(
        self, rows: DataFrame, validate: Callable[[DataFrame], object] | None = None
    ) -> None:
        inactive_snapshot = next(
            snapshot for snapshot in _COPIES if snapshot != self._copy_in_use()
        )
        path = write_partitioned(
            rows, f"{self.root}/{BACKFILL}", inactive_snapshot, self.layout
        )
        if validate:
            validate(self._scan(path, HISTORY_SCHEMA))
        self._commits().mark(f"{_WHOLE}{inactive_snapshot}_{uuid.uuid4().hex}")
        self.refresh_view()

    def _commit(
        self, commit: Commit, facts: DataFrame, origin: str, version: int
    ) -> None:
        metadata_cols = {
            "origin": F.lit(origin),
            "version": F.lit(version).cast("long"),
        }
        daily_layout = FileLayout("day")
        rows = daily_layout.arrange(
            self._bucketed(
                facts.select(*HISTORY_SCHEMA.names).withColumns(metadata_cols)
            )
        )
        self._commits().write(commit, rows, daily_layout.folders)
        self.refresh_view()

    def _recomputed(self) -> DataFrame:
        return _get_current_rows(*self._versions())

    def _versions(self) -> tuple[DataFrame, DataFrame | None]:
        """Return recomputed facts not cleared by ``replace_days``, and those that may supersede others.

        The oldest version supersedes nothing, and neither does a write within the date range it
        cleared. Parquet skips those rows using file statistics.
        """
        snapshot = self._copy_in_use()
        commits = self._commits().newest_first()
        rows = self._scan(f"{self.root}/{BACKFILL}/{snapshot}", _RECOMPUTED).drop(
            "file"
        )
        delta_commits = list(
            takewhile(lambda commit: not commit.label.startswith(_WHOLE), commits)
        )
        if not delta_commits:
            return rows, None
        version = F.col("version")
        base_version = delta_commits[-1].number if snapshot == _NO_COPY else -1
        rows = rows.withColumn("version", F.lit(-1)).unionByName(
            self._commits().read(delta_commits)
        )
        later_commits = [
            commit for commit in delta_commits if commit.number > base_version
        ]
        superseding = self._commits().read(later_commits).filter(version > base_version)
        for commit in delta_commits:
            if commit.label.startswith(_DAYS):
                in_range = F.col(TIMESTAMP_MILLIS).between(
                    *map(int, commit.label.split("_")[1:3])
                )
                rows = rows.filter(~in_range | (version >= commit.number))
                superseding = superseding.filter(~in_range | (version > commit.number))
        return rows, superseding if later_commits else None

    def _copy_in_use(self) -> str:
        snapshot_commits = self._commits().labelled(
            lambda label: label.startswith(_WHOLE)
        )
        return (
            snapshot_commits[-1].label.split("_")[1] if snapshot_commits else _NO_COPY
        )

    def _streamed_with_files(self) -> DataFrame:
        return reduce(
            DataFrame.union,
            (self._scan(path, HISTORY_SCHEMA) for path in self._streamed_paths),
        )

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        """Read the rows under ``path`` with their partition columns and source ``file`` name."""
        schema = build_schema(schema, PARTITION_SCHEMA)
        if not fs.exists(self.spark, path):
            return empty_table(self.spark, build_schema(schema, file=StringType()))
        rows = read_parquet(self.spark, path, schema)
        return rows.select(*schema.names, F.col("_metadata.file_name").alias("file"))

    def _commits(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/corrections", _CORRECTION)

    def _cleared_path(self, commit: Commit) -> str:
        return f"{self.root}/cleared/{commit.label}"

    def _bucketed(self, facts: DataFrame) -> DataFrame:
        return facts.withColumn(
            "bucket", bucket_at(F.col(TIMESTAMP_MILLIS), self.layout.zone)
        )


def _get_current_rows(rows: DataFrame, superseding: DataFrame | None) -> DataFrame:
    """Return the rows with no newer version in ``superseding``, including their ``bucket``."""
    if superseding is not None:
        latest_versions = superseding.groupBy(*USER_TIME_KEYS).agg(
            F.max("version").alias("latest")
        )
        rows = lookup_stored(rows, latest_versions, USER_TIME_KEYS).filter(
            "latest IS NULL OR latest <= version"
        )
    return rows.select(
        *_RECOMPUTED.names, F.concat_ws("/", *PARTITION_SCHEMA.names).alias("bucket")
    )


def _drop_superseded(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop superseded rows with an anti-join, since deduplication would collapse valid timestamp ties."""
    return lookup_join(
        stored, updates.select(*USER_TIME_KEYS).distinct(), USER_TIME_KEYS, "left_anti"
    )
