"""Merge-on-read Parquet tables, updated incrementally by writing only each batch's changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from txfeatures.operators.bounded import prefilter_by_keys
from txfeatures.schemas import build_schema
from txfeatures.sinks.commits import Commit, CommitLog, commit_number

_DELETED = "is_deleted"
_VERSION = "_version"

# Readers use this interval to find the latest snapshot, so it is part of the storage format.
FULL_COPY_EVERY = 16


class MergeOnReadTable:
    """A full table snapshot and subsequent deltas, merged at read time.

    Every ``FULL_COPY_EVERY`` commits they are compacted into a new snapshot, so a reader never
    opens more than that many commits. Older commits are not read again. Files are sorted by the
    ``order`` column, so filters on it can skip most Parquet pages.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, order: str):
        self._commits = CommitLog(spark, path, schema)
        self._order = order

    def load(self, rows: DataFrame) -> None:
        """Load the initial rows. Do nothing if the table already has commits."""
        if self._commits.is_new():
            self._commits.append(rows.sortWithinPartitions(self._order), "initial")

    def append(
        self, rows: DataFrame, label: str, fold: Callable[[DataFrame], DataFrame]
    ) -> None:
        commit = self._commits.commit_for(label)
        if commit.number and commit.number % FULL_COPY_EVERY == 0:
            versioned_rows = rows.withColumn(_VERSION, F.lit(commit.number))
            rows = fold(
                versioned_rows.unionByName(self.read(self.commits(before=label)))
            )
        self._commits.write(commit, rows.sortWithinPartitions(self._order))
        # Retain the previous snapshot for in-flight readers.
        self._commits.discard_own(
            below=(commit.number // FULL_COPY_EVERY - 1) * FULL_COPY_EVERY
        )

    def commits(self, before: str | None = None) -> list[Commit]:
        """Return the commits that make up the table, either now or prior to the label ``before``."""
        commits = []
        for commit in self._commits.newest_first(before):
            commits.append(commit)
            if commit.number % FULL_COPY_EVERY == 0:
                break
        return commits

    def read(self, commits: list[Commit]) -> DataFrame:
        """Read ``commits``, adding each row's commit number as ``_version``."""
        return (
            self._commits.scan(commits)
            .withColumn(_VERSION, commit_number())
            .drop("commit")
        )


class KeyedTable:
    """A table with one row per key. Upserts append changes, and reads return each key's latest row."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.schema = schema
        self.keys = list(keys)
        storage_schema = build_schema(schema, **{_DELETED: BooleanType()})
        self._folders = MergeOnReadTable(spark, path, storage_schema, self.keys[0])

    def load(self, rows: DataFrame) -> None:
        """Load the initial rows. Do nothing if the table already has commits."""
        self._folders.load(self._flagged(rows, None))

    def upsert(
        self, changes: DataFrame, label: str, deleted: Column | None = None
    ) -> None:
        """Upsert ``changes``, deleting the keys for which ``deleted`` is true.

        ``changes`` must have one row per key. Reusing a committed label is a no-op.
        """
        self._folders.append(self._flagged(changes, deleted), label, self._folded)

    def read(
        self, before: str | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to the upsert labelled ``before``.

        If given, ``among`` holds distinct values of the first key column to filter by.
        """
        commits = self._folders.commits(before)
        versions = self._folders.read(commits)
        if among is not None:
            versions = prefilter_by_keys(versions, among, self.keys[0])
            versions = versions.join(among, self.keys[0], "left_semi")
        rows = (
            self._folded(versions)
            if len(commits) > 1
            else versions.filter(~F.col(_DELETED))
        )
        return rows.select(*self.schema.names)

    def _flagged(self, rows: DataFrame, deleted: Column | None) -> DataFrame:
        is_deleted = F.lit(False) if deleted is None else deleted
        return rows.select(*self.schema.names, is_deleted.alias(_DELETED))

    def _folded(self, versions: DataFrame) -> DataFrame:
        value_cols = [
            name for name in [*self.schema.names, _DELETED] if name not in self.keys
        ]
        latest_values = (F.max_by(name, _VERSION).alias(name) for name in value_cols)
        return versions.groupBy(*self.keys).agg(*latest_values).filter(~F.col(_DELETED))
