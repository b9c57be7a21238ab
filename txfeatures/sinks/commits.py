"""Idempotent appends stored as numbered Parquet directories, written once per label."""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from txfeatures import fs
from txfeatures.schemas import build_schema
from txfeatures.sources.tables import empty_table

_COMMIT_DIR_PATTERN = re.compile(r"commit=([0-9]{10})_(.+)")


class Commit(NamedTuple):
    number: int
    label: str

    @property
    def folder(self) -> str:
        return f"commit={self.number:010d}_{self.label}"


def commit_number() -> Column:
    """Extract the commit number from the ``commit`` column returned by ``CommitLog.scan``."""
    return F.substring("commit", 1, 10).cast("long")


class CommitLog:
    """A log of appends under ``root``. Once an instance writes, it must remain the only writer.

    Each commit is staged in a hidden directory and published with a single rename, so readers never
    see partial writes. A micro-batch is retried with the same label if its job stopped before
    checkpointing. The label is an idempotency key: published writes are skipped and others redone.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._written: deque[Commit] = deque()
        self._known: dict[str, Commit] | None = None

    def commit_for(self, label: str) -> Commit:
        """Return the existing commit for ``label``, or a new one with the next number."""
        commits_by_label = self._listed()
        latest = next(reversed(commits_by_label.values()), None)
        return commits_by_label.get(
            label, Commit(latest.number + 1 if latest else 0, label)
        )

    def write(
        self, commit: Commit, df: DataFrame, partition_cols: Sequence[str] = ()
    ) -> None:
        self._known = self._listed()
        if commit.label in self._known:
            # A stateful stream only saves its state if the batch is evaluated.
            df.write.format("noop").mode("append").save()
            return
        staging_path = f"{self.root}/.{commit.label}"
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(staging_path, "overwrite", list(partition_cols) or None)
        fs.move(self.spark, staging_path, self._path(commit))
        self._known[commit.label] = commit
        self._written.append(commit)

    def append(self, df: DataFrame, label: str) -> None:
        self.write(self.commit_for(label), df)

    def mark(self, label: str) -> None:
        """Create an empty marker commit."""
        fs.make_dirs(self.spark, self._path(self.commit_for(label)))
        self._known = None

    def has(self, label: str) -> bool:
        return label in self._listed()

    def is_new(self) -> bool:
        """Return whether the log has no commits yet."""
        return not self._listed()

    def newest_first(self, before: str | None = None) -> Iterator[Commit]:
        """Iterate over commits newest first, optionally only those preceding the label ``before``."""
        commits_by_label = self._listed()
        cutoff = commits_by_label.get(before)
        return (
            commit
            for commit in reversed(commits_by_label.values())
            if not cutoff or commit < cutoff
        )

    def labelled(self, predicate: Callable[[str], bool]) -> list[Commit]:
        """Return the commits whose label matches ``predicate``, oldest first."""
        return [commit for label, commit in self._listed().items() if predicate(label)]

    def scan(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read ``commits`` (all by default), including the ``commit`` partition column."""
        schema = build_schema(self.schema, commit=StringType())
        paths = [
            self._path(c) for c in (self.newest_first() if commits is None else commits)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        )

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        return self.scan(commits).select(*self.schema.names)

    def discard_own(self, below: int) -> None:
        """Delete commits written by this instance whose number is less than ``below``."""
        while self._written and self._written[0].number < below:
            commit = self._written.popleft()
            self._listed().pop(commit.label)
            fs.delete_path(self.spark, self._path(commit))

    def _listed(self) -> dict[str, Commit]:
        """Return all commits in order, keyed by label. Writers cache them to avoid listing per batch."""
        if self._known is not None:
            return self._known
        matches = (
            _COMMIT_DIR_PATTERN.fullmatch(name)
            for name in fs.list_dir(self.spark, self.root)
        )
        return {match[2]: Commit(int(match[1]), match[2]) for match in matches if match}

    def _path(self, commit: Commit) -> str:
        return f"{self.root}/{commit.folder}"
