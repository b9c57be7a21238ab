"""Lifecycle management for the three concurrent consumers of the transactions topic."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txfeatures.sinks.folders import FileLayout
from txfeatures.sinks.history import History
from txfeatures.sinks.store import Store
from txfeatures.sources.registry import Subject
from txfeatures.streaming.files import start_archive
from txfeatures.streaming.history import start_history
from txfeatures.streaming.live import start_counts
from txfeatures.streaming.runner import Run


class Consumers:
    """Starts and stops ``archive``, ``history`` and ``live``, together or individually.

    Each consumer has its own checkpoint, so it can lag, stop or restart independently.
    ``live_every`` gives the live count a shorter trigger interval than the file sinks. When used
    as a context manager, it stops any active queries on exit.
    """

    def __init__(
        self,
        records: DataFrame,
        subject: Subject,
        archive_path: str,
        history: History,
        store: Store,
        run: Run,
        archive_layout: FileLayout = FileLayout(),
        live_every: str | None = None,
        quarantine: str | None = None,
    ):
        source_args = (records, subject)
        live_run = replace(run, every=live_every or run.every)
        archive_starter = partial(start_archive, *source_args, archive_path)
        self._starters: dict[str, Callable[[], StreamingQuery]] = {
            "archive": partial(
                archive_starter, run.part("archive"), archive_layout, quarantine
            ),
            "history": partial(
                start_history, *source_args, history.append, run.part("history")
            ),
            "live": partial(start_counts, *source_args, store, live_run.part("live")),
        }
        self.queries: dict[str, StreamingQuery] = {}

    def start(self, *names: str) -> list[StreamingQuery]:
        """Start the named consumers (default: all) from their checkpoints, skipping active ones."""
        names = names or tuple(self._starters)
        for name in names:
            if name not in self.queries or not self.queries[name].isActive:
                self.queries[name] = self._starters[name]()
        return [self.queries[name] for name in names]

    def stop(self, *names: str) -> None:
        """Stop the named consumers (default: all)."""
        for name in names or tuple(self.queries):
            self.queries[name].stop()

    def __enter__(self) -> "Consumers":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()
