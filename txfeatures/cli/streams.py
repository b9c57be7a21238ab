"""CLI commands for streaming jobs, which run until stopped or, with --once, until caught up."""

from pyspark.sql import DataFrame, SparkSession

from txfeatures import schemas
from txfeatures.cli import options
from txfeatures.cli.options import (
    Args,
    command,
    layout_from_args,
    mutually_exclusive,
    optional,
    required,
    subject_from_args,
)
from txfeatures.jobs.backfill import backfill_all
from txfeatures.sinks.commits import CommitLog
from txfeatures.sinks.history import REPLAY, History
from txfeatures.sinks.store import TableStore, open_store
from txfeatures.sources.archive import read_archive
from txfeatures.sources.registry import Subject
from txfeatures.sources.tables import read_parquet, stream_parquet
from txfeatures.sources.topics import open_topic
from txfeatures.streaming import files
from txfeatures.streaming import history as streamed
from txfeatures.streaming.consumers import Consumers
from txfeatures.streaming.dedupe import start_dedupe
from txfeatures.streaming.live import start_changelog, start_counts, start_store_sink
from txfeatures.streaming.publish import start_publisher
from txfeatures.streaming.runner import Run, await_termination
from txfeatures.streaming.seed import Seed
from txfeatures.streaming.takeover import get_committed_offsets


def _trigger_options(every: str) -> tuple[options.Option, ...]:
    return (
        options.CHECKPOINT,
        optional(
            "--every", f"the time between batches (default: {every})", default=every
        ),
        optional("--once", "work off what has arrived, then end", action="store_true"),
    )


_DEFAULT_TRIGGER_INTERVAL = "1 second"
_DEFAULT_TRIGGER_OPTIONS = _trigger_options(_DEFAULT_TRIGGER_INTERVAL)
_ROTATION_TRIGGER_OPTIONS = _trigger_options(files.ROTATION_INTERVAL)
_SOURCE_OPTIONS = (
    options.TOPIC,
    options.REGISTRY,
    optional(
        "--take-over",
        "start at the positions that GROUP has saved in the Parquet table OFFSETS",
        nargs=2,
        metavar=("GROUP", "OFFSETS"),
    ),
)
_SEED_OPTION = optional(
    "--seed",
    "count on from ARCHIVE, which covers the time up to CUTOFF_MILLIS",
    nargs=2,
    metavar=("ARCHIVE", "CUTOFF_MILLIS"),
)
_ARCHIVE_OUTPUT_OPTION = required("--archive", "the root folder of the archive")
_QUARANTINE_OPTION = required(
    "--quarantine", "the folder for records that do not decode"
)
_STORE_HELP = f"the key-value store: {options.STORE_ADDRESS_HELP}"
_CHANGELOG_HELP = f"the live topic: {options.TOPIC_ADDRESS_HELP}"


def _build_run_config(args: Args) -> Run:
    return Run(args.checkpoint, None if args.once else args.every)


def _read_source(spark: SparkSession, args: Args) -> tuple[DataFrame, Subject]:
    starting_offsets = None
    if args.take_over:
        group_id, offsets_path = args.take_over
        starting_offsets = get_committed_offsets(
            read_parquet(spark, offsets_path, schemas.CONSUMER_OFFSET), group_id
        )
    records = open_topic(spark, args.topic, schemas.TRANSACTIONS_TOPIC).stream(
        starting_offsets
    )
    return records, subject_from_args(spark, args)


def _load_seed(spark: SparkSession, args: Args) -> Seed | None:
    return (
        Seed(read_archive(spark, args.seed[0]), int(args.seed[1]))
        if args.seed
        else None
    )


@command(
    required("--submissions", "the Parquet file or growing folder of submissions"),
    options.TOPIC,
    options.REGISTRY,
    mutually_exclusive(
        optional("--rejected", "the folder for invalid submissions"),
        optional("--strict", "fail on an invalid submission", action="store_true"),
    ),
    *_DEFAULT_TRIGGER_OPTIONS,
)
def publish(spark: SparkSession, args: Args) -> None:
    """Validate submissions and publish them to the transactions topic, keyed by user."""
    submissions = stream_parquet(spark, args.submissions, schemas.SUBMISSION_SCHEMA)
    topic = open_topic(spark, args.topic, schemas.TRANSACTIONS_TOPIC)
    rejected_sink = (
        None
        if args.strict
        else CommitLog(spark, args.rejected, schemas.SUBMISSION_SCHEMA).append
    )
    await_termination(
        start_publisher(
            submissions,
            subject_from_args(spark, args),
            topic,
            _build_run_config(args),
            rejected_sink,
        )
    )


@command(
    *_SOURCE_OPTIONS,
    _ARCHIVE_OUTPUT_OPTION,
    _QUARANTINE_OPTION,
    *options.LAYOUT,
    *_ROTATION_TRIGGER_OPTIONS,
)
def archive(spark: SparkSession, args: Args) -> None:
    """Persist every transaction in date, hour and minute folders."""
    source = _read_source(spark, args)
    run_config = _build_run_config(args).part("archive")
    await_termination(
        files.start_archive(
            *source, args.archive, run_config, layout_from_args(args), args.quarantine
        )
    )


@command(
    *_SOURCE_OPTIONS,
    required("--output", "the folder for the distinct transactions"),
    *_ROTATION_TRIGGER_OPTIONS,
)
def distinct(spark: SparkSession, args: Args) -> None:
    """Persist each transaction once, however often it is resent."""
    await_termination(
        start_dedupe(*_read_source(spark, args), args.output, _build_run_config(args))
    )


@command(
    *_SOURCE_OPTIONS,
    mutually_exclusive(
        optional("--changelog", _CHANGELOG_HELP), optional("--store", _STORE_HELP)
    ),
    _SEED_OPTION,
    *_DEFAULT_TRIGGER_OPTIONS,
)
def live(spark: SparkSession, args: Args) -> None:
    """Keep each user's count current, on the live topic or straight in the store."""
    source = _read_source(spark, args)
    run_config = _build_run_config(args)
    seed = _load_seed(spark, args)
    if args.store:
        await_termination(
            start_counts(*source, open_store(spark, args.store), run_config, seed)
        )
    else:
        changelog = open_topic(spark, args.changelog, schemas.LIVE_TOPIC)
        await_termination(start_changelog(*source, changelog, run_config, seed))


@command(
    required("--changelog", _CHANGELOG_HELP),
    required("--store", _STORE_HELP),
    optional(
        "--snapshot",
        "a Parquet table of keys and values to start a new folder store from",
    ),
    *_DEFAULT_TRIGGER_OPTIONS,
)
def live_store(spark: SparkSession, args: Args) -> None:
    """Apply the live topic to the key-value store."""
    store = open_store(spark, args.store)
    if args.snapshot:
        if not isinstance(store, TableStore):
            args.refuse("--snapshot needs a folder store")
        store.load(read_parquet(spark, args.snapshot, schemas.STORE_ENTRY_SCHEMA))
    changelog = open_topic(spark, args.changelog, schemas.LIVE_TOPIC).stream()
    await_termination(start_store_sink(changelog, store, _build_run_config(args)))


@command(
    *_SOURCE_OPTIONS,
    mutually_exclusive(
        optional(
            "--history-topic", f"publish to this topic: {options.TOPIC_ADDRESS_HELP}"
        ),
        optional("--history", "write straight to the history under this root"),
    ),
    optional(
        "--delay-millis", "the tolerance for disorder (default: 0)", type=int, default=0
    ),
    optional("--late", "a folder for the records that are dropped as late"),
    _SEED_OPTION,
    *options.LAYOUT,
    *_ROTATION_TRIGGER_OPTIONS,
)
def history(spark: SparkSession, args: Args) -> None:
    """Compute each transaction's count as of its own time."""
    if args.history:
        sink = History(spark, args.history, layout_from_args(args)).append
    else:
        topic = open_topic(spark, args.history_topic, schemas.HISTORY_TOPIC)
        sink = streamed.make_topic_sink(
            topic, subject_from_args(spark, args, schemas.HISTORY_TOPIC)
        )
    late_sink = (
        CommitLog(spark, args.late, streamed.LATE_RECORD).append if args.late else None
    )
    source = _read_source(spark, args)
    seed = _load_seed(spark, args)
    await_termination(
        streamed.start_history(
            *source, sink, _build_run_config(args), args.delay_millis, seed, late_sink
        )
    )


@command(
    options.HISTORY_TOPIC,
    options.REGISTRY,
    options.HISTORY,
    _QUARANTINE_OPTION,
    *options.LAYOUT,
    *_ROTATION_TRIGGER_OPTIONS,
)
def history_files(spark: SparkSession, args: Args) -> None:
    """Persist the history topic in date, hour and minute folders."""
    records = open_topic(spark, args.history_topic, schemas.HISTORY_TOPIC).stream()
    source = (records, subject_from_args(spark, args, schemas.HISTORY_TOPIC))
    run_config = _build_run_config(args)
    path = History(spark, args.history).topic_path
    layout = layout_from_args(args)
    await_termination(
        files.start_archive(
            *source, path, run_config.part("files"), layout, args.quarantine
        )
    )


@command(
    *_SOURCE_OPTIONS,
    _ARCHIVE_OUTPUT_OPTION,
    options.HISTORY,
    required("--store", _STORE_HELP),
    _QUARANTINE_OPTION,
    *options.LAYOUT,
    *_ROTATION_TRIGGER_OPTIONS,
    optional(
        "--live-every",
        "--every for the live count (default: %(default)s)",
        default=_DEFAULT_TRIGGER_INTERVAL,
    ),
)
def consumers(spark: SparkSession, args: Args) -> None:
    """Run the archive, the live count and the history side by side."""
    source = _read_source(spark, args)
    run_config = _build_run_config(args)
    layout = layout_from_args(args)
    history_table = History(spark, args.history, layout)
    store = open_store(spark, args.store)
    live_interval = None if args.once else args.live_every
    settings = (run_config, layout, live_interval, args.quarantine)
    with Consumers(
        *source, args.archive, history_table, store, *settings
    ) as consumer_jobs:
        await_termination(*consumer_jobs.start())


@command(
    *_SOURCE_OPTIONS,
    _ARCHIVE_OUTPUT_OPTION,
    options.HISTORY,
    _QUARANTINE_OPTION,
    *options.LAYOUT,
    options.CHECKPOINT,
)
def cycle(spark: SparkSession, args: Args) -> None:
    """Stream what has arrived into the archive and the history, then backfill from that archive."""
    source = _read_source(spark, args)
    run_config = Run(args.checkpoint)
    layout = layout_from_args(args)
    history_table = History(spark, args.history, layout)
    await_termination(
        files.start_archive(
            *source, args.archive, run_config.part("archive"), layout, args.quarantine
        ),
        streamed.start_history(
            *source, history_table.append, run_config.part("history")
        ),
    )
    backfill_all(read_archive(spark, args.archive), history_table)


@command(
    options.ARCHIVE,
    options.HISTORY_TOPIC,
    options.REGISTRY,
    options.HISTORY,
    optional(
        "--batch-rows",
        "the size of a step",
        type=int,
        default=streamed.REPLAY_BATCH_ROWS,
    ),
    options.CHECKPOINT,
)
def replay(spark: SparkSession, args: Args) -> None:
    """Backfill as a stream: correct the history and publish the counts of the whole archive."""
    topic = open_topic(spark, args.history_topic, schemas.HISTORY_TOPIC)
    publish_facts = streamed.make_topic_sink(
        topic, subject_from_args(spark, args, schemas.HISTORY_TOPIC)
    )

    def write_batch(facts: DataFrame, batch_label: str) -> None:
        # Write corrections first, so the published facts are already superseded when persisted.
        History(spark, args.history).correct(facts, batch_label, REPLAY)
        publish_facts(facts, batch_label)

    transactions = read_archive(spark, *args.archive)
    streamed.replay_archive(transactions, write_batch, args.checkpoint, args.batch_rows)


COMMANDS = (
    publish,
    archive,
    distinct,
    live,
    live_store,
    history,
    history_files,
    consumers,
    cycle,
    replay,
)
