"""Commands that run batch jobs and plans."""

import argparse
import inspect
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txfeatures import fs
from txfeatures.audits.archive import find_duplicates
from txfeatures.cli import options
from txfeatures.cli.options import (
    Args,
    command,
    write_or_show,
    layout_from_args,
    optional,
    required,
)
from txfeatures.functions.buckets import bucket_at
from txfeatures.jobs import backfill as backfills
from txfeatures.jobs import upkeep
from txfeatures.jobs.erasure import erase_users
from txfeatures.plans.catalog import PLANS
from txfeatures.schemas import HISTORY_SCHEMA, TRANSACTIONS_TOPIC
from txfeatures.sinks.folders import FileLayout
from txfeatures.sinks.history import History
from txfeatures.sinks.store import open_store
from txfeatures.sinks.tables import save_catalog_table
from txfeatures.sources.archive import (
    read_archive,
    read_archive_with_merged_schema,
    scan_buckets,
)
from txfeatures.sources.tables import read_parquet_recursive
from txfeatures.sources.topics import open_topic

_BUCKET_FORMAT = "YYYY-MM-DD/HH/MM"
_OUTPUT_ROOT_OPTION = required("--output", "a root folder apart from the archive")
_RESULT_OUTPUT_OPTION = optional(
    "--output", "write the result to this new folder instead of showing it"
)

# Parsers for plan settings, keyed by the type of the setting's default value.
_PARSERS = {
    date: date.fromisoformat,
    bool: {"True": True, "False": False}.__getitem__,
    int: int,
    float: float,
    str: str,
}


def _date_option(flag: str, help_text: str) -> options.Option:
    return required(flag, help_text, type=date.fromisoformat, metavar="YYYY-MM-DD")


def _check_no_archive_overlap(
    spark: SparkSession, args: Args, output_path: str
) -> None:
    if any(
        fs.overlaps(spark, archive_path, output_path) for archive_path in args.archive
    ):
        args.refuse(f"{output_path} overlaps the archive")


def _read_archive_with_overlap_check(
    spark: SparkSession, args: Args, output_path: str
) -> DataFrame:
    _check_no_archive_overlap(spark, args, output_path)
    return read_archive(spark, *args.archive)


def _open_daily_history(spark: SparkSession, args: Args) -> History:
    return History(spark, args.history, FileLayout("day"))


@command(options.ARCHIVE, options.HISTORY, *options.LAYOUT)
def backfill(spark: SparkSession, args: Args) -> None:
    """Recompute the full history, mirroring the archive's partition layout."""
    history = History(spark, args.history, layout_from_args(args))
    backfills.backfill_all(
        _read_archive_with_overlap_check(spark, args, args.history), history
    )


@command(
    options.ARCHIVE,
    options.HISTORY,
    optional(
        "--stored",
        "first take in these files of an earlier consumer, unless that was done",
    ),
)
def merge(spark: SparkSession, args: Args) -> None:
    """Merge a full backfill into the history, preserving facts that are not in the archive."""
    archive_df = _read_archive_with_overlap_check(spark, args, args.history)
    history = _open_daily_history(spark, args)
    if args.stored:
        history.take_in(read_parquet_recursive(spark, args.stored, HISTORY_SCHEMA))
    backfills.merge_backfill(archive_df, history)


@command(options.HISTORY)
def fold(spark: SparkSession, args: Args) -> None:
    """Compact the history's corrections into its backfill to reduce read cost."""
    _open_daily_history(spark, args).fold()


@command(
    options.ARCHIVE,
    options.HISTORY,
    _date_option("--first", "the first local day to replace"),
    _date_option("--last", "the last local day to replace"),
)
def backfill_days(spark: SparkSession, args: Args) -> None:
    """Recompute a date range of the history, leaving other days unchanged."""
    archive_df = _read_archive_with_overlap_check(spark, args, args.history)
    backfills.backfill_days(
        archive_df, _open_daily_history(spark, args), args.first, args.last
    )


@command(
    options.ARCHIVE,
    options.HISTORY,
    _date_option("--day", "the archive's new day folder"),
    _RESULT_OUTPUT_OPTION,
)
def backfill_new_day(spark: SparkSession, args: Args) -> None:
    """Add one day of archive files to the history and list the entries that changed."""
    archive_df = _read_archive_with_overlap_check(spark, args, args.history)
    write_or_show(
        backfills.backfill_new_day(
            archive_df, _open_daily_history(spark, args), args.day
        ),
        args.output,
    )


@command(
    options.ARCHIVE,
    _OUTPUT_ROOT_OPTION,
    optional(
        "--rows-per-file",
        "the largest file size",
        type=int,
        default=upkeep.ROWS_PER_FILE,
    ),
)
def compact(spark: SparkSession, args: Args) -> None:
    """Compact the archive into a few large files per day."""
    upkeep.compact(
        _read_archive_with_overlap_check(spark, args, args.output),
        args.output,
        args.rows_per_file,
    )


@command(options.ARCHIVE, _OUTPUT_ROOT_OPTION)
def dedupe(spark: SparkSession, args: Args) -> None:
    """Write a deduplicated copy of the archive."""
    upkeep.write_clean_archive(
        _read_archive_with_overlap_check(spark, args, args.output), args.output
    )


@command(
    options.TOPIC,
    options.REGISTRY,
    options.ARCHIVE,
    _OUTPUT_ROOT_OPTION,
    required("--first", "the first bucket to repair", metavar=_BUCKET_FORMAT),
    required(
        "--last",
        "the last bucket; a running archiver must be past it",
        metavar=_BUCKET_FORMAT,
    ),
)
def repair(spark: SparkSession, args: Args) -> None:
    """Recover transactions missing from the archive before they expire from the topic."""
    _check_no_archive_overlap(spark, args, args.output)
    records_df = open_topic(spark, args.topic, TRANSACTIONS_TOPIC).read()
    in_range_df = records_df.filter(
        bucket_at(F.unix_millis("record_ts")).between(args.first, args.last)
    )
    archive_scans = (
        scan_buckets(spark, archive_path, args.first, args.last)
        for archive_path in args.archive
    )
    archive_df = reduce(DataFrame.unionByName, archive_scans).drop("bucket")
    upkeep.restore_missing(
        in_range_df, options.subject_from_args(spark, args), archive_df, args.output
    )


@command(options.ARCHIVE, _OUTPUT_ROOT_OPTION, *options.LAYOUT)
def refile(spark: SparkSession, args: Args) -> None:
    """Rewrite the archive, partitioned by transaction time in the given time zone."""
    archive_df = _read_archive_with_overlap_check(spark, args, args.output)
    upkeep.repartition_by_local_time(archive_df, args.output, layout_from_args(args))


@command(
    required("--keys", "a Parquet table whose one column holds the users' ids as text"),
    options.ARCHIVE,
    options.HISTORY,
    required("--store", f"the key-value store: {options.STORE_ADDRESS_HELP}"),
    _OUTPUT_ROOT_OPTION,
    *options.LAYOUT,
)
def erase(spark: SparkSession, args: Args) -> None:
    """Delete users from the store, and rewrite the archive and the history without them."""
    _check_no_archive_overlap(spark, args, args.output)
    if fs.overlaps(spark, args.history, args.output):
        args.refuse(f"{args.output} overlaps the history")
    archive_df = read_archive_with_merged_schema(spark, *args.archive)
    history = History(spark, args.history, layout_from_args(args))
    store = open_store(spark, args.store)
    erase_users(spark.read.parquet(args.keys), archive_df, history, store, args.output)


@command(
    optional("statement", "a query on the views transactions and history"),
    options.ARCHIVE,
    optional("--history", "the root folder of the history"),
    _RESULT_OUTPUT_OPTION,
)
def sql(spark: SparkSession, args: Args) -> None:
    """Query the archive and the history with Spark SQL."""
    read_archive(spark, *args.archive).createOrReplaceTempView("transactions")
    if args.history:
        History(spark, args.history, view="history").refresh_view()
    write_or_show(spark.sql(args.statement), args.output)


@command(
    options.ARCHIVE,
    required("--tables", "the folder that holds the files of named tables"),
    optional(
        "--name",
        "the name of the table (default: %(default)s)",
        default="audited_archive",
    ),
    _RESULT_OUTPUT_OPTION,
)
def audit_duplicates(spark: SparkSession, args: Args) -> None:
    """Load the archive into a catalog table and report duplicate (user, timestamp) keys."""
    table_df = save_catalog_table(
        _read_archive_with_overlap_check(spark, args, args.tables),
        args.tables,
        args.name,
    )
    write_or_show(find_duplicates(table_df), args.output)


def _add_plans_epilog(parser: argparse.ArgumentParser) -> None:
    lines = ["plans, with the defaults of their settings:"]
    for name, plan_fn in PLANS.items():
        settings = "".join(
            f" {key}={value}" for key, value in _get_plan_defaults(name).items()
        )
        lines += [
            f"  {name}{settings}",
            f"      {inspect.getdoc(plan_fn).splitlines()[0]}",
        ]
    parser.epilog, parser.formatter_class = (
        "\n".join(lines),
        argparse.RawDescriptionHelpFormatter,
    )


@command(
    optional("name", "one of the plans below", choices=PLANS, metavar="PLAN"),
    optional(
        "settings",
        "settings that differ from the defaults",
        nargs="*",
        metavar="KEY=VALUE",
    ),
    required("--data", "the folder of tables"),
    _RESULT_OUTPUT_OPTION,
    _add_plans_epilog,
)
def plan(spark: SparkSession, args: Args) -> None:
    """Run one plan, such as a report, an audit or a model, over a folder of tables."""
    defaults = _get_plan_defaults(args.name)
    try:
        raw_settings = dict(map(options.setting, args.settings))
        settings = {
            key: _PARSERS[type(defaults[key])](value)
            for key, value in raw_settings.items()
        }
    except (KeyError, ValueError) as error:
        args.refuse(
            f"bad setting ({error}); {args.name} takes: {', '.join(defaults) or 'none'}"
        )
    write_or_show(PLANS[args.name](spark, args.data, **settings), args.output)


def _get_plan_defaults(plan_name: str) -> dict[str, object]:
    parameters = inspect.signature(PLANS[plan_name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


COMMANDS = (
    backfill,
    merge,
    backfill_days,
    backfill_new_day,
    fold,
    compact,
    dedupe,
    repair,
    refile,
    erase,
    sql,
    audit_duplicates,
    plan,
)
