"""Shared CLI options and helpers that build objects from the parsed arguments."""

import argparse
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from txfeatures import schemas
from txfeatures.functions.clock import LOCAL_ZONE
from txfeatures.sinks.folders import PARTITION_GRANULARITIES, FileLayout
from txfeatures.sources.registry import Subject, open_live_subject

Args = argparse.Namespace
Action = Callable[[SparkSession, Args], None]
Option = Callable[[Any], Any]


class Command(NamedTuple):
    """A CLI subcommand named after its action, with the action's docstring as help text."""

    action: Action
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")

    def add_to(self, subparsers: Any) -> None:
        help_text = self.action.__doc__
        parser = subparsers.add_parser(self.name, help=help_text, description=help_text)
        parser.set_defaults(action=self.action, refuse=parser.error)
        for add_option in self.options:
            add_option(parser)


def command(*options: Option) -> Callable[[Action], Command]:
    return lambda action: Command(action, options)


def optional(flag: str, help_text: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    return optional(flag, help_text, required=True, **kwargs)


def mutually_exclusive(*options: Option) -> Option:
    def add_group(parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group(required=True)
        for add_option in options:
            add_option(group)

    return add_group


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


TOPIC_ADDRESS_HELP = "folder[?max_files=n] or kafka://host:port[/topic][?option=value]"
STORE_ADDRESS_HELP = "a folder or redis://host:port"

TOPIC = required("--topic", f"the transactions topic: {TOPIC_ADDRESS_HELP}")
REGISTRY = required(
    "--registry", "the registered schemas: a Parquet table or http://host:port"
)
CHECKPOINT = required("--checkpoint", "the job's own folder for its position and state")
ARCHIVE = required(
    "--archive",
    "the archive's parts: time folders or tables with source_file",
    nargs="+",
)
HISTORY = required("--history", "the root folder of the history")
HISTORY_TOPIC = required("--history-topic", f"the history topic: {TOPIC_ADDRESS_HELP}")
LAYOUT = (
    optional(
        "--depth",
        "the finest folder (default: minute)",
        choices=PARTITION_GRANULARITIES,
        default="minute",
    ),
    optional("--max-records", "close a file at this many rows", type=int, default=0),
    optional(
        "--zone", "the folders' time zone (default: %(default)s)", default=LOCAL_ZONE
    ),
)


def layout_from_args(args: Args) -> FileLayout:
    return FileLayout(args.depth, args.max_records, args.zone)


def subject_from_args(
    spark: SparkSession, args: Args, topic: str = schemas.TRANSACTIONS_TOPIC
) -> Subject:
    return open_live_subject(spark, args.registry, topic)


def write_or_show(df: DataFrame, output_path: str | None) -> None:
    """Write ``df`` to a new Parquet directory, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
