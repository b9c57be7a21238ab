"""Command-line interface, run as ``python -m txfeatures COMMAND`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

import txfeatures
from txfeatures.cli import batch, streams
from txfeatures.cli.options import setting
from txfeatures.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txfeatures", description=txfeatures.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting",
        action="append",
        type=setting,
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txfeatures").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf or ())
    )
    args.action(spark, args)
