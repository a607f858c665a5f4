"""Command-line interface. Each command's options are derived from its signature in :mod:`waypulse.commands`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from waypulse.commands import COMMANDS
from waypulse.functions.time import parse_duration, parse_time
from waypulse.jobs.catalog import SqlError
from waypulse.plans.registry import discover_queries, get_parameter_parsers
from waypulse.session import build_session, tune_shuffle_partitions
from waypulse.sources.schemas import TABLE_SCHEMAS


def parse_bound(text: str) -> datetime | timedelta:
    """Parse a time range bound: a timestamp, or a lookback duration such as ``90s``, ``15m``, ``6h`` or ``7d``."""
    return parse_duration(text) if text[-1:].islower() else parse_time(text)


def parse_pair(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


_POSITIONAL_ARGS = {
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "a query; 'list' shows them all",
    },
    "table": {
        "choices": sorted(TABLE_SCHEMAS),
        "metavar": "TABLE",
        "help": "a table of the data folder",
    },
    "texts": {
        "nargs": "+",
        "metavar": "SQL",
        "help": "statements or queries, run in order",
    },
    "text": {"help": "the text to look for"},
}
_OPTIONS = {
    "data": {"help": "the folder that holds the input tables as <name>.parquet"},
    "output": {"help": "where to write"},
    "store": {"help": "the location of the store"},
    "base": {"help": "a data folder whose tables the store starts out with"},
    "log_folder": {
        "help": "a folder tree of log files, instead of the table task_log_files"
    },
    "index": {"help": "the folder that index-map has written"},
    "buckets": {"type": int, "help": "into how many buckets to divide each table"},
    "file_format": {"choices": ["parquet", "csv", "json"]},
    "schema": {"help": "the schema in Spark's catalog"},
    "as_of": {"type": parse_time, "help": "the time to treat as the present"},
    "start": {
        "type": parse_bound,
        "help": "the start of the range: a time, or a duration ago such as 6h",
    },
    "end": {
        "type": parse_bound,
        "help": "the end of the range: a time, or a duration ago",
    },
    "score_from": {
        "type": parse_time,
        "help": "train on the readings before this time and score the rest",
    },
    "created_before": {
        "type": parse_time,
        "help": "retire the roads created before this time",
    },
    "road_ids": {"type": int, "nargs": "+", "help": "retire these roads"},
    "limit": {"type": int, "help": "at most this many rows, roads or messages"},
    "parameters": {
        "type": parse_pair,
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "the query's own parameters",
    },
    "labels": {"type": parse_pair, "nargs": "+", "metavar": "NAME=VALUE"},
    "label_patterns": {"type": parse_pair, "nargs": "+", "metavar": "NAME=PATTERN"},
    "contains": {"nargs": "+", "help": "texts that the line must contain"},
    "line_patterns": {
        "nargs": "+",
        "help": "patterns that must match somewhere in the line",
    },
    "endings": {"nargs": "+", "help": "search only files with these endings"},
    "by": {"help": "the label whose values become the series"},
    "job": {"help": "a pattern for the whole job label"},
    "component": {"help": "a pattern for the whole component label"},
    "stage": {"help": "a pattern for the whole stage label"},
    "line": {"help": "a pattern that must match somewhere in the line"},
    "period": {
        "type": parse_duration,
        "help": "how far back from the present to go, such as 6h",
    },
    "step": {"type": parse_duration, "help": "the time between two points of a series"},
    "window": {
        "type": parse_duration,
        "help": "the time that each point looks back on",
    },
    "providers": {"help": "a JSON file that describes the live providers"},
    "quota": {"type": int, "help": "make at most this many calls to each provider"},
    "kafka": {"help": "Kafka bootstrap servers"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "batch_size": {
        "type": int,
        "help": "at most this many files, or Kafka records, in a batch",
    },
    "from_latest": {
        "action": "store_true",
        "help": "skip the messages that exist at the first start",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command. Parameters without a default become required options."""
    parser = argparse.ArgumentParser(
        "waypulse", description="Road, traffic, weather and log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option, parameter in list(inspect.signature(command).parameters.items())[
            1:
        ]:
            if option in _POSITIONAL_ARGS:
                subparser.add_argument(option, **_POSITIONAL_ARGS[option])
            else:
                flag = "--" + option.replace("_", "-")
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code, creating a Spark session if ``spark`` is not provided."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in sorted(discover_queries().items()):
            print(
                f"{name:32}{query.__doc__}",
                *(f"[{parameter}]" for parameter in get_parameter_parsers(query)),
            )
        return 0
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("waypulse").setLevel(logging.INFO)
    spark = spark or build_session()
    tune_shuffle_partitions(
        spark, options.get("data") or options.get("log_folder") or options.get("store")
    )
    try:
        return command(spark, **options) or 0
    except (SqlError, FileExistsError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
