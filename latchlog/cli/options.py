"""Shared CLI options, and helpers that derive options from function signatures."""

import datetime as dt
import inspect
import pkgutil
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from latchlog.operators.rules import Rule, load_rules
from latchlog.sinks.kinesis import DEFAULT_BATCH_SIZE, Publisher
from latchlog.sinks.rehearsal import FileKinesisService
from latchlog.sources.jdbc import Connection
from latchlog.sources.kafka import BrokerConfig
from latchlog.sources.shards import aws_client
from latchlog.storage.folder import Folder

KINESIS, KAFKA = "kinesis://", "kafka://"
_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> dt.timedelta:
    """Parse a duration such as 90s, 15m, 24h or 7d."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ArgumentTypeError(f"{text!r} is no span like 90s, 15m, 24h or 7d")
    return dt.timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def properties(path: str) -> dict[str, str]:
    """Read key=value properties from a file, so that secrets stay off the command line."""
    lines = (line.strip() for line in Path(path).read_text("utf-8").splitlines())
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}


# Keyword arguments to add_argument for each supported parameter type.
_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    dt.date: {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    dt.timedelta: {"type": duration, "metavar": "SPAN"},
    Sequence[str]: {"nargs": "*"},
    Sequence[Rule]: {
        "type": load_rules,
        "help": "standard, strict or a JSON file of rules",
    },
}
_ARGPARSE_KWARGS_BY_TYPE |= {
    type_ | None: _ARGPARSE_KWARGS_BY_TYPE[type_] for type_ in (str, dt.date)
}


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters that have a default value and a supported type annotation."""
    parameters = inspect.signature(function).parameters.values()
    return [
        p
        for p in parameters
        if p.default is not p.empty and p.annotation in _ARGPARSE_KWARGS_BY_TYPE
    ]


def add_command(
    subparsers: Any, name: str, function: Callable, handler: Callable
) -> ArgumentParser:
    """Add a subcommand, deriving help and options from ``function``'s docstring and signature.

    ``handler`` is called with the Spark session and the parsed options.
    """
    description = inspect.getdoc(function).replace("``", "")
    parser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    for param in _get_cli_parameters(function):
        help_text = (
            f"default: {param.default}" if param.default not in (None, False) else None
        )
        kwargs = {
            "default": param.default,
            "help": help_text,
            **_ARGPARSE_KWARGS_BY_TYPE[param.annotation],
        }
        parser.add_argument(f"--{param.name.replace('_', '-')}", **kwargs)
    parser.set_defaults(command=handler)
    return parser


def get_function_kwargs(function: Callable, options: Namespace) -> dict[str, Any]:
    return {
        param.name: getattr(options, param.name)
        for param in _get_cli_parameters(function)
    }


def add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=20, help="or print this many"
    )


def save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.show, truncate=False)


def add_broker_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--security", default="PLAINTEXT", help="the protocol, such as SSL"
    )
    parser.add_argument(
        "--client-settings",
        metavar="FILE",
        type=properties,
        default={},
        help="further Kafka client properties, such as ssl.truststore.location",
    )


def build_brokers(address: str, options: Namespace) -> BrokerConfig:
    return BrokerConfig(
        address.removeprefix(KAFKA), options.security, options.client_settings
    )


def add_client_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--region", help="of the record stream; default: the environment's"
    )
    parser.add_argument(
        "--client",
        metavar="MODULE:FUNCTION",
        type=pkgutil.resolve_name,
        default=aws_client,
        help="makes the record stream's client for a region; default: by boto3",
    )


def build_client_factory(options: Namespace) -> Callable[[], Any]:
    return partial(options.client, options.region)


def add_publisher_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stream", required=True, help=f"{KINESIS}NAME, or a folder to rehearse"
    )
    parser.add_argument(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, help="at most 500"
    )
    parser.add_argument("--dry-run", action="store_true", help="send nothing")


def build_publisher(spark: SparkSession, options: Namespace) -> Publisher:
    if options.stream.startswith(KINESIS):
        name = options.stream.removeprefix(KINESIS)
        client_factory = build_client_factory(options)
    else:
        name = options.stream
        client_factory = FileKinesisService(Folder(spark, options.stream).uri).connect
    return Publisher(name, client_factory, options.batch_size, options.dry_run)


def add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", default="customers", help="default: customers")
    parser.add_argument(
        "--driver", metavar="CLASS", help="the JDBC class that serves the URL"
    )
    parser.add_argument(
        "--credentials",
        metavar="FILE",
        type=properties,
        default={},
        help="a file with the lines user=... and password=...",
    )


def build_connection(url: str, options: Namespace) -> Connection:
    credentials = options.credentials
    return Connection(
        url, options.driver, credentials.get("user"), credentials.get("password")
    )
