"""Command-line interface that exposes every job and report, with its parameters as options."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

import latchlog
from latchlog.cli import batch, streams
from latchlog.session import build_session
from latchlog.storage.workspace import scratch_scope


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("latchlog", description=latchlog.__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has said so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    return parser
