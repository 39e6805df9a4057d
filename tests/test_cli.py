"""Tests for the CLI: help output, option parsing and running a streaming job."""

import datetime as dt
import json
import shlex
import signal
import subprocess
import sys

import pytest

from latchlog.cli import build_parser, streams
from latchlog.registry import QUERIES
from tests.support import parse_utc, write_rows


def test_every_query_and_job_prints_help(capsys):
    parser = build_parser()
    for command, names in (("run", QUERIES), ("stream", streams.JOBS)):
        for args in ([command], *([command, name] for name in names)):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
            assert " ".join(args) in capsys.readouterr().out


def test_query_parameters_are_parsed_as_typed_options():
    command_line = "run country_hops --data tables --within 90m"
    assert build_parser().parse_args(command_line.split()).within == dt.timedelta(
        minutes=90
    )


def test_module_entry_point_echoes_topic_to_console(spark, tmp_path):
    message = dict(
        topic="t",
        partition_no=0,
        produced_at=parse_utc("2026-01-01"),
        msg_value=b"hello",
    )
    write_rows(tmp_path / "in/messages.parquet", "topic_messages", [message])
    command_line = "stream topic-echo --messages in --output console --tag MSG --checkpoint progress --once"
    command = [
        sys.executable,
        "-m",
        "latchlog",
        "--master",
        "local[1]",
        *command_line.split(),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0
    assert "MSG> Processed: hello\n" in result.stdout + result.stderr
