"""Run a corpus query over a folder of tables: ``python -m latchlog.llm QUERY --data FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from latchlog.cli import options as shared
from latchlog.llm import queries
from latchlog.session import build_session
from latchlog.storage.workspace import scratch_scope


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        "latchlog.llm", description=queries.__doc__.replace("``", "")
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has said so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in queries.QUERIES.items():
        subparser = shared.add_command(subparsers, name, query, query)
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="holds NAME.parquet"
        )
        shared.add_result_options(subparser)
    args = parser.parse_args(argv)
    with scratch_scope():
        result = args.command(spark or build_session(master=args.master), args.data)
        shared.save_or_show(result, args)


if __name__ == "__main__":
    main()
