"""CLI entry point for ``python -m latchlog`` and spark-submit."""

import sys

from latchlog.cli import main

if __name__ == "__main__":
    sys.exit(main())
