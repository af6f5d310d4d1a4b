"""CLI entry point for `python -m cardmill` and spark-submit."""

import sys

from cardmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
