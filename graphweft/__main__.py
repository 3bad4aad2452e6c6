"""CLI entry point for ``python -m graphweft`` and spark-submit."""

import sys

from graphweft.cli import main

if __name__ == "__main__":
    sys.exit(main())
