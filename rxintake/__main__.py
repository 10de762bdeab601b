"""CLI entry point for ``python -m rxintake`` and ``spark-submit``."""

import sys

from rxintake.cli import main

if __name__ == "__main__":
    sys.exit(main())
