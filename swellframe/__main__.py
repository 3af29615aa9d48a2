"""CLI entry point for ``python -m swellframe`` and ``spark-submit``."""

import sys

from swellframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
