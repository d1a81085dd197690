"""CLI entry point: run ``python -m spokeflow``, or submit this file with ``spark-submit``."""

import sys

from spokeflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
