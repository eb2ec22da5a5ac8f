"""CLI entry point for ``python -m changefold`` and ``spark-submit``."""

import sys

from changefold.cli import main

if __name__ == "__main__":
    sys.exit(main())
