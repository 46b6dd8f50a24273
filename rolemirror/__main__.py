"""CLI entry point for ``python -m rolemirror`` and ``spark-submit``."""

import sys

from rolemirror.cli import main

if __name__ == "__main__":
    sys.exit(main())
