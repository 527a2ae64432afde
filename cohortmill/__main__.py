"""CLI entry point: ``python -m cohortmill`` or ``spark-submit cohortmill/__main__.py``."""

import sys

from cohortmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
