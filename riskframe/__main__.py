"""CLI entry point. Run with `python -m riskframe` or pass this script to `spark-submit`."""

import sys

from riskframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
