"""CLI entry point for `python -m lagline` and `spark-submit`."""

import sys

from lagline.cli import main

if __name__ == "__main__":
    sys.exit(main())
