"""CLI entry point for `python -m stallbook` or `spark-submit stallbook/__main__.py`."""

import sys

from stallbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
