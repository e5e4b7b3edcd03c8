"""Entry point for ``python -m gramloom`` and for ``spark-submit``."""

import sys

from gramloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
