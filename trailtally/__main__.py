"""CLI entry point. Run ``python -m trailtally``, or pass this file to ``spark-submit``."""

import sys

from trailtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
